"""Every report against its SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from roadwatch.plans import catalog
from roadwatch.sources import report_lines
from tests.conftest import norm


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def duck(folder):
    con = duckdb.connect()
    for t in ("position_reports", "report_lines", "control_zones"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def check(spark, folder, name, fn, sql):
    got = norm(fn(spark, folder).collect(), 6)
    expected = norm(duck(folder).execute(sql).fetchall(), 6)
    assert len(got) == len(expected), name
    assert got == expected, name


def test_strict_queries_fail_on_the_given_lines(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    with pytest.raises(Exception, match="invalid report line"):
        catalog.ingest_report_lines(spark, folder).collect()
    with pytest.raises(Exception, match="invalid report line"):
        catalog.traffic_reports_batch(spark, folder).collect()


def test_distinct_vehicle_estimates_within_five_percent(spark, data_dir):
    for folder in [os.path.join(data_dir, "sf0.01"), *folders(data_dir)]:
        got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in catalog.distinct_vehicles_per_segment_approx(spark, folder).collect()}
        exact = duck(folder).execute(
            "SELECT xway, dir, seg, COUNT(*), COUNT(DISTINCT vid) FROM position_reports GROUP BY xway, dir, seg"
        ).fetchall()
        assert len(got) == len(exact)
        for xway, dir_, seg, n, vehicles in exact:
            reports, approx = got[(xway, dir_, seg)]
            assert reports == n
            assert abs(approx - vehicles) <= 0.05 * vehicles
