"""Duplicate, out-of-range, per-file, late-line and volume reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadwatch.operators.quality import distinct_vehicles_per_segment_approx, duplicate_reports, out_of_range_reports
from roadwatch.operators.summary import vehicle_violation_summary
from roadwatch.sources.report_lines import late_zone_reports, report_file_summary
from tests.conftest import norm, reports_df


def test_duplicates_compare_all_columns(spark):
    a = (0, 1, 50, 0, 1, 0, 10, 100)
    b = (0, 1, 50, 0, 2, 0, 10, 100)
    df = reports_df(spark, [a, a, a, b, (5, 2, 0, 0, 1, 0, 10, 1)])
    assert norm(duplicate_reports(df).collect()) == [(*a, 3)]


def test_out_of_range_flags(spark):
    rows = [
        (0, 1, 50, 0, 1, 0, 10, -1),
        (0, 1, 50, 0, 1, 0, 10, 527999),
        (0, 1, 50, 0, 1, 0, 10, 528000),
        (2147483, 1, 50, 0, 1, 0, 10, 5),
        (2147484, 1, 50, 0, 1, 0, 10, 5),
        (-2147484, 1, 50, 0, 1, 0, 10, 5),
        (1800000000, 1, 50, 0, 1, 0, 10, 1000001),
    ]
    got = norm(out_of_range_reports(reports_df(spark, rows)).collect())
    assert got == norm(
        [
            (*rows[0], True, False),
            (*rows[2], True, False),
            (*rows[4], False, True),
            (*rows[5], False, True),
            (*rows[6], True, True),
        ]
    )


def test_distinct_vehicles_within_five_percent(spark):
    rows = [(i, v, 50, 0, 1, 0, v % 3, 1) for i, v in enumerate(list(range(3000)) * 2)]
    got = distinct_vehicles_per_segment_approx(reports_df(spark, rows)).collect()
    for r in got:
        assert r["reports"] == 2000
        assert abs(r["vehicles_approx"] - 1000) <= 50


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_file_summary(spark):
    rows = [
        (1, "feed/a/0000-node0.csv", 1, "time,vid,spd,xway,lane,dir,seg,pos"),
        (2, "feed/a/0000-node0.csv", 2, "10,7,50,0,1,0,52,275000"),
        (3, "feed/a/0000-node0.csv", 3, "5,8,50,0,1,0,52,275000"),
        (4, "feed/a/0000-node0.csv", 4, "6,8,50,0,1,0,52,275000"),
        (5, "feed/A/0000-node0.csv", 1, ""),
    ]
    got = {r["file_name"]: tuple(r)[1:] for r in report_file_summary(lines_df(spark, rows)).collect()}
    assert got == {"feed/a/0000-node0.csv": (4, 3, 1, 5, 10, 2), "feed/A/0000-node0.csv": (1, 0, 1, None, None, 0)}


def test_late_lines_follow_earlier_slots(spark):
    rows = [
        (1, "feed/x/0000-node0.csv", 1, "5000,1,50,0,1,0,53,280000"),
        (2, "feed/x/0030-node0.csv", 1, "3999,2,50,0,1,0,53,280000"),
        (3, "feed/x/0030-node1.csv", 1, "3998,3,50,0,1,0,53,280000"),
        (4, "feed/x/0030-node1.csv", 2, "100,4,50,0,1,0,10,52800"),
        (5, "feed/x/0100-node0.csv", 1, "3998,5,50,0,1,0,54,290000"),
        (6, "feed/x/0000-node1.csv", 1, "1,6,50,0,1,0,53,280000"),
        (7, "feed/x/0100-node0.csv", 2, "4000,7,50,0,1,0,54,290000"),
    ]
    got = sorted((r["line_id"], r["watermark"]) for r in late_zone_reports(lines_df(spark, rows)).collect())
    assert got == [(2, 5000), (3, 5000), (5, 5000)]


def test_violation_summary(spark):
    rows = [(0, 9, 95, 0, 1, 0, 10, 1), (30, 9, 120, 0, 1, 0, 10, 1)]
    rows += [(t, 9, 0, 0, 1, 0, 12, 7) for t in (0, 30, 60, 90, 120)]
    rows += [(t, 5, 50, 0, 1, 0, s, p) for t, s, p in zip([0, 150, 300, 450, 600], [52, 53, 54, 55, 56], [275000, 280000, 286000, 291000, 299000])]
    got = {r["vid"]: r for r in vehicle_violation_summary(reports_df(spark, rows)).collect()}
    assert tuple(got[9])[1:] == (2, 0, 2, 120, None)
    assert tuple(got[5])[1:4] == (0, 1, 0) and round(got[5]["max_avg_spd"], 3) == 89.476
    assert set(got) == {5, 9}


def test_summary_has_no_nulls_in_counts(spark):
    rows = [(0, 3, 95, 0, 1, 0, 10, 1)]
    df = vehicle_violation_summary(reports_df(spark, rows))
    assert df.where(F.col("accident_rows").isNull() | F.col("avg_speed_fines").isNull()).count() == 0


@pytest.mark.parametrize("vehicles", [10, 50_000])
def test_distinct_vehicles_at_any_size(spark, vehicles):
    rows = spark.range(2 * vehicles).selectExpr(f"CAST(id % {vehicles} AS INT) AS vid", "0 AS xway", "1 AS dir", "7 AS seg")
    row = distinct_vehicles_per_segment_approx(rows).first()
    assert row["reports"] == 2 * vehicles and row["vehicles_approx"] == pytest.approx(vehicles, rel=0.05)
