"""Standstill episodes against a plain-Python version and the SQL statement."""

import random

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
import pytest

from roadwatch.operators.standstills import STOP_DURATIONS_SQL, stop_durations
from roadwatch.operators.stops import accident_sites
from tests.conftest import norm, reports_df


def plain_episodes(rows):
    result, spots = [], {}
    for time, vid, spd, xway, _, direction, seg, pos in rows:
        if spd == 0:
            spots.setdefault((vid, xway, seg, direction, pos), []).append(time)
    for spot, times in spots.items():
        if len(times) < 4:
            continue
        times.sort()
        episodes = [[times[0]]]
        for a, b in zip(times, times[1:]):
            left = any(r[1] == spot[0] and r[2] != 0 and a < r[0] < b and (r[3], r[6], r[5], r[7]) != spot[1:] for r in rows)
            episodes.append([]) if left else None
            episodes[-1].append(b)
        result += [(*spot, e[0], e[-1], len(e), e[-1] - e[0]) for e in episodes]
    return norm(result)


# Few vehicles, spots and seconds, so that moves and standstills coincide in every way.
report = st.tuples(
    st.integers(-3, 12), st.integers(0, 1), st.sampled_from([0, 0, 5]), st.just(1), st.integers(0, 3), st.integers(0, 1), st.just(7), st.integers(0, 1)
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(report, min_size=1, max_size=60), bucket=st.sampled_from([1, 4, 3600]))
def test_episodes_equal_plain_python(spark, rows, bucket):
    assert norm(stop_durations(reports_df(spark, rows), bucket_seconds=bucket).collect()) == plain_episodes(rows)


def test_times_at_the_ends_of_the_range(spark):
    ends = [-(2**31), 2**31 - 1]
    rows = [(time, 1, 0, 0, 1, 0, 2, 30) for time in ends for _ in range(3)]
    assert norm(stop_durations(reports_df(spark, rows)).collect()) == [(1, 0, 2, 0, 30, *ends, 6, 2**32 - 1)]
    rows.append((0, 1, 9, 0, 1, 0, 2, 31))
    assert norm(stop_durations(reports_df(spark, rows)).collect()) == plain_episodes(rows)


def test_a_shared_id_that_drives_everywhere(spark):
    numbers = random.Random(2)
    rows = [(numbers.randrange(20_000), 0, numbers.choice([0, 30]), numbers.randrange(2), 1, 0, 3, numbers.choice([7, 7, 8, numbers.randrange(99)])) for _ in range(2500)]
    assert norm(stop_durations(reports_df(spark, rows)).collect()) == plain_episodes(rows)


def test_missing_values(spark):
    def stop(time, xway=0):
        return (time, 1, 0, xway, 1, 0, 2, 30)

    rows = [stop(t) for t in (10, 20, 30, 40, None)] + [stop(t, None) for t in (10, 20, 30, 40)]
    rows += [(25, 1, 9, None, 1, 0, 2, 31), (15, 1, None, 3, 1, 0, 2, 31), (None, 1, 9, 3, 1, 0, 2, 31), (35, None, 9, 3, 1, 0, 2, 31)]
    reports = spark.createDataFrame(rows, "time int, vid int, spd int, xway int, lane int, dir int, seg int, pos int")
    assert norm(stop_durations(reports).collect()) == [(1, 0, 2, 0, 30, 10, 20, 2, 10), (1, 0, 2, 0, 30, 30, 40, 2, 10)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_given_tables_equal_sql_and_sites(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/position_reports.parquet"
    reports = spark.read.parquet(path)
    found = stop_durations(reports)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW position_reports AS SELECT * FROM '{path}'")
    assert norm(found.collect()) == norm(con.execute(STOP_DURATIONS_SQL).fetchall())
    assert found.agg({"reports": "sum"}).first()[0] == accident_sites(reports).agg({"stopped_reports": "sum"}).first()[0]


def test_reports_of_other_vehicles_are_never_shuffled(spark, data_dir):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to broadcast
    try:
        plan = stop_durations(spark.read.parquet(f"{data_dir}/sf0.001/position_reports.parquet"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    scans = plan.split("FileScan parquet")
    whole = [above for above, scan in zip(scans, scans[1:]) if "EqualTo(spd,0)" not in scan.split("\n")[0]]
    assert whole and all("LeftSemi" in above[above.rindex("Exchange hashpartitioning") :] for above in whole)


def test_reports_are_read_once_for_sites_once_for_moves_and_once_for_spots(spark, data_dir):
    found = stop_durations(spark.read.parquet(f"{data_dir}/sf0.001/position_reports.parquet"))
    found.collect()
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 3
