"""Accident rows, accident sites, arrival order and the chunked row expansion."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from roadwatch.operators.stops import accident_sites, accidents, accidents_in_arrival_order
from tests import brute
from tests.conftest import norm, reports_df


def stops(vid, times, spd=0, lane=1, pos=53000):
    n = len(times)
    spd = spd if isinstance(spd, list) else [spd] * n
    lane = lane if isinstance(lane, list) else [lane] * n
    pos = pos if isinstance(pos, list) else [pos] * n
    return [(t, vid, s, 0, ln, 0, 10, p) for t, s, ln, p in zip(times, spd, lane, pos)]


# Standstill sequences made up for the test, with the expected (time1, time2) rows.
GOLDEN = {
    "three are too few": (stops(21, [0, 30, 60]), []),
    "four reports": (stops(22, [0, 30, 60, 90]), [(0, 90)]),
    "n give n - 3": (stops(23, [0, 30, 60, 90, 120, 150]), [(0, 90), (30, 120), (60, 150)]),
    "moving report does not reset": (stops(24, [0, 30, 60, 90, 120], spd=[0, 0, 20, 0, 0]), [(0, 120)]),
    "no time limit": (stops(25, [0, 30, 5000, 90000]), [(0, 90000)]),
    "lane ignored": (stops(26, [0, 30, 60, 90], lane=[1, 2, 3, 4]), [(0, 90)]),
    "position in key": (stops(27, [0, 30, 60, 90], pos=[53000, 53000, 53001, 53001]), []),
    "duplicates count": (stops(28, [0, 0, 0, 0, 0]), [(0, 0), (0, 0)]),
    "unsorted input": (stops(29, [90, 0, 30, 60]), [(0, 90)]),
    "ties across seconds": (stops(30, [5, 5, 7, 7, 7, 9]), [(5, 7), (5, 7), (7, 9)]),
}


def test_golden_rows(spark):
    rows = [r for rs, _ in GOLDEN.values() for r in rs]
    got = accidents(reports_df(spark, rows)).collect()
    assert accidents(reports_df(spark, rows)).columns == ["time1", "time2", "vid", "xway", "seg", "dir", "pos"]
    by_vid = {}
    for r in got:
        by_vid.setdefault(r["vid"], []).append((r["time1"], r["time2"]))
    for name, (rs, expected) in GOLDEN.items():
        assert sorted(by_vid.get(rs[0][1], [])) == sorted(expected), name


def test_sites_collapse_rows(spark):
    rows = [r for rs, _ in GOLDEN.values() for r in rs]
    df = reports_df(spark, rows)
    sites = {r["vid"]: r for r in accident_sites(df).collect()}
    assert set(sites) == {22, 23, 24, 25, 26, 28, 29, 30}
    assert (sites[23]["stopped_reports"], sites[23]["accident_rows"]) == (6, 3)
    assert (sites[25]["first_time"], sites[25]["last_time"]) == (0, 90000)
    assert sum(s["accident_rows"] for s in sites.values()) == accidents(df).count()


stop_row = st.tuples(
    st.integers(0, 40),
    st.integers(0, 2),
    st.sampled_from([0, 0, 0, 5]),
    st.integers(0, 1),
    st.integers(0, 4),
    st.integers(0, 1),
    st.integers(9, 10),
    st.sampled_from([100, 200]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(stop_row, max_size=60), st.sampled_from([1, 3, 10, 3600]))
def test_against_brute_force(spark, rows, bucket):
    got = norm(accidents(reports_df(spark, rows), bucket_seconds=bucket).collect())
    assert got == norm(brute.accidents(rows))


def test_golden_rows_with_tiny_buckets(spark):
    rows = [r for rs, _ in GOLDEN.values() for r in rs]
    expected = norm(brute.accidents(rows))
    for bucket in (1, 2, 29, 31):
        assert norm(accidents(reports_df(spark, rows), bucket_seconds=bucket).collect()) == expected


def test_heavy_copies_expand_in_chunks(spark):
    # One spot with thousands of identical standstill reports, plus a few earlier ones.
    rows = stops(31, [1, 2]) + stops(31, [3] * 5000)
    got = accidents(reports_df(spark, rows)).groupBy("time1", "time2").count().collect()
    counts = {(r["time1"], r["time2"]): r["count"] for r in got}
    assert counts == {(1, 3): 1, (2, 3): 1, (3, 3): 4997}


def test_arrival_order_against_brute_force(spark):
    rows = []
    for i, t in enumerate([90, 0, 30, 60, 10, 5, 7, 3]):
        rows.append((f"feed/x/{i // 3:04d}-node0.csv", i % 3 + 1, (t, 41, 0, 0, 1, 0, 10, 53000)))
    for i, t in enumerate([1, 2, 3, 4, 5]):
        rows.append((f"feed/x/{i:04d}-node1.csv", 1, (t, 42, 0, 0, 1, 0, 10, 53000)))
    lines = spark.createDataFrame(
        [(f, n, *r) for f, n, r in rows],
        "file_name string, line_no int, time int, vid int, spd int, xway int, lane int, dir int, seg int, pos int",
    )
    ordered = sorted(rows, key=lambda e: (e[0], e[1]))
    expected = norm(brute.accidents([r for _, _, r in ordered], order=lambda i, r: i))
    for bucket in (1, 2, 100_000):
        got = norm(accidents_in_arrival_order(lines, bucket_lines=bucket).collect())
        assert got == expected
    assert any(r[0] > r[1] for r in expected)


def test_arrival_order_long_file_in_small_segments(spark):
    times = [(i * 37) % 101 for i in range(60)]
    rows = [("f", i + 1, (t, 44, 0, 0, 1, 0, 10, 1)) for i, t in enumerate(times)]
    rows += [("f", 61 + i, (i, 44, 9, 0, 1, 0, 10, 1)) for i in range(5)]
    lines = spark.createDataFrame(
        [(f, n, *r) for f, n, r in rows],
        "file_name string, line_no int, time int, vid int, spd int, xway int, lane int, dir int, seg int, pos int",
    )
    expected = norm(brute.accidents([r for _, _, r in rows], order=lambda i, r: i))
    for bucket in (1, 4, 7):
        assert norm(accidents_in_arrival_order(lines, bucket_lines=bucket).collect()) == expected


def test_arrival_order_many_files(spark):
    rows = [(f"f{i:03d}", 1, (i * 7 % 13, 43, 0, 0, 1, 0, 10, 1)) for i in range(40)]
    lines = spark.createDataFrame(
        [(f, n, *r) for f, n, r in rows],
        "file_name string, line_no int, time int, vid int, spd int, xway int, lane int, dir int, seg int, pos int",
    ).repartition(5, F.col("file_name"))
    got = norm(accidents_in_arrival_order(lines).collect())
    assert got == norm(brute.accidents([r for _, _, r in rows], order=lambda i, r: i))


def test_hot_spot_with_copies_matches_brute_force(spark):
    import random

    rnd = random.Random(5)
    rows = []
    # One unit standing at the same few spots again and again, with copies.
    for i in range(4000):
        r = (rnd.randint(0, 20000), 0, rnd.choice([0, 0, 0, 12]), 0, 1, 0, 10, rnd.choice([100, 200, 300]))
        rows += [r] * rnd.choice([1, 1, 2, 5])
    df = reports_df(spark, rows)
    expected = norm(brute.accidents(rows))
    for bucket in (500, 3600):
        assert norm(accidents(df, bucket_seconds=bucket).collect()) == expected


def brute_windows(rows, k=3):
    by_spot = {}
    for t, v, s, x, _l, d, sg, p in rows:
        if s == 0:
            by_spot.setdefault((v, x, sg, d, p), []).append(t)
    out = []
    for spot, times in by_spot.items():
        times.sort()
        for i, t in enumerate(times):
            lo = max(0, i - k)
            out.append((t, *spot, i - lo + 1, times[lo]))
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(stop_row, max_size=60), st.sampled_from([1, 7, 3600]))
def test_stop_windows_against_brute_force(spark, rows, bucket):
    from roadwatch.operators.stops import stop_windows

    got = norm(stop_windows(reports_df(spark, rows), bucket_seconds=bucket).collect())
    assert got == norm(brute_windows(rows))


def test_full_windows_are_the_accidents(spark):
    from roadwatch.operators.stops import stop_windows

    rows = [r for rs, _ in GOLDEN.values() for r in rs] + stops(31, [1, 2]) + stops(31, [3] * 50)
    df = reports_df(spark, rows)
    full = stop_windows(df).where("reports = 4").select("window_start", "time", "vid", "xway", "seg", "dir", "pos")
    assert norm(full.collect()) == norm(accidents(df).collect())
