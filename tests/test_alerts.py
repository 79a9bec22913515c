"""Alerts ahead of accidents against SQL, over restarts, late reports, quiet hours and wrong clocks."""

from __future__ import annotations

from collections import Counter
import random

import duckdb

from roadwatch.streaming import jobs
from roadwatch.streaming.alerts import ACCIDENT_ALERTS_SQL
from tests.conftest import reports_df


def arrive(spark, scratch, rows, name, **options):
    """One more file of reports; the stopped jobs start again and process it."""
    reports_df(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/{name}")
    queries = jobs.accident_alert_jobs(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/checkpoint", once=True, **options)
    jobs.await_all(queries)
    return queries[1]


def alerts(spark, scratch):
    return Counter(map(tuple, spark.read.parquet(f"{scratch}/out/alerts.parquet").collect()))


def expected(spark, scratch):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW position_reports AS SELECT * FROM '{scratch}/in/*/*.parquet'")
    return Counter(con.execute(ACCIDENT_ALERTS_SQL).fetchall())


def test_restarts_lose_and_repeat_nothing(spark, scratch):
    numbers = random.Random(9)
    rows = []
    for vid in range(5):  # standing vehicles in both directions, with repeats, and one on no known direction
        rows += [(100 + 400 * vid + 30 * (i // 2), vid, 0, 0, 1, vid % 3, 20, 105_600 + vid) for i in range(12)]
    for _ in range(3000):
        rows.append((numbers.randrange(0, 2400), numbers.randrange(3, 40), 50, numbers.randrange(2), 1, numbers.randrange(3), 9, numbers.randrange(70_000, 140_000)))
    wrong = 1_800_000_000  # a clock that is years ahead
    rows += [(wrong + i, 90, 0, 1, 1, 0, 20, 105_600) for i in range(5)] + [(wrong + 9, 91, 50, 1, 1, 0, 19, 105_000), (wrong, 92, 50, 1, 1, 0, 19, 100_000)]
    rows += [(86_390 + i, 93, 0, 1, 1, 0, 20, 105_600) for i in range(5)] + [(86_399, 94, 50, 1, 1, 0, 19, 105_000), (86_401, 94, 50, 1, 1, 0, 19, 105_500)]
    # Standstills arrive in time order, as the accident stream expects; all other reports arrive at random, some in each file.
    stops, moves = sorted(row for row in rows if not row[2]), [row for row in rows if row[2]]
    numbers.shuffle(moves)
    third = len(stops) // 3 + 1
    for part in range(3):
        arrived = stops[part * third : (part + 1) * third] + moves[part::3] + moves[:20]
        arrive(spark, scratch, arrived, f"part{part}", lateness_seconds=90_000)
        assert set(alerts(spark, scratch).values()) <= {1}
    found = alerts(spark, scratch)
    assert found == expected(spark, scratch)
    assert len({row[1] for row in found}) > 20 and {91, 94} <= {row[1] for row in found}


def test_state_expires_without_accidents(spark, scratch):
    def hour(start):
        return [(start + i, i, 50, 0, 1, 0, 9, 50_000) for i in range(300)]

    arrive(spark, scratch, [*hour(0), (1_800_000_000, 1, 50, 0, 1, 0, 9, 50_000)], "a", lateness_seconds=60)
    arrive(spark, scratch, hour(20_000), "b", lateness_seconds=60)
    last = arrive(spark, scratch, hour(40_000), "c", lateness_seconds=60)
    kept = sum(operator["numRowsTotal"] for operator in last.lastProgress["stateOperators"])
    assert 0 < kept < 600  # of 900 reports, those of the first hours are gone
    # The standstill is reported late, but within the allowance, after the report that it concerns.
    arrive(spark, scratch, [(40_250 + i, 500, 0, 0, 1, 0, 9, 51_000) for i in range(4)], "d", lateness_seconds=60)
    found = alerts(spark, scratch)
    assert found == expected(spark, scratch) and sum(found.values()) == 47


def test_state_grows_neither_with_alerts_nor_with_time(spark, scratch):
    for start in (0, 20_000, 40_000):
        stops = [(start + i, 500, 0, 0, 1, 0, 9, 51_000) for i in range(8)]
        last = arrive(spark, scratch, [*stops, *[(start + i % 60, i, 50, 0, 1, 0, 9, 50_000) for i in range(400)]], f"at{start}", lateness_seconds=60)
    found = alerts(spark, scratch)
    assert found == expected(spark, scratch) and sum(found.values()) > 1000
    # The last hour's reports and spots on this stretch of road are one entry; those of the hours before are gone.
    assert [operator["numRowsTotal"] for operator in last.lastProgress["stateOperators"]] == [1]
