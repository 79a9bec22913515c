"""Streaming reports: end of input, gaps, late rows, state and output across restarts.

Each step adds one file to the input folder and runs the queries with an ``availableNow``
trigger, which restarts them from their checkpoints every time.
"""

from __future__ import annotations

import uuid
from roadwatch.streaming import jobs
from tests.conftest import norm, reports_df


def zone(t, vid, seg=53):
    return (t, vid, 50, 0, 1, 0, seg, 280000)


def stop(t):
    return (t, 7, 0, 0, 1, 0, 10, 53000)


def test_ingest_stream_exactly_once(spark, scratch):
    inbox, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    schema = "line_id bigint, file_name string, line_no int, line string"
    first = [(1, "f1", 1, "1,2,3,4,5,6,7,8"), (2, "f1", 2, "bad line")]
    second = [(3, "f2", 1, "9,9,9,9,9,9,9,9,tail")]
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{inbox}/part{i}")
        jobs.await_all(jobs.ingest_report_line_jobs(spark, f"{inbox}/*", out, ck, once=True))
        jobs.await_all(jobs.ingest_report_line_jobs(spark, f"{inbox}/*", out, ck, once=True))
    clean = sorted(r["line_id"] for r in spark.read.parquet(f"{out}/positions.parquet").collect())
    bad = sorted(r["line_id"] for r in spark.read.parquet(f"{out}/quarantine.parquet").collect())
    assert clean == [1, 3] and bad == [2]


def test_text_files_stream_with_line_numbers(spark, scratch):
    inbox, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    import os

    os.makedirs(inbox)
    # Report files made up for the test, one with a header and a carriage return.
    with open(f"{inbox}/0000-node0.csv", "w", newline="") as f:
        f.write("time,vid,spd,xway,lane,dir,seg,pos\n0,1,95,0,1,0,10,52800\n30,1,99,0,1,0,10,54000\r\n")
    with open(f"{inbox}/0030-node0.csv", "w", newline="") as f:
        f.write("60,2,120,0,1,0,10,1,tail\n\n90,2,0,0,1,0,10,1")
    jobs.await_all(jobs.ingest_report_line_jobs(spark, inbox, out, ck, input_format="text", once=True))
    clean = sorted((r["file_name"].rsplit("/", 1)[1], r["line_no"], r["time"]) for r in spark.read.parquet(f"{out}/positions.parquet").collect())
    bad = sorted((r["file_name"].rsplit("/", 1)[1], r["line_no"], r["line"]) for r in spark.read.parquet(f"{out}/quarantine.parquet").collect())
    assert clean == [("0000-node0.csv", 2, 0), ("0030-node0.csv", 1, 60), ("0030-node0.csv", 3, 90)]
    assert bad == [
        ("0000-node0.csv", 1, "time,vid,spd,xway,lane,dir,seg,pos"),
        ("0000-node0.csv", 3, "30,1,99,0,1,0,10,54000\r"),
        ("0030-node0.csv", 2, ""),
    ]


def test_wide_streamed_zone(spark, scratch):
    from roadwatch.streaming.reports import avg_speed_fine_stream
    from roadwatch.streaming.sources import position_report_stream, with_end_marker

    rows = [(i * 10, 1, 50, 0, 1, 0, s, 1000 * s) for i, s in enumerate(range(0, 80))]
    rows += [(5000 + i * 10, 2, 50, 0, 1, 0, s, 1000 * s) for i, s in enumerate(range(0, 80)) if s != 40]
    reports_df(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/a")
    jobs.finish_input(spark, f"{scratch}/ck")
    stream = with_end_marker(position_report_stream(spark, f"{scratch}/in/*"), spark, f"{scratch}/ck/end-of-input")
    fines = avg_speed_fine_stream(stream, first_seg=0, last_seg=79, avg_speed_limit=1)
    q = jobs.write_parquet_stream(fines, "fines", f"{scratch}/out", f"{scratch}/ck", once=True)
    q.awaitTermination()
    assert [r["vid"] for r in spark.read.parquet(f"{scratch}/out/fines").collect()] == [1]


def test_extreme_event_times_are_kept(spark, scratch):
    from roadwatch.plans import catalog

    rows = [
        (start + 100 * i, vid, 95, 0, 1, 0, 52 + i, 275000 + 5280 * i)
        for vid, start in enumerate([-2147483648, -90000, 0, 5000, 2147483000])
        for i in range(5)
    ]
    reports_df(spark, rows).write.parquet(f"{scratch}/position_reports.parquet")
    for streamed, whole in [("stream_zone_trips", "zone_trips"), ("stream_avg_speed_fines", "avg_speed_fines")]:
        expected = getattr(catalog, whole)(spark, scratch)
        assert norm(getattr(catalog, streamed)(spark, scratch).select(*expected.columns).collect()) == norm(expected.collect())
    hours = catalog.stream_hourly_speed_fine_counts(spark, scratch).collect()
    assert sum(row["fines"] for row in hours) == len(rows)
    assert {row["hour_start"] for row in hours} == {row[0] // 3600 * 3600 for row in rows}


def test_streamed_accidents_equal_batch_for_any_count(spark, scratch):
    from roadwatch.operators.stops import accidents
    from roadwatch.streaming.reports import accident_stream
    from roadwatch.streaming.sources import position_report_stream

    times = [0, 0, 0, 0, 0, 5, 5, 9, 9, 9, 9, 12]
    rows = reports_df(spark, [stop(t) for t in times])
    rows.write.parquet(f"{scratch}/in/a")
    for n in (1, 2, 3, 4, 7):
        found = accident_stream(position_report_stream(spark, f"{scratch}/in/*"), stop_reports=n)
        jobs.write_parquet_stream(found, f"n{n}", f"{scratch}/out", f"{scratch}/ck", once=True).awaitTermination()
        expected = sorted((times[i - n + 1], times[i]) for i in range(n - 1, len(times)))
        assert sorted((r["time1"], r["time2"]) for r in spark.read.parquet(f"{scratch}/out/n{n}").collect()) == expected
    assert sorted((r["time1"], r["time2"]) for r in accidents(rows).collect()) == sorted(zip(times, times[3:]))


def test_trips_merge_before_the_shuffle(spark, scratch):
    reports_df(spark, [zone(t, 1) for t in range(0, 3000, 10)]).write.parquet(f"{scratch}/in/a")
    jobs.finish_input(spark, f"{scratch}/ck")
    before = spark.conf.get(jobs.EARLY_MERGE)
    (query,) = jobs.position_report_jobs(
        spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/ck", outputs=("zone_trips",), once=True
    )
    query.awaitTermination()
    assert spark.conf.get(jobs.EARLY_MERGE) == before
    plan = query._jsq.explainInternal(False)
    shuffled = plan[plan.index("Exchange hashpartitioning") :]  # what runs before the shuffle comes after it in the text
    assert "MergingSessions" in shuffled
    assert [r["reports"] for r in spark.read.parquet(f"{scratch}/out/zone_trips.parquet").collect()] == [300]
