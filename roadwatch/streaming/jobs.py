"""Long-running report jobs over arriving files, with checkpoints, restart and end of input.

Each output is its own streaming query with its own checkpoint folder under the job's
checkpoint folder, so a stopped job resumes every output where it left off: file sources and
file sinks together give exactly-once output across restarts. Reports are written as
append-only headerless CSV (the three reports) or Parquet (tables such as parsed lines).

``finish_input`` declares a finite input complete (see ``roadwatch.streaming.sources``); the
next micro-batches close every open trip and hour. ``run_until_idle`` processes what has
arrived and returns, for scheduled or test runs; a service keeps the queries running instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.constants import HOUR_LATENESS_SECONDS, REPORT_COLUMNS, TRIP_LATENESS_SECONDS
from roadwatch.sources.csv_sink import REPORT_LAYOUTS, layout
from roadwatch.sources.report_lines import parse_report_lines
from roadwatch.streaming.alerts import HOLD_SECONDS, LATENESS_SECONDS, REACH, accident_alert_stream
from roadwatch.streaming.reports import (
    ACCIDENT_COLUMNS,
    accident_stream,
    avg_speed_fine_stream,
    hourly_speed_fine_count_stream,
    speed_fine_stream,
    zone_trip_stream,
)
from roadwatch.streaming.sources import (
    position_report_stream,
    report_line_stream,
    with_end_marker,
    write_end_marker,
)

CONTROL = "end-of-input"


def _dir(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


# Micro-batch interval of long-running queries.
TRIGGER_INTERVAL = "10 seconds"


# Makes Spark merge the trips of a vehicle within each task before it shuffles them.
EARLY_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def _start(spark: SparkSession, writer, once: bool, interval: str) -> StreamingQuery:
    """Start a query with early merging on; a query keeps the settings that it started with."""
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    previous = spark.conf.get(EARLY_MERGE)
    spark.conf.set(EARLY_MERGE, "true")
    try:
        return writer.start()
    finally:
        spark.conf.set(EARLY_MERGE, previous)


def write_csv_stream(
    df: DataFrame, report: str, output_dir: str, checkpoint_dir: str, once: bool, interval: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Append one report as headerless CSV under ``output_dir``."""
    name, _ = REPORT_LAYOUTS[report]
    writer = (
        layout(df, report)
        .writeStream.format("csv")
        .option("header", "false")
        .option("path", _dir(output_dir, name))
        .option("checkpointLocation", _dir(checkpoint_dir, name))
        .outputMode("append")
    )
    return _start(df.sparkSession, writer, once, interval)


def write_parquet_stream(
    df: DataFrame, name: str, output_dir: str, checkpoint_dir: str, once: bool, interval: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Append a stream as a Parquet table ``output_dir/name``."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", _dir(output_dir, name))
        .option("checkpointLocation", _dir(checkpoint_dir, name))
        .outputMode("append")
    )
    return _start(df.sparkSession, writer, once, interval)


def finish_input(spark: SparkSession, checkpoint_dir: str) -> None:
    """Declare the job's input complete, so that its open trips and hours close."""
    write_end_marker(spark, _dir(checkpoint_dir, CONTROL))


def run_until_idle(queries: Iterable[StreamingQuery]) -> None:
    """Wait until every query has processed all input available now, then stop it."""
    for q in queries:
        if q.isActive:
            q.processAllAvailable()
    for q in queries:
        q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish; raise their errors."""
    for q in queries:
        q.awaitTermination()


def position_report_jobs(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    checkpoint_dir: str,
    outputs: Iterable[str] = ("speed", "avg_speed", "accident"),
    lateness_seconds: int = TRIP_LATENESS_SECONDS,
    hour_lateness_seconds: int = HOUR_LATENESS_SECONDS,
    once: bool = False,
    max_files_per_trigger: int | None = None,
    interval: str = TRIGGER_INTERVAL,
) -> list[StreamingQuery]:
    """Start streams of position reports from ``source_path``; one query per named output.

    Outputs: ``speed``, ``avg_speed``, ``accident`` (CSV reports), ``zone_trips`` and
    ``hourly_fines`` (Parquet tables).
    """
    queries = []
    control = _dir(checkpoint_dir, CONTROL)

    def source(with_marker: bool) -> DataFrame:
        s = position_report_stream(spark, source_path, max_files_per_trigger)
        return with_end_marker(s, spark, control) if with_marker else s

    for out in outputs:
        if out == "speed":
            queries.append(write_csv_stream(speed_fine_stream(source(False)), "speed", output_dir, checkpoint_dir, once, interval))
        elif out == "avg_speed":
            fines = avg_speed_fine_stream(source(True), lateness_seconds=lateness_seconds)
            queries.append(write_csv_stream(fines, "avg_speed", output_dir, checkpoint_dir, once, interval))
        elif out == "accident":
            queries.append(write_csv_stream(accident_stream(source(False)), "accident", output_dir, checkpoint_dir, once, interval))
        elif out == "zone_trips":
            trips = zone_trip_stream(source(True), lateness_seconds=lateness_seconds).drop("covered")
            queries.append(write_parquet_stream(trips, "zone_trips.parquet", output_dir, checkpoint_dir, once, interval))
        elif out == "hourly_fines":
            counts = hourly_speed_fine_count_stream(source(True), lateness_seconds=hour_lateness_seconds)
            queries.append(write_parquet_stream(counts, "hourly_fines.parquet", output_dir, checkpoint_dir, once, interval))
        else:
            raise ValueError(f"unknown output {out!r}")
    return queries


def accident_alert_jobs(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    checkpoint_dir: str,
    hold_seconds: int = HOLD_SECONDS,
    reach: int = REACH,
    lateness_seconds: int = LATENESS_SECONDS,
    once: bool = False,
    max_files_per_trigger: int | None = None,
    interval: str = TRIGGER_INTERVAL,
) -> list[StreamingQuery]:
    """Warn vehicles ahead of accidents: ``accidents.parquet`` by one query, ``alerts.parquet`` by another.

    The second reads the accidents through the first one's sink log, so that a restart of either
    neither loses nor repeats an alert. With ``once``, the accidents are complete before it starts.
    """

    def positions() -> DataFrame:
        return position_report_stream(spark, source_path, max_files_per_trigger)

    found = _dir(output_dir, "accidents.parquet")
    first = write_parquet_stream(accident_stream(positions()), "accidents.parquet", output_dir, checkpoint_dir, once, interval)
    if once:
        await_all([first])
    else:
        _wait_for_sink_log(spark, found)
    _ensure_table(spark, found)
    schema = ", ".join(f"{name} int" for name in ACCIDENT_COLUMNS)
    alerts = accident_alert_stream(
        positions(), spark.readStream.schema(schema).parquet(found), hold_seconds, reach, lateness_seconds
    )
    return [first, write_parquet_stream(alerts, "alerts.parquet", output_dir, checkpoint_dir, once, interval)]


def _parsed_lines(spark: SparkSession, input_path: str, input_format: str, max_files: int | None) -> DataFrame:
    return parse_report_lines(report_line_stream(spark, input_path, input_format, max_files))


def ingest_report_line_jobs(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    checkpoint_dir: str,
    input_format: str = "lines",
    once: bool = False,
    max_files_per_trigger: int | None = None,
    interval: str = TRIGGER_INTERVAL,
) -> list[StreamingQuery]:
    """Append parsed valid lines to ``positions.parquet`` and invalid ones to ``quarantine.parquet``."""
    parsed = _parsed_lines(spark, input_path, input_format, max_files_per_trigger)
    clean = parsed.where(F.col("valid")).select("line_id", "file_name", "line_no", *REPORT_COLUMNS)
    bad = _parsed_lines(spark, input_path, input_format, max_files_per_trigger)
    bad = bad.where(~F.col("valid")).select("line_id", "file_name", "line_no", "line")
    return [
        write_parquet_stream(clean, "positions.parquet", output_dir, checkpoint_dir, once, interval),
        write_parquet_stream(bad, "quarantine.parquet", output_dir, checkpoint_dir, once, interval),
    ]


def traffic_report_jobs(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    checkpoint_dir: str,
    input_format: str = "lines",
    lateness_seconds: int = TRIP_LATENESS_SECONDS,
    once: bool = False,
    max_files_per_trigger: int | None = None,
    outputs: Iterable[str] = ("speed", "avg_speed", "accident"),
    interval: str = TRIGGER_INTERVAL,
) -> list[StreamingQuery]:
    """The whole report job as streams over arriving report files.

    Two ingest queries each parse the lines: one appends valid lines, typed, to
    ``positions.parquet``, the other invalid ones to ``quarantine.parquet``; invalid lines never stop
    them. The report streams read the typed table (pruned to their columns) through its sink log,
    exactly once. Speed fines and accidents are written as soon as they are known, an
    average-speed fine once its trip has closed. With ``once``, ingest runs to the end of what
    has arrived before the reports start; otherwise all queries run side by side.
    """
    ingest = ingest_report_line_jobs(
        spark, input_path, output_dir, checkpoint_dir, input_format, once, max_files_per_trigger, interval
    )
    positions_path = _dir(output_dir, "positions.parquet")
    if once:
        await_all(ingest)
    else:
        _wait_for_sink_log(spark, positions_path)
    _ensure_table(spark, positions_path)
    control = _dir(checkpoint_dir, CONTROL)

    def positions(with_marker: bool) -> DataFrame:
        pos = position_report_stream(spark, positions_path, max_files_per_trigger)
        return with_end_marker(pos, spark, control) if with_marker else pos

    queries = list(ingest)
    for out in outputs:
        if out == "speed":
            report = speed_fine_stream(positions(False))
        elif out == "avg_speed":
            report = avg_speed_fine_stream(positions(True), lateness_seconds=lateness_seconds)
        elif out == "accident":
            report = accident_stream(positions(False))
        else:
            raise ValueError(f"unknown output {out!r}")
        queries.append(write_csv_stream(report, out, output_dir, checkpoint_dir, once, interval))
    return queries


def _wait_for_sink_log(spark: SparkSession, path: str, timeout_seconds: float = 120.0) -> None:
    # Read through the sink's log only: start the readers once the ingest sink has created it.
    import time

    from roadwatch.plans.fs import exists

    deadline = time.monotonic() + timeout_seconds
    while not exists(spark, f"{path}/_spark_metadata"):
        if time.monotonic() > deadline:
            raise TimeoutError(f"no sink log under {path}")
        time.sleep(0.5)


def _ensure_table(spark: SparkSession, path: str) -> None:
    # A stream can only start on an existing folder; ingest creates it with its first batch.
    from roadwatch.plans.fs import make_folder

    make_folder(spark, path)


__all__ = [
    "accident_alert_jobs",
    "await_all",
    "finish_input",
    "ingest_report_line_jobs",
    "position_report_jobs",
    "run_until_idle",
    "traffic_report_jobs",
    "write_csv_stream",
    "write_parquet_stream",
]


# Keyed state that never expires lives best in RocksDB, on local disk, not on the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def main(argv: list[str] | None = None) -> None:
    """Run the streaming report job: ``INPUT OUTPUT CHECKPOINT [--once] [--finish]``."""
    import argparse

    from roadwatch.session import build_session

    parser = argparse.ArgumentParser(description="Stream speed fines, average-speed fines and accidents.")
    parser.add_argument("input_path", help="folder (or glob) where report files arrive")
    parser.add_argument("output_dir")
    parser.add_argument("checkpoint_dir")
    parser.add_argument("--format", choices=("lines", "text"), default="lines")
    parser.add_argument("--lateness", type=int, default=TRIP_LATENESS_SECONDS, help="lateness allowance in seconds")
    parser.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    parser.add_argument("--finish", action="store_true", help="declare the input complete first")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    args = parser.parse_args(argv)
    spark = build_session(app_name="roadwatch-stream", conf={"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER})
    if args.finish:
        finish_input(spark, args.checkpoint_dir)
    queries = traffic_report_jobs(
        spark,
        args.input_path,
        args.output_dir,
        args.checkpoint_dir,
        input_format=args.format,
        lateness_seconds=args.lateness,
        once=args.once,
        max_files_per_trigger=args.max_files_per_trigger,
    )
    if args.once:
        await_all(queries)
    else:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
