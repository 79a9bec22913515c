"""Every report run over a folder of tables.

Each function takes a session and a folder holding ``position_reports.parquet``,
``report_lines.parquet`` and ``control_zones.parquet`` and returns the report as a DataFrame.
Jobs that write output (the report job, the streams) write into a fresh folder under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import fines, journeys, quality, standstills, stops, summary, trips
from roadwatch.operators.replay import replayed_avg_speed_fines
from roadwatch.plans.batch_job import run_reports, write_report_line_tables
from roadwatch.plans.revisions import delivery_slot
from roadwatch.plans.revisions import report_revisions as revisions_of
from roadwatch.session import scratch_folder
from roadwatch.sources import report_lines as lines_mod
from roadwatch.sources.tables import read_control_zones, read_position_reports, read_report_lines


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_position_reports(spark, f"{tables_dir.rstrip('/')}/position_reports.parquet")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_report_lines(spark, f"{tables_dir.rstrip('/')}/report_lines.parquet")


def _lines_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/report_lines.parquet"


def speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed fines of the position reports."""
    return fines.speed_fines(_reports(spark, tables_dir))


def speed_fines_by_segment_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fines and fined vehicles per highway, direction, segment and hour."""
    return fines.speed_fines_by_segment_hour(_reports(spark, tables_dir))


def segment_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported speeds per highway, direction, segment and hour."""
    return fines.segment_speed_profile(_reports(spark, tables_dir))


def zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips through the main control zone."""
    return trips.zone_trips(_reports(spark, tables_dir))


def trip_average_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speeds of trips covering the main zone."""
    return trips.trip_average_speeds(_reports(spark, tables_dir))


def avg_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines of the main zone."""
    return trips.avg_speed_fines(_reports(spark, tables_dir))


def contradicted_avg_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines above every speed that the vehicle reported on the trip."""
    return trips.contradicted_avg_speed_fines(_reports(spark, tables_dir))


def origin_destination_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys per highway, direction, entry and exit segment."""
    return journeys.origin_destination_journeys(_reports(spark, tables_dir))


def shared_vehicle_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle ids that are on several highways at once."""
    return journeys.shared_vehicle_ids(_reports(spark, tables_dir))


def avg_speed_fines_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines of every zone of the zone table."""
    zones = read_control_zones(spark, f"{tables_dir.rstrip('/')}/control_zones.parquet")
    return trips.avg_speed_fines_by_zone(_reports(spark, tables_dir), zones)


def trip_speed_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of trip speeds per highway and direction."""
    return trips.trip_speed_quantiles_approx(_reports(spark, tables_dir))


def accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows of the position reports."""
    return stops.accidents(_reports(spark, tables_dir))


def accident_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spots with an accident, one row each."""
    return stops.accident_sites(_reports(spark, tables_dir))


def stop_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each standstill at an accident site lasted."""
    return standstills.stop_durations(_reports(spark, tables_dir))


def accidents_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows from count windows in arrival order of the report lines."""
    return stops.accidents_in_arrival_order(lines_mod.clean_report_lines(_lines(spark, tables_dir)))


def vehicle_violation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vehicle counts over the three reports."""
    return summary.vehicle_violation_summary(_reports(spark, tables_dir))


def duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that arrived more than once."""
    return quality.duplicate_reports(_reports(spark, tables_dir))


def out_of_range_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports with positions or times outside the handled range."""
    return quality.out_of_range_reports(_reports(spark, tables_dir))


def distinct_vehicles_per_segment_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct vehicles per highway, direction and segment."""
    return quality.distinct_vehicles_per_segment_approx(_reports(spark, tables_dir))


def ingest_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly parsed report lines; fails when any line is invalid."""
    return lines_mod.ingest_report_lines(_lines(spark, tables_dir))


def clean_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid report lines, parsed and written as a table, with the invalid ones in a quarantine table beside it."""
    positions, _ = write_report_line_tables(spark, _lines(spark, tables_dir), scratch_folder(spark, "clean-lines"))
    return positions


def quarantine_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines the strict parser rejects."""
    return lines_mod.quarantine_report_lines(_lines(spark, tables_dir))


def report_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file line counts, event-time range and vehicles."""
    return lines_mod.report_file_summary(_lines(spark, tables_dir))


def late_zone_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone lines a slot-by-slot stream would drop as late."""
    return lines_mod.late_zone_reports(_lines(spark, tables_dir))


def file_replay_avg_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines as a stream finds them that gets the report files one half-hour delivery at a time."""
    clean = lines_mod.clean_report_lines(_lines(spark, tables_dir))
    return replayed_avg_speed_fines(clean.withColumn("slot", lines_mod.file_slot(F.col("file_name"))))


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each half-hour delivery of report files adds to the three reports or takes back."""
    clean = lines_mod.clean_report_lines(_lines(spark, tables_dir))
    return revisions_of(clean.withColumn("slot", delivery_slot(F.col("file_name"))))


def traffic_reports_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict report job over the report lines; fails when any line is invalid."""
    return run_reports(spark, _lines_path(tables_dir), scratch_folder(spark, "reports"), input_format="lines")


def traffic_reports_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report job with invalid lines set aside in a quarantine output."""
    return run_reports(
        spark, _lines_path(tables_dir), scratch_folder(spark, "reports"), quarantine=True, input_format="lines"
    )


def _stream_once(spark: SparkSession, source: str, outputs: tuple[str, ...], lines: bool = False) -> str:
    """Run streams over a finite table in one go, its end declared up front; return the output folder."""
    from roadwatch.streaming import jobs

    base = scratch_folder(spark, "stream")
    out, ck = f"{base}/out", f"{base}/checkpoint"
    jobs.finish_input(spark, ck)
    if lines:
        queries = (
            jobs.ingest_report_line_jobs(spark, source, out, ck, once=True)
            if outputs == ("ingest",)
            else jobs.traffic_report_jobs(spark, source, out, ck, once=True)
        )
    else:
        queries = jobs.position_report_jobs(spark, source, out, ck, outputs=outputs, once=True)
    jobs.await_all(queries)
    return out


def _reports_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/position_reports.parquet"


def stream_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed fines computed by a stream over the position reports."""
    from roadwatch.sources.csv_sink import read_report_csv

    return read_report_csv(spark, "speed", _stream_once(spark, _reports_path(tables_dir), ("speed",)))


def stream_avg_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines computed by a stream, each trip judged once it closes."""
    from roadwatch.sources.csv_sink import read_report_csv

    return read_report_csv(spark, "avg_speed", _stream_once(spark, _reports_path(tables_dir), ("avg_speed",)))


def stream_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows computed by a stream with per-spot state."""
    from roadwatch.sources.csv_sink import read_report_csv

    return read_report_csv(spark, "accident", _stream_once(spark, _reports_path(tables_dir), ("accident",)))


def stream_accident_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings to vehicles that drive towards an accident, found by a stream."""
    from roadwatch.streaming import jobs

    base = scratch_folder(spark, "stream")
    jobs.await_all(jobs.accident_alert_jobs(spark, _reports_path(tables_dir), f"{base}/out", f"{base}/checkpoint", once=True))
    return spark.read.parquet(f"{base}/out/alerts.parquet")


def stream_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed zone trips emitted by a stream."""
    out = _stream_once(spark, _reports_path(tables_dir), ("zone_trips",))
    return spark.read.parquet(f"{out}/zone_trips.parquet")


def stream_hourly_speed_fine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fines and fined vehicles per highway and hour, emitted by a stream as hours complete."""
    out = _stream_once(spark, _reports_path(tables_dir), ("hourly_fines",))
    return spark.read.parquet(f"{out}/hourly_fines.parquet")


def stream_ingest_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines parsed by a stream; the valid ones as a table."""
    out = _stream_once(spark, _lines_path(tables_dir), ("ingest",), lines=True)
    return spark.read.parquet(f"{out}/positions.parquet")


def traffic_reports_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole report job as streams over the report lines, read back as one union."""
    from roadwatch.plans.batch_job import read_reports

    return read_reports(spark, _stream_once(spark, _lines_path(tables_dir), ("reports",), lines=True))


def vehicle_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle, highway and direction: zone trips, covering trips and fined trips."""
    return trips.vehicle_trip_counts(_reports(spark, tables_dir))


def stop_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sliding four-report count window at every standstill report."""
    return stops.stop_windows(_reports(spark, tables_dir))
