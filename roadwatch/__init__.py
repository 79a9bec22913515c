"""roadwatch: highway traffic reports on Spark DataFrames and Structured Streaming.

From position reports (``time, vid, spd, xway, lane, dir, seg, pos``) the library derives
speed fines, average-speed fines for trips through control zones, and likely accidents, plus
feed-quality and monitoring reports. Every report is a plain ``DataFrame -> DataFrame``
function that works on batch input; the ``streaming`` package runs the same reports as
long-running queries over arriving files.
"""
from roadwatch.operators.journeys import origin_destination_journeys, shared_vehicle_ids
from roadwatch.operators.quality import (
    distinct_vehicles_per_segment_approx,
    duplicate_reports,
    out_of_range_reports,
)
from roadwatch.operators.standstills import stop_durations
from roadwatch.operators.stops import accident_sites, accidents, accidents_in_arrival_order, stop_windows
from roadwatch.operators.summary import vehicle_violation_summary
from roadwatch.sources.report_lines import (
    clean_report_lines,
    ingest_report_lines,
    late_zone_reports,
    quarantine_report_lines,
    report_file_summary,
)

__all__ = [
    "accident_sites",
    "accidents",
    "accidents_in_arrival_order",
    "clean_report_lines",
    "distinct_vehicles_per_segment_approx",
    "duplicate_reports",
    "ingest_report_lines",
    "late_zone_reports",
    "origin_destination_journeys",
    "out_of_range_reports",
    "quarantine_report_lines",
    "report_file_summary",
    "shared_vehicle_ids",
    "stop_durations",
    "stop_windows",
    "vehicle_violation_summary",
]
