"""Inputs and outputs: report tables, raw report lines and files, headerless CSV reports."""
from roadwatch.sources.report_lines import (
    clean_report_lines,
    ingest_report_lines,
    parse_report_lines,
    quarantine_report_lines,
    split_report_lines,
)
from roadwatch.sources.tables import read_control_zones, read_position_reports, read_report_lines

__all__ = [
    "clean_report_lines",
    "ingest_report_lines",
    "parse_report_lines",
    "quarantine_report_lines",
    "read_control_zones",
    "read_position_reports",
    "read_report_lines",
    "split_report_lines",
]
