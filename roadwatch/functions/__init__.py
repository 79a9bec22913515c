"""Column expressions shared by the reports: line parsing, trip speed, coverage masks."""

from roadwatch.functions.parsing import line_is_valid, parsed_fields, report_schema
from roadwatch.functions.speed import average_speed, coverage_complete, floor_div, segment_bit

__all__ = [
    "average_speed",
    "coverage_complete",
    "floor_div",
    "line_is_valid",
    "parsed_fields",
    "report_schema",
    "segment_bit",
]
