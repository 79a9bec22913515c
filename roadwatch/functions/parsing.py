"""The strict rule that turns a raw comma-separated line into eight 32-bit integers.

A line is valid when it begins with eight comma-separated fields, each an optional sign and
ASCII digits, whose value fits a signed 32-bit integer, and the eighth field is followed by a
comma or the end of the line. Whatever follows that comma is ignored. Everything is a JVM-side
column expression, so validation runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.constants import REPORT_COLUMNS

# One field: an optional sign and ASCII digits whose value fits a signed 32-bit integer, that is
# at most 2147483647, or 2147483648 after a minus sign. Leading zeros are allowed.
_POSITIVE = (
    r"0*(?:[0-9]{1,9}|1[0-9]{9}|20[0-9]{8}|21[0-3][0-9]{7}|214[0-6][0-9]{6}|2147[0-3][0-9]{5}"
    r"|21474[0-7][0-9]{4}|214748[0-2][0-9]{3}|2147483[0-5][0-9]{2}|21474836[0-3][0-9]|214748364[0-7])"
)
_NEGATIVE = (
    r"0*(?:[0-9]{1,9}|1[0-9]{9}|20[0-9]{8}|21[0-3][0-9]{7}|214[0-6][0-9]{6}|2147[0-3][0-9]{5}"
    r"|21474[0-7][0-9]{4}|214748[0-2][0-9]{3}|2147483[0-5][0-9]{2}|21474836[0-3][0-9]|214748364[0-8])"
)
FIELD_PATTERN = rf"(?:\+?{_POSITIVE}|-{_NEGATIVE})"
# Eight such fields, then a comma or the very end of the text. ``\z`` rather than ``$``: Java's
# ``$`` also matches before a trailing carriage return, which must make a line invalid.
LINE_PATTERN = rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{7}}(?:,|\z)"


def report_schema() -> T.StructType:
    """Schema of a position report: eight non-null 32-bit integers in file order."""
    return T.StructType([T.StructField(c, T.IntegerType(), False) for c in REPORT_COLUMNS])


def parsed_fields(line: Column) -> list[Column]:
    """The eight leading fields of ``line`` as INT columns, null where a field does not parse.

    Only the text before the eighth comma is split, so a long trailing diagnostic is never
    copied; the split is one expression, evaluated once per row.
    """
    parts = F.split(F.substring_index(line, ",", len(REPORT_COLUMNS)), ",")
    return [F.get(parts, i).try_cast("int") for i in range(len(REPORT_COLUMNS))]


def line_is_valid(line: Column) -> Column:
    """True when ``line`` holds eight valid 32-bit integers first; never null.

    One anchored regular expression checks shape and range together, so a filter on validity
    costs a single scan of the line's first fields.
    """
    return F.coalesce(line.rlike(LINE_PATTERN), F.lit(False))
