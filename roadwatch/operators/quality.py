"""Data-quality and traffic-volume reports over position reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.constants import MAX_POS, MIN_POS, REPORT_COLUMNS

# Largest |time| whose value in milliseconds still fits a signed 32-bit integer.
MAX_MILLIS_SECONDS = 2147483

# Reports that arrived more than once, stated in SQL over a ``position_reports`` view.
DUPLICATE_REPORTS_SQL = """
SELECT time, vid, spd, xway, lane, dir, seg, pos, COUNT(*) AS copies
FROM position_reports
GROUP BY time, vid, spd, xway, lane, dir, seg, pos
HAVING COUNT(*) >= 2
"""

# Reports with a position or time outside the handled range, in SQL.
OUT_OF_RANGE_REPORTS_SQL = """
SELECT time, vid, spd, xway, lane, dir, seg, pos,
       (pos < 0 OR pos > 527999) AS bad_pos,
       (time > 2147483 OR time < -2147483) AS bad_time
FROM position_reports
WHERE pos < 0 OR pos > 527999 OR time > 2147483 OR time < -2147483
"""


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Distinct reports that occur at least twice, with ``copies``; all eight columns compared.

    Counting is partial on the map side, so even a row repeated millions of times shuffles
    one partial count per map task.
    """
    counted = reports.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def out_of_range_reports(reports: DataFrame) -> DataFrame:
    """Reports whose ``pos`` lies outside 0..527999 or whose ``time * 1000`` overflows 32 bits."""
    bad_pos = (F.col("pos") < MIN_POS) | (F.col("pos") > MAX_POS)
    bad_time = (F.col("time") > MAX_MILLIS_SECONDS) | (F.col("time") < -MAX_MILLIS_SECONDS)
    flagged = reports.select(*REPORT_COLUMNS, bad_pos.alias("bad_pos"), bad_time.alias("bad_time"))
    return flagged.where(F.col("bad_pos") | F.col("bad_time"))


def distinct_vehicles_per_segment_approx(reports: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Per ``(xway, dir, seg)``: exact report count and an estimate of distinct vehicles within 5 %.

    One HyperLogLog sketch per segment, of ``2**log2_registers`` registers. Small sketches list their
    vehicles and are exact; large ones err by less than 1 %. Sketches merge before the only shuffle, so a
    busy segment sends one per task.
    """
    sketched = reports.groupBy("xway", "dir", "seg").agg(
        F.count(F.lit(1)).alias("reports"), F.hll_sketch_agg("vid", log2_registers).alias("_vehicles")
    )
    return sketched.select(
        "xway", "dir", "seg", "reports", F.hll_sketch_estimate("_vehicles").alias("vehicles_approx")
    )
