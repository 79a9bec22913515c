"""Per-vehicle totals over the three reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.fines import speed_fines
from roadwatch.operators.stops import accident_sites
from roadwatch.operators.trips import avg_speed_fines

# Per-vehicle totals, stated in SQL over views ``speed_fines``, ``avg_speed_fines`` and
# ``accidents`` that hold the three reports.
VEHICLE_VIOLATION_SUMMARY_SQL = """
WITH u AS (
  SELECT vid, 1 AS s, 0 AS a, 0 AS c, spd AS max_spd, CAST(NULL AS DOUBLE) AS max_avg FROM speed_fines
  UNION ALL
  SELECT vid, 0, 1, 0, NULL, avg_spd FROM avg_speed_fines
  UNION ALL
  SELECT vid, 0, 0, 1, NULL, NULL FROM accidents
)
SELECT vid, SUM(s) AS speed_fines, SUM(a) AS avg_speed_fines, SUM(c) AS accident_rows,
       MAX(max_spd) AS max_spd, MAX(max_avg) AS max_avg_spd
FROM u GROUP BY vid
"""


def vehicle_violation_summary(reports: DataFrame) -> DataFrame:
    """Per vehicle with any report row: counts of speed fines, average-speed fines, accident rows.

    The three reports are unioned into one narrow stream and aggregated once, partially on the
    map side, rather than joined: one shuffle on ``vid``, and a vehicle with many rows costs one
    partial row per map task.
    """
    speed = speed_fines(reports).select(
        "vid",
        F.lit(1).alias("s"),
        F.lit(0).alias("a"),
        F.lit(0).alias("c"),
        F.col("spd").alias("spd"),
        F.lit(None).cast("double").alias("avg_spd"),
    )
    avg = avg_speed_fines(reports).select(
        "vid", F.lit(0).alias("s"), F.lit(1).alias("a"), F.lit(0).alias("c"), F.lit(None).cast("int").alias("spd"), "avg_spd"
    )
    # Accident rows per vehicle come from the per-spot totals, without listing the rows.
    acc = accident_sites(reports).select(
        "vid",
        F.lit(0).alias("s"),
        F.lit(0).alias("a"),
        F.col("accident_rows").alias("c"),
        F.lit(None).cast("int").alias("spd"),
        F.lit(None).cast("double").alias("avg_spd"),
    )
    rows = speed.unionByName(avg).unionByName(acc)
    return rows.groupBy("vid").agg(
        F.sum("s").cast("bigint").alias("speed_fines"),
        F.sum("a").cast("bigint").alias("avg_speed_fines"),
        F.sum("c").cast("bigint").alias("accident_rows"),
        F.max("spd").alias("max_spd"),
        F.max("avg_spd").alias("max_avg_spd"),
    )


def _summary_over_reports() -> str:
    from roadwatch.operators.fines import SPEED_FINES_SQL
    from roadwatch.operators.stops import ACCIDENTS_SQL
    from roadwatch.operators.trips import AVG_SPEED_FINES_SQL

    return (
        f"WITH speed_fines AS ({SPEED_FINES_SQL}), avg_speed_fines AS ({AVG_SPEED_FINES_SQL}), "
        f"accidents AS ({ACCIDENTS_SQL})\nSELECT * FROM ({VEHICLE_VIOLATION_SUMMARY_SQL}) v"
    )


# Per-vehicle totals stated in SQL over the ``position_reports`` view alone.
VEHICLE_VIOLATION_SUMMARY_FROM_REPORTS_SQL = _summary_over_reports()
