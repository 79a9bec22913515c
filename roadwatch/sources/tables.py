"""Readers of the Parquet tables the reports start from.

Each reader selects and types the columns a report needs, so that Spark prunes the Parquet
scan to them and pushes filters of the reports down into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.constants import REPORT_COLUMNS

REPORT_LINE_COLUMNS = ("line_id", "file_name", "line_no", "line")
ZONE_COLUMNS = (
    "zone_id",
    "zone_name",
    "xway",
    "dir",
    "first_seg",
    "last_seg",
    "avg_speed_limit",
    "gap_seconds",
)


def read_position_reports(spark: SparkSession, path: str) -> DataFrame:
    """Position reports ``time, vid, spd, xway, lane, dir, seg, pos`` as INT columns."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("int").alias(c) for c in REPORT_COLUMNS])


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw report lines ``line_id, file_name, line_no, line`` as delivered by the feed."""
    df = spark.read.parquet(path)
    return df.select(
        F.col("line_id").cast("bigint"),
        F.col("file_name").cast("string"),
        F.col("line_no").cast("int"),
        F.col("line").cast("string"),
    )


def read_control_zones(spark: SparkSession, path: str) -> DataFrame:
    """Average-speed control zones, one row per zone."""
    df = spark.read.parquet(path)
    types = {"zone_name": "string"}
    return df.select(*[F.col(c).cast(types.get(c, "int")).alias(c) for c in ZONE_COLUMNS])
