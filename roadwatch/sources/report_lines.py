"""Ingest of raw report lines into typed position reports.

Three ways to ingest the same lines:

* ``ingest_report_lines`` is strict: any invalid line fails the job.
* ``clean_report_lines`` keeps the valid lines and ``quarantine_report_lines`` lists the rest,
  so bad input is set aside and can be repaired without stopping the feed.
* ``split_report_lines`` parses once and returns both halves.

A line's validity depends on that line only, so all of this is a map over the input without
any shuffle. ``report_file_summary`` and ``late_zone_reports`` monitor the feed per file and
per delivery slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.constants import FIRST_SEG, GAP_SECONDS, LAST_SEG, REPORT_COLUMNS, TRIP_LATENESS_SECONDS
from roadwatch.functions.parsing import line_is_valid, parsed_fields

# Four digits of the delivery slot (HHMM) right before "-node" in a report file's name.
SLOT_PATTERN = r"([0-9]{4})-node"


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Add ``valid`` and the eight parsed report columns (null where a field does not parse)."""
    values = parsed_fields(F.col("line"))
    return lines.select(
        "*",
        line_is_valid(F.col("line")).alias("valid"),
        *[v.alias(c) for v, c in zip(values, REPORT_COLUMNS)],
    )


def ingest_report_lines(lines: DataFrame) -> DataFrame:
    """Strictly parse ``line_id, line`` rows into ``line_id`` and the eight report columns.

    Every output column, and a row filter as well, is guarded by ``raise_error``, so the job fails
    on the first invalid line whichever columns a later step keeps and even when it only counts.
    """
    parsed = parse_report_lines(lines)
    message = F.concat(
        F.lit("invalid report line "),
        F.coalesce(F.col("line_id").cast("string"), F.lit("?")),
        F.lit(": "),
        F.coalesce(F.col("line"), F.lit("<null>")),
    )

    def checked(c: str) -> F.Column:
        return F.when(F.col("valid"), F.col(c)).otherwise(F.raise_error(message).cast("int"))

    return parsed.where(F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))).select(
        "line_id", *[checked(c).alias(c) for c in REPORT_COLUMNS]
    )


def split_report_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse once; return (clean rows with the parsed values, quarantined raw lines)."""
    parsed = parse_report_lines(lines)
    clean = parsed.where(F.col("valid")).select(
        "line_id", "file_name", "line_no", *[F.col(c) for c in REPORT_COLUMNS]
    )
    quarantine = parsed.where(~F.col("valid")).select("line_id", "file_name", "line_no", "line")
    return clean, quarantine


def clean_report_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as ``line_id, file_name, line_no`` and the eight parsed report columns."""
    return split_report_lines(lines)[0]


def quarantine_report_lines(lines: DataFrame) -> DataFrame:
    """Every line the strict parser rejects, with ``line_id, file_name, line_no, line`` unchanged."""
    return split_report_lines(lines)[1]


def report_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: line counts, valid and invalid lines, event-time range and distinct vehicles.

    The aggregation is partial on the map side, so a file holding a large share of the lines
    still shuffles one partial row per map task; the distinct count is planned in two phases.
    """
    parsed = parse_report_lines(lines)
    valid = F.col("valid")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, F.lit(1))).alias("valid_lines"),
        F.count(F.when(~valid, F.lit(1))).alias("invalid_lines"),
        F.min(F.when(valid, F.col("time"))).alias("first_time"),
        F.max(F.when(valid, F.col("time"))).alias("last_time"),
        F.countDistinct(F.when(valid, F.col("vid"))).alias("vehicles"),
    )


def file_slot(file_name: F.Column) -> F.Column:
    """Delivery slot of a report file: the HHMM digits before ``-node`` as INT, null if absent."""
    digits = F.regexp_extract(file_name, SLOT_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def late_zone_reports(
    lines: DataFrame,
    first_seg: int = FIRST_SEG,
    last_seg: int = LAST_SEG,
    gap_seconds: int = GAP_SECONDS,
    lateness_seconds: int = TRIP_LATENESS_SECONDS,
) -> DataFrame:
    """Zone lines that a stream fed one delivery slot at a time would drop as too late.

    Files of one slot arrive together and slots arrive in increasing order. The watermark a line
    meets is the largest zone time among the lines of strictly earlier slots; a line is late when
    ``time + gap + lateness <= watermark``. Slots are four-digit HHMM values, so the per-slot
    table has at most 10,000 rows, a proven bound that makes its running maximum over one
    window partition and its broadcast safe at any data size.
    """
    clean = clean_report_lines(lines)
    zone = clean.where(F.col("seg").between(first_seg, last_seg)).withColumn("slot", file_slot(F.col("file_name")))
    per_slot = zone.where(F.col("slot").isNotNull()).groupBy("slot").agg(F.max("time").alias("slot_max"))
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_slot.select("slot", F.max("slot_max").over(earlier).alias("watermark"))
    late = zone.join(F.broadcast(marks), "slot").where(
        F.col("watermark").isNotNull()
        & (F.col("time").cast("bigint") + F.lit(gap_seconds + lateness_seconds) <= F.col("watermark").cast("bigint"))
    )
    return late.select(
        "line_id", "file_name", "time", "vid", "xway", "dir", "seg", F.col("watermark").cast("int").alias("watermark")
    )


# The parsed form of ``report_lines``, stated in SQL: validity and the eight values.
PARSED_REPORT_LINES_SQL = """
SELECT line_id, file_name, line_no, line,
       COALESCE(regexp_matches(line, '^[+-]?[0-9]+(,[+-]?[0-9]+){7}(,|$)'), FALSE)
         AND TRY_CAST(split_part(line, ',', 1) AS INTEGER) IS NOT NULL
         AND TRY_CAST(split_part(line, ',', 2) AS INTEGER) IS NOT NULL
         AND TRY_CAST(split_part(line, ',', 3) AS INTEGER) IS NOT NULL
         AND TRY_CAST(split_part(line, ',', 4) AS INTEGER) IS NOT NULL
         AND TRY_CAST(split_part(line, ',', 5) AS INTEGER) IS NOT NULL
         AND TRY_CAST(split_part(line, ',', 6) AS INTEGER) IS NOT NULL
         AND TRY_CAST(split_part(line, ',', 7) AS INTEGER) IS NOT NULL
         AND TRY_CAST(split_part(line, ',', 8) AS INTEGER) IS NOT NULL AS valid,
       TRY_CAST(split_part(line, ',', 1) AS INTEGER) AS time,
       TRY_CAST(split_part(line, ',', 2) AS INTEGER) AS vid,
       TRY_CAST(split_part(line, ',', 3) AS INTEGER) AS spd,
       TRY_CAST(split_part(line, ',', 4) AS INTEGER) AS xway,
       TRY_CAST(split_part(line, ',', 5) AS INTEGER) AS lane,
       TRY_CAST(split_part(line, ',', 6) AS INTEGER) AS dir,
       TRY_CAST(split_part(line, ',', 7) AS INTEGER) AS seg,
       TRY_CAST(split_part(line, ',', 8) AS INTEGER) AS pos
FROM report_lines
"""

# Valid lines with their parsed values, in SQL.
CLEAN_REPORT_LINES_SQL = f"""
SELECT line_id, file_name, line_no, time, vid, spd, xway, lane, dir, seg, pos
FROM ({PARSED_REPORT_LINES_SQL}) p WHERE valid
"""

# Lines the strict parser rejects, in SQL.
QUARANTINE_REPORT_LINES_SQL = f"""
SELECT line_id, file_name, line_no, line FROM ({PARSED_REPORT_LINES_SQL}) p WHERE NOT valid
"""

# Per-file monitoring counts, in SQL.
REPORT_FILE_SUMMARY_SQL = f"""
SELECT file_name, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE valid) AS valid_lines, COUNT(*) FILTER (WHERE NOT valid) AS invalid_lines,
       MIN(time) FILTER (WHERE valid) AS first_time, MAX(time) FILTER (WHERE valid) AS last_time,
       COUNT(DISTINCT vid) FILTER (WHERE valid) AS vehicles
FROM ({PARSED_REPORT_LINES_SQL}) p GROUP BY file_name
"""

# Zone lines a slot-by-slot stream would drop as late, in SQL.
LATE_ZONE_REPORTS_SQL = f"""
WITH z AS (
  SELECT *, CAST(NULLIF(regexp_extract(file_name, '([0-9]{{4}})-node', 1), '') AS INTEGER) AS slot
  FROM ({CLEAN_REPORT_LINES_SQL}) c WHERE seg BETWEEN 52 AND 56
), s AS (
  SELECT slot, MAX(time) AS slot_max FROM z WHERE slot IS NOT NULL GROUP BY slot
), m AS (
  SELECT a.slot, MAX(b.slot_max) AS watermark FROM s a JOIN s b ON b.slot < a.slot GROUP BY a.slot
)
SELECT z.line_id, z.file_name, z.time, z.vid, z.xway, z.dir, z.seg, m.watermark
FROM z JOIN m ON z.slot = m.slot
WHERE CAST(z.time AS BIGINT) + 1001 <= m.watermark
"""
