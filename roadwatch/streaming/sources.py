"""Streaming inputs: position reports and report lines from arriving files, and the end marker.

A file stream needs a folder or a glob; a path naming a single file is turned into a glob that
matches exactly that file.

**End of input.** Trips close when event time passes their last report by more than the gap
plus the lateness allowance, so the last trips of a finite input would stay open for ever. The
jobs therefore union the data with a small control stream read from a folder of the job's own.
``write_end_marker`` drops one marker row there, whose event time lies beyond every report's, so it
moves the watermark past every open trip. Marker rows carry ``_end = true`` and null report columns, so
they form their own group and never reach a report.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.constants import REPORT_COLUMNS
from roadwatch.functions.parsing import report_schema
from roadwatch.plans.fs import is_file, make_folder
from roadwatch.sources.tables import REPORT_LINE_COLUMNS

# Characters with a meaning in Hadoop glob patterns.
_GLOB_CHARS = set("\\*?[]{}")
# Added to event times inside a stream: a whole number of hours that makes every 32-bit second
# positive. A watermark starts at zero, and earlier rows would count as late.
TIME_SHIFT = 2_147_486_400
# Shifted event time of the end-of-input marker, beyond any report's time and any 32-bit gap.
END_SECONDS = 10_000_000_000


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` itself for a folder; a glob matching only that file for a single file."""
    if is_file(spark, path):
        stripped = path.rstrip("/")
        head = "".join(f"\\{c}" if c in _GLOB_CHARS else c for c in stripped[:-1])
        last = stripped[-1]
        return f"{head}[{'\\' + last if last in _GLOB_CHARS else last}]"
    return path


def _options(reader, max_files_per_trigger: int | None):
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def position_report_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Position reports from arriving Parquet files, with ``_end = false``."""
    reader = _options(spark.readStream.schema(report_schema()), max_files_per_trigger)
    df = reader.parquet(stream_path(spark, path))
    return df.select(*[F.col(c).cast("int") for c in REPORT_COLUMNS], F.lit(False).alias("_end"))


def report_line_stream(
    spark: SparkSession, path: str, input_format: str = "lines", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Report lines ``line_id, file_name, line_no, line`` from arriving files.

    ``lines`` reads Parquet files of report lines. ``text`` reads raw report files, each file as
    one text value split into numbered lines; ``line_id`` is then a hash of file name and line
    number, since a stream cannot rank files it has not seen yet.
    """
    if input_format == "lines":
        schema = T.StructType(
            [
                T.StructField("line_id", T.LongType()),
                T.StructField("file_name", T.StringType()),
                T.StructField("line_no", T.IntegerType()),
                T.StructField("line", T.StringType()),
            ]
        )
        reader = _options(spark.readStream.schema(schema), max_files_per_trigger)
        return reader.parquet(stream_path(spark, path)).select(*REPORT_LINE_COLUMNS)
    if input_format == "text":
        reader = _options(spark.readStream, max_files_per_trigger)
        files = reader.text(stream_path(spark, path), wholetext=True).select(
            F.col("_metadata.file_path").alias("file_name"), "value"
        )
        # A final newline ends the last line rather than starting an empty one.
        body = F.regexp_replace("value", r"\n\z", "")
        lines = files.select("file_name", F.posexplode(F.split(body, "\n")).alias("pos", "line"))
        return lines.select(
            F.xxhash64("file_name", "pos").alias("line_id"),
            "file_name",
            (F.col("pos") + 1).cast("int").alias("line_no"),
            "line",
        )
    raise ValueError(f"unknown input format {input_format!r}; use 'lines' or 'text'")


def end_marker_schema() -> T.StructType:
    """Schema of marker files: the report columns, nullable, and ``_end``."""
    fields = [T.StructField(c, T.IntegerType(), True) for c in REPORT_COLUMNS]
    return T.StructType([*fields, T.StructField("_end", T.BooleanType(), False)])


def end_marker_stream(spark: SparkSession, control_dir: str) -> DataFrame:
    """Marker rows dropped into ``control_dir`` by ``write_end_marker``."""
    return spark.readStream.schema(end_marker_schema()).parquet(control_dir)


def write_end_marker(spark: SparkSession, control_dir: str) -> None:
    """Declare the input finished: one marker row that moves event time past every open trip."""
    row = {c: None for c in REPORT_COLUMNS} | {"_end": True}
    marker = spark.createDataFrame([tuple(row[f.name] for f in end_marker_schema())], end_marker_schema())
    marker.coalesce(1).write.mode("append").parquet(f"{control_dir.rstrip('/')}/marker-{uuid.uuid4().hex}")


def event_time(is_end: Column, time: Column | None = None) -> Column:
    """The timestamp that moves a stream's watermark: shifted seconds, or for a marker row the end."""
    time = F.col("time") if time is None else time
    return F.timestamp_seconds(F.when(is_end, F.lit(END_SECONDS)).otherwise(time.cast("bigint") + TIME_SHIFT))


def prepare_control_folder(spark: SparkSession, control_dir: str) -> None:
    """Make sure the control folder exists, so its stream can start before any marker."""
    make_folder(spark, control_dir)


def with_end_marker(positions: DataFrame, spark: SparkSession, control_dir: str) -> DataFrame:
    """Union a position-report stream with the marker stream of ``control_dir``."""
    prepare_control_folder(spark, control_dir)
    return positions.unionByName(end_marker_stream(spark, f"{control_dir.rstrip('/')}/*"))
