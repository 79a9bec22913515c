"""Average-speed fines as a stream would have found them, had it read each delivery of files in turn.

Report files come in deliveries. After each one a stream moves its watermark to the latest zone report
so far, less an allowance; it closes the trips that ended a gap before that, and drops reports that come
later still. So a trip found by a stream can lack late reports, or be cut where it was closed too early.

No stream has to run to tell. Which watermark a report meets depends on its delivery alone, and
a kept report joins every earlier one that is within the gap and wasn't closed when it came. It thus
*reaches back* to a fixed time, and a trip ends where no later report reaches back to its last one. That
is a minimum over the reports that follow, found per time bucket first and then per vehicle, so that no
task has to hold all reports of a vehicle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.constants import AVG_SPEED_LIMIT, FIRST_SEG, GAP_SECONDS, LAST_SEG, TRIP_LATENESS_SECONDS
from roadwatch.functions.speed import MASK_BITS, floor_div, segment_bit
from roadwatch.operators.trips import BUCKET_SECONDS, TRIP_KEY, fined_trips


def delivery_watermarks(zone_reports: DataFrame, lateness_seconds: int = TRIP_LATENESS_SECONDS) -> DataFrame:
    """The ``watermark`` that the reports of each ``slot`` meet: null for the first one.

    ``slot`` orders the deliveries. There is one row for each, so a single window partition holds them all.
    """
    latest = zone_reports.groupBy("slot").agg((F.max("time").cast("bigint") - lateness_seconds).alias("latest"))
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return latest.select("slot", F.max("latest").over(earlier).alias("watermark"))


def _linked(rows: DataFrame, keys: Sequence[str], start: str, end: str, name: str) -> DataFrame:
    """Number the trips of ``rows`` per ``keys`` in column ``name``; a row or a later one has to reach back to the last."""
    ordered = Window.partitionBy(*keys).orderBy(start)
    reached = F.min("reach").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    marked = rows.withColumn("_new", F.when(reached <= F.lag(end).over(ordered), 0).otherwise(1))
    return marked.withColumn(name, F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def replayed_avg_speed_fines(
    reports: DataFrame,
    first_seg: int = FIRST_SEG,
    last_seg: int = LAST_SEG,
    avg_speed_limit: int = AVG_SPEED_LIMIT,
    gap_seconds: int = GAP_SECONDS,
    lateness_seconds: int = TRIP_LATENESS_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Fines ``time1, time2, vid, xway, dir, avg_spd`` of position reports that arrive by ``slot``.

    ``slot`` is an integer that orders the deliveries; those of a null slot come first. It is the HHMM in the names
    of report files, so there are at most 10,001 watermarks to broadcast.
    """
    width = last_seg - first_seg + 1
    if not 1 <= width <= MASK_BITS:
        raise ValueError(f"a zone must have 1 to {MASK_BITS} segments")
    if gap_seconds < 0 or lateness_seconds < 0:
        raise ValueError("gap_seconds and lateness_seconds must not be negative")
    zone = reports.where(F.col("seg").between(first_seg, last_seg)).withColumn("slot", F.coalesce("slot", F.lit(-1)))
    met = zone.join(F.broadcast(delivery_watermarks(zone, lateness_seconds)), "slot")
    time = F.col("time").cast("bigint")
    kept = met.where(F.col("watermark").isNull() | (time + gap_seconds > F.col("watermark")))
    # Trips that ended by watermark - gap are closed. greatest() passes over the null of the first slot.
    kept = kept.withColumn("reach", F.greatest(time, F.col("watermark") + 1) - gap_seconds)

    merged = [F.min("reach").alias("reach"), F.min("min_pos").alias("min_pos"), F.max("max_pos").alias("max_pos"), F.bit_or("mask").alias("mask")]
    ends = [F.min("time1").alias("time1"), F.max("time2").alias("time2")]
    seconds = kept.groupBy(*TRIP_KEY, "time").agg(
        F.min("reach").alias("reach"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
        F.bit_or(segment_bit(F.col("seg"), F.lit(first_seg))).alias("mask"),
    )
    seconds = seconds.withColumn("_bucket", floor_div(F.col("time"), bucket_seconds))
    seconds = seconds.withColumns({"time1": F.col("time"), "time2": F.col("time")})
    parts = _linked(seconds, [*TRIP_KEY, "_bucket"], "time1", "time2", "_part")
    parts = parts.groupBy(*TRIP_KEY, "_bucket", "_part").agg(*ends, *merged)
    trips = _linked(parts, TRIP_KEY, "time1", "time2", "_trip").groupBy(*TRIP_KEY, "_trip").agg(*ends, *merged)
    return fined_trips(trips, width, avg_speed_limit).select("time1", "time2", *TRIP_KEY, "avg_spd")
