"""The reports as streaming transformations.

* Speed fines are a stateless filter, emitted as each report arrives.
* Zone trips use ``session_window`` on the report time with a watermark: a trip is emitted once,
  when event time has passed its last report by more than the gap plus the lateness allowance.
  Coverage is a 64-bit mask combined with ``bit_or`` (or, for wider zones, the set of segments),
  since streams reject distinct counts.
* Hourly fine counts chain two windowed aggregations, per (hour, highway, vehicle) and then per
  (hour, highway), to count distinct vehicles exactly.
* Accidents keep, per spot, the last three standstill times in keyed state that never expires
  (``applyInPandasWithState``). Within one micro-batch a spot's reports are taken in time order,
  counted per second.

Every input carries the ``_end`` column of ``roadwatch.streaming.sources``; marker rows pass the
zone and fine filters so that they move the watermark, and are dropped before any output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from roadwatch.constants import (
    AVG_SPEED_LIMIT,
    FIRST_SEG,
    GAP_SECONDS,
    HOUR_LATENESS_SECONDS,
    LAST_SEG,
    MAX_POS,
    MIN_POS,
    SPEED_LIMIT,
    STOP_REPORTS,
    TRIP_LATENESS_SECONDS,
)
from roadwatch.functions.speed import MASK_BITS, average_speed, coverage_complete, segment_bit
from roadwatch.operators.expand import repeat_rows
from roadwatch.operators.stops import SPOT
from roadwatch.streaming.sources import TIME_SHIFT, event_time

ACCIDENT_COLUMNS = ("time1", "time2", *SPOT)
# Distinct standstill reports that a task keeps in memory to combine copies.
HELD_ROWS = 65_536


def _real(df: DataFrame) -> DataFrame:
    return df.where(~F.col("_end")) if "_end" in df.columns else df


def speed_fine_stream(positions: DataFrame, speed_limit: int = SPEED_LIMIT) -> DataFrame:
    """Speed fines of a position-report stream, one per fast report, as it arrives."""
    fast = _real(positions).where(F.col("spd") > F.lit(speed_limit))
    return fast.select("time", "vid", "xway", "seg", "dir", "spd")


def zone_trip_stream(
    positions: DataFrame,
    first_seg: int = FIRST_SEG,
    last_seg: int = LAST_SEG,
    gap_seconds: int = GAP_SECONDS,
    lateness_seconds: int = TRIP_LATENESS_SECONDS,
) -> DataFrame:
    """Closed trips through the zone, ``vid, xway, dir, time1, time2, reports, min_pos, max_pos, segments, covered``."""
    width = last_seg - first_seg + 1
    if width < 1:
        raise ValueError("first_seg must not be above last_seg")
    if lateness_seconds < 0:
        raise ValueError("lateness_seconds must not be negative")
    wide = width > MASK_BITS
    is_end = F.col("_end") if "_end" in positions.columns else F.lit(False)
    zone = positions.where(F.col("seg").between(first_seg, last_seg) | is_end)
    zone = zone.withColumn("ts", event_time(is_end)).withWatermark("ts", f"{lateness_seconds} seconds")
    # Zones up to 64 segments track coverage in a bit mask, wider ones in the set of segments.
    cover = F.collect_set("seg").alias("segs") if wide else F.bit_or(segment_bit(F.col("seg"), first_seg)).alias("mask")
    trips = zone.groupBy("vid", "xway", "dir", F.session_window("ts", f"{gap_seconds} seconds").alias("trip")).agg(
        F.min("time").alias("time1"),
        F.max("time").alias("time2"),
        F.count(F.lit(1)).alias("reports"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
        cover,
        F.max(is_end).alias("_marker"),
    )
    # Filter on an aggregate: a filter on a grouping key would be pushed below the watermark
    # and remove the marker before it moves event time.
    trips = trips.where(~F.col("_marker"))
    segments = F.size("segs") if wide else F.bit_count("mask")
    covered = (F.size("segs") == F.lit(width)) if wide else coverage_complete(F.col("mask"), width)
    return trips.select(
        "vid",
        "xway",
        "dir",
        "time1",
        "time2",
        "reports",
        "min_pos",
        "max_pos",
        segments.cast("int").alias("segments"),
        covered.alias("covered"),
    )


def avg_speed_fine_stream(
    positions: DataFrame,
    first_seg: int = FIRST_SEG,
    last_seg: int = LAST_SEG,
    avg_speed_limit: int = AVG_SPEED_LIMIT,
    gap_seconds: int = GAP_SECONDS,
    lateness_seconds: int = TRIP_LATENESS_SECONDS,
) -> DataFrame:
    """Average-speed fines, each judged once when its trip closes."""
    trips = zone_trip_stream(positions, first_seg, last_seg, gap_seconds, lateness_seconds)
    covered = trips.where(F.col("covered"))
    lo = F.least(F.col("min_pos"), F.lit(MAX_POS)).cast("bigint")
    hi = F.greatest(F.col("max_pos"), F.lit(MIN_POS)).cast("bigint")
    speeds = covered.withColumn("avg_spd", average_speed(lo, hi, F.col("time1"), F.col("time2")))
    fined = speeds.where(F.col("avg_spd").isNotNull() & (F.col("avg_spd") > F.lit(avg_speed_limit)))
    return fined.select("time1", "time2", "vid", "xway", "dir", "avg_spd")


def hourly_speed_fine_count_stream(
    positions: DataFrame, speed_limit: int = SPEED_LIMIT, lateness_seconds: int = HOUR_LATENESS_SECONDS
) -> DataFrame:
    """Fines and distinct fined vehicles per ``(xway, hour_start)``, each hour emitted once complete."""
    is_end = F.col("_end") if "_end" in positions.columns else F.lit(False)
    fines = positions.where((F.col("spd") > F.lit(speed_limit)) | is_end)
    fines = fines.withColumn("ts", event_time(is_end)).withWatermark("ts", f"{lateness_seconds} seconds")
    per_vehicle = fines.groupBy(F.window("ts", "1 hour").alias("w"), "xway", "vid").agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_vehicle.groupBy(F.window(F.window_time("w"), "1 hour").alias("h"), "xway").agg(
        F.sum("n").alias("fines"), F.count(F.lit(1)).alias("vehicles"), F.max(F.col("vid").isNull()).alias("_marker")
    )
    # As for trips, the marker is dropped by a filter on an aggregate, which is never pushed down.
    per_hour = per_hour.where(~F.col("_marker"))
    return per_hour.select(
        "xway", (F.unix_seconds(F.col("h.start")) - TIME_SHIFT).cast("bigint").alias("hour_start"), "fines", "vehicles"
    )


def _counted_per_second(stopped: DataFrame) -> DataFrame:
    """Standstill reports with equal ones of a task combined into one row with a count, before any shuffle."""
    names = [*SPOT, "time"]
    held_rows = HELD_ROWS

    # Defined here so that executors run it without importing this package.
    def combine(batches):
        import pyarrow as pa

        def summed(tables):
            counts = pa.concat_tables(tables).group_by(names, use_threads=False).aggregate([("copies", "sum")])
            return counts.select([*names, "copies_sum"]).rename_columns([*names, "copies"])

        held = []
        for batch in batches:
            held.append(summed([pa.Table.from_batches([batch])]))
            if sum(t.num_rows for t in held) > held_rows:
                held = [summed(held)]
                if held[0].num_rows > held_rows // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from summed(held).to_batches()

    schema = T.StructType([*[T.StructField(c, T.IntegerType()) for c in names], T.StructField("copies", T.LongType())])
    return stopped.select(*names, F.lit(1).cast("bigint").alias("copies")).mapInArrow(combine, schema)


def accident_stream(positions: DataFrame, stop_reports: int = STOP_REPORTS) -> DataFrame:
    """Accident rows of a position-report stream, with per-spot state kept across batches and restarts.

    A spot's reports travel and are judged as counts per second, so copies take no memory. Accident rows
    that repeat are written out again only after they are spread over the cluster.
    """
    if not isinstance(stop_reports, int) or stop_reports < 1:
        raise ValueError("stop_reports must be a positive integer")
    keep = stop_reports - 1
    stopped = _real(positions).where(F.col("spd") == 0).select(*SPOT, "time")
    fields = [T.StructField(c, T.IntegerType()) for c in ACCIDENT_COLUMNS]
    out_schema = T.StructType([*fields, T.StructField("copies", T.LongType())])
    state_schema = T.StructType([T.StructField("times", T.ArrayType(T.IntegerType()))])

    # Defined here so that executors run it without importing this package.
    def step(key, batches, state):
        import numpy as np
        import pandas as pd

        earlier = np.asarray(state.get[0] if state.exists else [], dtype="int64")
        times = copies = np.zeros(0, dtype="int64")
        for batch in batches:
            found = np.concatenate([times, batch["time"].to_numpy(dtype="int64")])
            weights = np.concatenate([copies, batch["copies"].to_numpy(dtype="int64")])
            times, place = np.unique(found, return_inverse=True)
            copies = np.zeros(len(times), dtype="int64")
            np.add.at(copies, place, weights)
        # From its copy number keep + 1 on, a second gives equal rows: one entry stands for all of them.
        entries = np.minimum(copies, keep + 1)
        seq = np.concatenate([earlier, np.repeat(times, entries)])
        weight = np.ones(len(seq), dtype="int64")
        weight[len(earlier) + np.cumsum(entries) - 1] += copies - entries
        state.update(([int(t) for t in seq[max(0, len(seq) - keep) :]],))
        idx = np.arange(max(len(earlier), keep), len(seq))
        if not len(idx):
            return
        out = {"time1": seq[idx - keep].astype("int32"), "time2": seq[idx].astype("int32")}
        for name, value in zip(SPOT, key):
            out[name] = np.full(len(idx), value, dtype="int32")
        yield pd.DataFrame({**out, "copies": weight[idx]})[[*ACCIDENT_COLUMNS, "copies"]]

    found = _counted_per_second(stopped).groupBy(*SPOT).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
    return repeat_rows(found, "copies", ACCIDENT_COLUMNS)


# Fines and fined vehicles per highway and hour, stated in SQL over ``position_reports``.
HOURLY_SPEED_FINE_COUNTS_SQL = """
SELECT xway, CAST(3600 * FLOOR(time / 3600) AS BIGINT) AS hour_start,
       COUNT(*) AS fines, COUNT(DISTINCT vid) AS vehicles
FROM position_reports WHERE spd > 90
GROUP BY xway, CAST(3600 * FLOOR(time / 3600) AS BIGINT)
"""
