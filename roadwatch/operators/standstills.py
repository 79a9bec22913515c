"""How long vehicles stood at accident sites, split where they drove elsewhere in between.

Two successive standstill reports of a spot belong to different episodes when the vehicle reported a
move at another spot between them. Comparing each spot with all moves of its vehicle would gather a
busy vehicle's rows in one task, so moves are only counted: each second counts as 0, 1 or 2, for moves
at no, one or several spots, and a running count says how much a vehicle moved before a second.

Between two successive seconds in which a vehicle reported from a spot, that count grows by the first
one's share, which is all of its moves if the vehicle stood there and 1 if it drove past. If it grows by
more, the vehicle moved elsewhere, and a new episode begins. Counts and episodes are taken per hour of a
vehicle or a spot, at most 3600 rows each, and then put together over the hours.

Few vehicles ever stand at an accident site. All others' reports are left out while the table is read, so
that they are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.constants import STOP_REPORTS
from roadwatch.functions.speed import floor_div
from roadwatch.operators.expand import join_back
from roadwatch.operators.stops import BUCKET_SECONDS, SPOT, accident_sites

# Episodes at accident sites, stated in SQL over a ``position_reports`` view.
STOP_DURATIONS_SQL = """
WITH seconds AS (
  SELECT vid, xway, seg, dir, pos, time, COUNT(*) AS c,
         SUM(COUNT(*)) OVER (PARTITION BY vid, xway, seg, dir, pos) AS n,
         LAG(time) OVER (PARTITION BY vid, xway, seg, dir, pos ORDER BY time) AS before
  FROM position_reports WHERE spd = 0 GROUP BY vid, xway, seg, dir, pos, time
), split AS (
  SELECT *, EXISTS (
    SELECT 1 FROM position_reports m
    WHERE m.spd <> 0 AND m.vid = s.vid AND m.time > s.before AND m.time < s.time
      AND (m.xway <> s.xway OR m.seg <> s.seg OR m.dir <> s.dir OR m.pos <> s.pos)) AS left_it
  FROM seconds s WHERE n >= 4
), numbered AS (
  SELECT *, SUM(CASE WHEN left_it THEN 1 ELSE 0 END)
              OVER (PARTITION BY vid, xway, seg, dir, pos ORDER BY time) AS episode
  FROM split
)
SELECT vid, xway, seg, dir, pos, MIN(time) AS first_time, MAX(time) AS last_time,
       CAST(SUM(c) AS BIGINT) AS reports, CAST(MAX(time) AS BIGINT) - MIN(time) AS duration
FROM numbered GROUP BY vid, xway, seg, dir, pos, episode
"""

# Keys are told apart by one of this many numbers (a power of two), so a broadcast of them has a limit at any data size.
KEY_NUMBERS = 2**21


def _complete(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` that have a value in each of ``columns``."""
    return rows.where(" AND ".join(f"{c} IS NOT NULL" for c in columns))


def _likely_among(rows: DataFrame, few: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` without most of those whose ``keys`` aren't in ``few``; all others stay."""
    # Unlike a remainder, this can't be null, so Spark adds no filter to ``few`` that other uses of it don't have.
    number = F.hash(*keys).bitwiseAND(KEY_NUMBERS - 1)
    present = few.select(number.alias("_present")).distinct()
    return rows.withColumn("_number", number).join(F.broadcast(present), F.col("_number") == F.col("_present"), "left_semi").drop("_number")


def _with_earlier(rows: DataFrame, keys: Sequence[str], number: str, name: str, bucket_seconds: int) -> DataFrame:
    """``rows`` (one for each of ``keys`` and second) with ``name``: the sum of ``number`` over the keys' earlier ones."""
    keys = list(keys)
    rows = rows.withColumn("_bucket", floor_div(F.col("time"), bucket_seconds))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_inside", F.coalesce(F.sum(number).over(in_bucket), F.lit(0)))
    totals = inside.groupBy(*keys, "_bucket").agg(F.sum(number).alias("_total"))
    totals = totals.select(*keys, "_bucket", F.coalesce(F.sum("_total").over(buckets), F.lit(0)).alias("_before"))
    joined = join_back(inside, totals, [*keys, "_bucket"])
    return joined.withColumn(name, F.col("_inside") + F.col("_before")).select(*rows.drop("_bucket").columns, name)


def _join_parts(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parts of episodes, joined where the vehicle moved nowhere else from one to the next, with a number ``_episode``."""
    in_order = Window.partitionBy(*keys).orderBy("start")
    stayed = F.col("before") == F.lag("after").over(in_order)
    parts = parts.withColumn("_new", F.when(stayed, 0).otherwise(1))
    parts = parts.withColumn("_episode", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    first, last = ("start", "before", "first_time"), ("after", "last_time")
    return parts.groupBy(*keys, "_episode").agg(
        *[F.min(c).alias(c) for c in first], *[F.max(c).alias(c) for c in last], F.sum("reports").alias("reports")
    )


def stop_durations(
    reports: DataFrame, stop_reports: int = STOP_REPORTS, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """One row per standstill episode at a site: the spot, ``first_time, last_time, reports, duration``.

    A site is a spot with at least ``stop_reports`` standstill reports. Silence doesn't end an
    episode, nor does a standstill elsewhere; only a move reported at another spot does.
    """
    if bucket_seconds <= 0:
        raise ValueError("bucket_seconds must be positive")
    # Spots and seconds with missing values never match. If they are left out here, Spark adds no filters where
    # these tables are used, sees that the uses are the same and computes each table once.
    sites = _complete(accident_sites(reports, stop_reports).select(*SPOT), SPOT)
    reports = _complete(reports, ["vid", "time", "spd"])
    moving, place = F.col("spd") != 0, F.struct(*SPOT[1:])
    # At most one row per vehicle and second from here on, however many reports share them.
    seconds = _likely_among(reports, sites, ["vid"]).groupBy("vid", "time").agg(
        F.min(F.when(moving, place)).alias("lowest"), F.max(F.when(moving, place)).alias("highest")
    )
    moved = F.when(F.col("lowest").isNull(), 0).when(F.col("lowest") == F.col("highest"), 1).otherwise(2)
    seconds = _with_earlier(seconds.select("vid", "time", moved.alias("moved")), ["vid"], "moved", "before", bucket_seconds)
    spots = _likely_among(reports, sites, SPOT).groupBy(*SPOT, "time").agg(F.count(F.when(~moving, 1)).alias("reports"))
    spots = spots.join(sites, list(SPOT), "left_semi").join(seconds, ["vid", "time"])
    stood = F.col("reports") > 0
    parts = spots.select(
        *SPOT,
        floor_div(F.col("time"), bucket_seconds).alias("_bucket"),
        F.col("time").alias("start"),
        "before",
        (F.col("before") + F.when(stood, F.col("moved")).otherwise(1)).alias("after"),
        F.when(stood, F.col("time")).alias("first_time"),
        F.when(stood, F.col("time")).alias("last_time"),
        "reports",
    )
    parts = _join_parts(parts, [*SPOT, "_bucket"])
    # Only the first and the last part of an hour can go on in other hours. All others are whole, and stay apart,
    # so that no task gets all episodes of a spot.
    last = F.max("_episode").over(Window.partitionBy(*SPOT, "_bucket"))
    parts = parts.withColumn("_whole", F.when((F.col("_episode") > 1) & (F.col("_episode") < last), F.col("start")))
    episodes = _join_parts(parts, [*SPOT, "_whole"]).where("reports > 0")
    duration = F.col("last_time").cast("bigint") - F.col("first_time")
    return episodes.select(*SPOT, "first_time", "last_time", "reports", duration.alias("duration"))
