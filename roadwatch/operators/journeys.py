"""Journeys along whole highways: where vehicles enter and leave, and ids that several units share.

A journey is a run of reports of one ``(vid, xway, dir)`` without a silence of more than
``gap_seconds``, over all segments. Journeys are built like zone trips, in levels that keep no
vehicle's reports together in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.constants import GAP_SECONDS
from roadwatch.operators.trips import TRIP_KEY, sessions

# Journeys with the segments where they start and end, in SQL over a ``position_reports`` view.
JOURNEYS_SQL = """
WITH flagged AS (
  SELECT vid, xway, dir, time, seg,
         CASE WHEN CAST(time AS BIGINT) - LAG(CAST(time AS BIGINT))
                   OVER (PARTITION BY vid, xway, dir ORDER BY time) <= 1000 THEN 0 ELSE 1 END AS new_journey
  FROM position_reports
), numbered AS (
  SELECT *, SUM(new_journey) OVER (PARTITION BY vid, xway, dir ORDER BY time
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS journey
  FROM flagged
), spans AS (
  SELECT vid, xway, dir, journey, MIN(time) AS time1, MAX(time) AS time2 FROM numbered GROUP BY vid, xway, dir, journey
)
SELECT s.vid, s.xway, s.dir, s.time1, s.time2,
       CASE WHEN s.dir = 0 THEN MIN(n.seg) FILTER (WHERE n.time = s.time1)
            ELSE MAX(n.seg) FILTER (WHERE n.time = s.time1) END AS from_seg,
       CASE WHEN s.dir = 0 THEN MAX(n.seg) FILTER (WHERE n.time = s.time2)
            ELSE MIN(n.seg) FILTER (WHERE n.time = s.time2) END AS to_seg
FROM spans s JOIN numbered n ON n.vid = s.vid AND n.xway = s.xway AND n.dir = s.dir AND n.journey = s.journey
GROUP BY s.vid, s.xway, s.dir, s.time1, s.time2
"""

# The matrix of entry and exit segments, in SQL.
ORIGIN_DESTINATION_JOURNEYS_SQL = f"""
SELECT xway, dir, from_seg, to_seg, COUNT(*) AS journeys, COUNT(DISTINCT vid) AS vehicles,
       AVG(CAST(time2 AS BIGINT) - time1) AS mean_seconds
FROM ({JOURNEYS_SQL}) j GROUP BY xway, dir, from_seg, to_seg
"""

# Vehicle ids with journeys on several highways in the same second, in SQL.
SHARED_VEHICLE_IDS_SQL = f"""
WITH j AS ({JOURNEYS_SQL}), met AS (
  SELECT a.vid, a.xway, a.dir, a.time1,
         COUNT(DISTINCT b.xway) FILTER (WHERE b.xway <> a.xway) AS others,
         COUNT(DISTINCT b.xway) FILTER (WHERE a.time1 BETWEEN b.time1 AND b.time2) AS at_start
  FROM j a JOIN j b ON a.vid = b.vid AND a.time1 <= b.time2 AND b.time1 <= a.time2
  GROUP BY a.vid, a.xway, a.dir, a.time1
)
SELECT vid, COUNT(*) AS journeys, COUNT(*) FILTER (WHERE others > 0) AS conflicting_journeys, MAX(at_start) AS units
FROM met GROUP BY vid HAVING COUNT(*) FILTER (WHERE others > 0) > 0
"""


def journeys(reports: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Every journey: ``vid, xway, dir, time1, time2, from_seg, to_seg``.

    Of several reports in its first or last second, the journey takes the segments that make it
    longest: positions grow in direction 0 and shrink in any other.
    """
    if not isinstance(gap_seconds, int) or gap_seconds < 0:
        raise ValueError("gap_seconds must be a whole number of at least 0")
    # Compared by time first, then by how far along the highway; a missing segment only counts if a second has no other.
    along = F.col("along")
    found = sessions(
        reports.select(*TRIP_KEY, "time", _along(F.col("seg")).alias("along")),
        TRIP_KEY,
        F.lit(gap_seconds),
        [F.min(F.struct("time", along.isNull().alias("missing"), along)).alias("entry"), F.max(F.struct("time", along)).alias("exit")],
        [F.min("entry").alias("entry"), F.max("exit").alias("exit")],
    )
    return found.select(
        *TRIP_KEY, "time1", "time2", _along(F.col("entry.along")).alias("from_seg"), _along(F.col("exit.along")).alias("to_seg")
    )


def _along(seg: Column) -> Column:
    """A number that grows along the way in every direction; applied to that number, the segment again."""
    return F.when(F.col("dir") == 0, seg).otherwise(F.bitwise_not(seg))


def origin_destination_journeys(reports: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Journeys, distinct vehicles and mean duration per highway, direction, entry and exit segment.

    Journeys are first added up per vehicle, so a busy pair of segments is counted in many tasks.
    """
    relation = ["xway", "dir", "from_seg", "to_seg"]
    seconds = F.col("time2").cast("bigint") - F.col("time1")
    per_vehicle = journeys(reports, gap_seconds).groupBy(*relation, "vid").agg(
        F.count(F.lit(1)).alias("journeys"), F.sum(seconds).alias("seconds")
    )
    return per_vehicle.groupBy(*relation).agg(
        F.sum("journeys").alias("journeys"),
        F.count(F.lit(1)).alias("vehicles"),
        (F.sum("seconds") / F.sum("journeys")).alias("mean_seconds"),
    )


def shared_vehicle_ids(reports: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Vehicle ids that are on several highways in the same second, so several units must send them.

    Returns ``vid``, its ``journeys``, how many of them overlap one on another highway
    (``conflicting_journeys``) and ``units``, the most highways in use in one second.

    Instead of comparing journeys in pairs, one pass in time order counts the highways in use. A
    journey conflicts if that count reaches two before it ends. The pass keeps an id's journeys together,
    not its reports; journeys of one highway and direction lie more than the gap apart, so
    the time span bounds their number however many reports an id sends.
    """
    spans = journeys(reports, gap_seconds).select(
        "vid", "xway", "dir", F.col("time1").cast("bigint").alias("time1"), F.col("time2").cast("bigint").alias("time2")
    )
    # What a journey adds to the time its highway is in use: the part after all earlier journeys there.
    earlier = Window.partitionBy("vid", "xway").orderBy("time1", "time2", "dir").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("used_until", F.max("time2").over(earlier))
    begin = F.greatest("time1", F.col("used_until") + 1)  # greatest ignores the null of a first journey

    def event(time, change, end):
        return F.struct(time.alias("time"), F.lit(change).alias("change"), end.cast("bigint").alias("end"))

    # Where a journey adds all of its time, it needs no event of its own beside the begin of that time.
    journey, use = event(F.col("time1"), 0, F.col("time2")), event(begin, 1, F.lit(None))
    both, over = event(F.col("time1"), 1, F.col("time2")), event(F.col("time2") + 1, -1, F.lit(None))
    found = F.when(begin == F.col("time1"), F.array(both, over)).when(begin <= F.col("time2"), F.array(journey, use, over))
    events = spans.select("vid", F.explode(found.otherwise(F.array(journey))).alias("event"))
    events = events.select("vid", "event.*")
    so_far = Window.partitionBy("vid").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = Window.partitionBy("vid").orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("in_use", F.sum("change").over(so_far))
    events = events.withColumn("next_conflict", F.min(F.when(F.col("in_use") >= 2, F.col("time"))).over(from_here))
    totals = events.groupBy("vid").agg(
        F.count("end").alias("journeys"),
        F.count(F.when(F.col("next_conflict") <= F.col("end"), 1)).alias("conflicting_journeys"),
        F.max("in_use").alias("units"),
    )
    return totals.where("conflicting_journeys > 0")
