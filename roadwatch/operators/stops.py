"""Likely accidents: a vehicle that keeps reporting a standstill at one exact spot.

A spot is ``(vid, xway, seg, dir, pos)``; the lane plays no part. Per spot, its standstill
reports (``spd = 0``) in time order give one accident row for the fourth and each later one,
from the time of the report three before to its own time. Moving reports in between neither
break nor count, and there is no time limit.

The rows of one spot are never gathered in one task. Standstill reports are first counted per
``(spot, time)`` with partial aggregation, which collapses copies to one row per spot and second.
A window per ``(spot, hour bucket)`` gives each second the standstill times before it inside its
bucket; the last three times before the bucket are carried in from a window over the spot's
buckets. A second with ``c`` reports and ``L`` earlier ones kept (``L <= 3``) then yields
``min(L, L + c - 3)`` rows pairing an earlier time with its own, and ``c - 3`` rows pairing its
time with itself; large multiplicities are expanded in chunks spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.constants import STOP_REPORTS
from roadwatch.functions.speed import floor_div
from roadwatch.operators.expand import join_back, repeat_rows

SPOT = ("vid", "xway", "seg", "dir", "pos")
# Width of the time buckets of the accident windows, in seconds.
BUCKET_SECONDS = 3600

# Accident rows, stated in SQL over a ``position_reports`` view.
ACCIDENTS_SQL = """
WITH s AS (
  SELECT vid, xway, seg, dir, pos, time,
         LAG(time, 3) OVER (PARTITION BY vid, xway, seg, dir, pos ORDER BY time) AS time1
  FROM position_reports WHERE spd = 0
)
SELECT time1, time AS time2, vid, xway, seg, dir, pos FROM s WHERE time1 IS NOT NULL
"""

# The sliding count window at every standstill report, in SQL.
STOP_WINDOWS_SQL = """
SELECT time, vid, xway, seg, dir, pos,
       COUNT(*) OVER w AS reports, MIN(time) OVER w AS window_start
FROM position_reports WHERE spd = 0
WINDOW w AS (PARTITION BY vid, xway, seg, dir, pos ORDER BY time ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

# One row per spot with at least four standstill reports, in SQL.
ACCIDENT_SITES_SQL = """
SELECT vid, xway, seg, dir, pos, COUNT(*) AS stopped_reports, COUNT(*) - 3 AS accident_rows,
       MIN(time) AS first_time, MAX(time) AS last_time
FROM position_reports WHERE spd = 0
GROUP BY vid, xway, seg, dir, pos
HAVING COUNT(*) >= 4
"""


def _check_stop_reports(stop_reports: int) -> None:
    if not isinstance(stop_reports, int) or stop_reports < 1:
        raise ValueError("stop_reports must be a positive integer")


def _repeat(t: Column, c: Column, k: int) -> Column:
    # Up to k copies of an earlier time; an absent earlier second gives no element.
    return F.when(t.isNull(), F.array().cast("array<int>")).otherwise(F.array_repeat(t, F.least(c, F.lit(k)).cast("int")))


def _last(arr: Column, k: int) -> Column:
    # The last k elements of an array, in order.
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(k - 1), F.lit(1)), k)


def _expand_tail(tail: Column, k: int) -> Column:
    # A bucket's last seconds with their counts, as up to k copies of each time.
    return F.coalesce(
        F.flatten(F.transform(tail, lambda s: F.array_repeat(s["time"], F.least(s["c"], F.lit(k)).cast("int")))),
        F.array().cast("array<int>"),
    )


def spot_seconds(reports: DataFrame, *keys: str) -> DataFrame:
    """How many standstill reports each spot (and each of ``keys``) has in each second, as ``c``."""
    stopped = reports.where(F.col("spd") == 0).select(*SPOT, *keys, "time")
    return stopped.groupBy(*SPOT, *keys, "time").agg(F.count(F.lit(1)).alias("c"))


def _standstill_seconds(per_second: DataFrame, k: int, bucket_seconds: int, spot: Sequence[str] = SPOT) -> DataFrame:
    """Per spot and second: ``time``, its count ``c`` and ``prev``, the last ``k`` standstill times before it.

    Windows run per ``(spot, time bucket)`` over at most ``bucket_seconds`` rows. The last ``k``
    standstill times before each bucket come from a window over the spot's non-empty buckets
    (one small row each) and are joined back on ``(spot, bucket)``.
    """
    if bucket_seconds <= 0:
        raise ValueError("bucket_seconds must be positive")
    if k == 0:
        return per_second.withColumn("prev", F.array().cast("array<int>"))
    per_second = per_second.withColumn("_bucket", floor_div(F.col("time"), bucket_seconds))
    in_bucket = Window.partitionBy(*spot, "_bucket").orderBy("time")
    inner = F.concat(*[_repeat(F.lag("time", j).over(in_bucket), F.lag("c", j).over(in_bucket), k) for j in range(k, 0, -1)])
    ranked = per_second.select(
        *spot, "_bucket", "time", "c", inner.alias("_inner"), F.lead("time", k).over(in_bucket).isNull().alias("_tail")
    )
    # The last k seconds of every bucket, and the last k standstill times before every bucket.
    tails = (
        ranked.where("_tail")
        .groupBy(*spot, "_bucket")
        .agg(F.array_sort(F.collect_list(F.struct("time", "c"))).alias("tail"))
    )
    buckets = Window.partitionBy(*spot).orderBy("_bucket")
    carried = F.concat(*[_expand_tail(F.lag("tail", j).over(buckets), k) for j in range(k, 0, -1)])
    carry = tails.select(*spot, "_bucket", _last(carried, k).alias("_carry"))
    joined = join_back(ranked, carry, [*spot, "_bucket"], "left")
    earlier = F.concat(F.coalesce(F.col("_carry"), F.array().cast("array<int>")), F.col("_inner"))
    return joined.select(*spot, "time", "c", _last(earlier, k).alias("prev"))


def accident_counts(
    per_second: DataFrame, stop_reports: int = STOP_REPORTS, bucket_seconds: int = BUCKET_SECONDS, spot: Sequence[str] = SPOT
) -> DataFrame:
    """Accident rows ``time1, time2`` and the spot, with ``n``, how often to count each, from ``spot_seconds``."""
    _check_stop_reports(stop_reports)
    k = stop_reports - 1
    prev = _standstill_seconds(per_second, k, bucket_seconds, spot)
    n_prev = F.greatest(F.least(F.size("prev"), F.size("prev") + F.col("c") - F.lit(k)), F.lit(0))
    # One part per earlier time paired with this second (one row each), and one part for this
    # second paired with itself, repeated c - k times.
    from_earlier = F.transform(
        F.slice("prev", 1, n_prev.cast("int")), lambda t: F.struct(t.alias("time1"), F.lit(1).cast("bigint").alias("n"))
    )
    same = F.when(
        F.col("c") > k, F.array(F.struct(F.col("time").alias("time1"), (F.col("c") - F.lit(k)).cast("bigint").alias("n")))
    ).otherwise(F.array().cast("array<struct<time1:int,n:bigint>>"))
    parts = prev.select(*spot, F.col("time").alias("time2"), F.explode(F.concat(from_earlier, same)).alias("p"))
    return parts.select("p.time1", "time2", *spot, "p.n")


def accidents(reports: DataFrame, stop_reports: int = STOP_REPORTS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Accident rows ``time1, time2, vid, xway, seg, dir, pos``, a multiset of ``max(0, n - 3)`` per spot."""
    counts = accident_counts(spot_seconds(reports), stop_reports, bucket_seconds)
    return repeat_rows(counts, "n", ["time1", "time2", *SPOT])


def stop_windows(reports: DataFrame, stop_reports: int = STOP_REPORTS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The sliding count window at every standstill report: ``time``, the spot, ``reports`` and ``window_start``.

    For the i-th standstill report of a spot (in time order) the window holds its last
    ``min(i, stop_reports)`` standstill reports; ``reports`` is that number and ``window_start``
    the time of the oldest of them. Accident rows are exactly the full windows.
    """
    _check_stop_reports(stop_reports)
    k = stop_reports - 1
    prev = _standstill_seconds(spot_seconds(reports), k, bucket_seconds)
    size = F.size("prev")

    def copy(j: Column) -> Column:
        # The j-th copy of this second sees size + j - 1 earlier reports, at most k of them.
        before = size + j - F.lit(1)
        back = size + j - F.lit(k)
        start = F.when(
            before >= k, F.when(back <= size, F.element_at("prev", back.cast("int"))).otherwise(F.col("time"))
        ).otherwise(F.when(size > 0, F.element_at("prev", 1)).otherwise(F.col("time")))
        return F.struct(
            (F.least(before, F.lit(k)) + F.lit(1)).cast("bigint").alias("reports"),
            start.alias("window_start"),
            F.lit(1).cast("bigint").alias("n"),
        )

    first = F.transform(F.sequence(F.lit(1), F.least(F.col("c"), F.lit(k)).cast("int")), copy) if k > 0 else None
    rest = F.when(
        F.col("c") > k,
        F.array(
            F.struct(
                F.lit(stop_reports).cast("bigint").alias("reports"),
                F.col("time").alias("window_start"),
                (F.col("c") - F.lit(k)).cast("bigint").alias("n"),
            )
        ),
    ).otherwise(F.array().cast("array<struct<reports:bigint,window_start:int,n:bigint>>"))
    parts_col = F.concat(first, rest) if first is not None else rest
    parts = prev.select("time", *SPOT, F.explode(parts_col).alias("p"))
    parts = parts.select("time", *SPOT, "p.reports", "p.window_start", "p.n")
    return repeat_rows(parts, "n", ["time", *SPOT, "reports", "window_start"])


def accident_sites(reports: DataFrame, stop_reports: int = STOP_REPORTS) -> DataFrame:
    """One row per spot with at least ``stop_reports`` standstill reports, collapsing its accident rows."""
    _check_stop_reports(stop_reports)
    stopped = reports.where(F.col("spd") == 0)
    sites = stopped.groupBy(*SPOT).agg(
        F.count(F.lit(1)).alias("stopped_reports"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    return sites.where(F.col("stopped_reports") >= stop_reports).select(
        *SPOT,
        "stopped_reports",
        (F.col("stopped_reports") - F.lit(stop_reports - 1)).alias("accident_rows"),
        "first_time",
        "last_time",
    )


def accidents_in_arrival_order(
    clean_lines: DataFrame, stop_reports: int = STOP_REPORTS, bucket_lines: int = 100_000
) -> DataFrame:
    """Accident rows over count windows in arrival order instead of time order.

    The input is parsed report lines (``file_name, line_no`` and the report columns); arrival
    order is file name, then line number, as one reader reading the files in name order sees
    them. ``time1`` may then exceed ``time2``. Windows run per spot over segments of at most
    ``bucket_lines`` consecutive lines of one file; the last three standstill times before each
    segment are carried in from a window over the spot's segments, so neither a busy spot nor a
    huge file gathers its rows in one task.
    """
    _check_stop_reports(stop_reports)
    if bucket_lines <= 0:
        raise ValueError("bucket_lines must be positive")
    k = stop_reports - 1
    stopped = clean_lines.where(F.col("spd") == 0).select(
        *SPOT, "file_name", floor_div(F.col("line_no"), bucket_lines).alias("_lb"), "line_no", "time"
    )
    if k == 0:
        return stopped.select(F.col("time").alias("time1"), F.col("time").alias("time2"), *SPOT)
    seg = [*SPOT, "file_name", "_lb"]
    in_seg = Window.partitionBy(*seg).orderBy("line_no")
    rows = stopped.select(
        *seg,
        "line_no",
        "time",
        F.row_number().over(in_seg).alias("idx"),
        F.lag("time", k).over(in_seg).alias("lag_k"),
        F.lead("time", k).over(in_seg).isNull().alias("_tail"),
    )
    tails = (
        rows.where("_tail")
        .groupBy(*seg)
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "time"))).alias("_t"))
        .select(*seg, F.col("_t.time").alias("tail"))
    )
    order = Window.partitionBy(*SPOT).orderBy("file_name", "_lb")
    carried = F.concat(*[F.coalesce(F.lag("tail", j).over(order), F.array().cast("array<int>")) for j in range(k, 0, -1)])
    carry = tails.select(*seg, _last(carried, k).alias("prev"))
    head = join_back(rows.where(F.col("idx") <= k), carry, seg)
    pick = F.size("prev") + F.col("idx") - F.lit(k)
    head = head.where(pick >= 1).select(F.element_at("prev", pick.cast("int")).alias("time1"), "time", *SPOT)
    body = rows.where(F.col("idx") > k).select(F.col("lag_k").alias("time1"), "time", *SPOT)
    return head.unionByName(body).select("time1", F.col("time").alias("time2"), *SPOT)
