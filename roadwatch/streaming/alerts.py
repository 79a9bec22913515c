"""Warnings to vehicles that drive towards a spot where another one is being reported as an accident.

Reports and accident rows are one stream, grouped by highway, direction, stretch of road and slice of time.
Each group keeps its distinct reports and spots in state until event time has passed them by the allowed
lateness, so an alert is found whichever of the two arrives first. From what a group knew before, it also
tells which alerts it has sent, although repeated reports and the successive accident rows of one spot would
send them again. The state is thus as large as the reports in it, however many alerts they cause.

Clocks can be wrong by years. Reports from outside the day's clock have no event time, so they don't make
others late; they are matched like all others, but the state of these few never expires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from roadwatch.constants import MAX_POS
from roadwatch.functions.speed import floor_div
from roadwatch.operators.stops import ACCIDENTS_SQL
from roadwatch.streaming.sources import TIME_SHIFT, event_time

HOLD_SECONDS = 60  # how long a spot stays in force after an accident row
REACH = 5 * 5280  # how far ahead a vehicle is warned, in metres
LATENESS_SECONDS = 7200
DAY = (0, 86_399)
SLICE_SECONDS = 3600  # the least time that a group of reports spans
REACHES = 4  # how many times the reach a group's stretch of road is; larger groups need fewer Python calls
HELD_ROWS = 65_536  # rows that a group collects before it looks for repeated ones
PAIRS_AT_ONCE = 1_000_000  # how many reports and spots a group compares at once

ALERT_COLUMNS = ("time", "vid", "xway", "dir", "pos", "accident_vid", "accident_seg", "accident_pos", "ahead")

# All alerts, stated in SQL over a ``position_reports`` view.
ACCIDENT_ALERTS_SQL = f"""
WITH a AS (
  SELECT DISTINCT CAST(time2 AS BIGINT) AS since, vid, xway, seg, dir, pos FROM ({ACCIDENTS_SQL}) r WHERE dir IN (0, 1)
), near AS (
  SELECT r.time, r.vid, r.xway, r.dir, r.pos, a.vid AS accident_vid, a.seg AS accident_seg, a.pos AS accident_pos,
         (CAST(a.pos AS BIGINT) - r.pos) * (1 - 2 * r.dir) AS ahead
  FROM position_reports r JOIN a ON a.xway = r.xway AND a.dir = r.dir AND r.time BETWEEN a.since AND a.since + 60
  WHERE r.vid <> a.vid
)
SELECT DISTINCT time, vid, xway, dir, pos, accident_vid, accident_seg, accident_pos, CAST(ahead AS INTEGER) AS ahead
FROM near WHERE ahead BETWEEN 0 AND 26400
"""


def accident_alert_stream(
    positions: DataFrame,
    accidents: DataFrame,
    hold_seconds: int = HOLD_SECONDS,
    reach: int = REACH,
    lateness_seconds: int = LATENESS_SECONDS,
    day: tuple[int, int] = DAY,
) -> DataFrame:
    """One row for each report and spot in force ahead of it, with the distance ``ahead``.

    ``accidents`` are the rows of the accident report over the same reports. Reports and accidents are
    matched as long as they arrive no more than ``lateness_seconds`` of event time behind the latest one.
    ``day`` is the range of times that right clocks send.
    """
    if min(hold_seconds, reach, lateness_seconds) < 0:
        raise ValueError("hold_seconds, reach and lateness_seconds must not be negative")
    reports = positions.where("dir IN (0, 1) AND NOT _end").select("xway", "dir", "time", "vid", F.lit(0).alias("seg"), "pos")
    spots = accidents.where("dir IN (0, 1)").select("xway", "dir", F.col("time2").alias("time"), "vid", "seg", "pos")
    # A spot lies in one or two stretches of road and slices of time; each report in one of both. Positions beyond the
    # road and times beyond the day share the numbers of others, so wrong ones don't add groups.
    stretch, slice_ = REACHES * (reach + 1), max(SLICE_SECONDS, hold_seconds + 1)
    stretches, slices = MAX_POS // stretch + 1, (day[1] - day[0]) // slice_ + 1

    def part(pos: Column, time: Column) -> Column:
        return F.struct(F.pmod(floor_div(pos, stretch), F.lit(stretches)).alias("stretch"), F.pmod(floor_div(time, slice_), F.lit(slices)).alias("slice"))

    pos, time = F.col("pos").cast("bigint"), F.col("time").cast("bigint")
    first = pos - F.when(F.col("dir") == 0, reach).otherwise(0)
    covered = F.array_distinct(F.array(*[part(first + along, time + later) for along in (0, reach) for later in (0, hold_seconds)]))
    reports = reports.withColumn("part", part(pos, time)).withColumn("is_spot", F.lit(False))
    spots = spots.withColumn("part", F.explode(covered)).withColumn("is_spot", F.lit(True))
    both = reports.unionByName(spots).select("*", "part.*").drop("part").dropna()
    both = both.withColumn("ts", F.when(F.col("time").between(*day), event_time(F.lit(False)))).withWatermark("ts", f"{lateness_seconds} seconds")
    return both.groupBy("xway", "dir", "stretch", "slice").applyInPandasWithState(
        _matcher(hold_seconds, reach, day),
        T.StructType([T.StructField(name, T.IntegerType()) for name in ALERT_COLUMNS]),
        T.StructType([T.StructField("reports", T.BinaryType()), T.StructField("spots", T.BinaryType())]),
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def _matcher(hold_seconds: int, reach: int, day: tuple[int, int]):
    """The function that keeps a group's reports and spots and yields its new alerts."""
    shift, at_once, held_rows, columns = TIME_SHIFT, PAIRS_AT_ONCE, HELD_ROWS, ALERT_COLUMNS

    # All defined here so that executors run it without importing this package.
    import numpy as np
    import pandas as pd

    def merged(old, *new):
        """Distinct columns of all tables in order, and which of them are in ``old``."""
        rows = np.concatenate([old, *new], axis=1)
        order = np.lexsort(rows[::-1])
        rows = rows[:, order]
        distinct = np.ones(len(order), dtype=bool)
        distinct[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
        return rows[:, distinct], (order < old.shape[1])[distinct]

    def collected(batches):
        """The distinct reports ``time, vid, pos`` and spots ``vid, seg, pos, time`` of all batches."""
        found = [np.zeros((3, 0), dtype="int32")], [np.zeros((4, 0), dtype="int32")]
        for batch in batches:
            is_spot = batch["is_spot"].to_numpy(dtype=bool)
            time, vid, seg, pos = (batch[name].to_numpy(dtype="int32") for name in ("time", "vid", "seg", "pos"))
            for held, rows in zip(found, (np.stack([time, vid, pos])[:, ~is_spot], np.stack([vid, seg, pos, time])[:, is_spot])):
                held.append(rows)
                if sum(rows.shape[1] for rows in held[1:]) > max(held_rows, held[0].shape[1]):
                    held[:] = [merged(*held)[0]]
        return found

    def in_force(spots, known):
        """For each row of a spot the times that no earlier row covers, and their end before the next known row."""
        since = spots[3].astype("int64")
        same = np.zeros(len(since), dtype=bool)
        same[1:] = (spots[:3, 1:] == spots[:3, :-1]).all(axis=0)
        start, end = since.copy(), since + hold_seconds
        start[1:] = np.where(same[1:], np.maximum(since[1:], end[:-1] + 1), since[1:])
        place = np.cumsum(~same) * 2**34 + since
        following = np.append(place[known], 2**62)[np.searchsorted(place[known], place, side="right")]
        return start, end, np.minimum(end, since + following - place - 1)

    def alerts(key, reports, spots, start, end):
        """Each report that is near enough to a spot between ``start`` and ``end``."""
        lowest = np.searchsorted(reports[0], start)
        counts = np.maximum(np.searchsorted(reports[0], end, side="right") - lowest, 0)
        total = np.cumsum(counts)
        cuts = np.flatnonzero(np.diff(total // at_once)) + 1
        for part in np.split(np.arange(len(counts)), cuts):
            n = counts[part]
            spot = np.repeat(part, n)
            report = np.arange(n.sum()) + np.repeat(lowest[part] - np.cumsum(n) + n, n)
            ahead = (spots[2][spot].astype("int64") - reports[2][report]) * (1 - 2 * key[1])
            near = (ahead >= 0) & (ahead <= reach) & (spots[0][spot] != reports[1][report])
            if near.any():
                (time, vid, pos), (other, seg, place, _) = reports[:, report[near]], spots[:, spot[near]]
                values = (time, vid, np.int32(key[0]), np.int32(key[1]), pos, other, seg, place, ahead[near].astype("int32"))
                yield pd.DataFrame(dict(zip(columns, values)))

    def step(key, batches, state):
        stored = state.get if state.exists else (b"", b"")
        reports, spots = (np.frombuffer(data, dtype="int32").reshape(n, -1) for data, n in zip(stored, (3, 4)))
        if state.hasTimedOut:  # only what wrong clocks sent may still find a match
            reports = reports[:, (reports[0] < day[0]) | (reports[0] > day[1])]
            spots = spots[:, (spots[3] < day[0]) | (spots[3].astype("int64") + hold_seconds > day[1])]
            if reports.size or spots.size:
                state.update((reports.tobytes(), spots.tobytes()))
            else:
                state.remove()
            return
        new_reports, new_spots = collected(batches)
        reports, seen = merged(reports, *new_reports)
        spots, known = merged(spots, *new_spots)
        state.update((reports.tobytes(), spots.tobytes()))
        # The latest time in the day at which one of them may find a match.
        times = np.concatenate([reports[0], np.minimum(spots[3].astype("int64") + hold_seconds, day[1])])
        times = times[(times >= day[0]) & (times <= day[1])]
        expiry = int(times.max() + shift) * 1000 if len(times) else 0
        if expiry > state.getCurrentWatermarkMs():
            state.setTimeoutTimestamp(expiry)
        start, end, unsent = in_force(spots, known)
        yield from alerts(key, reports[:, ~seen], spots, start, end)
        yield from alerts(key, reports[:, seen], spots[:, ~known], start[~known], unsent[~known])

    return step
