"""What each delivery of report files changes in the three reports.

Report files arrive in half-hour slots, and a late line can lengthen a trip or complete an accident that
an earlier slot already decided on. After each slot the reports are those of all lines so far; this
module returns the difference to the slot before, so that fines already sent can be corrected.

Nothing is computed slot by slot. A trip or a spot changes only in slots that bring reports of its key, so
each key gets one version for each of those slots, holding the rows that had arrived by then. All
versions are evaluated together by the plans of the batch reports, with the version as part of the key. A
report row counts from its version's slot on and is taken back in the key's next slot; rows that stay
the same cancel out. With ``since``, only versions in force from that slot on are evaluated: those of the
keys that it touches, and what held for them before.

Rows are counted per key, slot and second before they are copied into versions, so a key has at most one
row for each of its seconds and slots, however many reports a shared vehicle id sends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.constants import FIRST_SEG, GAP_SECONDS, LAST_SEG, SPEED_LIMIT
from roadwatch.functions.speed import segment_bit
from roadwatch.operators.stops import SPOT, accident_counts, spot_seconds
from roadwatch.operators.trips import TRIP_KEY, fined_trips, sessions
from roadwatch.plans.batch_job import UNION_COLUMNS, report_union, write_report_line_tables
from roadwatch.plans.fs import child_names
from roadwatch.sources.report_lines import SLOT_PATTERN

VERSION = ("version", "until")


def delivery_slot(file_name: Column) -> Column:
    """The four digits of a report file's slot; null for other names."""
    return F.nullif(F.regexp_extract(file_name, SLOT_PATTERN, 1), F.lit(""))


def _versions(rows: DataFrame, keys: Sequence[str], since: str | None) -> DataFrame:
    """``rows`` once for each slot of their key from theirs on: ``version``, and the key's next slot, ``until``."""
    order = Window.partitionBy(*keys).orderBy("slot")
    turns = rows.select(*keys, "slot").distinct().withColumn("until", F.lead("slot").over(order))
    if since is not None:
        turns = turns.where((F.col("slot") >= since) | (F.col("until") >= since))
    turns = turns.withColumnRenamed("slot", "version")
    return rows.join(turns, list(keys)).where("slot <= version").drop("slot")


def report_revisions(positions: DataFrame, since: str | None = None) -> DataFrame:
    """``slot``, the ten columns of the report union, and ``change``: copies of that row now, less those before.

    ``positions`` are parsed reports with the ``slot`` that brought them. A row that a slot leaves as
    it was isn't listed. Without ``since``, the changes of all slots are returned; over all slots, they
    add up to the reports of all lines.
    """
    zone = positions.where(F.col("seg").between(FIRST_SEG, LAST_SEG)).groupBy(*TRIP_KEY, "slot", "time").agg(
        F.min("pos").alias("min_pos"), F.max("pos").alias("max_pos"), F.bit_or(segment_bit(F.col("seg"), FIRST_SEG)).alias("mask")
    )
    merged = [F.min("min_pos").alias("min_pos"), F.max("max_pos").alias("max_pos"), F.bit_or("mask").alias("mask")]
    trips = sessions(_versions(zone, TRIP_KEY, since), [*TRIP_KEY, *VERSION], F.lit(GAP_SECONDS), merged, merged)
    fines = fined_trips(trips, LAST_SEG - FIRST_SEG + 1).withColumn("n", F.lit(1).cast("bigint"))

    spots = _versions(spot_seconds(positions, "slot"), SPOT, since)
    spots = spots.groupBy(*SPOT, *VERSION, "time").agg(F.sum("c").alias("c"))
    accidents = accident_counts(spots, spot=[*SPOT, *VERSION])

    # A speed fine depends on its own line only and is never taken back.
    fast = positions if since is None else positions.where(F.col("slot") >= since)
    speeding = fast.where(F.col("spd") > SPEED_LIMIT).withColumn("version", F.col("slot"))
    speeding = speeding.withColumn("until", F.lit(None).cast("string")).withColumn("n", F.lit(1).cast("bigint"))
    rows = report_union(speeding, fines, accidents, extra=[*VERSION, "n"])
    steps = F.array(F.struct(F.col("version").alias("slot"), F.col("n").alias("by")), F.struct(F.col("until").alias("slot"), (-F.col("n")).alias("by")))
    # The last version of a row has no end, and the first that is looked at may have begun before.
    steps = rows.select(*UNION_COLUMNS, F.inline(steps)).where(F.col("slot") >= (since or ""))
    return steps.groupBy("slot", *UNION_COLUMNS).agg(F.sum("by").alias("change")).where("change <> 0")


def take_in_slot(spark: SparkSession, lines: DataFrame, slot: str, history: str) -> DataFrame:
    """Adds the ``lines`` of a newly arrived slot to the folder ``history`` and returns what they change.

    Each slot has its own folder there, with its parsed reports and its invalid lines. Slots must be
    taken in in increasing order; the last one may be repeated, as after a failure, and then replaces itself.
    """
    later = [name for name in child_names(spark, history) if name > slot]
    if later:
        raise ValueError(f"slot {slot} comes after {max(later)}, which was taken in already")
    write_report_line_tables(spark, lines, f"{history.rstrip('/')}/{slot}")
    taken = spark.read.parquet(f"{history.rstrip('/')}/*/positions.parquet")
    return report_revisions(taken.withColumn("slot", delivery_slot(F.col("file_name"))), since=slot)
