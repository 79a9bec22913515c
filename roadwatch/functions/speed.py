"""Arithmetic of the trip reports: average speed, segment coverage and integer flooring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.constants import MPH_FACTOR

# Zones up to this many segments track coverage in one 64-bit mask.
MASK_BITS = 64


def average_speed(lo: Column, hi: Column, time1: Column, time2: Column) -> Column:
    """``2.2369 * (hi - lo) / (time2 - time1)`` as an unrounded double.

    Multiplies first, then divides. A zero duration gives +Infinity when the trip moved and
    null when it did not, so that a standing trip is never fined.
    """
    distance = hi.cast("bigint") - lo.cast("bigint")
    duration = time2.cast("bigint") - time1.cast("bigint")
    speed = F.lit(MPH_FACTOR).cast("double") * distance.cast("double") / duration.cast("double")
    return (
        F.when(duration != 0, speed)
        .when(distance > 0, F.lit(float("inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def segment_bit(seg: Column, first_seg: Column | int) -> Column:
    """A 64-bit mask with the bit of ``seg`` within a zone starting at ``first_seg``."""
    offset = (seg.cast("bigint") - F.lit(first_seg).cast("bigint")).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)


def full_mask(width: int) -> int:
    """The signed 64-bit value with the low ``width`` bits set."""
    if not 1 <= width <= MASK_BITS:
        raise ValueError(f"a coverage mask holds 1 to {MASK_BITS} segments, not {width}")
    value = (1 << width) - 1
    return value - (1 << 64) if value >= 1 << 63 else value


def coverage_complete(mask: Column, width: Column | int) -> Column:
    """True when ``mask`` has all of the low ``width`` bits set (``width`` at most 64)."""
    width_col = F.lit(width).cast("int")
    full = F.when(width_col >= MASK_BITS, F.lit(-1).cast("bigint")).otherwise(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), width_col) - F.lit(1).cast("bigint")
    )
    return mask == full


def floor_div(value: Column, divisor: int) -> Column:
    """``floor(value / divisor)`` as BIGINT, rounding down also for negative values."""
    if divisor <= 0:
        raise ValueError("divisor must be positive")
    v = value.cast("bigint")
    d = F.lit(divisor).cast("bigint")
    # v - pmod(v, d) is an exact multiple of d, so the quotient is exact.
    return ((v - F.pmod(v, d)) / d).cast("bigint")
