"""Bigint bitmasks that encode sets of small integers, such as the days of a month.

Masks are combined with the ``bit_or`` aggregate, which uses constant memory regardless of the
row count. Bit positions range from 0 to 61.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, least, lit


def bit_mask(position: Column) -> Column:
    """Return a mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def bit_range_mask(start: Column, end: Column, size: int) -> Column:
    """Return a mask with the bits in ``[start, end)`` set, clamped to ``range(size)``."""

    def clamp(position: Column) -> Column:
        return least(greatest(position, lit(0)), lit(size))

    return bit_mask(clamp(end)) - bit_mask(clamp(start))


def overlaps(left: Column, right: Column) -> Column:
    """Return whether two masks have a set bit in common."""
    return left.bitwiseAND(right) != 0
