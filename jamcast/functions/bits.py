"""Bitmask encoding of small integer sets for efficient aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position)
