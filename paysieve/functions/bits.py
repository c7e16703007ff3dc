"""Bitsets stored in 64-bit integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` (modulo 64) set."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(position, F.lit(WORD_BITS)).cast("int"),
    )
