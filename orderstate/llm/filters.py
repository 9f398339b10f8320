"""A set of 64-bit numbers as a bit table of fixed size, tested inside expressions.

The table has no false negatives. Its size does not follow the data: with more
entries it lets more others pass, so whatever it passes is still joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 16_384


def bit_filter(numbers: DataFrame) -> Column:
    """The table for the values of the one column ``h``, as an array literal."""
    slot = F.shiftrightunsigned("h", 6).bitwiseAND(F.lit(_WORDS - 1))
    bit = F.expr("shiftleft(1L, cast(h & 63 as int))")
    found = numbers.groupBy(slot.cast("int").alias("slot")).agg(F.bit_or(bit).alias("bits")).collect()
    words = ["0"] * _WORDS
    for row in found:
        if row["slot"] is not None:
            words[row["slot"]] = str(row["bits"])
    return F.split(F.lit(",".join(words)), ",").cast("array<bigint>")


def marked(bits: Column, h: Column) -> Column:
    """Whether the table may hold ``h``."""
    word = F.get(bits, F.shiftrightunsigned(h, 6).bitwiseAND(F.lit(_WORDS - 1)).cast("int"))
    return F.getbit(word, h.bitwiseAND(F.lit(63)).cast("int")) == 1
