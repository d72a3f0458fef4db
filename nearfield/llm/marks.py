"""Sets of hash values as bitmaps of bounded size.

A bitmap says for certain that a value is *not* in the set.  It never grows
beyond :data:`MOST_BITS`, so it can go to every worker whatever the size of the
data; a fuller bitmap only lets more values through to the exact step after it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest bitmap, 64 MB.
MOST_BITS = 1 << 29
#: Bits for each value, as long as the bitmap may grow.
BITS_PER_VALUE = 16
_CHUNK = 1 << 15  # bits in one value of Spark's bitmap aggregate


class MarkSet(NamedTuple):
    bitmap: np.ndarray

    def holds(self, values: np.ndarray) -> np.ndarray:
        """False where a 64-bit value is certainly not in the set."""
        slot = values.view(np.uint64) & np.uint64(len(self.bitmap) * 8 - 1)
        return (self.bitmap[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def mark_set(values: DataFrame, column: str) -> MarkSet:
    """The set of a column's 64-bit hash values (``values`` is read twice)."""
    wanted = max(_CHUNK, values.count() * BITS_PER_VALUE)
    bits = min(MOST_BITS, 1 << (wanted - 1).bit_length())
    slot = F.pmod(F.col(column), F.lit(bits))
    chunks = (values.select(F.floor(slot / _CHUNK).alias("chunk"), (slot % _CHUNK).alias("at"))
              .groupBy("chunk").agg(F.bitmap_construct_agg("at").alias("bits")))
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    for row in chunks.toLocalIterator():
        start = row["chunk"] * _CHUNK // 8
        bitmap[start : start + _CHUNK // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return MarkSet(bitmap)
