"""A bitmap of hashes with a fixed size, to drop most rows that an exact join would drop later."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 4 MB, whatever the number of hashes; a fuller bitmap only lets more rows through to the join.
BITS = 25


def hash_bitmap(hashes: DataFrame, bits: int = BITS) -> np.ndarray:
    """The bitmap of a one-column table of 64-bit hashes, as unsigned 64-bit words."""
    place = F.col("hash").bitwiseAND((1 << bits) - 1)
    words = (hashes.toDF("hash")
             .select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")))
    found = words.toArrow()
    out = np.zeros(1 << bits - 6, dtype=np.uint64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for each hash (64-bit, unsigned) that may have been put into the bitmap."""
    place = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def as_long(hashes: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as Spark's signed longs."""
    return hashes.view(np.int64)


