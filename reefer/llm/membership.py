"""A filter of fixed size for 64-bit keys, small enough for every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20  # of 64 bits each: 8 MB, however many keys there are


class KeyFilter:
    """Tells which keys are surely not among those it was built from.

    Two bits stand for each key, so a few others pass by chance; what
    follows has to join on the keys anyway.  The driver receives at most
    ``WORDS`` rows.
    """

    def __init__(self, keys: DataFrame):
        """``keys`` has one column of well mixed longs."""
        (key,) = keys.columns
        bit = lambda word, place: F.struct(F.expr(f"shiftrightunsigned({key}, {word}) & {WORDS - 1}").alias("word"),
                                           F.expr(f"shiftleft(1L, cast(shiftrightunsigned({key}, {place}) & 63 as int))").alias("bit"))
        found = keys.select(F.explode(F.array(bit(44, 38), bit(0, 20))).alias("b")).groupBy("b.word").agg(F.bit_or("b.bit").alias("bits")).toPandas()
        bits = np.zeros(WORDS, np.int64)
        bits[found["word"]] = found["bits"]
        self.bits = keys.sparkSession.sparkContext.broadcast(bits.view(np.uint64))

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Places of the unsigned ``keys`` that may be known."""
        bits, one, last = self.bits.value, np.uint64(1), np.uint64(63)
        i = np.flatnonzero(bits[keys >> np.uint64(44)] >> (keys >> np.uint64(38) & last) & one)
        return i[(bits[keys[i] & np.uint64(WORDS - 1)] >> (keys[i] >> np.uint64(20) & last) & one).astype(bool)]
