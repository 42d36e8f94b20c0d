"""A filter of fixed size that tells which hashes can't be among many others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter; it lets some other hashes through, more when it is made of many.
FILTER_BITS = 1 << 24


def filter_of(hashes: DataFrame) -> np.ndarray:
    """A bit for each place that a value of column ``hash`` falls on; ``FILTER_BITS`` in all, however many there are."""
    place = F.pmod("hash", F.lit(FILTER_BITS))
    groups = hashes.groupBy(F.floor(place / 32).alias("group")).agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(hash, {FILTER_BITS}) % 32 AS INT))")).alias("bits"))
    table = groups.toArrow()
    filled = np.zeros(FILTER_BITS // 32, np.uint32)
    filled[table.column("group").to_numpy()] = table.column("bits").to_numpy()
    return filled


def may_hold(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that the filter was surely not made of."""
    bit = hashes % np.uint64(FILTER_BITS)
    return (filled[(bit >> np.uint64(5)).astype(np.int64)] >> (bit & np.uint64(31)).astype(np.uint32) & 1).astype(bool)
