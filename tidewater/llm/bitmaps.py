"""Membership maps of fixed size: a bit per hash value, however many values are in them.

A set bit means "perhaps", a clear one "no"; what a map lets through is joined exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27       # as a power of 2: a map takes 16 MB


def position(column: str) -> Column:
    """Place of a value's bit, from a hash; null stays null."""
    return F.when(F.col(column).isNotNull(), F.pmod(F.xxhash64(column), F.lit(1 << BITS)))


def bitmap(positions: DataFrame) -> np.ndarray:
    """The map with the bits at the positions in column ``at``."""
    rows = (positions.where("at is not null").select((F.col("at") + 1).alias("at"))
            .groupBy(F.expr("bitmap_bucket_number(at)").alias("part"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(at))").alias("bits")).collect())
    found = np.zeros(1 << BITS - 3, np.uint8)
    for row in rows:
        bits = np.frombuffer(row.bits, np.uint8)
        found[(row.part - 1) * len(bits):row.part * len(bits)] = bits
    return found


def has(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each position, whether its bit is set; not for a missing one."""
    known = ~np.isnan(at) if at.dtype.kind == "f" else np.ones(len(at), bool)
    at = np.where(known, at, 0).astype(np.int64)
    return known & (found[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)
