"""Join helpers: size-checked broadcast, cogroup and positional zip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; beyond ``max_rows`` it is left
    to a shuffle join (which adaptive execution may still turn into a broadcast)."""
    return F.broadcast(df) if df.count() <= max_rows else df


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str = "left", right_name: str = "right") -> DataFrame:
    """For every key on either side, the sorted value lists of both sides.

    A side with no rows gives an empty list; null values are left out; a null key
    forms its own group.  One tagged union and one aggregation, no join.
    """
    tagged = (left.select(F.col(key).alias("_k"), F.col(left_value).alias("_l"),
                          F.lit(None).cast(right.schema[right_value].dataType).alias("_r"))
              .unionByName(right.select(F.col(key).alias("_k"),
                                        F.lit(None).cast(left.schema[left_value].dataType).alias("_l"),
                                        F.col(right_value).alias("_r"))))
    return tagged.groupBy(F.col("_k").alias(key)).agg(
        F.array_sort(F.collect_list("_l")).alias(left_name),
        F.array_sort(F.collect_list("_r")).alias(right_name))
