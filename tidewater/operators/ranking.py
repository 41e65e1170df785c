"""Ranking operators: top n per group and dense positions in a total order.

``top_n_per_group`` uses ``row_number`` with a filter on a constant, which Spark
plans as a ``WindowGroupLimit`` before the shuffle: each map task keeps at most n
rows per group, so a hot group costs no more than a cold one.

``positions`` numbers every row (1, 2, 3, ...) in a total order, optionally
restarting per group, without funnelling rows through a single task: rows are
range-partitioned and sorted, each row gets its in-partition offset, and a small
table of per-partition (and per-group) counts turns offsets into positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition offset here


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group by ``order_cols``; ``order_cols`` must end in a
    unique tie-breaker so ties never add rows and results repeat exactly."""
    w = Window.partitionBy(*[_col(g) for g in group_cols]).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= n))


def positions(df: DataFrame, order_cols: Sequence[Column], *,
              group_cols: Sequence[str] = (), pos_col: str = "rank") -> DataFrame:
    """Add ``pos_col``: the 1-based position of each row in ``order_cols`` order,
    restarting at 1 in every group of ``group_cols``.

    ``order_cols`` must make the order total (end with a unique key).  Work is spread
    over range partitions, so one huge group or a global order never lands in one
    task.  The only extra state is a table with one row per (partition, group
    segment), whose size is bounded by partitions + groups.
    """
    group_cols = list(group_cols)
    sort_exprs = [F.col(g).asc_nulls_first() for g in group_cols] + list(order_cols)
    ordered = (df.repartitionByRange(*sort_exprs)
                 .sortWithinPartitions(*sort_exprs)
                 .withColumn("_tw_id", F.monotonically_increasing_id()))
    # Fix partition contents and offsets before they are read twice.
    ordered = cut_lineage(ordered)
    ordered = (ordered.withColumn("_tw_part", F.shiftright("_tw_id", _LOCAL_BITS))
                      .withColumn("_tw_local",
                                  F.col("_tw_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    segments = (ordered.groupBy("_tw_part", *group_cols)
                       .agg(F.count(F.lit(1)).alias("_tw_n"),
                            F.min("_tw_local").alias("_tw_first")))
    before = Window.partitionBy(*group_cols).orderBy("_tw_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("_tw_before",
                                   F.coalesce(F.sum("_tw_n").over(before), F.lit(0)))
    seg = segments.select(F.col("_tw_part").alias("_tw_spart"),
                          *[F.col(g).alias(f"_tw_g{i}") for i, g in enumerate(group_cols)],
                          "_tw_before", "_tw_first")
    cond = [F.col("_tw_part") == F.col("_tw_spart")]
    cond += [F.col(g).eqNullSafe(F.col(f"_tw_g{i}")) for i, g in enumerate(group_cols)]
    joined = ordered.join(seg, cond, "inner")
    return joined.select(*[F.col(c) for c in df.columns],
                         (F.col("_tw_before") + F.col("_tw_local")
                          - F.col("_tw_first") + 1).alias(pos_col))
