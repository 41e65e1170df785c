"""Hooks for caller-supplied Python logic, all Arrow-batched.

These are the slow path: use them only where column expressions cannot say what
is needed.  Rows cross into Python workers in Arrow batches, never one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_batches(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                schema: str) -> DataFrame:
    """Run ``fn`` over each partition's rows as an iterator of pandas batches."""
    return df.mapInPandas(fn, schema)


def map_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
               schema: str) -> DataFrame:
    """Run ``fn`` over all rows of each key.  Aggregate first where possible so each
    group holds summaries (for example one row per URL), not raw events."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def partition_profile(df: DataFrame, measures: dict[str, str] | None = None) -> DataFrame:
    """Tag rows with their partition id and total each partition: rows plus the sum
    of each numeric column named in ``measures`` ({output: column})."""
    tagged = df.withColumn("partition_id", F.spark_partition_id())
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.sum(c).alias(name) for name, c in (measures or {}).items()]
    return tagged.groupBy("partition_id").agg(*aggs)


def foreach_partition_write(df: DataFrame, open_writer: Callable[[int], object]) -> None:
    """Send every row to an external writer, opening one connection per partition.

    ``open_writer(partition_id)`` returns an object with ``write(row_dict)`` and
    ``close()``; it is created on the executor, so connections are never shipped.
    """
    def send(rows):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        writer = open_writer(ctx.partitionId() if ctx else 0)
        try:
            for row in rows:
                writer.write(row.asDict())
        finally:
            writer.close()

    df.foreachPartition(send)
