"""Tables written between the steps of a job, so that a lost executor costs one step at most."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import checkpoint_dir, output_root


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = "_" + name
    return name


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the cluster's shared checkpoint folder."""
    root = checkpoint_dir(spark) or output_root(spark)
    return f"{root.rstrip('/')}/tidewater-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, row_group_bytes: int = 128 << 20) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back.

    Writers and readers hold a whole row group of a column in memory; choose fewer bytes for long rows.
    """
    path = shared_path(df.sparkSession, name)
    df.write.option("compression", "zstd").option("parquet.block.size", row_group_bytes).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Give Python workers 8 MB at a time in the jobs run inside, for rows that are long."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "8m")
    try:
        yield
    finally:
        spark.conf.set(name, before)
