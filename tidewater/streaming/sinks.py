"""Stream sinks that stay correct when a micro-batch is replayed.

* ``snapshot_sink``: each batch's full result (complete mode) goes to
  ``<out>/batch_id=<n>`` with overwrite, so a replayed batch rewrites its own folder.
* ``changelog_sink``: each batch's changed rows (update mode) go to
  ``<out>/batch_id=<n>``; the current table is the latest row per key across
  batches, computed by ``latest_from_changelog`` without rewriting old output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def _batch_dir(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/batch_id={batch_id}"


def batch_writer(out_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function writing (optionally transformed) batches by batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch) if transform is not None else batch
        result.write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))
    return write


def run_available(df: DataFrame, out_dir: str, checkpoint: str, mode: str = "update",
                  transform: Callable[[DataFrame], DataFrame] | None = None,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start ``df`` writing batch folders under ``out_dir``.

    Without ``processing_time`` it processes what is available and stops
    (``availableNow``); the checkpoint makes a later start resume where it stopped.
    """
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(out_dir, transform)))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def _struct(spark: SparkSession, schema) -> T.StructType:
    return spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema


def read_batches(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """All batch folders with a ``batch_id`` column."""
    schema = _struct(spark, schema)
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(out_dir)


def latest_snapshot(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The last batch's complete result."""
    batches = read_batches(spark, out_dir, schema)
    last = batches.select(F.max("batch_id")).scalar()
    return batches.filter(F.col("batch_id") == last).drop("batch_id")


def latest_from_changelog(spark: SparkSession, out_dir: str, schema,
                          keys: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Current table from an update-mode changelog: per key, its row from the latest
    batch that changed it (one map-side-combined aggregation).

    A batch has a key once, so values taken one by one belong together; numbers and times
    are then aggregated by hash, where a struct of them would have all rows sorted.  ``tasks``
    keeps short rows spread over that many tasks, as Spark merges partitions by their bytes
    and the memory of a task grows with its rows."""
    schema = _struct(spark, schema)
    batches = read_batches(spark, out_dir, schema)
    if tasks:
        batches = batches.repartition(tasks, *keys)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = batches.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])
    return latest.select(*schema.fieldNames())
