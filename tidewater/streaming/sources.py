"""Stream sources.  File streams drive tests and replays; the topic and socket
sources give the same columns from a broker or a socket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import ensure_job_settings

MESSAGE_COLUMNS = ["topic", "partition", "offset", "key", "value", "ts"]


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in a folder: per micro-batch all new ones, or at most
    ``max_files_per_trigger``."""
    ensure_job_settings(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def topic_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str = "earliest") -> DataFrame:
    """Messages of every partition of ``topics`` from a Kafka broker, as (topic,
    partition, offset, key, value, ts).  Needs the Kafka connector on the classpath."""
    ensure_job_settings(spark)
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", starting_offsets).load())
    return raw.select("topic", "partition", "offset", "key", "value",
                      F.col("timestamp").alias("ts"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Unbounded text lines from a socket, in a ``value`` column."""
    ensure_job_settings(spark)
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
