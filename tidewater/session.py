"""Session helpers: building a session, finding shared scratch space and cutting lineage."""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a job relies on; applied by build_session and by ensure_job_settings.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

OUTPUT_DIR_CONF = "tidewater.output.dir"


def build_session(master: str = "local[*]", app_name: str = "tidewater",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def ensure_job_settings(spark: SparkSession) -> None:
    """Pin the session time zone to UTC and enable adaptive execution.

    Packed ``yyyyMMddHHmmss`` times are defined in UTC and streaming watermarks need
    ``timestamp`` (not ``timestamp_ntz``) columns, so every job calls this first.
    """
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs that must write create their own run folders.

    Taken from ``tidewater.output.dir``, else the checkpoint folder, else the SQL
    warehouse folder -- all shared locations on a cluster.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or checkpoint_dir(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of one job; nothing is ever written over."""
    return f"{output_root(spark)}/tidewater-runs/{job}-{uuid.uuid4().hex[:12]}"


def _finished_runs(spark: SparkSession, job: str) -> str:
    return f"{output_root(spark)}/tidewater-runs/{job}-finished"


def publish_run(spark: SparkSession, job: str, out_dir: str) -> None:
    """Make ``out_dir`` the job's current output, once it is complete.

    Readers that ask ``latest_run`` see this run from now on; earlier folders stay as they are.
    """
    (spark.range(1).select(F.lit(out_dir).alias("folder"), F.lit(time.time_ns()).alias("finished"))
     .coalesce(1).write.mode("append").parquet(_finished_runs(spark, job)))


def latest_run(spark: SparkSession, job: str) -> str:
    """The folder of the job's newest complete run."""
    runs = spark.read.schema("folder string, finished long").parquet(_finished_runs(spark, job))
    return runs.agg(F.max_by("folder", "finished")).first()[0]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so later stages read fixed partitions.

    Uses a reliable checkpoint in the shared checkpoint folder when one is set, so
    the result survives the loss of executors; otherwise persists to memory and disk,
    where a lost block is recomputed from the same deterministic plan.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    persisted.count()
    return persisted
