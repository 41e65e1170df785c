"""Work-queue status from the queue's event log.

``task_log`` rows are (seq, ts, task_id, event, worker) with events queued, taken,
failed and done; rows sharing a seq are one event delivered more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

# Event name -> state after it.  A failure returns the task to the queue.
STATE_AFTER = {"queued": "pending", "failed": "pending", "taken": "in_flight", "done": "done"}


def task_status(task_log: DataFrame) -> DataFrame:
    """Each task's state after its last event, its takes, failures and last worker.

    Repeated deliveries are removed by (task_id, seq) first, a shuffle on a
    well-spread key, then one map-side-combined aggregation per task.
    """
    events = task_log.dropDuplicates(["task_id", "seq"])
    last = F.max_by("event", "seq")
    state = F.create_map(*[F.lit(x) for kv in STATE_AFTER.items() for x in kv])
    agg = events.groupBy("task_id").agg(
        last.alias("_last"),
        F.count_if(F.col("event") == "taken").alias("attempts"),
        F.count_if(F.col("event") == "failed").alias("retries"),
        F.max_by("worker", F.when(F.col("worker").isNotNull(), F.col("seq"))).alias("last_worker"))
    return agg.select("task_id", state[F.col("_last")].alias("state"), "attempts", "retries",
                      "last_worker")


def task_status_job(spark: SparkSession, root: str) -> DataFrame:
    return task_status(read_table(spark, root, "task_log"))


TASK_STATUS_SQL = """
WITH e AS (SELECT DISTINCT seq, task_id, event, worker FROM task_log)
SELECT task_id,
       CASE arg_max(event, seq) WHEN 'queued' THEN 'pending' WHEN 'failed' THEN 'pending'
            WHEN 'taken' THEN 'in_flight' WHEN 'done' THEN 'done' END AS state,
       count(*) FILTER (WHERE event = 'taken') AS attempts,
       count(*) FILTER (WHERE event = 'failed') AS retries,
       arg_max(worker, seq) FILTER (WHERE worker IS NOT NULL) AS last_worker
FROM e GROUP BY task_id
"""
