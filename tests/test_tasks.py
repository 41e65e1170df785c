import pytest

from tidewater.plans import tasks as T
from tests.conftest import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same(T.task_status_job(spark, root), T.TASK_STATUS_SQL, root, ["task_log"])


def test_failure_returns_task_to_queue(spark):
    rows = [(1, "t1", "queued", None), (2, "t1", "taken", "w1"), (3, "t1", "failed", "w1"),
            (3, "t1", "failed", "w1"), (4, "t2", "queued", None), (5, "t2", "taken", "w2"),
            (6, "t2", "done", "w2"), (7, "t3", "queued", None)]
    log = spark.createDataFrame(rows, "seq bigint, task_id string, event string, worker string")
    got = {r.task_id: tuple(r)[1:] for r in T.task_status(log).collect()}
    assert got == {"t1": ("pending", 1, 1, "w1"), "t2": ("done", 1, 0, "w2"),
                   "t3": ("pending", 0, 0, None)}
