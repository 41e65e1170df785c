import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidewater.plans.keyed import leaderboard_scores
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming import jobs as J
from tidewater.streaming import sinks as K
from tidewater.streaming.sources import file_stream
from tests.conftest import rows_of

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _messages(spark, rows):
    # Made-up topic messages for the test: (topic, partition, offset, text, seconds after T0).
    return spark.createDataFrame(
        [(t, p, o, None, v.encode(), T0 + dt.timedelta(seconds=s)) for t, p, o, v, s in rows],
        SCHEMAS["topic_messages"])


def _write_batches(spark, folder, batches):
    for rows in batches:
        _messages(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_windows_count_late_messages_once(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_batches(spark, src, [
        [("a", 0, 0, "x y", 1), ("a", 0, 1, "x", 12)],
        [("a", 0, 1, "x", 12), ("a", 1, 0, "y", 3)],          # redelivery, then a late message
        [("b", 0, 0, "x", 25)],
    ])
    stream = file_stream(spark, src, SCHEMAS["topic_messages"], 1)
    K.run_available(J.windowed_word_counts_stream(stream), out, ckpt).awaitTermination()
    schema = "window_start timestamp, window_end timestamp, word string, n bigint"
    got = K.latest_from_changelog(spark, out, schema, ["window_start", "window_end", "word"])
    w = lambda s: (T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + 10))
    want = spark.createDataFrame([(*w(0), "x", 1), (*w(0), "y", 2), (*w(10), "x", 1),
                                  (*w(20), "x", 1)], schema)
    assert rows_of(got) == rows_of(want)
    spread = K.latest_from_changelog(spark, out, schema, ["window_start", "window_end", "word"], tasks=3)
    assert rows_of(spread) == rows_of(want) and spread.rdd.getNumPartitions() == 3


def test_sliding_counts_come_from_panes_shuffled_once(spark):
    words = spark.range(3000).select(F.timestamp_seconds(F.col("id") * 7.3 - 9000).alias("ts"),     # over some hours, with gaps
                                     F.when(F.col("id") % 4 > 0, F.concat(F.lit("w"), F.col("id") % 3)).otherwise("").alias("word"))
    words = words.unionByName(words.limit(50)).unionByName(words.limit(50).withColumn("word", F.lit(None).cast("string")))
    count = lambda *window: words.groupBy(F.window("ts", *window).alias("w"), "word").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n")
    for size, slide in (("30 seconds", "10 seconds"), ("2 hours", "30 minutes"), ("1 minute", "1 minute")):
        panes = spark.createDataFrame(count(slide).collect(), count(slide).schema)
        got = J.sliding_word_counts(panes, size, slide)
        assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert rows_of(got) == rows_of(count(size, slide))
    assert J.sliding_word_counts(panes.limit(0), "30 seconds", "10 seconds").count() == 0
    with pytest.raises(ValueError):
        J.sliding_word_counts(panes, "25 seconds", "10 seconds")


def test_totals_resume_from_checkpoint(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_batches(spark, src, [[("a", 0, 0, "x y", 1)]])
    run = lambda: K.run_available(
        J.topic_word_counts_stream(file_stream(spark, src, SCHEMAS["topic_messages"], 1)), out,
        ckpt).awaitTermination()
    run()
    _write_batches(spark, src, [[("a", 0, 1, "x", 2), ("a", 0, 0, "x y", 1)]])
    run()
    got = {r.word: r.n for r in K.latest_from_changelog(spark, out, "word string, n bigint",
                                                         ["word"]).collect()}
    assert got == {"x": 2, "y": 1}


def test_partitioned_messages_are_stable_and_non_negative(spark):
    rows = spark.createDataFrame([(f"f{i % 7}", str(i)) for i in range(200)], "file string, v string")
    out = J.partitioned_messages(rows, "file", "v", 3)
    assert out.filter("partition < 0 OR partition > 2").count() == 0
    assert out.groupBy("key").agg(F.countDistinct("partition").alias("p")).filter("p > 1").count() == 0


def test_a_message_hours_late_counts_and_its_repeat_does_not(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_batches(spark, src, [
        [("a", 0, 0, "x", 20000)],
        [("a", 0, 1, "x y", 1)],                    # more than five hours late
        [("a", 0, 1, "x y", 1), ("a", 0, 2, "y", 20001)],
    ])
    stream = file_stream(spark, src, SCHEMAS["topic_messages"], 1)
    K.run_available(J.topic_word_counts_stream(stream), out, ckpt).awaitTermination()
    got = K.latest_from_changelog(spark, out, "word string, n bigint", ["word"])
    assert {r.word: r.n for r in got.collect()} == {"x": 2, "y": 2}


def test_live_board_skips_redelivered_writes_and_needs_its_state(spark, tmp_path):
    # Made-up score writes; the second batch delivers the first write again.
    board = lambda rows: spark.createDataFrame(
        [(s, "board:t", op, m, float(v)) for s, op, m, v in rows], "seq bigint, key string, op string, field string, score double")
    update = J.leaderboard_batch_update("board:t", str(tmp_path / "state"), str(tmp_path / "top"))
    update(board([(1, "ZINCRBY", "ann", 5)]), 0)
    update(board([(1, "ZINCRBY", "ann", 5), (2, "ZINCRBY", "ann", 1)]), 1)
    top = spark.read.parquet(str(tmp_path / "top" / "batch_id=1")).collect()
    assert [(r.member, r.score) for r in top] == [("ann", 6.0)]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        update(board([(3, "ZINCRBY", "ann", 1)]), 7)


def test_live_board_does_not_depend_on_the_order_of_arrival(spark, tmp_path):
    # Made-up score writes, dealt to batches at random.
    rng = random.Random(4)
    rows = [(seq, "board:t", rng.choice(["ZADD", "ZINCRBY", "zincrby", "ZREM"]), rng.choice("abcd"), float(rng.randint(1, 9))) for seq in range(80)]
    rows = rows + rows[:5]
    rng.shuffle(rows)
    schema = "seq bigint, key string, op string, field string, score double"
    update = J.leaderboard_batch_update("board:t", str(tmp_path / "state"), str(tmp_path / "top"))
    for batch in range(3):
        update(spark.createDataFrame(rows[batch::3], schema), batch)
    top = spark.read.parquet(str(tmp_path / "top" / "batch_id=2")).collect()
    want = leaderboard_scores(spark.createDataFrame([(s, k, op.upper(), *r) for s, k, op, *r in rows], schema)).collect()
    assert {(r.member, r.score) for r in top} == {(r.member, r.score) for r in want}
    assert spark.read.parquet(str(tmp_path / "state" / "batch_id=2")).count() < 40


def test_state_of_windows_shrinks_once_they_close(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    hours = 3600
    _write_batches(spark, src, [[("a", 0, k, "x", k) for k in range(50)], [("a", 0, 50, "x", 9 * hours)],
                                [("a", 0, 51, "x", 18 * hours), ("a", 0, 51, "x", 18 * hours)]])
    query = K.run_available(J.windowed_word_counts_stream(file_stream(spark, src, SCHEMAS["topic_messages"], 1)), out, ckpt)
    query.awaitTermination()
    held = [max(s.numRowsTotal for s in p.stateOperators) for p in query.recentProgress if p.stateOperators]
    assert max(held) >= 50 and held[-1] <= 3
    counts = K.latest_from_changelog(spark, out, "window_start timestamp, window_end timestamp, word string, n bigint", ["window_start", "word"])
    assert counts.agg(F.sum("n")).first()[0] == 52
