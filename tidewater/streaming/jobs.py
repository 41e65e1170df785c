"""Stream analyses.  Each ``*_stream`` function turns a streaming DataFrame into
the streaming result; the batch tokenizer, URL host and range join are shared
with the batch jobs, so a stream and its batch counterpart agree row for row.

Stateful results run in update mode into a changelog (see ``sinks``), which
keeps per-batch output proportional to what changed; the full-table mode is
used only where every key must be emitted each batch.  Event-time windows are
bounded by a watermark, and so is the memory of messages seen there; running totals
remember all message keys, so none is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.functions.columns import ipv4_number, packed_time, url_host, word_tokens
from tidewater.operators.joins import broadcast_if_small
from tidewater.operators.range_join import interval_buckets
from tidewater.plans.keyed import leaderboard_ranks
from tidewater.plans.text import word_counts

MESSAGE_KEY = ["topic", "partition", "offset"]
BOARD_WRITE = ["seq", "key", "op", "field", "score"]


def messages_once(messages: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once, however late it or its repeat arrives.

    The state holds the key of every message seen, so long streams want a state store
    on disk (RocksDB)."""
    return messages.dropDuplicates(MESSAGE_KEY)


def message_text(messages: DataFrame) -> DataFrame:
    """Decoded messages: (topic, partition, offset, key, text, ts)."""
    return messages.select("topic", "partition", "offset",
                           F.col("key").cast("string").alias("key"),
                           F.col("value").cast("string").alias("text"), "ts")


def running_word_counts_stream(lines: DataFrame, column: str = "value") -> DataFrame:
    """Word totals since the start (tokens as in the batch word count)."""
    return word_counts(lines, column)


def topic_word_counts_stream(messages: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Running word totals over the chosen topics, each message counted once."""
    msgs = messages if topics is None else messages.filter(F.col("topic").isin(*topics))
    text = message_text(messages_once(msgs))
    return text.select(F.explode(word_tokens("text")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))


def windowed_word_counts_stream(messages: DataFrame, size: str = "10 seconds",
                                slide: str | None = None, delay: str = "2 hours") -> DataFrame:
    """Word counts per event-time window of message time (tumbling when ``slide`` is
    None), each message once; state older than the watermark is dropped.

    A message later than ``delay`` is left out.  Its repeats carry the same time, so keys need
    remembering for no longer than windows."""
    once = messages.withWatermark("ts", delay).dropDuplicatesWithinWatermark(MESSAGE_KEY)
    text = message_text(once)
    words = text.select("ts", F.explode(word_tokens("text")).alias("word"))
    win = F.window("ts", size, slide) if slide else F.window("ts", size)
    counts = words.groupBy(win.alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "word", "n")


def sliding_word_counts(panes: DataFrame, size: str, slide: str) -> DataFrame:
    """Word counts per sliding window, from those of tumbling windows one ``slide`` long.

    ``size`` must be a multiple of ``slide``.  All that an hour's windows need of a word meets
    in one task and becomes windows there, so a count is shuffled once and not once per window.
    As many more tasks share the work as windows overlap, since each count grows to so many there.
    """
    overlap, rest = divmod(pd.Timedelta(size), pd.Timedelta(slide))
    if rest:
        raise ValueError("size must be a multiple of slide")
    tasks = overlap * int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hour = lambda time: F.floor(F.unix_seconds(time) / 3600)
    first = F.expr(f"window_start - INTERVAL '{size}' + INTERVAL '{slide}'")
    hours = F.explode(F.sequence(hour(first), hour("window_start")))
    starts = F.explode(F.sequence(first, "window_start", F.expr(f"INTERVAL '{slide}'")))
    windows = (panes.select(hours.alias("hour"), "window_start", "word", "n").repartition(tasks, "hour", "word")
               .select("hour", starts.alias("window_start"), "word", "n").where(hour("window_start") == F.col("hour")))
    counts = windows.groupBy("hour", "window_start", "word").agg(F.sum("n").alias("n"))
    return counts.select("window_start", F.expr(f"window_start + INTERVAL '{size}'").alias("window_end"), "word", "n")


def host_hits_stream(log: DataFrame) -> DataFrame:
    """Running hits per URL, labelled with its host."""
    counts = log.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return counts.select(url_host("url").alias("host"), "url", "hits")


def region_hits_stream(log: DataFrame, ranges: DataFrame, bits: int = 16) -> DataFrame:
    """Running requests per province: a stream-static bucketed range join against the
    (broadcast) range table, misses labelled 'unknown'."""
    buckets = broadcast_if_small(interval_buckets(ranges.filter(F.col("lo") <= F.col("hi"))
                                                  .select("lo", "hi", "province"), bits=bits))
    pts = log.select(ipv4_number("client_ip").alias("ip_num")).withColumn(
        "_pbucket", F.shiftright("ip_num", bits))
    cond = ((pts["_pbucket"] == buckets["_bucket"]) & (pts["ip_num"] >= buckets["lo"])
            & (pts["ip_num"] <= buckets["hi"]))
    joined = pts.join(buckets, cond, "left")
    return (joined.select(F.coalesce("province", F.lit("unknown")).alias("province"))
                  .groupBy("province").agg(F.count(F.lit(1)).alias("counts")))


def partitioned_messages(rows: DataFrame, key: str, value: str, partitions: int = 3) -> DataFrame:
    """Rows as string messages routed by key: partition = pmod(hash(key), p), never
    negative and equal for equal keys."""
    return rows.select(F.col(key).cast("string").alias("key"),
                       F.col(value).cast("string").alias("value"),
                       F.pmod(F.hash(F.col(key)), F.lit(partitions)).cast("int").alias("partition"))


def publish_to_topic(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Start publishing (key, value, partition) rows to a Kafka topic."""
    return (messages.withColumn("topic", F.lit(topic)).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint).start())


# ----------------------------------------------------------- caller-defined state

KEYED_STATE_OUTPUT = "topic string, partition int, messages bigint, last_offset bigint, words bigint"
KEYED_STATE_SCHEMA = "messages bigint, last_offset bigint, words bigint"


def message_totals_state(key: tuple, batches: Iterator[pd.DataFrame],
                         state: GroupState) -> Iterator[pd.DataFrame]:
    """Example state function: per topic and partition, messages seen, the highest offset
    and words so far, updated from each batch's new messages and the previous state."""
    messages, last_offset, words = state.get if state.exists else (0, -1, 0)
    for pdf in batches:
        messages += len(pdf)
        if len(pdf):
            last_offset = max(last_offset, int(pdf["offset"].max()))
        words += int(pdf["n_words"].sum())
    state.update((messages, last_offset, words))
    yield pd.DataFrame({"topic": [key[0]], "partition": [key[1]], "messages": [messages],
                        "last_offset": [last_offset], "words": [words]})


def topic_totals(partitions: DataFrame) -> DataFrame:
    """Totals per topic from those of its partitions."""
    return partitions.groupBy("topic").agg(F.sum("messages").alias("messages"), F.max("last_offset").alias("last_offset"),
                                           F.sum("words").alias("words"))


def keyed_state_stream(messages: DataFrame, key_cols: list[str],
                       fn: Callable = message_totals_state,
                       output_schema: str = KEYED_STATE_OUTPUT,
                       state_schema: str = KEYED_STATE_SCHEMA) -> DataFrame:
    """Run a caller-defined state function per key over each batch's new rows.

    Only keys with new rows are called; the state lives in the stream checkpoint.
    """
    text = message_text(messages_once(messages)).withColumn(
        "n_words", F.size(word_tokens("text")).cast("long"))
    return text.groupBy(*key_cols).applyInPandasWithState(
        fn, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout)


# ------------------------------------------------------------ live location board

def latest_events_stream(presence: DataFrame) -> DataFrame:
    """Each phone's latest event so far: phone, station, since and whether it entered.

    At equal times an enter is later than a leave, and of two enters the one with the
    larger station, so neither the order of arrival nor repeats matter.  The state is one
    event per phone.
    """
    event = F.struct("ts", (F.col("flag") == 1).alias("entered"), "station")
    latest = presence.where("flag is not null").groupBy("phone").agg(F.max(event).alias("e"))
    return latest.select("phone", "e.station", packed_time("e.ts").alias("since"), "e.entered")


def phones_present(latest_events: DataFrame) -> DataFrame:
    """The board: phones whose latest event is an enter, with the station and since when."""
    return latest_events.where("entered").select("phone", "station", "since")


# ----------------------------------------------------------- live leaderboard

def effective_writes(commands: DataFrame) -> DataFrame:
    """The sorted-set writes that can still matter: each member's last reset and the increments after it.

    Leaving out the others changes no score, now or after any further writes, in whatever
    order those arrive.  Repeated deliveries collapse.
    """
    writes = commands.select(*BOARD_WRITE).dropDuplicates(["seq"]).withColumn("_member", F.struct("key", "field"))
    reset = F.max(F.when(F.upper("op").isin("ZADD", "ZREM"), F.col("seq")))
    resets = writes.groupBy("_member").agg(reset.alias("_reset"))
    return writes.join(resets, "_member").where(F.col("_reset").isNull() | (F.col("seq") >= F.col("_reset"))).select(*BOARD_WRITE)


def leaderboard_batch_update(board: str, state_dir: str, top_dir: str, k: int = 6):
    """foreachBatch function keeping a board's effective writes and its top ``k``.

    The writes kept after batch n are those of batch n-1 and of the batch itself, without
    what they make void, in a folder for batch n; so a replayed batch writes the same
    folder again, and the order in which writes arrive does not matter.  The top ``k`` is
    refreshed after every batch.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.where(F.col("key") == board).select(*BOARD_WRITE)
        if batch_id:
            new = new.unionByName(spark.read.schema(new.schema).parquet(f"{state_dir}/batch_id={batch_id - 1}"))
        effective_writes(new).write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}")
        kept = spark.read.schema(new.schema).parquet(f"{state_dir}/batch_id={batch_id}")
        (leaderboard_ranks(kept, 0, k - 1).select("rank", "member", "score")
         .write.mode("overwrite").parquet(f"{top_dir}/batch_id={batch_id}"))
    return update


# ------------------------------------ expected results as DuckDB SQL (for tests)
# Final tables of the streams, stated over the whole input tables.

_MESSAGES_ONCE_SQL = """
SELECT DISTINCT topic, "partition", "offset", CAST(ts AS TIMESTAMP) AS ts,
       decode(value) AS text, CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key
FROM topic_messages
"""

_MESSAGE_TOKENS_SQL = f"""
SELECT ts, unnest(CASE WHEN text = '' THEN [''::VARCHAR]
                       WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(text, ' '), ' ') END) AS word
FROM ({_MESSAGES_ONCE_SQL})
"""

TOPIC_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM ({_MESSAGE_TOKENS_SQL}) GROUP BY word
"""

TUMBLING_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 10 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS window_end,
       word, count(*) AS n
FROM ({_MESSAGE_TOKENS_SQL}) GROUP BY 1, 2, 3
"""

SLIDING_COUNTS_SQL = f"""
WITH t AS ({_MESSAGE_TOKENS_SQL}),
w AS (SELECT time_bucket(INTERVAL 10 SECOND, ts) - k * INTERVAL 10 SECOND AS window_start, word
      FROM t, range(0, 3) r(k))
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, word, count(*) AS n
FROM w GROUP BY 1, 2, 3
"""

TOPIC_INGEST_SQL = f"""
SELECT topic, "partition", "offset", key, text, ts FROM ({_MESSAGES_ONCE_SQL})
"""
