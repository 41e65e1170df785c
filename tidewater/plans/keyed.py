"""Keyed-store state computed for all keys at once from the store's write log.

``commands`` rows are (seq, ts, key, op, field, value, score); the key prefix gives
the structure (``cnt:`` counters, ``kv:`` strings, ``cart:`` hashes, ``hist:``
lists, ``tags:`` sets, ``board:`` sorted sets).  Ops compare case-insensitively and
rows sharing a seq are one write delivered more than once.

Most structures reduce to "the last reset, then everything after it": one
map-side-combined aggregation finds each key's last reset, a join brings it back
to the writes (adaptive execution broadcasts it when small and splits hot keys
otherwise), and a second aggregation folds what follows.  Counters and carts, where
one key can take most writes, need no join: blocks of consecutive writes are summed
up first, then the few block summaries of each key are merged.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import integer_text
from tidewater.operators.ranking import positions, top_n_per_group
from tidewater.sources.tables import read_table

BLOCK_BITS = 16     # counters and carts are summed up over 2^16 consecutive seqs at a time


def _commands(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "commands")


def writes(commands: DataFrame, prefix: str, *, dedupe: bool = True) -> DataFrame:
    """Writes to keys with ``prefix``, op upper-cased, one row per seq."""
    w = (commands.filter(F.col("key").startswith(prefix))
                 .withColumn("op", F.upper("op")))
    return w.dropDuplicates(["seq"]) if dedupe else w


def _keyed(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_k``, a struct of the key columns.  Struct equality treats null fields as
    equal, so a null field is an ordinary key value, and grouping and joining on the
    one column lets the join reuse the aggregation's partitioning."""
    return df.withColumn("_k", F.struct(*keys))


def _after(events: DataFrame, resets: DataFrame) -> DataFrame:
    """Events (keyed by ``_k``) strictly after their key's reset seq (all events when
    there is none)."""
    joined = events.join(resets.select("_k", "_reset_seq"), "_k", "left")
    return joined.filter(F.col("_reset_seq").isNull() | (F.col("seq") > F.col("_reset_seq")))


def _in_blocks(events: DataFrame, bits: int) -> DataFrame:
    """Events with ``_block``, the run of 2^bits consecutive seqs they fall in; the
    events of one key and block share a task, and repeated deliveries meet there."""
    return events.withColumn("_block", F.shiftright("seq", bits)).repartition("_k", "_block")


def _with_last(rows: DataFrame, keys: list[str], reset) -> DataFrame:
    """Add ``_last``, the greatest ``reset`` among the rows with the same ``keys``."""
    return rows.withColumn("_last", F.max(reset).over(Window.partitionBy(*keys)))


def _since(place: str, last: str):
    """Whether ``place`` comes after the last reset, or there is none."""
    return F.col(last).isNull() | (F.col(place) > F.col(last))


# ------------------------------------------------------------------------- strings

def latest_value(commands: DataFrame) -> DataFrame:
    """Last SET value of every string key, with its seq."""
    sets = writes(commands, "kv:", dedupe=False).filter(F.col("op") == "SET")
    return sets.groupBy("key").agg(F.max_by("value", "seq").alias("value"),
                                   F.max("seq").alias("seq"))


def value_lookup(commands: DataFrame, wanted: DataFrame) -> DataFrame:
    """The last value of each distinct key in ``wanted`` (key), with found = false and a
    null value for keys never written."""
    known = latest_value(commands).select("key", "value", F.lit(True).alias("_known"))
    return (wanted.select("key").distinct().join(known, "key", "left")
            .select("key", F.coalesce("_known", F.lit(False)).alias("found"), "value"))


# ------------------------------------------------------------------------ counters

def counter_balance(commands: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Final value of every counter and its number of accepted writes.

    SET v resets; INCR/DECR add +-1; INCRBY/DECRBY add +-v.  A value that is not a
    signed decimal integer rejects the write.  Writes are summed up in blocks, so a
    busy counter is spread over as many tasks as it has blocks.
    """
    w = writes(commands, "cnt:", dedupe=False)
    v = integer_text("value")
    delta = (F.when(F.col("op") == "INCR", F.lit(1)).when(F.col("op") == "DECR", F.lit(-1))
              .when(F.col("op") == "INCRBY", v).when(F.col("op") == "DECRBY", -v))
    set_value = F.when(F.col("op") == "SET", v)
    # Numeric buffers keep the removal of repeated deliveries a hash aggregation.
    ev = (_in_blocks(w.select(F.struct("key").alias("_k"), "seq", set_value.alias("_set"), delta.alias("_delta")),
                     block_bits)
          .groupBy("_k", "_block", "seq").agg(F.max("_set").alias("_set"), F.max("_delta").alias("_delta")))
    ev = _with_last(ev, ["_k", "_block"], F.when(F.col("_set").isNotNull(), F.col("seq")))
    blocks = ev.groupBy("_k", "_block").agg(
        F.max("_last").alias("_reset_seq"),
        F.max(F.when(F.col("seq") == F.col("_last"), F.col("_set"))).alias("_set"),
        F.sum(F.when(_since("seq", "_last"), F.col("_delta"))).alias("_after"),
        F.count_if(F.col("_set").isNotNull() | F.col("_delta").isNotNull()).alias("_applied"))
    blocks = _with_last(blocks, ["_k"], F.when(F.col("_reset_seq").isNotNull(), F.col("_block")))
    counts = _since("_block", "_last") | (F.col("_block") == F.col("_last"))
    return blocks.groupBy("_k").agg(
        F.max(F.when(F.col("_block") == F.col("_last"), F.col("_set"))).alias("_set"),
        F.sum(F.when(counts, F.col("_after"))).alias("_after"), F.sum("_applied").alias("applied")).select(
        "_k.key", (F.coalesce("_set", F.lit(0)) + F.coalesce("_after", F.lit(0))).cast("long").alias("balance"), "applied")


# --------------------------------------------------------------------------- hashes

def cart_state(commands: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Current value of every cart field after HSET, HSETNX, HDEL and HINCRBY.

    The last HSET or HDEL of a field resets it (present with a value, or absent).
    After an absent reset the first HSETNX or HINCRBY creates the field; later
    HSETNX are ignored; every HINCRBY adds its integer to the integer value.
    Writes are summed up in blocks, as for counters.
    """
    # An HINCRBY with a non-integer argument is rejected and leaves the field as it was.
    inc = F.when(F.col("op") == "HINCRBY", integer_text("value"))
    w = _keyed(writes(commands, "cart:", dedupe=False), ["key", "field"]).select(
        "_k", "seq", "op", "value", inc.alias("_inc"))
    ev = _in_blocks(w, block_bits).dropDuplicates(["_k", "_block", "seq"])
    reset_seq = F.when(F.col("op").isin("HSET", "HDEL"), F.col("seq"))
    ev = _with_last(ev, ["_k", "_block"], reset_seq)
    creates = _since("seq", "_last") & ((F.col("op") == "HSETNX") | F.col("_inc").isNotNull())
    write = F.struct("seq", "op", "value")
    blocks = ev.groupBy("_k", "_block").agg(
        F.max(F.when(reset_seq.isNotNull(), write)).alias("_reset"), F.min(F.when(creates, write)).alias("_first"),
        F.sum(F.when(creates, F.col("_inc"))).alias("_inc"))
    blocks = _with_last(blocks, ["_k"], F.when(F.col("_reset").isNotNull(), F.col("_block")))
    counts = _since("_block", "_last") | (F.col("_block") == F.col("_last"))
    s = blocks.groupBy("_k").agg(
        F.max("_reset").alias("_reset"), F.min(F.when(counts, F.col("_first"))).alias("_first"),
        F.sum(F.when(counts, F.col("_inc"))).alias("_inc"))
    # The field's text before increments: from the reset, else from the HSETNX that created it.
    has_base = F.coalesce((F.col("_reset.op") == "HSET") | (F.col("_first.op") == "HSETNX"), F.lit(False))
    base = F.when(F.col("_reset.op") == "HSET", F.col("_reset.value")).when(has_base, F.col("_first.value"))
    number = F.when(has_base, integer_text(base)).otherwise(F.lit(0))
    value = F.when(F.col("_inc").isNotNull() & number.isNotNull(), (number + F.col("_inc")).cast("string")).otherwise(base)
    present = (F.col("_reset.op") == "HSET") | F.col("_first").isNotNull()
    return s.filter(present).select("_k.key", "_k.field", value.alias("value"))


def cart_summary(commands: DataFrame, probe: str = "sku-00001") -> DataFrame:
    """Per cart: field map, number of fields, total quantity and a probe lookup.

    A map cannot hold a null key, so writes without a field name are left out.
    """
    state = cart_state(commands).filter(F.col("field").isNotNull())
    return state.groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields"),
        F.count(F.lit(1)).alias("n_fields"),
        F.sum(integer_text("value")).cast("long").alias("qty"),
        F.max(F.col("field") == F.lit(probe)).alias("has_probe"),
        F.max(F.when(F.col("field") == F.lit(probe), F.col("value"))).alias("probe_value"))


# ---------------------------------------------------------------------------- lists

def _normalize_range(start: int, stop: int, length):
    """Zero-based inclusive [start, stop] with negatives from the end, as columns."""
    s = F.lit(start) if start >= 0 else length + F.lit(start)
    e = F.lit(stop) if stop >= 0 else length + F.lit(stop)
    return F.greatest(s, F.lit(0)), F.least(e, length - 1)


def ordered_history(commands: DataFrame, start: int = 0, stop: int = -1) -> DataFrame:
    """Per list key, the list built by LPUSH (head) and RPUSH (tail) in seq order.

    Head items sit in reverse push order, then tail items in push order, so the
    position is a distributed dense numbering over (is_tail, +-seq) per key.
    """
    pushes = writes(commands, "hist:").filter(F.col("op").isin("LPUSH", "RPUSH"))
    tail = F.col("op") == "RPUSH"
    keyed = pushes.select("key", "value", "seq", tail.alias("_tail"),
                          F.when(tail, F.col("seq")).otherwise(-F.col("seq")).alias("_o"))
    numbered = positions(keyed, [F.asc("_tail"), F.asc("_o")], group_cols=["key"], pos_col="_p")
    lengths = pushes.groupBy("key").agg(F.count(F.lit(1)).alias("len"))
    out = numbered.join(lengths, "key").withColumn("pos", F.col("_p") - 1)
    lo, hi = _normalize_range(start, stop, F.col("len"))
    return out.filter((F.col("pos") >= lo) & (F.col("pos") <= hi)).select(
        "key", F.col("pos").cast("long"), "value", F.col("len").cast("long"))


HISTORY_SCHEMA = "key string, pos bigint, value string"


def _apply_list_write(items, op, field, value):
    """Apply one list write to a deque in place (LPUSH, RPUSH, LPOP, RPOP, LREM)."""
    if op == "LPUSH":
        items.appendleft(value)
    elif op == "RPUSH":
        items.append(value)
    elif op == "LPOP":
        if items:
            items.popleft()
    elif op == "RPOP":
        if items:
            items.pop()
    elif op == "LREM":
        try:
            count = int(str(field).strip())
        except ValueError:
            return items
        hits = [i for i, x in enumerate(items) if x == value]
        if count > 0:
            hits = hits[:count]
        elif count < 0:
            hits = hits[count:]
        if hits:
            drop = set(hits)
            kept = [x for i, x in enumerate(items) if i not in drop]
            items.clear()
            items.extend(kept)
    return items


def _list_rows(key, items) -> pd.DataFrame:
    return pd.DataFrame({"key": pd.Series([key] * len(items), dtype=object),
                         "pos": pd.Series(range(len(items)), dtype="int64"),
                         "value": pd.Series(list(items), dtype=object)})


def _replay_sorted_lists(batches):
    """Replay list writes arriving sorted by (key, seq), one key after another.

    Only the current key's list is held; a repeated delivery (same seq as the row
    before) is skipped.
    """
    from collections import deque

    cur_key, last_seq, items = None, None, deque()
    for pdf in batches:
        for key, seq, op, field, value in pdf[["key", "seq", "op", "field", "value"]].itertuples(
                index=False):
            if key != cur_key:
                if cur_key is not None and items:
                    yield _list_rows(cur_key, items)
                cur_key, last_seq, items = key, None, deque()
            if seq == last_seq:
                continue
            last_seq = seq
            _apply_list_write(items, op, field, value)
    if cur_key is not None and items:
        yield _list_rows(cur_key, items)


def history_trim(commands: DataFrame) -> DataFrame:
    """Final list per key after pushes, pops from either end and LREM removals.

    Pops and removals depend on the list's exact state at each write, so each key's
    writes are replayed in seq order: rows are hash-partitioned by key and sorted
    within partitions, then streamed through a pandas iterator that holds only the
    current key's list (never a key's whole write log).
    """
    w = writes(commands, "hist:", dedupe=False).select("key", "seq", "op", "field", "value")
    ordered = w.repartition("key").sortWithinPartitions("key", "seq")
    return ordered.mapInPandas(_replay_sorted_lists, HISTORY_SCHEMA)


# ----------------------------------------------------------------------------- sets

def set_membership(commands: DataFrame) -> DataFrame:
    """Present members of every set key: those whose latest write is SADD."""
    w = writes(commands, "tags:", dedupe=False).filter(F.col("op").isin("SADD", "SREM"))
    last = w.groupBy("key", F.col("field").alias("member")).agg(
        F.max_by("op", "seq").alias("_last"))
    return last.filter(F.col("_last") == "SADD").select("key", "member")


def membership_check(commands: DataFrame, pairs: DataFrame) -> DataFrame:
    """Whether each distinct pair in ``pairs`` (key, member) is a member of its set now."""
    present = set_membership(commands).withColumn("_present", F.lit(True))
    return (pairs.select("key", "member").distinct().join(present, ["key", "member"], "left")
            .select("key", "member", F.coalesce("_present", F.lit(False)).alias("is_member")))


def set_algebra(commands: DataFrame, a: str | None = None, b: str | None = None) -> DataFrame:
    """Union, intersection and both differences of two set keys (default: the two
    largest sets, ties by key)."""
    members = set_membership(commands)
    spark = members.sparkSession
    if a is None or b is None:
        sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
        chosen = top_n_per_group(sizes.orderBy(F.desc("_n"), F.asc("key")).limit(2), [],
                                 [F.desc("_n"), F.asc("key")], 2)
        roles = chosen.select("key", F.when(F.col("rank") == 1, "a").otherwise("b").alias("_role"))
    else:
        roles = spark.createDataFrame([(a, "a"), (b, "b")], "key string, _role string")
    tagged = members.join(F.broadcast(roles), "key")
    flags = tagged.groupBy("member").agg(F.max(F.col("_role") == "a").alias("_in_a"),
                                         F.max(F.col("_role") == "b").alias("_in_b"))
    ops = F.array_compact(F.array(
        F.lit("union"),
        F.when(F.col("_in_a") & F.col("_in_b"), F.lit("intersect")),
        F.when(F.col("_in_a") & ~F.col("_in_b"), F.lit("a_minus_b")),
        F.when(F.col("_in_b") & ~F.col("_in_a"), F.lit("b_minus_a"))))
    return flags.select(F.explode(ops).alias("op"), "member")


# --------------------------------------------------------------------- sorted sets

# Sorted-set write kinds, as numbers so aggregation buffers stay fixed-width.
_ZADD, _ZREM, _ZINCRBY = 1, 2, 3


def leaderboard_scores(commands: DataFrame) -> DataFrame:
    """Score of every present board member after ZADD (set), ZINCRBY (add, absent
    counting 0) and ZREM (remove).

    The last reset (ZADD or ZREM) per member and the increments after it are found
    with hash aggregations over numeric buffers; repeated increments collapse in a
    (board, member, seq) aggregation before they are summed.
    """
    kind = (F.when(F.col("op") == "ZADD", F.lit(_ZADD)).when(F.col("op") == "ZREM", F.lit(_ZREM))
             .when(F.col("op") == "ZINCRBY", F.lit(_ZINCRBY)))
    w = (writes(commands, "board:", dedupe=False)
         .select(F.struct(F.col("key").alias("board"), F.col("field").alias("member")).alias("_k"),
                 "seq", kind.alias("_kind"), "score")
         .filter(F.col("_kind").isNotNull()))
    resets = w.filter(F.col("_kind") != _ZINCRBY).groupBy("_k").agg(
        F.max("seq").alias("_reset_seq"), F.max_by("_kind", "seq").alias("_reset_kind"),
        F.max_by("score", "seq").alias("_reset_score"))
    incs = (w.filter((F.col("_kind") == _ZINCRBY) & F.col("score").isNotNull())
             .groupBy("_k", "seq").agg(F.max("score").alias("score")))
    added = _after(incs, resets).groupBy("_k").agg(F.sum("score").alias("_inc"))
    s = resets.join(added, "_k", "full")
    present = (F.col("_reset_kind") == _ZADD) | F.col("_inc").isNotNull()
    base = F.when(F.col("_reset_kind") == _ZADD, F.col("_reset_score")).otherwise(F.lit(0.0))
    return s.filter(present).select("_k.board", "_k.member",
                                    (base + F.coalesce("_inc", F.lit(0.0))).alias("score"))


def leaderboard_ranks(commands: DataFrame, start: int = 0, stop: int = 5,
                      descending: bool = True) -> DataFrame:
    """Members at zero-based ranks [start, stop] (negatives from the end) per board,
    ordered by score in the given direction, equal scores by member."""
    scores = leaderboard_scores(commands)
    order = [F.desc_nulls_last("score") if descending else F.asc_nulls_last("score"), F.asc_nulls_last("member")]
    if start >= 0 and stop >= 0:
        ranked = top_n_per_group(scores, ["board"], order, stop + 1, rank_col="_p")
        ranked = ranked.withColumn("rank", F.col("_p") - 1).filter(F.col("rank") >= start)
    else:
        numbered = positions(scores, order, group_cols=["board"], pos_col="_p")
        sizes = scores.groupBy("board").agg(F.count(F.lit(1)).alias("_size"))
        ranked = numbered.join(sizes, "board").withColumn("rank", F.col("_p") - 1)
        lo, hi = _normalize_range(start, stop, F.col("_size"))
        ranked = ranked.filter((F.col("rank") >= lo) & (F.col("rank") <= hi))
    return ranked.select("board", F.col("rank").cast("int"), "member", "score")


def leaderboard_prune(commands: DataFrame, start: int = 0, stop: int = -11) -> DataFrame:
    """Boards after removing ascending ranks [start, stop]; defaults keep the top ten."""
    scores = leaderboard_scores(commands)
    numbered = positions(scores, [F.asc_nulls_last("score"), F.asc_nulls_last("member")], group_cols=["board"],
                         pos_col="_p")
    sizes = scores.groupBy("board").agg(F.count(F.lit(1)).alias("_size"))
    ranked = numbered.join(sizes, "board").withColumn("_r", F.col("_p") - 1)
    lo, hi = _normalize_range(start, stop, F.col("_size"))
    return ranked.filter(~((F.col("_r") >= lo) & (F.col("_r") <= hi))).select(
        "board", "member", "score")


def leaderboard_score_band(commands: DataFrame, lo: float = 100, hi: float = 500) -> DataFrame:
    """Members with lo <= score <= hi, the band count and the board size per board."""
    scores = leaderboard_scores(commands)
    in_band = F.col("score").between(F.lit(lo), F.lit(hi))
    sizes = scores.groupBy("board").agg(F.count_if(in_band).alias("in_band"),
                                        F.count(F.lit(1)).alias("board_size"))
    return scores.filter(in_band).join(sizes, "board").select(
        "board", "member", "score", "in_band", "board_size")


# ------------------------------------------------------------------------------ jobs

def latest_value_job(spark, root):
    return latest_value(_commands(spark, root))


def counter_balance_job(spark, root):
    return counter_balance(_commands(spark, root))


def cart_state_job(spark, root):
    return cart_state(_commands(spark, root))


def cart_summary_job(spark, root):
    return cart_summary(_commands(spark, root))


def ordered_history_job(spark, root):
    return ordered_history(_commands(spark, root))


def history_trim_job(spark, root):
    return history_trim(_commands(spark, root))


def value_lookup_job(spark, root):
    """Look up, for every cart, the string key of the same name."""
    commands = _commands(spark, root)
    carts = commands.filter(F.col("key").startswith("cart:"))
    return value_lookup(commands, carts.select(F.concat(F.lit("kv:"), F.expr("substring(key, 6)")).alias("key")))


def membership_check_job(spark, root):
    """Test every pair of set and member ever written, and each with a changed member."""
    commands = _commands(spark, root)
    written = commands.filter(F.col("key").startswith("tags:") & F.col("field").isNotNull())
    members = F.explode(F.array("field", F.concat("field", F.lit("~"))))
    return membership_check(commands, written.select("key", members.alias("member")))


def set_membership_job(spark, root):
    return set_membership(_commands(spark, root))


def set_algebra_job(spark, root):
    return set_algebra(_commands(spark, root))


def leaderboard_scores_job(spark, root):
    return leaderboard_scores(_commands(spark, root))


def leaderboard_ranks_job(spark, root):
    return leaderboard_ranks(_commands(spark, root))


def leaderboard_prune_job(spark, root):
    return leaderboard_prune(_commands(spark, root))


def leaderboard_score_band_job(spark, root):
    return leaderboard_score_band(_commands(spark, root))


# ------------------------------------ expected results as DuckDB SQL (for tests)

_INT_SQL = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"

LATEST_VALUE_SQL = """
SELECT key, arg_max_null(value, seq) AS value, max(seq) AS seq FROM commands
WHERE starts_with(key, 'kv:') AND upper(op) = 'SET' GROUP BY key
"""

VALUE_LOOKUP_SQL = f"""
WITH known AS ({LATEST_VALUE_SQL}),
wanted AS (SELECT DISTINCT 'kv:' || substr(key, 6) AS key FROM commands WHERE starts_with(key, 'cart:'))
SELECT w.key, k.key IS NOT NULL AS found, k.value FROM wanted w LEFT JOIN known k ON w.key = k.key
"""

COUNTER_BALANCE_SQL = f"""
WITH w AS (SELECT DISTINCT seq, key, upper(op) AS op, value FROM commands
           WHERE starts_with(key, 'cnt:')),
v AS (SELECT *, {_INT_SQL.format(c='value')} AS n FROM w),
e AS (SELECT *, op IN ('INCR', 'DECR') OR (op IN ('SET', 'INCRBY', 'DECRBY') AND n IS NOT NULL)
              AS ok FROM v),
r AS (SELECT *, max(CASE WHEN op = 'SET' AND ok THEN seq END) OVER (PARTITION BY key) AS last_set
      FROM e)
SELECT key,
  coalesce(max(CASE WHEN op = 'SET' AND ok AND seq = last_set THEN n END), 0)
  + coalesce(sum(CASE WHEN ok AND seq > coalesce(last_set, -1) THEN
        CASE op WHEN 'INCR' THEN 1 WHEN 'DECR' THEN -1 WHEN 'INCRBY' THEN n
                WHEN 'DECRBY' THEN -n END END), 0) AS balance,
  count(*) FILTER (WHERE ok) AS applied
FROM r GROUP BY key
"""

SET_MEMBERSHIP_SQL = """
SELECT key, field AS member FROM commands
WHERE starts_with(key, 'tags:') AND upper(op) IN ('SADD', 'SREM')
GROUP BY key, field HAVING upper(arg_max(op, seq)) = 'SADD'
"""

MEMBERSHIP_CHECK_SQL = f"""
WITH present AS ({SET_MEMBERSHIP_SQL}),
written AS (SELECT DISTINCT key, field FROM commands WHERE starts_with(key, 'tags:') AND field IS NOT NULL),
pairs AS (SELECT key, field AS member FROM written UNION SELECT key, field || '~' FROM written)
SELECT p.key, p.member, s.key IS NOT NULL AS is_member
FROM pairs p LEFT JOIN present s ON p.key = s.key AND p.member = s.member
"""

LEADERBOARD_SCORES_SQL = """
WITH w AS (SELECT DISTINCT seq, key AS board, field AS member, upper(op) AS op, score
           FROM commands WHERE starts_with(key, 'board:')),
r AS (SELECT *, max(CASE WHEN op IN ('ZADD', 'ZREM') THEN seq END)
                  OVER (PARTITION BY board, member) AS rs FROM w),
s AS (SELECT board, member,
        max(CASE WHEN seq = rs THEN op END) AS rop,
        max(CASE WHEN seq = rs THEN score END) AS rscore,
        sum(CASE WHEN op = 'ZINCRBY' AND score IS NOT NULL AND (rs IS NULL OR seq > rs)
                 THEN score END) AS inc
      FROM r GROUP BY board, member)
SELECT board, member,
       CASE WHEN rop = 'ZADD' THEN rscore ELSE 0.0 END + coalesce(inc, 0.0) AS score
FROM s WHERE rop = 'ZADD' OR inc IS NOT NULL
"""

LEADERBOARD_RANKS_SQL = f"""
WITH s AS ({LEADERBOARD_SCORES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY board ORDER BY score DESC, member) - 1 AS rank
      FROM s)
SELECT board, CAST(rank AS INTEGER) AS rank, member, score FROM r WHERE rank BETWEEN 0 AND 5
"""

LEADERBOARD_PRUNE_SQL = f"""
WITH s AS ({LEADERBOARD_SCORES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY board ORDER BY score, member) - 1 AS rank,
             count(*) OVER (PARTITION BY board) AS size FROM s)
SELECT board, member, score FROM r WHERE NOT (rank BETWEEN 0 AND size - 11)
"""

LEADERBOARD_SCORE_BAND_SQL = f"""
WITH s AS ({LEADERBOARD_SCORES_SQL}),
b AS (SELECT *, count(*) FILTER (WHERE score BETWEEN 100 AND 500) OVER (PARTITION BY board)
                  AS in_band,
             count(*) OVER (PARTITION BY board) AS board_size FROM s)
SELECT board, member, score, in_band, board_size FROM b WHERE score BETWEEN 100 AND 500
"""

ORDERED_HISTORY_SQL = """
WITH w AS (SELECT DISTINCT seq, key, upper(op) AS op, value FROM commands
           WHERE starts_with(key, 'hist:') AND upper(op) IN ('LPUSH', 'RPUSH')),
r AS (SELECT key, value,
             row_number() OVER (PARTITION BY key ORDER BY op = 'RPUSH',
                                CASE WHEN op = 'RPUSH' THEN seq ELSE -seq END) - 1 AS pos,
             count(*) OVER (PARTITION BY key) AS len FROM w)
SELECT key, pos, value, len FROM r
"""

LEADERBOARD_LIVE_SQL = f"""
SELECT rank, member, score FROM ({LEADERBOARD_RANKS_SQL}) WHERE board = 'board:arena'
"""
