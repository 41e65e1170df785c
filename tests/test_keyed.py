import pytest
from pyspark.sql import functions as F

from tidewater.plans import keyed as K
from tests import keyed_replay as R
from tests.conftest import assert_same

CASES = [
    ("latest_value", K.latest_value_job, K.LATEST_VALUE_SQL),
    ("value_lookup", K.value_lookup_job, K.VALUE_LOOKUP_SQL),
    ("membership_check", K.membership_check_job, K.MEMBERSHIP_CHECK_SQL),
    ("counter_balance", K.counter_balance_job, K.COUNTER_BALANCE_SQL),
    ("set_membership", K.set_membership_job, K.SET_MEMBERSHIP_SQL),
    ("leaderboard_scores", K.leaderboard_scores_job, K.LEADERBOARD_SCORES_SQL),
    ("leaderboard_ranks", K.leaderboard_ranks_job, K.LEADERBOARD_RANKS_SQL),
    ("leaderboard_prune", K.leaderboard_prune_job, K.LEADERBOARD_PRUNE_SQL),
    ("leaderboard_score_band", K.leaderboard_score_band_job, K.LEADERBOARD_SCORE_BAND_SQL),
    ("ordered_history", K.ordered_history_job, K.ORDERED_HISTORY_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", FOLDERS)
def test_matches_sql(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), sql, root, ["commands"])


def _rows(spark, root):
    return [r.asDict() for r in K._commands(spark, root).collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_counters_match_replay(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {r.key: (r.balance, r.applied) for r in K.counter_balance_job(spark, root).collect()}
    assert got == R.counters(_rows(spark, root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_carts_match_replay(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {(r.key, r.field): r.value for r in K.cart_state_job(spark, root).collect()}
    assert got == R.carts(_rows(spark, root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_boards_match_replay(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {(r.board, r.member): r.score for r in K.leaderboard_scores_job(spark, root).collect()}
    want = R.boards(_rows(spark, root))
    assert got.keys() == want.keys()
    assert all((got[k] is None and want[k] is None) or abs(got[k] - want[k]) < 1e-6
               for k in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_trim_matches_replay(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {}
    for r in K.history_trim_job(spark, root).collect():
        got.setdefault(r.key, {})[r.pos] = r.value
    got = {k: [v[i] for i in range(len(v))] for k, v in got.items()}
    want = {k: v for k, v in R.lists(_rows(spark, root)).items() if v}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_cart_summary_agrees_with_state(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    state = R.carts(_rows(spark, root))
    for r in K.cart_summary_job(spark, root).collect():
        fields = {f: v for (k, f), v in state.items() if k == r.key and f is not None}
        assert dict(r.fields) == fields and r.n_fields == len(fields)
        assert r.has_probe == ("sku-00001" in fields)


def test_set_algebra_known_answer(spark):
    rows = [(1, "tags:a", "SADD", "x"), (2, "tags:a", "SADD", "y"), (3, "tags:a", "sadd", "z"),
            (4, "tags:b", "SADD", "y"), (5, "tags:b", "SADD", "w"), (6, "tags:a", "SREM", "z"),
            (7, "tags:c", "SADD", "q")]
    cmds = spark.createDataFrame(
        [(s, None, k, o, f, None, None) for s, k, o, f in rows],
        "seq bigint, ts timestamp, key string, op string, field string, value string, score double")
    got = sorted(tuple(r) for r in K.set_algebra(cmds).collect())
    assert got == sorted([("union", "x"), ("union", "y"), ("union", "w"), ("intersect", "y"),
                          ("a_minus_b", "x"), ("b_minus_a", "w")])


def _cmds(spark, rows):
    return spark.createDataFrame(
        [(s, None, k, o, f, v, sc) for s, k, o, f, v, sc in rows],
        "seq bigint, ts timestamp, key string, op string, field string, value string, score double")


def test_cart_edge_cases(spark):
    # Made-up hash writes: a rejected increment does not create the field.
    rows = [(1, "cart:1", "HINCRBY", "a", "x", None), (2, "cart:1", "HSETNX", "a", "7", None),
            (3, "cart:1", "HINCRBY", "a", "3", None), (4, "cart:1", "HSETNX", "a", "1", None),
            (5, "cart:1", "HSET", "b", "q", None), (6, "cart:1", "HINCRBY", "b", "2", None),
            (7, "cart:1", "hincrby", "c", "-4", None), (8, "cart:1", "HDEL", "d", None, None),
            (9, "cart:1", "HSET", "e", "5", None), (10, "cart:1", "HDEL", "e", None, None),
            (11, "cart:1", "HSETNX", "e", "6", None), (11, "cart:1", "HSETNX", "e", "6", None)]
    got = {(r.key, r.field): r.value for r in K.cart_state(_cmds(spark, rows)).collect()}
    assert got == {("cart:1", "a"): "10", ("cart:1", "b"): "q", ("cart:1", "c"): "-4",
                   ("cart:1", "e"): "6"}
    assert got == R.carts([dict(zip(["seq", "ts", "key", "op", "field", "value", "score"],
                                    (s, None, k, o, f, v, sc))) for s, k, o, f, v, sc in rows])


def test_counter_and_board_edge_cases(spark):
    rows = [(1, "cnt:a", "INCR", None, None, None), (2, "cnt:a", "SET", None, "n/a", None),
            (3, "cnt:a", "INCRBY", None, "+5", None), (3, "cnt:a", "INCRBY", None, "+5", None),
            (4, "cnt:b", "DECRBY", None, "x", None),
            (5, "board:z", "ZINCRBY", "m", None, 2.0), (6, "board:z", "ZREM", "m", None, None),
            (7, "board:z", "ZINCRBY", "m", None, 1.5), (8, "board:z", "ZADD", "n", None, 4.0),
            (9, "board:z", "zrem", "n", None, None)]
    got = {r.key: (r.balance, r.applied) for r in K.counter_balance(_cmds(spark, rows)).collect()}
    assert got == {"cnt:a": (6, 2), "cnt:b": (0, 0)}
    scores = {(r.board, r.member): r.score for r in K.leaderboard_scores(_cmds(spark, rows)).collect()}
    assert scores == {("board:z", "m"): 1.5}


@pytest.mark.parametrize("bits", [0, 3])
def test_small_blocks_give_the_same_state(spark, data_root, bits):
    commands = K._commands(spark, f"{data_root}/sf0.01")
    rows = _rows(spark, f"{data_root}/sf0.01")
    assert {r.key: (r.balance, r.applied) for r in K.counter_balance(commands, bits).collect()} == R.counters(rows)
    assert {(r.key, r.field): r.value for r in K.cart_state(commands, bits).collect()} == R.carts(rows)


def test_a_busy_key_is_spread_over_tasks(spark):
    # Made-up writes, 95 % of them to one key.
    keys = spark.range(40_000).select(F.struct(F.when(F.col("id") % 20 > 0, "cnt:busy").otherwise("cnt:calm").alias("key"))
                                      .alias("_k"), F.col("id").alias("seq"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        loads = sorted(r["count"] for r in K._in_blocks(keys, 6).groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(loads) == 4 and loads[-1] <= 2 * loads[1]
