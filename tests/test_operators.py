from collections import Counter

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators import custom, relational
from tidewater.operators.joins import cogroup
from tidewater.operators.ranking import positions, top_n_per_group
from tidewater.plans import text, weblog
from tests.conftest import rows_of


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5)),
                min_size=0, max_size=60))
def test_positions_match_sorted_numbering(spark, rows):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)],
                               "g string, v int, id int")
    got = {r.id: r.rank for r in positions(df, [F.desc("v"), F.asc("id")],
                                           group_cols=["g"]).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        members = sorted([(-v, i) for i, (gg, v) in enumerate(rows) if gg == g])
        for pos, (_, i) in enumerate(members, start=1):
            want[i] = pos
    assert got == want


def test_positions_without_groups_span_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    ranked = positions(df, [F.asc("v")])
    assert ranked.filter(F.col("rank") != F.col("v") + 1).count() == 0


def test_top_n_never_adds_rows_on_ties(spark):
    df = spark.createDataFrame([("h", "u1", 5), ("h", "u2", 5), ("h", "u3", 5), ("h", "u4", 5),
                                ("k", "u1", 1)], "host string, url string, hits int")
    out = top_n_per_group(df, ["host"], [F.desc("hits"), F.asc("url")], 3)
    assert sorted((r.host, r.url, r["rank"]) for r in out.collect()) == [
        ("h", "u1", 1), ("h", "u2", 2), ("h", "u3", 3), ("k", "u1", 1)]


def test_cogroup_gives_empty_lists(spark):
    a = spark.createDataFrame([(1, "x"), (1, "w"), (None, "n"), (2, None)], "k bigint, v string")
    b = spark.createDataFrame([(1, "one"), (3, "three")], "k bigint, v string")
    got = {r.k: (r.left, r.right) for r in cogroup(a, b, "k", "v", "v").collect()}
    assert got == {1: (["w", "x"], ["one"]), None: (["n"], []), 2: ([], []), 3: ([], ["three"])}


def test_two_level_aggregate_seeds_per_bucket(spark):
    # Values in two buckets: max per bucket seeded by 3, then summed (plus the seed once).
    df = spark.createDataFrame([(1, 0), (2, 0), (5, 1), (1, 1)], "v int, b int")
    assert relational.two_level_aggregate(df, "v", "b", 3).first()[0] == 3 + 5 + 3
    keyed = spark.createDataFrame([("a", 1, 0), ("a", 4, 1), ("b", 1, 0)], "k string, v int, b int")
    got = {r.k: r.result for r in relational.two_level_aggregate(keyed, "v", "b", 2, ["k"]).collect()}
    assert got == {"a": 2 + 4, "b": 2}


def test_combine_and_fold(spark):
    df = spark.createDataFrame([("a", 1, 0, 2), ("a", 2, 1, 1), ("a", 3, 1, 0), ("b", None, 0, 0)],
                               "k string, v int, b int, o int")
    got = {r.k: r.result for r in relational.combine_seeded(df, "k", "v", "b", 10).collect()}
    assert got == {"a": 1 + 10 + 5 + 10, "b": 10}
    folded = {r.k: r.folded for r in relational.fold_strings(
        df.withColumn("s", F.col("v").cast("string")), "k", "s", "o", "-").collect()}
    assert folded == {"a": "3-2-1", "b": ""}


def test_dedupe_collect_map_and_zip(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", 5, "z")],
                               "k string, n int, v string")
    got = {r.k: (r.n, r.v) for r in relational.dedupe_by_key(df, ["k"], [F.col("n")]).collect()}
    assert got == {"a": (1, "y"), "b": (5, "z")}
    m = relational.collect_map(df.filter("n <> 2"), "k", "v").first()[0]
    assert m == {"a": "y", "b": "z"}
    left = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "o int, s string")
    right = spark.createDataFrame([(10, "x"), (20, "y")], "o int, s string")
    z = relational.zip_by_position(left, right, [F.asc("o")], [F.asc("o")])
    assert sorted((r.pos, r.left_s, r.right_s) for r in z.collect()) == [(1, "a", "x"), (2, "b", "y")]


def test_observed_totals_ride_on_the_action(spark):
    df = spark.range(10)
    tagged, obs = relational.observed_totals(df, "t", total=F.sum("id"), rows=F.count(F.lit(1)))
    tagged.write.format("noop").mode("overwrite").save()
    assert obs.get == {"total": 45, "rows": 10}


def test_hooks(spark, tmp_path):
    df = spark.range(0, 100, numPartitions=4).withColumn("g", F.col("id") % 3)

    def double(batches):
        for pdf in batches:
            yield pdf.assign(id=pdf["id"] * 2)

    assert custom.map_batches(df, double, "id bigint, g bigint").agg(F.sum("id")).first()[0] == 9900

    def count_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"g": [pdf["g"].iloc[0]], "n": [len(pdf)]})

    got = {r.g: r.n for r in custom.map_groups(df, ["g"], count_group, "g bigint, n bigint").collect()}
    assert got == {0: 34, 1: 33, 2: 33}
    prof = custom.partition_profile(df, {"total": "id"})
    assert prof.agg(F.sum("rows"), F.sum("total")).first() == (100, 4950)


def test_foreach_partition_opens_one_writer_per_partition(spark, tmp_path):
    folder = str(tmp_path / "sink")

    class Writer:
        def __init__(self, pid):
            import os
            os.makedirs(folder, exist_ok=True)
            self.f = open(f"{folder}/{pid}.txt", "w")

        def write(self, row):
            self.f.write(f"{row['id']}\n")

        def close(self):
            self.f.close()

    custom.foreach_partition_write(spark.range(0, 50, numPartitions=5), Writer)
    import os
    files = sorted(os.listdir(folder))
    assert len(files) == 5
    ids = Counter(int(x) for f in files for x in open(f"{folder}/{f}").read().split())
    assert ids == Counter(range(50))


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, data_root, parts):
    root = f"{data_root}/sf0.01"
    base_top = rows_of(weblog.top_urls_per_host_job(spark, root))
    base_wc = rows_of(text.word_count_job(spark, root))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        log = spark.read.parquet(f"{root}/access_log.parquet").repartition(parts)
        assert rows_of(weblog.top_urls_per_host(log)) == base_top
        lines = spark.read.parquet(f"{root}/text_lines.parquet").repartition(parts)
        assert rows_of(text.word_count(lines)) == base_wc
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
