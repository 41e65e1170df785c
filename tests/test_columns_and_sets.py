from pyspark.sql import functions as F

from tidewater.operators import relational as R


def test_column_jobs(spark):
    df = spark.createDataFrame([("ab", "x", None, 1.234), ("c", None, "z", 2.0)],
                               "w string, a string, b string, v double")
    keyed = R.key_by(df, F.length("w"), "len")
    assert [r.len for r in keyed.orderBy("w").collect()] == [2, 1]
    joined = df.select(F.concat("a", "b").alias("c"), F.concat_ws("-", "a", "b").alias("cw"))
    assert [tuple(r) for r in joined.collect()] == [(None, "x"), (None, "z")]
    assert [r.line for r in R.format_rows(df, "%s=%.1f", "w", "v").collect()] == ["ab=1.2", "c=2.0"]
    assert df.select(F.round("v", 2)).first()[0] == 1.23
    fixed = R.stamp_run_time(df, "2026-03-05 10:00:00").select("run_date").distinct().collect()
    assert [str(r.run_date) for r in fixed] == ["2026-03-05"]


def test_flattening(spark):
    nested = spark.createDataFrame([(["a b", "c"],), (["d"],)], "lines array<string>")
    assert sorted(r.token for r in R.flatten_tokens(nested, "lines").collect()) == ["a", "b", "c", "d"]
    kv = spark.createDataFrame([("k", "1 2"), ("j", "3")], "k string, v string")
    out = R.flat_map_values(kv, "k", F.split("v", " "))
    assert sorted(tuple(r) for r in out.collect()) == [("j", "3"), ("k", "1"), ("k", "2")]


def test_set_operations_and_counts(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (3,)], "x int")
    b = spark.createDataFrame([(2,), (4,)], "x int")
    assert sorted(r.x for r in a.unionByName(b).collect()) == [1, 2, 2, 2, 3, 4]
    assert sorted(r.x for r in a.unionByName(b).distinct().collect()) == [1, 2, 3, 4]
    assert [r.x for r in a.intersect(b).collect()] == [2]
    assert sorted(r.x for r in a.subtract(b).collect()) == [1, 3]
    counts = {r.x: r["count"] for r in R.count_by_value(a).collect()}
    assert counts == {1: 1, 2: 2, 3: 1}
    totals = a.agg(F.sum("x"), F.count(F.lit(1))).first()
    assert tuple(totals) == (8, 4)
    assert sorted(r.x for r in a.filter(F.col("x").between(2, 3)).collect()) == [2, 2, 3]
