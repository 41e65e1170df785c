"""Seeded samples: the same rows on any partitioning, the right sizes, and a fair chance for every row."""

from collections import Counter
from math import exp, sqrt

import pytest

from tidewater.operators.sampling import bernoulli_sample, sample_exact_with_replacement, sample_with_replacement
from tidewater.session import latest_run, new_run_dir, publish_run


@pytest.fixture(scope="module")
def rows(spark):
    """4,000 different rows, one row 6,000 times, and a row of nulls."""
    return spark.range(10000).selectExpr("if(id < 4000, id, -1) as a", "if(id % 2 = 0 and id < 4000, null, 'x') as b").unionByName(
        spark.sql("select cast(null as long) a, cast(null as string) b"))


def drawn(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("sample, argument", [(bernoulli_sample, 0.3), (sample_with_replacement, 1.0), (sample_exact_with_replacement, 700)])
def test_partitions_and_order_do_not_matter_but_the_seed_does(rows, sample, argument):
    one = drawn(sample(rows, argument, seed=3))
    assert one == drawn(sample(rows.repartition(7).orderBy("b", "a"), argument, seed=3)) != drawn(sample(rows, argument, seed=4))
    assert set(one) <= set(map(tuple, rows.distinct().collect()))


@pytest.mark.parametrize("mean", [0.2, 1.0, 45.0])
def test_draws_are_poisson_distributed(rows, mean):
    got = drawn(sample_with_replacement(rows, mean))
    n = 10001
    assert abs(sum(got.values()) - mean * n) <= 4 * sqrt(mean * n)
    assert abs(got[(-1, "x")] - mean * 6000) <= 4 * sqrt(mean * 6000)
    missing = exp(-mean)
    assert abs(1 - (len(got) - 1) / 4001 - missing) <= 4 * sqrt(missing * (1 - missing) / 4001) + 1e-9


def test_exact_draws_with_replacement(spark, rows):
    got = drawn(sample_exact_with_replacement(rows, 20000))
    assert sum(got.values()) == 20000 and abs(got[(-1, "x")] - 12000) < 300 and max(got[k] for k in got if k[0] != -1) < 15
    assert sample_exact_with_replacement(rows.limit(1), 9).count() == 9
    assert sample_exact_with_replacement(rows.limit(0), 9).count() == sample_with_replacement(rows.limit(0)).count() == 0


def test_few_draws_shuffle_no_row_that_was_not_drawn(rows, monkeypatch):
    few = sample_exact_with_replacement(rows, 700)
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 3
    want = drawn(few)
    monkeypatch.setattr("tidewater.operators.sampling.BUCKET_BITS", 4)      # more draws than buckets
    assert drawn(sample_exact_with_replacement(rows, 700)) == want


def test_readers_see_the_newest_complete_run(spark):
    folders = [new_run_dir(spark, "trial") for _ in range(3)]
    for k in (0, 1):
        spark.range(k + 1).write.parquet(folders[k])
        publish_run(spark, "trial", folders[k])
    assert latest_run(spark, "trial") == folders[1]
