import random

import pytest

from tidewater.operators.range_join import range_join
from tidewater.plans import geo as G
from tests.conftest import assert_same, rows_of

CASES = [
    ("ip_geo_enrich", G.ip_geo_enrich_job, G.IP_GEO_ENRICH_SQL),
    ("region_hits", G.region_hits_job, G.REGION_HITS_SQL),
    ("province_top_urls", G.province_top_urls_job, G.PROVINCE_TOP_URLS_SQL),
    ("province_unique_visitors", G.province_unique_visitors_job, G.PROVINCE_UNIQUE_VISITORS_SQL),
    ("ip_ranges_validate", G.ip_ranges_validate_job, G.IP_RANGES_VALIDATE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), sql, root, ["access_log", "ip_ranges"])


def test_range_join_equals_naive_join(spark):
    ranges = spark.createDataFrame(
        [(0, 0, "a"), (1, 70000, "b"), (70001, 70001, "c"), (200000, 300000, "d"),
         (5, 1, "inverted")], "lo bigint, hi bigint, label string")
    points = spark.createDataFrame([(p,) for p in [0, 1, 2, 65535, 65536, 70000, 70001, 70002,
                                                  199999, 200000, 250000, 300000, 300001, None]],
                                   "p bigint")
    got = range_join(points, ranges, "p", bits=4).select("p", "label")
    naive = points.join(ranges.filter("lo <= hi"),
                        (points.p >= ranges.lo) & (points.p <= ranges.hi), "left").select("p", "label")
    assert rows_of(got) == rows_of(naive)


def test_range_join_plans_a_hash_join(spark):
    ranges = spark.createDataFrame([(1, 10, "a")], "lo bigint, hi bigint, label string")
    points = spark.createDataFrame([(3,)], "p bigint")
    plan = range_join(points, ranges, "p")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_overlap_fails_the_run(spark):
    log = spark.createDataFrame([("t", "1.2.3.4", "v", "u")],
                                "ts string, client_ip string, visitor_id string, url string")
    ranges = spark.createDataFrame([("a", 1, 10, "p"), ("b", 10, 20, "q")],
                                   "start_ip string, lo bigint, hi bigint, province string")
    with pytest.raises(G.OverlappingRangesError):
        G.ip_geo_enrich(log, ranges)


def test_overlaps_equal_all_pairs(spark):
    rng = random.Random(5)
    rows = [(f"r{i}", lo, lo + rng.choice([0, 3, 40_000, 200_000]) - rng.choice([0, 0, 5]))
            for i, lo in enumerate(rng.choices(range(0, 30_000_000, 1_000), k=300))]
    ranges = spark.createDataFrame(rows + rows[:5], "start_ip string, lo bigint, hi bigint")
    valid = [r for r in rows if r[1] <= r[2]]
    pairs = {(a, b) for a, lo, hi in valid for b, low, high in valid if a != b and lo <= high and low <= hi}
    assert pairs and {tuple(r) for r in G.range_overlaps(ranges).collect()} == pairs


def test_touching_blocks_do_not_overlap(spark):
    ranges = spark.createDataFrame([("a", 0, 99_999), ("b", 100_000, 100_000), ("c", 100_001, 900_000), ("d", 900_001, 900_001)],
                                   "start_ip string, lo bigint, hi bigint")
    G.assert_disjoint(ranges)
    with pytest.raises(G.OverlappingRangesError):
        G.assert_disjoint(ranges.unionByName(ranges.where("start_ip = 'd'").selectExpr("'e' AS start_ip", "lo - 500 AS lo", "hi")))
