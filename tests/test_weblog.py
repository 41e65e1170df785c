import pytest

from tidewater.plans import weblog as W
from tests.conftest import assert_same

CASES = [
    ("page_views", W.page_views_job, W.PAGE_VIEWS_SQL),
    ("unique_visitors", W.unique_visitors_job, W.UNIQUE_VISITORS_SQL),
    ("url_hits", W.url_hits_job, W.URL_HITS_SQL),
    ("top_urls_per_host", W.top_urls_per_host_job, W.TOP_URLS_PER_HOST_SQL),
    ("top_urls_per_prefix", W.top_urls_per_prefix_job, W.TOP_URLS_PER_PREFIX_SQL),
    ("top_visitors", W.top_visitors_job, W.TOP_VISITORS_SQL),
    ("traffic_totals", W.traffic_totals_job, W.TRAFFIC_TOTALS_SQL),
    ("duplicate_log_lines", W.duplicate_log_lines_job, W.DUPLICATE_LOG_LINES_SQL),
    ("distinct_log_rows", W.distinct_log_rows_job, W.DISTINCT_LOG_ROWS_SQL),
    ("hourly_host_traffic", W.hourly_host_traffic_job, W.HOURLY_HOST_TRAFFIC_SQL),
    ("host_hour_grid", W.host_hour_grid_job, W.HOST_HOUR_GRID_SQL),
    ("host_daily_peak_sum", W.host_daily_peak_sum_job, W.HOST_DAILY_PEAK_SUM_SQL),
    ("daily_unique_visitors", W.daily_unique_visitors_job, W.DAILY_UNIQUE_VISITORS_SQL),
    ("visitor_paths", W.visitor_paths_job, W.VISITOR_PATHS_SQL),
    ("host_report", W.host_report_job, W.HOST_REPORT_SQL),
    ("access_log_ingest", W.access_log_ingest_job, W.ACCESS_LOG_INGEST_SQL),
    ("status_breakdown", W.status_breakdown_job, W.STATUS_BREAKDOWN_SQL),
    ("referer_hosts", W.referer_hosts_job, W.REFERER_HOSTS_SQL),
    ("visitor_sessions", W.visitor_sessions_job, W.VISITOR_SESSIONS_SQL),
    ("url_error_rates", W.url_error_rates_job, W.URL_ERROR_RATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), sql, root, ["access_log"])


def test_relayout_keeps_rows_and_hosts_together(spark, data_root, tmp_path):
    import os

    from pyspark.sql import functions as F

    from tidewater.functions.columns import url_host

    log = W._log(spark, f"{data_root}/sf0.01")
    out = W.relayout_by_host(log, str(tmp_path / "parts"), parts=5)
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert 0 < len(files) <= 5
    back = spark.read.parquet(out)
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0
    per_host = (back.withColumn("f", F.input_file_name()).groupBy(url_host("url").alias("h"))
                    .agg(F.countDistinct("f").alias("files")))
    assert per_host.filter("files > 1").count() == 0


def test_ingest_counts_add_up(spark, data_root, tmp_path):
    log = W._log(spark, f"{data_root}/odd")
    result = W.ingest_access_log(log, str(tmp_path / "ingest"))
    assert result["passed"] + result["quarantined"] == log.count()
    bad = spark.read.parquet(result["quarantine"])
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"bad_ts", "no_host"}


def test_samples_are_seeded_and_sized(spark, data_root):
    log = W._log(spark, f"{data_root}/sf0.01")
    n = log.count()
    a = W.sample_access_log(log.repartition(3), 0.1, seed=3)
    b = W.sample_access_log(log.coalesce(1), 0.1, seed=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    k = a.count()
    assert abs(k - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5
    exact = W.sample_exact_rows(log, 500, seed=3)
    assert exact.count() == 500 and exact.exceptAll(log).count() == 0
    assert W.sample_exact_rows(log.repartition(5), 500, seed=3).exceptAll(exact).count() == 0


def test_approximations_within_bounds(spark, data_root):
    from pyspark.sql import functions as F

    log = W._log(spark, f"{data_root}/sf0.01")
    est = {r.host: r.est_visitors for r in W.approx_unique_visitors_per_host(log).collect()}
    exact = {r.host: r.v for r in log.withColumn("host", W.url_host("url"))
             .filter("host IS NOT NULL AND visitor_id IS NOT NULL").groupBy("host")
             .agg(F.countDistinct("visitor_id").alias("v")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[h] - exact[h]) <= max(0.05 * exact[h], 10) for h in exact)
    n = log.count()
    top = {r.url: r.est_hits for r in W.approx_top_urls(log).collect()}
    hits = {r.url: r.hits for r in W.url_hits(log).collect()}
    assert all(u in top for u, h in hits.items() if h >= 0.01 * n)
    assert all(hits[u] >= 0.005 * n and abs(top[u] - hits[u]) <= 0.001 * n for u in top)


def test_top_three_known_answer_with_fourth_url_and_tie(spark):
    # Made-up log: per host page counts, plus a fourth page and a tie at the cut.
    counts = {
        "maps": {"coast": 9, "hills": 6, "lakes": 4, "fens": 4},
        "seeds": {"beans": 8, "kale": 2, "peas": 1},
        "boats": {"ferry": 12, "barge": 10, "canoe": 7, "raft": 6},
        "clocks": {"tower": 3},
    }
    rows = [("20260301000000", f"http://{h}.site.test/{p}.html")
            for h, pages in counts.items() for p, n in pages.items() for _ in range(n)]
    log = spark.createDataFrame(rows, "ts string, url string")
    got = sorted((r.host, r["rank"], r.url.split("/")[-1], r.hits)
                 for r in W.top_urls_per_host(log).collect())
    assert got == sorted([
        ("maps.site.test", 1, "coast.html", 9), ("maps.site.test", 2, "hills.html", 6),
        ("maps.site.test", 3, "fens.html", 4),
        ("seeds.site.test", 1, "beans.html", 8), ("seeds.site.test", 2, "kale.html", 2),
        ("seeds.site.test", 3, "peas.html", 1),
        ("boats.site.test", 1, "ferry.html", 12), ("boats.site.test", 2, "barge.html", 10),
        ("boats.site.test", 3, "canoe.html", 7),
        ("clocks.site.test", 1, "tower.html", 3)])
