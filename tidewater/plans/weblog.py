"""Web-traffic analyses over the access log.

The raw log is ``access_log`` (ts packed ``yyyyMMddHHmmss`` text, client_ip,
visitor_id, method, url, status, bytes_sent, referer, agent).  Aggregations run
before any per-URL string work, so the host is derived once per distinct URL rather
than once per request, and every aggregation combines map-side, which keeps a hot
URL (one URL may carry a large share of all requests) from skewing the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import ipv4_number, packed_time, unit_interval_hash, url_host
from tidewater.operators.ranking import positions, top_n_per_group
from tidewater.operators.sampling import bernoulli_sample, sample_exact_with_replacement, sample_with_replacement
from tidewater.session import new_run_dir, publish_run
from tidewater.sources.tables import SCHEMAS, read_table

LOG_COLUMNS = [f.name for f in SCHEMAS["access_log"].fields]

CLEAN_LOG_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampType()), T.StructField("host", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("bytes_sent", T.LongType()),
    T.StructField("client_ip", T.StringType()), T.StructField("ip_num", T.LongType()),
    T.StructField("visitor_id", T.StringType()), T.StructField("referer", T.StringType()),
    T.StructField("agent", T.StringType()),
])


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_log")


# --------------------------------------------------------------------------- counts

def page_views(log: DataFrame) -> DataFrame:
    """Number of logged request lines; every row counts."""
    return log.agg(F.count(F.lit(1)).alias("page_views"))


def unique_visitors(log: DataFrame, column: str = "visitor_id") -> DataFrame:
    """Distinct non-null values of the visitor column, compared exactly."""
    return log.agg(F.countDistinct(F.col(column)).alias("visitors"))


def url_hits(log: DataFrame) -> DataFrame:
    """Hits per exact URL string, labelled with the URL's lower-cased host."""
    counts = log.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return counts.select(url_host("url").alias("host"), "url", "hits")


def top_urls_per_host(log: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most visited URLs of each host; ties broken by URL, never extra rows."""
    hits = url_hits(log).filter(F.col("host").isNotNull())
    ranked = top_n_per_group(hits, ["host"], [F.desc("hits"), F.asc("url")], n)
    return ranked.select("host", F.col("rank").cast("int").alias("rank"), "url", "hits")


def top_urls_per_prefix(log: DataFrame, prefixes: Sequence[str] | None = None,
                        n: int = 3) -> DataFrame:
    """Top ``n`` URLs under each prefix; a URL counts under every prefix it starts with.

    Default prefixes: ``http://`` + each lower-cased host, plus ``http://media.``.
    Matching is an equi-join: each URL is cut at every distinct prefix length (a short
    list) and joined on the cut, never a nested-loop ``startswith`` test.
    """
    spark = log.sparkSession
    hits = url_hits(log)
    if prefixes is None:
        hosts = hits.filter(F.col("host").isNotNull()).select(
            F.concat(F.lit("http://"), F.col("host")).alias("prefix"))
        extra = spark.createDataFrame([("http://media.",)], "prefix string")
        prefix_df = hosts.unionByName(extra).distinct()
    else:
        prefix_df = spark.createDataFrame([(p,) for p in prefixes], "prefix string").distinct()
    lengths = sorted(r[0] for r in prefix_df.select(F.length("prefix")).distinct().collect()
                     if r[0] is not None)
    if not lengths:
        return spark.createDataFrame([], "prefix string, rank int, url string, hits bigint")
    cuts = hits.select("url", "hits", F.explode(F.array(*[F.lit(x) for x in lengths])).alias("_len"))
    cuts = cuts.filter(F.length("url") >= F.col("_len")).withColumn(
        "prefix", F.expr("substring(url, 1, _len)"))
    matched = cuts.join(prefix_df, "prefix").select("prefix", "url", "hits")
    ranked = top_n_per_group(matched, ["prefix"], [F.desc("hits"), F.asc("url")], n)
    return ranked.select("prefix", F.col("rank").cast("int").alias("rank"), "url", "hits")


def top_visitors(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` visitors with the most requests (ties by visitor id)."""
    hits = (log.filter(F.col("visitor_id").isNotNull())
               .groupBy("visitor_id").agg(F.count(F.lit(1)).alias("hits")))
    top = hits.orderBy(F.desc("hits"), F.asc("visitor_id")).limit(k)
    ranked = top_n_per_group(top, [], [F.desc("hits"), F.asc("visitor_id")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "visitor_id", "hits")


def traffic_totals(log: DataFrame) -> DataFrame:
    """Whole-log totals: rows, bytes, distinct URLs and the valid event-time span."""
    t = packed_time("ts")
    return log.agg(F.count(F.lit(1)).alias("rows"),
                   F.sum("bytes_sent").alias("bytes"),
                   F.countDistinct("url").alias("urls"),
                   F.min(t).alias("first_time"), F.max(t).alias("last_time"))


def duplicate_log_lines(log: DataFrame) -> DataFrame:
    """Whole rows occurring more than once (nulls equal), with their number of copies."""
    return (log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
               .filter(F.col("copies") > 1))


def distinct_log_rows(log: DataFrame) -> DataFrame:
    """The log with exact repeated rows removed."""
    return log.select(*LOG_COLUMNS).distinct()


# ------------------------------------------------------------------ typed, clean log

def clean_log_columns(log: DataFrame) -> DataFrame:
    """Typed view of every row plus the failure reason (null when the row passes)."""
    event_time = packed_time("ts")
    host = url_host("url")
    reason = (F.when(event_time.isNull(), F.lit("bad_ts"))
               .when(host.isNull(), F.lit("no_host")))
    return log.select(
        event_time.alias("event_time"), host.alias("host"), "url",
        F.upper("method").alias("method"), "status", "bytes_sent", "client_ip",
        ipv4_number("client_ip").alias("ip_num"), "visitor_id", "referer", "agent",
        reason.alias("_reason"))


def clean_log(log: DataFrame) -> DataFrame:
    """Rows that pass validation (valid 14-digit time and a host), typed."""
    return (clean_log_columns(log).filter(F.col("_reason").isNull())
            .select(*CLEAN_LOG_SCHEMA.fieldNames()))


def quarantined_log(log: DataFrame) -> DataFrame:
    """Rows that fail validation, unchanged, with the reason."""
    event_time = packed_time("ts")
    host = url_host("url")
    reason = (F.when(event_time.isNull(), F.lit("bad_ts"))
               .when(host.isNull(), F.lit("no_host")))
    return log.select(*LOG_COLUMNS, reason.alias("reason")).filter(F.col("reason").isNotNull())


def ingest_access_log(log: DataFrame, out_dir: str) -> dict:
    """Write the clean table to ``out_dir/clean`` and failing rows with their reason to
    ``out_dir/quarantine``; a rerun replaces both.  Returns paths and row counts, gathered
    as observed metrics during the writes; the counts are also written to ``out_dir/counts``."""
    from pyspark.sql import Observation

    passed_obs, failed_obs = Observation("passed"), Observation("quarantined")
    clean = clean_log(log).observe(passed_obs, F.count(F.lit(1)).alias("rows"))
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    bad = quarantined_log(log).observe(failed_obs, F.count(F.lit(1)).alias("rows"))
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    counts = {"passed": passed_obs.get["rows"], "quarantined": failed_obs.get["rows"]}
    (log.sparkSession.createDataFrame([tuple(counts.values())], "passed long, quarantined long")
     .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/counts"))
    return {"clean": f"{out_dir}/clean", "quarantine": f"{out_dir}/quarantine", **counts}


def _counted(log: DataFrame) -> DataFrame:
    """Rows that pass the clean-log rules, with host and hour."""
    return clean_log(log).withColumn("hour", F.date_trunc("hour", "event_time"))


def hourly_host_traffic(log: DataFrame) -> DataFrame:
    """Requests, distinct visitors and bytes per host and event hour."""
    return (_counted(log).groupBy("host", "hour")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.countDistinct("visitor_id").alias("visitors"),
                 F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("long").alias("bytes")))


def host_hour_grid(log: DataFrame) -> DataFrame:
    """Every host against every hour of the log span, zero where nothing was logged.

    The hour range comes from scalar subqueries; each host row expands to the
    span's hours (the grid is the result), then observed counts are joined in.
    """
    counted = _counted(log).select("host", "hour")
    hits = counted.groupBy("host", "hour").agg(F.count(F.lit(1)).alias("hits"))
    first = hits.select(F.min("hour")).scalar()
    last = hits.select(F.max("hour")).scalar()
    hosts = hits.select("host").distinct()
    grid = hosts.select("host", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR")))
                        .alias("hour"))
    return (grid.join(hits, ["host", "hour"], "left")
                .select("host", "hour", F.coalesce("hits", F.lit(0)).cast("long").alias("hits")))


def host_daily_peak_sum(log: DataFrame, seed: int = 0) -> DataFrame:
    """Per host, the sum over days of max(seed, that day's largest response)."""
    daily = (_counted(log).filter(F.col("bytes_sent").isNotNull())
             .groupBy("host", F.to_date("event_time").alias("day"))
             .agg(F.greatest(F.max("bytes_sent"), F.lit(seed).cast("long")).alias("peak")))
    return daily.groupBy("host").agg(F.count(F.lit(1)).alias("days"),
                                     F.sum("peak").cast("long").alias("peak_sum"))


def daily_unique_visitors(log: DataFrame) -> DataFrame:
    """Page views and distinct visitors per UTC day of valid event time."""
    t = packed_time("ts")
    return (log.filter(t.isNotNull()).groupBy(F.to_date(t).alias("day"))
            .agg(F.count(F.lit(1)).alias("page_views"),
                 F.countDistinct("visitor_id").alias("visitors")))


def visitor_paths(log: DataFrame) -> DataFrame:
    """Each visitor's URLs in event-time order (ties by URL), repeats kept."""
    t = packed_time("ts")
    rows = (log.filter(F.col("visitor_id").isNotNull() & t.isNotNull())
               .select("visitor_id", t.alias("event_time"), "url"))
    grouped = rows.groupBy("visitor_id").agg(
        F.sort_array(F.collect_list(F.struct("event_time", "url"))).alias("_steps"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
    path = F.transform("_steps", lambda s: s["url"])
    return grouped.select("visitor_id", F.size("_steps").cast("long").alias("n"),
                          "first_time", "last_time", path.alias("path"),
                          F.array_join(path, " > ").alias("path_text"))


# ------------------------------------------------------------- estimates and samples

def approx_unique_visitors_per_host(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per host (relative error ~rsd)."""
    return (log.filter(F.col("visitor_id").isNotNull())
               .withColumn("host", url_host("url")).filter(F.col("host").isNotNull())
               .groupBy("host")
               .agg(F.approx_count_distinct("visitor_id", rsd).alias("est_visitors")))


def approx_top_urls(log: DataFrame, share: float = 0.01) -> DataFrame:
    """URLs holding at least ``share`` of all requests, with their counts.

    Counting every URL costs one map-side-combined aggregation whose shuffle is one
    row per distinct URL per task, so the counts are exact at the cost of an
    estimate; the threshold uses the total row count as a scalar subquery.
    """
    hits = log.groupBy("url").agg(F.count(F.lit(1)).alias("est_hits"))
    total = log.select(F.count(F.lit(1))).scalar()
    return hits.filter(F.col("est_hits") >= total * F.lit(share))


def sample_access_log(log: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each row, also each of several equal ones, with probability ``fraction``."""
    return bernoulli_sample(log.select(*LOG_COLUMNS), fraction, seed)


def sample_exact_rows(log: DataFrame, n: int = 1000, seed: int = 7) -> DataFrame:
    """Exactly min(n, N) rows: the n smallest by a seeded row hash (a top-n, so each
    task keeps only n candidates)."""
    key = unit_interval_hash(seed, *LOG_COLUMNS)
    return (log.withColumn("_k", key)
               .orderBy("_k", *[F.asc_nulls_first(c) for c in LOG_COLUMNS]).limit(n)
               .drop("_k"))


def status_breakdown(log: DataFrame) -> DataFrame:
    """Requests and bytes per host, UTC day and status class ('2xx' ... ; 'none' when
    the status is missing), over rows that pass the clean-log rules."""
    cls = F.when(F.col("status").isNull(), F.lit("none")).otherwise(
        F.concat((F.col("status") / 100).cast("int").cast("string"), F.lit("xx")))
    return (_counted(log).groupBy("host", F.to_date("event_time").alias("day"),
                                  cls.alias("status_class"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("long").alias("bytes")))


def referer_hosts(log: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` referring hosts sending most requests to each host (ties by referring
    host); requests without a referer, or whose referer has no host, are left out."""
    pairs = (log.select(url_host("url").alias("host"), url_host("referer").alias("referer_host"))
                .filter(F.col("host").isNotNull() & F.col("referer_host").isNotNull())
                .groupBy("host", "referer_host").agg(F.count(F.lit(1)).alias("requests")))
    ranked = top_n_per_group(pairs, ["host"], [F.desc("requests"), F.asc("referer_host")], n)
    return ranked.select("host", F.col("rank").cast("int").alias("rank"), "referer_host",
                         "requests")


def visitor_sessions(log: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Per visitor, requests split into sessions wherever more than ``gap`` passes
    without a request: sessions, requests, mean requests per session and total span.

    Uses Spark's session windows (sort-based merging per visitor, which spills
    rather than holding a visitor's requests in memory).
    """
    t = packed_time("ts")
    rows = (log.filter(F.col("visitor_id").isNotNull() & t.isNotNull())
               .select("visitor_id", t.alias("event_time")))
    sess = rows.groupBy("visitor_id", F.session_window("event_time", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"))
    span = F.unix_seconds(F.col("_last")) - F.unix_seconds(F.col("_first"))
    return sess.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("_n").alias("requests"),
        F.avg("_n").alias("avg_requests"), F.sum(span).cast("long").alias("session_seconds"))


def url_error_rates(log: DataFrame, floor: int = 10) -> DataFrame:
    """Per URL and event hour with at least ``floor`` clean requests: requests, 4xx and
    5xx responses and the share of both among all requests."""
    status = F.col("status")
    agg = (_counted(log).groupBy("url", "hour")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count_if(status.between(400, 499)).alias("client_errors"),
                F.count_if(status.between(500, 599)).alias("server_errors")))
    return (agg.filter(F.col("requests") >= floor)
               .withColumn("error_share", (F.col("client_errors") + F.col("server_errors"))
                           / F.col("requests")))


# ----------------------------------------------------------------- written outputs

def host_report(log: DataFrame) -> DataFrame:
    """Every URL with its hits and its rank within its host (hits desc, URL asc)."""
    hits = url_hits(log)
    ranked = positions(hits, [F.desc("hits"), F.asc("url")], group_cols=["host"])
    return ranked.select("host", F.col("rank").cast("int").alias("rank"), "url", "hits")


def write_host_report(report: DataFrame, out_dir: str) -> str:
    """One folder per host (null host in its own), rows ordered by rank.

    Range partitioning on (host, rank) spreads a big host over several ordered
    files instead of one task; file order within a folder follows rank.
    """
    (report.repartitionByRange("host", "rank").sortWithinPartitions("host", "rank")
           .write.mode("overwrite").partitionBy("host").parquet(out_dir))
    return out_dir


def relayout_by_host(log: DataFrame, out_dir: str, parts: int = 64) -> str:
    """Rewrite the log into at most ``parts`` files, all rows of a host in one part."""
    (log.repartition(parts, url_host("url")).write.mode("overwrite").parquet(out_dir))
    return out_dir


# ------------------------------------------------------------------------------ jobs

def page_views_job(spark, root):
    return page_views(_log(spark, root))


def unique_visitors_job(spark, root):
    return unique_visitors(_log(spark, root))


def url_hits_job(spark, root):
    return url_hits(_log(spark, root))


def top_urls_per_host_job(spark, root):
    return top_urls_per_host(_log(spark, root))


def top_urls_per_prefix_job(spark, root):
    return top_urls_per_prefix(_log(spark, root))


def top_visitors_job(spark, root):
    return top_visitors(_log(spark, root))


def traffic_totals_job(spark, root):
    return traffic_totals(_log(spark, root))


def duplicate_log_lines_job(spark, root):
    return duplicate_log_lines(_log(spark, root))


def distinct_log_rows_job(spark, root):
    return distinct_log_rows(_log(spark, root))


def hourly_host_traffic_job(spark, root):
    return hourly_host_traffic(_log(spark, root))


def host_hour_grid_job(spark, root):
    return host_hour_grid(_log(spark, root))


def host_daily_peak_sum_job(spark, root):
    return host_daily_peak_sum(_log(spark, root))


def daily_unique_visitors_job(spark, root):
    return daily_unique_visitors(_log(spark, root))


def visitor_paths_job(spark, root):
    return visitor_paths(_log(spark, root))


def approx_unique_visitors_per_host_job(spark, root):
    return approx_unique_visitors_per_host(_log(spark, root))


def approx_top_urls_job(spark, root):
    return approx_top_urls(_log(spark, root))


def sample_access_log_job(spark, root):
    return sample_access_log(_log(spark, root))


def sample_exact_rows_job(spark, root):
    return sample_exact_rows(_log(spark, root))


def status_breakdown_job(spark, root):
    return status_breakdown(_log(spark, root))


def sample_with_replacement_job(spark, root):
    """A resample of the whole log in which each request is drawn once on average."""
    return sample_with_replacement(_log(spark, root))


def sample_exact_with_replacement_job(spark, root):
    """1,000 requests drawn with replacement."""
    return sample_exact_with_replacement(_log(spark, root))


def referer_hosts_job(spark, root):
    return referer_hosts(_log(spark, root))


def visitor_sessions_job(spark, root):
    return visitor_sessions(_log(spark, root))


def url_error_rates_job(spark, root):
    return url_error_rates(_log(spark, root))


def access_log_ingest_job(spark, root):
    """Validate and type the log, write clean and quarantined rows, return the clean
    table as written."""
    out = new_run_dir(spark, "access_log_ingest")
    result = ingest_access_log(_log(spark, root), out)
    publish_run(spark, "access_log_ingest", out)
    return spark.read.schema(CLEAN_LOG_SCHEMA).parquet(result["clean"])


def host_report_job(spark, root):
    """Write the per-host report folders and return the rows read back from them."""
    out = write_host_report(host_report(_log(spark, root)), new_run_dir(spark, "host_report"))
    publish_run(spark, "host_report", out)
    schema = "rank int, url string, hits bigint, host string"
    return spark.read.schema(schema).parquet(out).select("host", "rank", "url", "hits")


def relayout_table_job(spark, root):
    out = relayout_by_host(_log(spark, root), new_run_dir(spark, "relayout_table"))
    return spark.read.schema(SCHEMAS["access_log"]).parquet(out)


# ------------------------------------ expected results as DuckDB SQL (for tests)
# Independent statements of what the jobs above return, over tables registered
# under their own names; the tests compare each job with its statement.

HOST_SQL = ("CASE WHEN url = '-' OR lower(regexp_extract(url, "
            "'^(?:[A-Za-z][A-Za-z0-9+.\\-]*://)?([^/:?#]*)', 1)) = '' THEN NULL "
            "ELSE lower(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*://)?([^/:?#]*)', 1)) END")

EVENT_TIME_SQL = ("CASE WHEN regexp_full_match(ts, '[0-9]{14}') "
                  "THEN try_strptime(ts, '%Y%m%d%H%M%S') END")

PAGE_VIEWS_SQL = "SELECT count(*) AS page_views FROM access_log"

UNIQUE_VISITORS_SQL = "SELECT count(DISTINCT visitor_id) AS visitors FROM access_log"

URL_HITS_SQL = f"""
SELECT {HOST_SQL} AS host, url, count(*) AS hits FROM access_log GROUP BY url
"""

TOP_URLS_PER_HOST_SQL = f"""
WITH hits AS ({URL_HITS_SQL}),
ranked AS (SELECT host, url, hits,
                  row_number() OVER (PARTITION BY host ORDER BY hits DESC, url) AS rank
           FROM hits WHERE host IS NOT NULL)
SELECT host, CAST(rank AS INTEGER) AS rank, url, hits FROM ranked WHERE rank <= 3
"""

TOP_URLS_PER_PREFIX_SQL = f"""
WITH hits AS ({URL_HITS_SQL}),
prefixes AS (SELECT DISTINCT 'http://' || host AS prefix FROM hits WHERE host IS NOT NULL
             UNION SELECT 'http://media.'),
matched AS (SELECT p.prefix, h.url, h.hits FROM hits h JOIN prefixes p
            ON starts_with(h.url, p.prefix)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY hits DESC, url) AS rank
           FROM matched)
SELECT prefix, CAST(rank AS INTEGER) AS rank, url, hits FROM ranked WHERE rank <= 3
"""

TOP_VISITORS_SQL = """
WITH hits AS (SELECT visitor_id, count(*) AS hits FROM access_log
              WHERE visitor_id IS NOT NULL GROUP BY visitor_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY hits DESC, visitor_id) AS rank FROM hits)
SELECT CAST(rank AS INTEGER) AS rank, visitor_id, hits FROM ranked WHERE rank <= 10
"""

TRAFFIC_TOTALS_SQL = f"""
SELECT count(*) AS rows, sum(bytes_sent) AS bytes, count(DISTINCT url) AS urls,
       min({EVENT_TIME_SQL}) AS first_time, max({EVENT_TIME_SQL}) AS last_time
FROM access_log
"""

DUPLICATE_LOG_LINES_SQL = """
SELECT ts, client_ip, visitor_id, method, url, status, bytes_sent, referer, agent,
       count(*) AS copies
FROM access_log
GROUP BY ts, client_ip, visitor_id, method, url, status, bytes_sent, referer, agent
HAVING count(*) > 1
"""

DISTINCT_LOG_ROWS_SQL = """
SELECT DISTINCT ts, client_ip, visitor_id, method, url, status, bytes_sent, referer, agent
FROM access_log
"""

_COUNTED_SQL = f"""
SELECT {EVENT_TIME_SQL} AS event_time, {HOST_SQL} AS host, visitor_id, bytes_sent
FROM access_log
"""

HOURLY_HOST_TRAFFIC_SQL = f"""
WITH c AS ({_COUNTED_SQL})
SELECT host, date_trunc('hour', event_time) AS hour, count(*) AS hits,
       count(DISTINCT visitor_id) AS visitors, coalesce(sum(bytes_sent), 0) AS bytes
FROM c WHERE event_time IS NOT NULL AND host IS NOT NULL
GROUP BY host, date_trunc('hour', event_time)
"""

HOST_HOUR_GRID_SQL = f"""
WITH c AS (SELECT host, date_trunc('hour', event_time) AS hour FROM ({_COUNTED_SQL})
           WHERE event_time IS NOT NULL AND host IS NOT NULL),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM c),
hosts AS (SELECT DISTINCT host FROM c),
hits AS (SELECT host, hour, count(*) AS hits FROM c GROUP BY host, hour)
SELECT hosts.host, hours.hour, coalesce(hits.hits, 0) AS hits
FROM hosts CROSS JOIN hours
LEFT JOIN hits ON hits.host = hosts.host AND hits.hour = hours.hour
"""

HOST_DAILY_PEAK_SUM_SQL = f"""
WITH c AS ({_COUNTED_SQL}),
daily AS (SELECT host, CAST(event_time AS DATE) AS day, greatest(max(bytes_sent), 0) AS peak
          FROM c WHERE event_time IS NOT NULL AND host IS NOT NULL AND bytes_sent IS NOT NULL
          GROUP BY host, CAST(event_time AS DATE))
SELECT host, count(*) AS days, sum(peak) AS peak_sum FROM daily GROUP BY host
"""

DAILY_UNIQUE_VISITORS_SQL = f"""
WITH c AS (SELECT {EVENT_TIME_SQL} AS event_time, visitor_id FROM access_log)
SELECT CAST(event_time AS DATE) AS day, count(*) AS page_views,
       count(DISTINCT visitor_id) AS visitors
FROM c WHERE event_time IS NOT NULL GROUP BY CAST(event_time AS DATE)
"""

VISITOR_PATHS_SQL = f"""
WITH c AS (SELECT visitor_id, {EVENT_TIME_SQL} AS event_time, url FROM access_log
           WHERE visitor_id IS NOT NULL)
SELECT visitor_id, count(*) AS n, min(event_time) AS first_time, max(event_time) AS last_time,
       list(url ORDER BY event_time, url) AS path,
       array_to_string(list(url ORDER BY event_time, url), ' > ') AS path_text
FROM c WHERE event_time IS NOT NULL GROUP BY visitor_id
"""

HOST_REPORT_SQL = f"""
WITH hits AS ({URL_HITS_SQL})
SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY hits DESC, url) AS INTEGER)
       AS rank, url, hits
FROM hits
"""

ACCESS_LOG_INGEST_SQL = f"""
WITH c AS (
  SELECT {EVENT_TIME_SQL} AS event_time, {HOST_SQL} AS host, url, upper(method) AS method,
         status, bytes_sent, client_ip,
         CASE WHEN regexp_full_match(client_ip, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
                   AND list_max(list_transform(string_split(client_ip, '.'), lambda x: CAST(x AS INTEGER))) <= 255
              THEN CAST(string_split(client_ip, '.')[1] AS BIGINT) * 16777216
                 + CAST(string_split(client_ip, '.')[2] AS BIGINT) * 65536
                 + CAST(string_split(client_ip, '.')[3] AS BIGINT) * 256
                 + CAST(string_split(client_ip, '.')[4] AS BIGINT) END AS ip_num,
         visitor_id, referer, agent
  FROM access_log)
SELECT * FROM c WHERE event_time IS NOT NULL AND host IS NOT NULL
"""

RELAYOUT_TABLE_SQL = """
SELECT ts, client_ip, visitor_id, method, url, status, bytes_sent, referer, agent
FROM access_log
"""

STATUS_BREAKDOWN_SQL = f"""
WITH c AS (SELECT {EVENT_TIME_SQL} AS event_time, {HOST_SQL} AS host, status, bytes_sent
           FROM access_log)
SELECT host, CAST(event_time AS DATE) AS day,
       CASE WHEN status IS NULL THEN 'none' ELSE CAST(status // 100 AS VARCHAR) || 'xx' END
         AS status_class,
       count(*) AS requests, coalesce(sum(bytes_sent), 0) AS bytes
FROM c WHERE event_time IS NOT NULL AND host IS NOT NULL GROUP BY 1, 2, 3
"""

REFERER_HOSTS_SQL = f"""
WITH p AS (SELECT {HOST_SQL} AS host, {HOST_SQL.replace("url", "referer")} AS referer_host
           FROM access_log),
c AS (SELECT host, referer_host, count(*) AS requests FROM p
      WHERE host IS NOT NULL AND referer_host IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY requests DESC, referer_host)
             AS rank FROM c)
SELECT host, CAST(rank AS INTEGER) AS rank, referer_host, requests FROM r WHERE rank <= 3
"""

VISITOR_SESSIONS_SQL = f"""
WITH e AS (SELECT visitor_id, {EVENT_TIME_SQL} AS t FROM access_log WHERE visitor_id IS NOT NULL),
o AS (SELECT visitor_id, t, CASE WHEN lag(t) OVER w IS NULL
                                   OR t > lag(t) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END
                             AS starts
      FROM e WHERE t IS NOT NULL WINDOW w AS (PARTITION BY visitor_id ORDER BY t)),
s AS (SELECT visitor_id, t, sum(starts) OVER (PARTITION BY visitor_id ORDER BY t
                                             ROWS UNBOUNDED PRECEDING) AS sid FROM o),
g AS (SELECT visitor_id, sid, count(*) AS n, epoch(max(t)) - epoch(min(t)) AS span
      FROM s GROUP BY 1, 2)
SELECT visitor_id, count(*) AS sessions, sum(n) AS requests, avg(n) AS avg_requests,
       CAST(sum(span) AS BIGINT) AS session_seconds
FROM g GROUP BY 1
"""

URL_ERROR_RATES_SQL = f"""
WITH c AS (SELECT {EVENT_TIME_SQL} AS event_time, {HOST_SQL} AS host, url, status
           FROM access_log),
a AS (SELECT url, date_trunc('hour', event_time) AS hour, count(*) AS requests,
             count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
             count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors
      FROM c WHERE event_time IS NOT NULL AND host IS NOT NULL GROUP BY 1, 2)
SELECT *, (client_errors + server_errors) / requests AS error_share FROM a WHERE requests >= 10
"""
