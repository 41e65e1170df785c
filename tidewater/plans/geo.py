"""IP-range enrichment of requests.

Each request's client address becomes a number and is matched to the range
lo <= ip_num <= hi holding it, through the bucketed range join (a hash join, not a
nested loop).  Ranges may come in any order; overlapping ranges are detected in
one sorted pass and fail the run, since a point must match at most one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import ipv4_number
from tidewater.operators.range_join import range_join
from tidewater.operators.ranking import top_n_per_group
from tidewater.sources.tables import read_table


class OverlappingRangesError(ValueError):
    """Two IP ranges share an address, so a lookup would be ambiguous."""


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_log")


def _ranges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ip_ranges")


def starts_in_earlier_range(ranges: DataFrame) -> DataFrame:
    """Distinct ranges whose first address lies in a range before them, in order of address.

    Each block of 2^16 addresses is sorted once and keeps the greatest end so far; what
    the blocks before reach comes from a table with one row per block.
    """
    r = (ranges.filter(F.col("lo") <= F.col("hi")).select("start_ip", "lo", "hi").distinct()
               .withColumn("_block", F.shiftright("lo", 16)))
    ends = r.groupBy("_block").agg(F.max("hi").alias("_end"))
    blocks_before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select("_block", F.max("_end").over(blocks_before).alias("_reached"))
    rows_before = (Window.partitionBy("_block").orderBy("lo", "hi", "start_ip")
                   .rowsBetween(Window.unboundedPreceding, -1))
    return (r.withColumn("_end", F.max("hi").over(rows_before)).join(before, "_block")
             .filter(F.greatest("_end", "_reached") >= F.col("lo")).select("start_ip", "lo", "hi"))


def range_overlaps(ranges: DataFrame) -> DataFrame:
    """Pairs of distinct ranges sharing an address: (start_ip, other_start_ip), one row
    per pair member.

    Only ranges that start inside an earlier one are looked up among all ranges.
    """
    r = ranges.select("start_ip", "lo", "hi")
    starts = starts_in_earlier_range(r).select(F.col("start_ip").alias("_pstart"), F.col("lo").alias("_plo"),
                                               F.col("hi").alias("_phi"), F.col("lo").alias("_point"))
    hits = range_join(starts, r, "_point", how="inner").filter(
        (F.col("_pstart") != F.col("start_ip")) | (F.col("_plo") != F.col("lo"))
        | (F.col("_phi") != F.col("hi")))
    pair = F.array(F.struct(F.col("_pstart").alias("a"), F.col("start_ip").alias("b")),
                   F.struct(F.col("start_ip").alias("a"), F.col("_pstart").alias("b")))
    return hits.select(F.explode(pair).alias("_pair")).distinct().select(
        F.col("_pair.a").alias("start_ip"), F.col("_pair.b").alias("other_start_ip"))


def assert_disjoint(ranges: DataFrame) -> None:
    """Fail when two ranges overlap."""
    if not starts_in_earlier_range(ranges).isEmpty():
        raise OverlappingRangesError("IP ranges overlap; each address must map to one range")


def ip_geo_enrich(log: DataFrame, ranges: DataFrame, *, check: bool = True) -> DataFrame:
    """Every request with its numeric address and the province of its range (or null)."""
    if check:
        assert_disjoint(ranges)
    points = log.select("ts", "client_ip", "visitor_id", "url",
                        ipv4_number("client_ip").alias("ip_num"))
    matched = range_join(points, ranges.select("lo", "hi", "province"), "ip_num")
    return matched.select("ts", "client_ip", "visitor_id", "url", "ip_num", "province")


def _with_province(log: DataFrame, ranges: DataFrame) -> DataFrame:
    return ip_geo_enrich(log, ranges).withColumn(
        "province", F.coalesce(F.col("province"), F.lit("unknown")))


def region_hits(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Requests per province, misses labelled 'unknown' (an empty province stays '')."""
    return _with_province(log, ranges).groupBy("province").agg(
        F.count(F.lit(1)).alias("counts"))


def region_hits_report(log: DataFrame, ranges: DataFrame, as_of=None) -> DataFrame:
    """``region_hits`` stamped with the run date (``as_of`` or today's UTC date)."""
    stamp = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return region_hits(log, ranges).withColumn("access_date", stamp)


def province_top_urls(log: DataFrame, ranges: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most requested URLs of each province (ties by URL)."""
    hits = _with_province(log, ranges).groupBy("province", "url").agg(
        F.count(F.lit(1)).alias("hits"))
    ranked = top_n_per_group(hits, ["province"], [F.desc("hits"), F.asc("url")], n)
    return ranked.select("province", F.col("rank").cast("int").alias("rank"), "url", "hits")


def province_unique_visitors(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Requests and distinct visitors per province."""
    return _with_province(log, ranges).groupBy("province").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("visitor_id").alias("visitors"))


def ip_ranges_validate(ranges: DataFrame) -> DataFrame:
    """Problems of the range table: 'mismatch', 'inverted' and 'overlap' rows."""
    lo_ok = ipv4_number("start_ip").eqNullSafe(F.col("lo")) & ipv4_number("start_ip").isNotNull()
    hi_ok = ipv4_number("end_ip").eqNullSafe(F.col("hi")) & ipv4_number("end_ip").isNotNull()
    mismatch = ranges.filter(~(lo_ok & hi_ok)).select(
        "start_ip", F.lit("mismatch").alias("problem"),
        F.lit(None).cast("string").alias("other_start_ip"))
    inverted = ranges.filter(F.col("lo") > F.col("hi")).select(
        "start_ip", F.lit("inverted").alias("problem"),
        F.lit(None).cast("string").alias("other_start_ip"))
    overlap = range_overlaps(ranges).select("start_ip", F.lit("overlap").alias("problem"),
                                            "other_start_ip")
    return mismatch.unionByName(inverted).unionByName(overlap)


# ------------------------------------------------------------------------------ jobs

def ip_geo_enrich_job(spark, root):
    return ip_geo_enrich(_log(spark, root), _ranges(spark, root))


def region_hits_job(spark, root):
    return region_hits(_log(spark, root), _ranges(spark, root))


def province_top_urls_job(spark, root):
    return province_top_urls(_log(spark, root), _ranges(spark, root))


def province_unique_visitors_job(spark, root):
    return province_unique_visitors(_log(spark, root), _ranges(spark, root))


def ip_ranges_validate_job(spark, root):
    return ip_ranges_validate(_ranges(spark, root))


# ------------------------------------ expected results as DuckDB SQL (for tests)

IP_NUM_SQL = """CASE WHEN regexp_full_match(client_ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
   AND list_max(list_transform(string_split(client_ip, '.'), lambda x: CAST(x AS INTEGER))) <= 255
  THEN CAST(string_split(client_ip, '.')[1] AS BIGINT) * 16777216
     + CAST(string_split(client_ip, '.')[2] AS BIGINT) * 65536
     + CAST(string_split(client_ip, '.')[3] AS BIGINT) * 256
     + CAST(string_split(client_ip, '.')[4] AS BIGINT) END"""

IP_GEO_ENRICH_SQL = f"""
WITH p AS (SELECT ts, client_ip, visitor_id, url, {IP_NUM_SQL} AS ip_num FROM access_log)
SELECT p.ts, p.client_ip, p.visitor_id, p.url, p.ip_num, r.province
FROM p LEFT JOIN ip_ranges r ON p.ip_num BETWEEN r.lo AND r.hi
"""

REGION_HITS_SQL = f"""
SELECT coalesce(province, 'unknown') AS province, count(*) AS counts
FROM ({IP_GEO_ENRICH_SQL}) GROUP BY 1
"""

PROVINCE_TOP_URLS_SQL = f"""
WITH h AS (SELECT coalesce(province, 'unknown') AS province, url, count(*) AS hits
           FROM ({IP_GEO_ENRICH_SQL}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY hits DESC, url) AS rank FROM h)
SELECT province, CAST(rank AS INTEGER) AS rank, url, hits FROM r WHERE rank <= 3
"""

PROVINCE_UNIQUE_VISITORS_SQL = f"""
SELECT coalesce(province, 'unknown') AS province, count(*) AS requests,
       count(DISTINCT visitor_id) AS visitors
FROM ({IP_GEO_ENRICH_SQL}) GROUP BY 1
"""

_RANGE_NUM_SQL = """CASE WHEN regexp_full_match({c}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
   AND list_max(list_transform(string_split({c}, '.'), lambda x: CAST(x AS INTEGER))) <= 255
  THEN CAST(string_split({c}, '.')[1] AS BIGINT) * 16777216
     + CAST(string_split({c}, '.')[2] AS BIGINT) * 65536
     + CAST(string_split({c}, '.')[3] AS BIGINT) * 256
     + CAST(string_split({c}, '.')[4] AS BIGINT) END"""

IP_RANGES_VALIDATE_SQL = f"""
SELECT start_ip, 'mismatch' AS problem, NULL::VARCHAR AS other_start_ip FROM ip_ranges
WHERE ({_RANGE_NUM_SQL.format(c='start_ip')}) IS DISTINCT FROM lo
   OR ({_RANGE_NUM_SQL.format(c='end_ip')}) IS DISTINCT FROM hi
   OR ({_RANGE_NUM_SQL.format(c='start_ip')}) IS NULL OR ({_RANGE_NUM_SQL.format(c='end_ip')}) IS NULL
UNION ALL
SELECT start_ip, 'inverted', NULL FROM ip_ranges WHERE lo > hi
UNION ALL
SELECT a.start_ip, 'overlap', b.start_ip FROM ip_ranges a JOIN ip_ranges b
  ON a.start_ip <> b.start_ip AND a.lo <= b.hi AND b.lo <= a.hi AND a.lo <= a.hi AND b.lo <= b.hi
"""

REGION_HITS_REPORT_SQL = f"""
SELECT coalesce(province, 'unknown') AS province, count(*) AS counts,
       current_date AS access_date
FROM ({IP_GEO_ENRICH_SQL}) GROUP BY 1
"""
