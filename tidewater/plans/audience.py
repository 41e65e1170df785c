"""How visitors come back, how they move between pages, and the load they make together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import packed_time
from tidewater.operators.ranking import positions
from tidewater.plans.weblog import EVENT_TIME_SQL, HOST_SQL, clean_log
from tidewater.session import cut_lineage
from tidewater.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_log")


def percent_of(part: str, whole: str) -> Column:
    """100 * part / whole for counts, rounded to two decimals from the exact value, halves up."""
    return F.expr(f"(20000 * {part} + {whole}) div (2 * {whole}) / 100D")


def visitor_retention(log: DataFrame) -> DataFrame:
    """Per first day (cohort) and days since then: how many of the cohort's visitors were seen.

    Rows without a valid time or a visitor are left out.  Requests shrink to one row per
    visitor and day before anything else, so a busy visitor costs no more than a month of days.
    """
    days = (log.select("visitor_id", F.to_date(packed_time("ts")).alias("day"))
               .where("visitor_id is not null and day is not null").distinct())
    first = F.min("day").over(Window.partitionBy("visitor_id"))
    seen = (days.withColumn("cohort", first)
                .groupBy("cohort", F.date_diff("day", "cohort").alias("days_later"))
                .agg(F.count("visitor_id").alias("visitors")))
    size = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort"))
    return (seen.withColumn("cohort_size", size)
                .select("cohort", "days_later", "cohort_size", "visitors",
                        percent_of("visitors", "cohort_size").alias("percent")))


def capacity_pooling(log: DataFrame) -> DataFrame:
    """One row: the sum of all hosts' own peak minutes against the peak minute of all together."""
    load = (clean_log(log).groupBy("host", F.date_trunc("minute", "event_time").alias("minute"))
                          .agg(F.count(F.lit(1)).alias("n")))
    alone = load.groupBy("host").agg(F.max("n").alias("alone")).select("alone", F.lit(None).cast("long").alias("together"))
    together = load.groupBy("minute").agg(F.sum("n").alias("together")).select(F.lit(None).cast("long").alias("alone"), "together")
    peaks = alone.unionByName(together).agg(
        F.count("alone").alias("hosts"), F.coalesce(F.sum("alone"), F.lit(0)).alias("separate_peak"),
        F.coalesce(F.max("together"), F.lit(0)).alias("pooled_peak"))
    saved = F.when(F.col("separate_peak") > 0, percent_of("(separate_peak - pooled_peak)", "separate_peak"))
    return peaks.withColumn("saved_percent", saved)


def page_importance(log: DataFrame, follow: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Score of every page by the links that visitors followed: page, score, links_in.

    A visitor follows a link of the page with the chance ``follow``, each as often as it
    was followed in the log, and else goes to any page; from a page that links nowhere they
    always go to any page.  The score is the share of time spent on a page.  Requests without
    a referer, or with '-' for either page, are left out.

    Up to a common factor, a score is the sum over all ways to the page, each weighted by its
    chance.  Every pass over the links adds the ways that are one link longer.  If no page gains
    more than r times what it gained two passes before (two, as visitors may go back and forth),
    this holds for all later passes, and likewise for the least such ratio; so all that is still
    to come lies between two geometric series.  Passes end when these prove every score right to
    within ``tolerance`` (relative).
    """
    followed = cut_lineage(
        log.where("referer is not null and referer != '-' and url != '-'")
           .groupBy(F.col("referer").alias("source"), F.col("url").alias("page")).agg(F.count(F.lit(1)).alias("n")))
    pages = (followed.select("page", F.lit(1).alias("in"), F.lit(0).cast("long").alias("out"))
             .union(followed.select("source", F.lit(0), "n"))
             .groupBy("page").agg(F.sum("in").alias("links_in"), F.sum("out").alias("followed_from")))
    # Passes move numbers instead of addresses.
    pages = cut_lineage(positions(pages, [F.asc("page")], pos_col="id"))
    sources = pages.select(F.col("page").alias("source"), F.col("id").alias("from"), "followed_from")
    links = cut_lineage(followed.join(sources, "source").join(pages.select("page", "id"), "page")
                        .select("from", "id", (follow * F.col("n") / F.col("followed_from")).alias("chance")))

    scores = pages.select("id", F.lit(1.0).alias("sum"), F.lit(1.0).alias("gain"), F.lit(None).cast("double").alias("before"))
    while True:
        gains = (links.join(scores.select(F.col("id").alias("from"), "gain"), "from")
                      .groupBy("id").agg(F.sum(F.col("gain") * F.col("chance")).alias("new")))
        new = F.coalesce("new", F.lit(0.0))
        scores = cut_lineage(scores.join(gains, "id", "left")
                                   .select("id", (F.col("sum") + new).alias("sum"), new.alias("gain"), F.col("gain").alias("before"),
                                           F.when(F.col("before") > 0, new / F.col("before")).alias("ratio")))
        both = F.col("gain") + F.col("before")
        least, most, part, gained, both_gained, total = scores.agg(
            F.min("ratio"), F.max("ratio"), F.max(both / F.col("sum")), F.sum("gain"), F.sum(both), F.sum("sum")).first()
        rest = 0.0
        if not gained or gained * follow / (1 - follow) <= tolerance / 2:   # all later gains together; a sum is 1 at least
            break
        if most is not None and most < 1:
            low, high = least / (1 - least), most / (1 - most)
            if (high - low) * part <= tolerance:
                rest = (low + high) / 2
                break
    score = (F.col("sum") + rest * both) / F.lit((total or 0.0) + rest * (both_gained or 0.0))
    return pages.join(scores.select("id", score.alias("score")), "id").select("page", "score", "links_in")


# ------------------------------------------------------------------------------ jobs

def visitor_retention_job(spark, root):
    return visitor_retention(_log(spark, root))


def capacity_pooling_job(spark, root):
    return capacity_pooling(_log(spark, root))


def page_importance_job(spark, root):
    return page_importance(_log(spark, root))


# ------------------------------------ expected results as DuckDB SQL (for tests)

VISITOR_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT visitor_id, CAST({EVENT_TIME_SQL} AS DATE) AS day FROM access_log
           WHERE visitor_id IS NOT NULL AND ({EVENT_TIME_SQL}) IS NOT NULL),
f AS (SELECT visitor_id, min(day) AS cohort FROM d GROUP BY visitor_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort),
v AS (SELECT cohort, CAST(day - cohort AS INTEGER) AS days_later, count(*) AS visitors
      FROM d JOIN f USING (visitor_id) GROUP BY 1, 2)
SELECT cohort, days_later, cohort_size, visitors, round(100.0 * visitors / cohort_size, 2) AS percent
FROM v JOIN s USING (cohort)
"""

CAPACITY_POOLING_SQL = f"""
WITH r AS (SELECT {HOST_SQL} AS host, date_trunc('minute', {EVENT_TIME_SQL}) AS minute FROM access_log),
l AS (SELECT host, minute, count(*) AS n FROM r WHERE host IS NOT NULL AND minute IS NOT NULL GROUP BY ALL),
a AS (SELECT count(*) AS hosts, coalesce(sum(n), 0) AS separate_peak FROM (SELECT max(n) AS n FROM l GROUP BY host)),
t AS (SELECT coalesce(max(n), 0) AS pooled_peak FROM (SELECT sum(n) AS n FROM l GROUP BY minute))
SELECT hosts, separate_peak, pooled_peak,
       CASE WHEN separate_peak > 0 THEN round(100.0 * (separate_peak - pooled_peak) / separate_peak, 2) END
FROM a, t
"""
