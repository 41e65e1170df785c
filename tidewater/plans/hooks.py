"""Example jobs for the Python hooks, over the access log."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.custom import map_batches, map_groups, partition_profile
from tidewater.plans.weblog import url_hits
from tidewater.sources.tables import read_table

STATUS_CLASS_SCHEMA = "ts string, url string, status int, status_class string"


def status_class_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per partition: sort each batch by time and label each row's status class."""
    for pdf in batches:
        out = pdf[["ts", "url", "status"]].sort_values("ts", kind="stable")
        cls = out["status"].map(lambda s: None if pd.isna(s) else f"{int(s) // 100}xx")
        yield out.assign(status_class=cls)


HOST_RANKING_SCHEMA = "host string, url string, hits bigint, share double, rank bigint"


def rank_host_urls(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per host: each URL's share of the host's hits and its rank (hits desc, url)."""
    out = pdf.sort_values(["hits", "url"], ascending=[False, True]).reset_index(drop=True)
    total = out["hits"].sum()
    return out.assign(share=out["hits"] / total if total else 0.0,
                      rank=range(1, len(out) + 1))[["host", "url", "hits", "share", "rank"]]


def map_batches_job(spark, root) -> DataFrame:
    log = read_table(spark, root, "access_log").select("ts", "url", "status")
    return map_batches(log, status_class_batches, STATUS_CLASS_SCHEMA)


def map_groups_job(spark, root) -> DataFrame:
    """Custom per-host ranking; URL counts are aggregated first so each group holds one
    row per URL of the host, not its raw requests."""
    hits = url_hits(read_table(spark, root, "access_log")).filter(F.col("host").isNotNull())
    return map_groups(hits, ["host"], rank_host_urls, HOST_RANKING_SCHEMA)


def partition_profile_job(spark, root) -> DataFrame:
    log = read_table(spark, root, "access_log")
    return partition_profile(log, {"bytes": "bytes_sent"})
