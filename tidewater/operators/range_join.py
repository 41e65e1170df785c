"""Point-in-interval join on integer keys (IPv4 ranges and the like).

A bare ``between`` join makes Spark plan a nested-loop join.  Instead every
interval is given the coarse buckets ``key >> bits`` it covers and every point its
one bucket; an equi-join on the bucket followed by the ``between`` test is a hash
join, and a point can only meet intervals that overlap its own bucket.

For disjoint intervals the bucket table has at most intervals + 2^(32 - bits)
rows over a 32-bit key space, a size known before the join; it is broadcast when
that count is under ``broadcast_rows`` and shuffled otherwise (adaptive execution
then splits hot point buckets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 16
DEFAULT_BROADCAST_ROWS = 1_000_000


def interval_buckets(intervals: DataFrame, lo: str = "lo", hi: str = "hi",
                     bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """One row per interval and covered bucket, in column ``_bucket``."""
    return intervals.withColumn(
        "_bucket", F.explode(F.sequence(F.shiftright(F.col(lo), bits),
                                        F.shiftright(F.col(hi), bits))))


def range_join(points: DataFrame, intervals: DataFrame, point_col: str, *,
               lo: str = "lo", hi: str = "hi", how: str = "left",
               bits: int = DEFAULT_BUCKET_BITS,
               broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join each point to every interval with lo <= point <= hi (both ends included).

    ``how='left'`` keeps points with no interval (interval columns null).  Inverted
    intervals (lo > hi) cover nothing.  Interval columns must not clash with point
    columns apart from the ones the caller drops afterwards.
    """
    valid = intervals.filter(F.col(lo) <= F.col(hi))
    buckets = interval_buckets(valid, lo, hi, bits)
    if buckets.count() <= broadcast_rows:
        buckets = F.broadcast(buckets)
    pts = points.withColumn("_pbucket", F.shiftright(F.col(point_col), bits))
    cond = ((pts["_pbucket"] == buckets["_bucket"])
            & (pts[point_col] >= buckets[lo]) & (pts[point_col] <= buckets[hi]))
    return pts.join(buckets, cond, how).drop("_pbucket", "_bucket")
