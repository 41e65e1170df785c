"""Seeded samples that depend on the rows alone, not on how they are partitioned or ordered.

Chances come from a hash of the row, the seed and the number of the copy, so copies of a row are
drawn independently.  Whole rows are shuffled only once they are drawn; before that
a 128-bit hash stands for each.
"""

from __future__ import annotations

from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.columns import unit_interval_hash
from tidewater.operators.range_join import range_join
from tidewater.session import cut_lineage

BLOCK = 4096        # copies listed at once
BUCKET_BITS = 16    # rows are numbered within buckets of their hash
HASH = ["_hash_a", "_hash_b"]


def _hashed(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.xxhash64(F.lit(k), *df.columns) for k, name in enumerate(HASH)})


def _repeated(df: DataFrame, times: str, number: str = "_number") -> DataFrame:
    """Each row as often as its column ``times`` says, numbered from 1."""
    begin = F.explode(F.sequence(F.lit(0).cast("long"), F.col(times) - 1, F.lit(BLOCK).cast("long")))
    return (df.where(F.col(times) > 0).withColumn("_begin", begin)
            .withColumn(number, F.explode(F.sequence(F.col("_begin") + 1, F.least(F.col(times), F.col("_begin") + BLOCK))))
            .drop("_begin"))


def _drawn(df: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows whose hashes are in ``chosen``, each content as often as its column ``_times`` says."""
    rows = _hashed(df).join(chosen, HASH).select(*df.columns, "_times").distinct()
    return _repeated(rows, "_times").select(*df.columns)


def _copies(df: DataFrame) -> DataFrame:
    return _hashed(df).groupBy(*HASH).agg(F.count(F.lit(1)).alias("_copies"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Every row with the same chance ``fraction``, at most once."""
    kept = (_repeated(_copies(df), "_copies").where(unit_interval_hash(seed, *HASH, "_number") < F.lit(fraction))
            .groupBy(*HASH).agg(F.count(F.lit(1)).alias("_times")))
    return _drawn(df, kept)


def _poisson(uniform: Column, mean: float) -> Column:
    """The Poisson-distributed number that belongs to a uniform one."""
    chance, below, passed = exp(-mean), exp(-mean), F.lit(0).cast("long")
    k = 0
    while below < 1 - 1e-15 and (k <= mean or chance > 1e-17):
        passed += (uniform >= F.lit(below)).cast("long")
        k += 1
        chance *= mean / k
        below += chance
    return passed


def sample_with_replacement(df: DataFrame, fraction: float = 1.0, seed: int = 7) -> DataFrame:
    """Every row a Poisson-distributed number of times with mean ``fraction``.

    A mean above 20 is put together from several smaller ones.
    """
    if fraction < 0:
        raise ValueError("fraction must not be negative")
    parts = max(1, int(-(-fraction // 20)))
    times = sum((_poisson(unit_interval_hash(seed, *HASH, "_number", F.lit(k)), fraction / parts) for k in range(parts)),
                F.lit(0).cast("long"))
    counted = (_repeated(_copies(df), "_copies").groupBy(*HASH).agg(F.sum(times).alias("_times")).where("_times > 0"))
    return _drawn(df, counted)


def sample_exact_with_replacement(df: DataFrame, n: int = 1000, seed: int = 7) -> DataFrame:
    """Exactly ``n`` draws, each of any row with the same chance; none from an empty table.

    Rows are numbered in the order of their hashes.  Each draw names a number: the sizes of
    the buckets say in which bucket it lies, and a sort within the bucket which row it is.
    Only rows of buckets with a draw are sorted.
    """
    bucket = F.shiftrightunsigned(F.xxhash64(F.lit(0), *df.columns), 64 - BUCKET_BITS)      # of the first hash
    sizes = cut_lineage(df.groupBy(bucket.alias("_bucket_no")).agg(F.count(F.lit(1)).alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    upto = F.sum("size").over(Window.orderBy("_bucket_no"))        # one row per bucket
    buckets = sizes.select("_bucket_no", (upto - F.col("size")).alias("lo"), (upto - 1).alias("hi"))
    draws = df.sparkSession.range(n if total else 0).select(F.floor(unit_interval_hash(seed, "id") * F.lit(total)).alias("at"))
    placed = range_join(draws, buckets, "at", how="inner", bits=max(0, total.bit_length() - BUCKET_BITS))

    # At most 2^BUCKET_BITS rows, however large the table is.
    hit = F.broadcast(placed.select(F.col("_bucket_no").alias("_hit")).distinct())
    copies = _copies(df.join(hit, bucket == F.col("_hit"), "left_semi")).withColumn(
        "_bucket_no", F.shiftrightunsigned(HASH[0], 64 - BUCKET_BITS))
    before = F.sum("_copies").over(Window.partitionBy("_bucket_no").orderBy(*HASH)) - F.col("_copies")
    rows = copies.select("_bucket_no", before.alias("at"), F.struct(*HASH).alias("row"), F.lit(False).alias("draw"))
    asked = placed.select("_bucket_no", (F.col("at") - F.col("lo")).alias("at"), F.lit(None).cast(rows.schema["row"].dataType).alias("row"),
                          F.lit(True).alias("draw"))
    latest = F.last("row", ignorenulls=True).over(Window.partitionBy("_bucket_no").orderBy("at", "draw"))
    found = rows.unionByName(asked).withColumn("row", latest).where("draw")
    chosen = found.groupBy("row").agg(F.count(F.lit(1)).alias("_times")).select("row.*", "_times")
    return _drawn(df, F.broadcast(chosen) if n <= 1 << BUCKET_BITS else chosen)
