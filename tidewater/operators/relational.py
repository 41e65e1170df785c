"""Relational operators whose meaning goes beyond a single Spark call.

Plain projections, filters, joins, sorts, limits and set operations are direct
DataFrame calls (``select``, ``filter``, ``join``, ``orderBy``, ``limit``,
``unionByName``, ``intersect``, ``subtract``) and need no wrapper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.operators.ranking import positions


def two_level_aggregate(df: DataFrame, value: str, bucket: str, zero,
                        keys: Sequence[str] = ()) -> DataFrame:
    """Fold each bucket with max (seeded by ``zero``), then merge buckets with a sum.

    The seed applies once per (key, bucket) and, without keys, once more in the
    merge; the bucket column is explicit, so the result never depends on physical
    partitions.
    """
    keys = list(keys)
    per_bucket = df.groupBy(*keys, bucket).agg(
        F.greatest(F.max(value), F.lit(zero)).alias("_part"))
    if keys:
        return per_bucket.groupBy(*keys).agg(F.sum("_part").alias("result"))
    return per_bucket.agg((F.sum("_part") + F.lit(zero)).alias("result"))


def combine_seeded(df: DataFrame, key: str, value: str, bucket: str, seed) -> DataFrame:
    """Per key, each bucket's partial sum starts at ``seed``; partials are summed.
    Null values add nothing."""
    return (df.groupBy(key, bucket)
              .agg((F.coalesce(F.sum(value), F.lit(0)) + F.lit(seed)).alias("_part"))
              .groupBy(key).agg(F.sum("_part").alias("result"), F.count(F.lit(1)).alias("buckets")))


def collect_ordered(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """Per key, the values in ``order`` order (nulls kept by wrapping in a struct)."""
    items = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return df.groupBy(key).agg(F.transform(items, lambda s: s["v"]).alias("values"))


def fold_strings(df: DataFrame, key: str, value: str, order: str, sep: str = "") -> DataFrame:
    """Per key, the values concatenated in ``order`` order."""
    return collect_ordered(df, key, value, order).select(
        key, F.array_join("values", sep).alias("folded"))


def dedupe_by_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``prefer`` order, chosen by one aggregation."""
    others = [c for c in df.columns if c not in keys]
    rank = F.struct(*prefer, *[F.col(c) for c in others])
    pick = F.min_by(F.struct(*[F.col(c) for c in others]), rank)
    return df.groupBy(*keys).agg(pick.alias("_r")).select(*keys, "_r.*")


def collect_map(df: DataFrame, key: str, value: str, group: str | None = None) -> DataFrame:
    """Fold unique keys into a map, overall or per ``group`` (duplicate keys must be
    removed first; they raise)."""
    entries = F.map_from_entries(F.collect_list(F.struct(key, value))).alias("map")
    return df.groupBy(group).agg(entries) if group else df.agg(entries)


def observed_totals(df: DataFrame, name: str, **aggs: Column) -> tuple[DataFrame, Observation]:
    """Attach totals gathered as a side effect of whatever action runs ``df`` next."""
    obs = Observation(name)
    return df.observe(obs, *[c.alias(n) for n, c in aggs.items()]), obs


def zip_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[Column],
                    right_order: Sequence[Column]) -> DataFrame:
    """Pair the i-th rows of two inputs (each in an explicit total order); rows beyond
    the shorter input are dropped.  Positions come from the distributed numbering."""
    lp = positions(left, left_order, pos_col="_pos")
    rp = positions(right, right_order, pos_col="_pos")
    l_cols = [F.col(c).alias(f"left_{c}") for c in left.columns]
    r_cols = [F.col(c).alias(f"right_{c}") for c in right.columns]
    return lp.select("_pos", *l_cols).join(rp.select("_pos", *r_cols), "_pos").withColumnRenamed(
        "_pos", "pos")


def sort_within_groups(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Each key's rows together in one partition, sorted locally (no global sort)."""
    return df.repartition(key).sortWithinPartitions(key, *order)


def key_by(df: DataFrame, expr: Column, name: str = "key") -> DataFrame:
    """Add a derived key column (for example ``F.length("word")``)."""
    return df.withColumn(name, expr)


def flatten_tokens(df: DataFrame, lines: str, sep: str = " ", name: str = "token") -> DataFrame:
    """Rows holding arrays of lines become one row per token of every line."""
    return df.select(F.explode(F.flatten(F.transform(lines, lambda s: F.split(s, sep)))).alias(name))


def flat_map_values(df: DataFrame, key: str, values: Column, name: str = "value") -> DataFrame:
    """One row per produced value, repeating the key."""
    return df.select(key, F.explode(values).alias(name))


def stamp_run_time(df: DataFrame, as_of=None) -> DataFrame:
    """Add the run date and time; ``as_of`` fixes both for repeatable runs."""
    if as_of is None:
        return df.withColumn("run_date", F.current_date()).withColumn("run_time",
                                                                      F.current_timestamp())
    ts = F.lit(as_of).cast("timestamp")
    return df.withColumn("run_date", ts.cast("date")).withColumn("run_time", ts)


def format_rows(df: DataFrame, template: str, *cols: str, name: str = "line") -> DataFrame:
    """Render each row with a printf-style template."""
    return df.select(F.format_string(template, *[F.col(c) for c in cols]).alias(name))


def count_by_value(df: DataFrame) -> DataFrame:
    """Rows per whole record (nulls compare equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("count"))
