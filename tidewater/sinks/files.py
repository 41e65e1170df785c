"""File writers: text lines, JSON lines, partitioned folders, snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_tuple_text(df: DataFrame, out_dir: str, *cols: str) -> str:
    """One text line per row, rendered as '(a,b,...)'; a rerun replaces the output."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    line = F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
    df.select(line.alias("value")).write.mode("overwrite").text(out_dir)
    return out_dir


def append_json(df: DataFrame, out_dir: str) -> str:
    df.write.mode("append").json(out_dir)
    return out_dir


def write_partitioned(df: DataFrame, out_dir: str, key: str, order: list[str] | None = None) -> str:
    """One folder per distinct key value, rows range-partitioned so a large key spreads
    over several ordered files; a rerun replaces the output."""
    order = order or []
    (df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
       .write.mode("overwrite").partitionBy(key).parquet(out_dir))
    return out_dir


def write_snapshot(df: DataFrame, out_dir: str) -> str:
    """A typed snapshot in a new folder (an existing folder is an error)."""
    df.write.mode("errorifexists").parquet(out_dir)
    return out_dir
