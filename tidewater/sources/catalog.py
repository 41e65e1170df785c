"""Catalog tables loaded from delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.files import parse_delimited


def ensure_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create a managed table with ``schema`` if it does not exist."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet")


def load_into_table(spark: SparkSession, path: str, table: str, schema: T.StructType,
                    sep: str = "\t") -> None:
    """Load a delimited file into the table; each load appends."""
    ensure_table(spark, table, schema)
    rows = parse_delimited(spark.read.text(path), schema, sep, strict=False)
    rows.write.insertInto(table)


def generated_view(spark: SparkSession, name: str, n: int = 100) -> None:
    """A view of x = 1..n with label 'val_' || x."""
    (spark.range(1, n + 1).select(F.col("id").alias("x"),
                                  F.concat(F.lit("val_"), F.col("id").cast("string")).alias("label"))
          .createOrReplaceTempView(name))


def join_view_to_table(spark: SparkSession, view: str, table: str) -> DataFrame:
    """SQL join of the generated view to the catalog table on x = id."""
    return spark.sql(f"SELECT v.x, v.label, t.name FROM {view} v JOIN {table} t ON t.id = v.x")
