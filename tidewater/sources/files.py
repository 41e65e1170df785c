"""Text, delimited and JSON-lines readers (interchange formats)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text(spark: SparkSession, path: str, *, with_file: bool = False) -> DataFrame:
    """One row per line of a file or folder, in a ``value`` column.

    With ``with_file`` the source path is kept in a ``file`` column.
    """
    df = spark.read.text(path)
    if with_file:
        df = df.select(F.col("_metadata.file_path").alias("file"), "value")
    return df


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = ",",
                    *, strict: bool = True, column: str = "value") -> DataFrame:
    """Type delimited text lines by position: field i of the line becomes column i.

    No header, no quoting; fields beyond the schema are ignored.  ``sep`` is a
    regular expression (use ``r"\\s+"`` for runs of blanks).  Strict mode raises on a
    short line or a bad number, as a typed load should; lenient mode yields nulls.
    """
    parts = F.split(F.col(column), sep, -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = parts.getItem(i) if strict else F.get(parts, F.lit(i))
        typed = raw.cast(field.dataType) if strict else raw.try_cast(field.dataType)
        cols.append(typed.alias(field.name))
    return lines.select(*cols)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   *, strict: bool = True) -> DataFrame:
    """Typed table from delimited text files (see ``parse_delimited``)."""
    return parse_delimited(spark.read.text(path), schema, sep, strict=strict)


def read_json_lines(spark: SparkSession, path: str,
                    schema: T.StructType | None = None) -> DataFrame:
    """JSON lines with a declared schema; inference only when no schema is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
