"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema skips inference and lets Parquet prune columns and
push filters into the scan.  One Parquet file or folder per table, named
``<root>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.session import ensure_job_settings

S, L, I, D, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.TimestampType(), T.BinaryType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "access_log": _schema(("ts", S), ("client_ip", S), ("visitor_id", S), ("method", S),
                          ("url", S), ("status", I), ("bytes_sent", L), ("referer", S),
                          ("agent", S)),
    "text_lines": _schema(("file", S), ("line_no", L), ("value", S)),
    "presence": _schema(("phone", S), ("ts", L), ("station", S), ("flag", I)),
    "stations": _schema(("station", S), ("lng", S), ("lat", S), ("extra", I)),
    "ip_ranges": _schema(("start_ip", S), ("end_ip", S), ("lo", L), ("hi", L),
                         ("continent", S), ("country", S), ("province", S), ("city", S),
                         ("isp", S), ("area_code", S), ("country_code", S), ("lng", S),
                         ("lat", S)),
    "employees": _schema(("name", S), ("age", L), ("dep_id", L), ("gender", S),
                         ("salary", D)),
    "departments": _schema(("id", L), ("name", S)),
    "people": _schema(("id", L), ("name", S), ("age", I), ("face", I)),
    "commands": _schema(("seq", L), ("ts", TS), ("key", S), ("op", S), ("field", S),
                        ("value", S), ("score", D)),
    "task_log": _schema(("seq", L), ("ts", TS), ("task_id", S), ("event", S),
                        ("worker", S)),
    "doc_requests": _schema(("seq", L), ("ts", TS), ("action", S), ("index_name", S),
                            ("doc_type", S), ("doc_id", S), ("body", S),
                            ("upsert_body", S)),
    "topic_messages": _schema(("topic", S), ("partition", I), ("offset", L), ("key", B),
                              ("value", B), ("ts", TS)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under ``root`` with its declared schema."""
    ensure_job_settings(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
