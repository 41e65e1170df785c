"""Jobs over the ``people`` table (id, name, age, face score)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import unit_interval_hash
from tidewater.operators.ranking import positions, top_n_per_group
from tidewater.session import new_run_dir
from tidewater.sinks.files import append_json, write_snapshot
from tidewater.sources.tables import SCHEMAS, read_table

PERSON_SCHEMA = SCHEMAS["people"]


def _people(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "people")


def people_shortlist(people: DataFrame, min_face: int = 80, k: int = 10) -> DataFrame:
    """The ``k`` oldest people scoring at least ``min_face`` (ties by id)."""
    eligible = people.filter((F.col("face") >= min_face) & F.col("age").isNotNull())
    top = eligible.orderBy(F.desc("age"), F.asc("id")).limit(k)
    ranked = top_n_per_group(top, [], [F.desc("age"), F.asc("id")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "id", "name", "age", "face")


def people_ranking(people: DataFrame) -> DataFrame:
    """Two total orders over all people, each a distributed dense numbering:
    rank_a by face asc, age desc, id; rank_b by face desc, age desc, id (nulls last)."""
    base = people.select("id", "face", "age")
    a = positions(base, [F.asc_nulls_last("face"), F.desc_nulls_last("age"), F.asc("id")],
                  pos_col="rank_a")
    b = positions(base, [F.desc_nulls_last("face"), F.desc_nulls_last("age"), F.asc("id")],
                  pos_col="rank_b").select("id", "rank_b")
    return a.join(b, "id").select("id", "face", "age", F.col("rank_a").cast("long"),
                                  F.col("rank_b").cast("long"))


def json_column_roundtrip(people: DataFrame) -> DataFrame:
    """Pack each person into a JSON text column and unpack it back to typed columns."""
    packed = people.select("id", F.to_json(F.struct("id", "name", "age", "face")).alias("json"))
    inner = T.StructType([f for f in PERSON_SCHEMA.fields])
    unpacked = packed.select("id", "json", F.from_json("json", inner).alias("_p"))
    return unpacked.select("id", "json", "_p.name", "_p.age", "_p.face")


def random_column(people: DataFrame, seed: int = 42) -> DataFrame:
    """A seeded value in [0, 1) per person, fixed by seed and id on any partitioning."""
    return people.select("id", "name", unit_interval_hash(seed, "id").alias("r"))


def snapshot_roundtrip(people: DataFrame, out_dir: str) -> DataFrame:
    """Save a typed snapshot to a new folder and reload it with the same schema."""
    write_snapshot(people, out_dir)
    return people.sparkSession.read.schema(people.schema).parquet(out_dir)


# ------------------------------------------------------------------------------ jobs

def people_shortlist_job(spark, root):
    """The shortlist, appended as JSON lines to a new folder and returned as read back."""
    out = append_json(people_shortlist(_people(spark, root)),
                            new_run_dir(spark, "people_shortlist"))
    return (spark.read.schema("rank int, id bigint, name string, age int, face int").json(out))


def people_ranking_job(spark, root):
    return people_ranking(_people(spark, root))


def json_column_roundtrip_job(spark, root):
    return json_column_roundtrip(_people(spark, root))


def random_column_job(spark, root):
    return random_column(_people(spark, root))


def snapshot_roundtrip_job(spark, root):
    return snapshot_roundtrip(_people(spark, root), new_run_dir(spark, "snapshot"))


# ------------------------------------ expected results as DuckDB SQL (for tests)

PEOPLE_SHORTLIST_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY age DESC, id) AS rank FROM people
           WHERE face >= 80 AND age IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, id, name, age, face FROM r WHERE rank <= 10
"""

PEOPLE_RANKING_SQL = """
SELECT id, face, age,
       row_number() OVER (ORDER BY face ASC NULLS LAST, age DESC NULLS LAST, id) AS rank_a,
       row_number() OVER (ORDER BY face DESC NULLS LAST, age DESC NULLS LAST, id) AS rank_b
FROM people
"""

SNAPSHOT_ROUNDTRIP_SQL = "SELECT id, name, age, face FROM people"

CATALOG_TABLE_LOAD_SQL = """
SELECT r.range AS x, 'val_' || CAST(r.range AS VARCHAR) AS label, p.name
FROM range(1, 101) r JOIN people p ON p.id = r.range
"""

JDBC_RANGE_READ_SQL = "SELECT id, name, age, face FROM people WHERE id BETWEEN 1 AND 1000"
