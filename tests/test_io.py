import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sinks import files as W
from tidewater.sources import catalog
from tidewater.sources.files import parse_delimited, read_delimited, read_json_lines, read_text
from tidewater.plans import text

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                       T.StructField("age", T.IntegerType())])


def test_delimited_strict_and_lenient(spark, tmp_path):
    p = tmp_path / "people.txt"
    # Made-up rows for the test: one extra field, one short line, one bad number.
    p.write_text("1,ann,30,extra\n2,bob,41\n3,cy\n4,dee,x\n")
    lenient = read_delimited(spark, str(p), SCHEMA, ",", strict=False).orderBy("id").collect()
    assert [tuple(r) for r in lenient] == [(1, "ann", 30), (2, "bob", 41), (3, "cy", None),
                                           (4, "dee", None)]
    with pytest.raises(Exception):
        read_delimited(spark, str(p), SCHEMA, ",", strict=True).collect()
    ws = spark.createDataFrame([("5  eve   22",)], "value string")
    assert tuple(parse_delimited(ws, SCHEMA, r"\s+").first()) == (5, "eve", 22)


def test_text_and_json_readers(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x y\n\nz\n")
    lines = read_text(spark, str(tmp_path / "a.txt"), with_file=True)
    assert lines.count() == 3 and lines.filter(F.col("file").endswith("a.txt")).count() == 3
    (tmp_path / "j.json").write_text('{"id": 1, "v": 2}\n{"id": 2, "v": 2.5}\n')
    inferred = read_json_lines(spark, str(tmp_path / "j.json"))
    assert dict(inferred.dtypes)["v"] == "double"


def test_tuple_text_and_partitioned_output(spark, tmp_path):
    df = spark.createDataFrame([("a,b", 2, "h1"), ("c", 1, "h1"), ("d", 5, None)],
                               "word string, n bigint, host string")
    out = W.write_tuple_text(df, str(tmp_path / "t"), "word", "n")
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["(a,b,2)", "(c,1)", "(d,5)"]
    W.write_tuple_text(df.limit(1), out, "word", "n")
    assert spark.read.text(out).count() == 1
    part = W.write_partitioned(df, str(tmp_path / "p"), "host", ["n"])
    folders = sorted(os.listdir(part))
    assert "host=h1" in folders and "host=__HIVE_DEFAULT_PARTITION__" in folders


def test_snapshot_is_never_overwritten(spark, tmp_path):
    df = spark.range(3)
    out = W.write_snapshot(df, str(tmp_path / "s"))
    with pytest.raises(Exception):
        W.write_snapshot(df, out)
    W.append_json(df, str(tmp_path / "j"))
    W.append_json(df, str(tmp_path / "j"))
    assert spark.read.json(str(tmp_path / "j")).count() == 6


def test_catalog_load_appends(spark, tmp_path):
    p = tmp_path / "src.tsv"
    p.write_text("1\tone\n2\ttwo\n150\tbig\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    catalog.load_into_table(spark, str(p), "t_load_test", schema, "\t")
    catalog.generated_view(spark, "t_rec", 100)
    assert sorted(tuple(r) for r in catalog.join_view_to_table(spark, "t_rec", "t_load_test").collect()) \
        == [(1, "val_1", "one"), (2, "val_2", "two")]
    catalog.load_into_table(spark, str(p), "t_load_test", schema, "\t")
    assert spark.table("t_load_test").count() == 6


def test_sequence_file_round_trip(spark, tmp_path):
    counts = spark.createDataFrame([("", 3), ("é", 1), ("a,b", 2)], "word string, n bigint")
    out = text.write_sequence_file(counts, str(tmp_path / "seq"))
    back = text.read_sequence_file(spark, out)
    assert sorted(tuple(r) for r in back.collect()) == [("", 3), ("a,b", 2), ("é", 1)]
