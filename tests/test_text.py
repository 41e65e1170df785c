import pytest

from tidewater.functions.columns import word_tokens
from tidewater.plans import text as X
from tests.conftest import assert_same

CASES = [
    ("word_count", X.word_count_job, X.WORD_COUNT_SQL),
    ("char_count", X.char_count_job, X.CHAR_COUNT_SQL),
    ("seeded_word_counts", X.seeded_word_counts_job, X.SEEDED_WORD_COUNTS_SQL),
    ("words_by_length", X.words_by_length_job, X.WORDS_BY_LENGTH_SQL),
    ("zip_by_position", X.zip_by_position_job, X.ZIP_BY_POSITION_SQL),
    ("file_keywords", X.file_keywords_job, X.FILE_KEYWORDS_SQL),
    ("text_export", X.text_export_job, X.TEXT_EXPORT_SQL),
    ("sequence_file_export", X.sequence_file_export_job, X.SEQUENCE_FILE_EXPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), sql, root, ["text_lines"])


def test_tokens_follow_jvm_split(spark):
    df = spark.createDataFrame([("a b  c",), ("",), ("   ",), ("a b ",), (" a",), ("x\ty",)],
                               "v string")
    got = [r[0] for r in df.select(word_tokens("v")).collect()]
    assert got == [["a", "b", "", "c"], [""], [], ["a", "b"], ["", "a"], ["x\ty"]]


def test_word_count_ranks_are_dense_and_ordered(spark):
    lines = spark.createDataFrame(
        [("f", i, v) for i, v in enumerate(["b a", "a c", "c a", "", "  "])],
        "file string, line_no bigint, value string")
    rows = [tuple(r) for r in X.word_count(lines).orderBy("rank").collect()]
    assert rows == [("a", 3, 1), ("c", 2, 2), ("", 1, 3), ("b", 1, 4)]


def test_sequence_file_holds_small_and_large_counts_as_longs(spark, tmp_path):
    pairs = [("", 1), ("été", 2**31), ("b", 2**62), ("水", 70_000)]
    out = X.write_sequence_file(spark.createDataFrame(pairs, "word string, n bigint"), str(tmp_path / "pairs"))
    assert sorted(tuple(r) for r in X.read_sequence_file(spark, out).collect()) == sorted(pairs)
    headers = [f.read_bytes()[:100] for f in (tmp_path / "pairs").glob("part-*")]
    assert all(b"hadoop.io.LongWritable" in h for h in headers)


def test_exported_lines_keep_carriage_returns(spark, tmp_path):
    lines = spark.createDataFrame([("f", 1, "a\rb c")], "file string, line_no bigint, value string")
    out = X.write_text_lines(X.tuple_lines(X.word_count(lines)), str(tmp_path / "lines"))
    got = sorted(r[0] for r in spark.read.text(out, lineSep="\n").collect())
    assert got == ["(a\rb,1)", "(c,1)"]
