"""Word and character statistics over lines of text files.

Input ``text_lines`` (file, line_no, value).  Tokens are cut at single spaces the
way a JVM ``String.split(" ")`` does: trailing empty tokens are dropped, inner ones
kept.  All counting is explode + map-side-combined aggregation; ranks over the
whole vocabulary use the distributed ``positions`` operator, not a single-task
window.
"""

from __future__ import annotations

from pyspark.serializers import NoOpSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import BLANKS, word_tokens
from tidewater.operators.ranking import positions
from tidewater.session import cut_lineage, new_run_dir, publish_run
from tidewater.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def tokens(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per token occurrence, in column ``word``."""
    return lines.select(F.explode(word_tokens(column)).alias("word"))


def word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """(word, n): occurrences of each distinct token."""
    return tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(lines: DataFrame) -> DataFrame:
    """Token frequencies with rank: n descending, ties by word in binary order."""
    counts = word_counts(lines)
    ranked = positions(counts, [F.desc("n"), F.asc("word")])
    return ranked.select("word", "n", F.col("rank").cast("long").alias("rank"))


def char_count(lines: DataFrame) -> DataFrame:
    """Frequency of every code point (spaces included), rank by n ascending then char."""
    chars = lines.select(F.explode(F.regexp_extract_all("value", F.lit(r"(?s)."), 0)).alias("ch"))
    counts = chars.groupBy("ch").agg(F.count(F.lit(1)).alias("n"))
    ranked = positions(counts, [F.asc("n"), F.asc("ch")])
    return ranked.select("ch", "n", F.col("rank").cast("long").alias("rank"))


def seeded_word_counts(lines: DataFrame, offset: int = 10) -> DataFrame:
    """Two-level count with a seed: each file's partial count starts at ``offset``.

    The file is the bucket: per (word, file) the partial is offset + occurrences, and
    the total sums the partials, so total = n + offset * files.
    """
    per_file = (lines.select("file", F.explode(word_tokens("value")).alias("word"))
                     .groupBy("word", "file").agg(F.count(F.lit(1)).alias("_n")))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.col("_n") + F.lit(offset)).cast("long").alias("total"))


def words_by_length(lines: DataFrame) -> DataFrame:
    """Distinct non-empty tokens grouped by length in code points and folded into one
    string in binary order."""
    distinct = tokens(lines).filter(F.col("word") != "").distinct()
    return (distinct.groupBy(F.length("word").cast("int").alias("len"))
            .agg(F.count(F.lit(1)).alias("words"),
                 F.array_join(F.array_sort(F.collect_list("word")), "").alias("joined")))


def zip_by_position(lines: DataFrame, a: str | None = None, b: str | None = None) -> DataFrame:
    """Pair the i-th line of file ``a`` with the i-th line of file ``b``.

    Lines are numbered per file in line_no order with the distributed ``positions``
    operator, then joined on the number.  Defaults: the two smallest file names.
    """
    if a is None or b is None:
        names = [r[0] for r in lines.select("file").distinct().orderBy("file").limit(2).collect()]
        if len(names) < 2:
            return lines.sparkSession.createDataFrame([], "pos bigint, left string, right string")
        a, b = names
    two = lines.filter(F.col("file").isin(a, b)).select("file", "line_no", "value")
    numbered = positions(two, [F.asc("line_no")], group_cols=["file"], pos_col="pos")
    left = numbered.filter(F.col("file") == a).select("pos", F.col("value").alias("left"))
    right = numbered.filter(F.col("file") == b).select("pos", F.col("value").alias("right"))
    return left.join(right, "pos").select(F.col("pos").cast("long"), "left", "right")


def file_keywords(lines: DataFrame) -> DataFrame:
    """Words of every file, ranked by how characteristic they are of it.

    The weight is the word's count in the file times ln(files / files with the word).
    Words part at any ASCII white space.
    """
    own = cut_lineage(lines.select("file", F.explode(word_tokens("value", BLANKS)).alias("word"))
                      .groupBy("file", "word").agg(F.count(F.lit(1)).alias("n")))
    everywhere = own.groupBy("word").agg(F.sum("n").alias("total"), F.count("file").alias("files"))
    n_files = lines.select("file").distinct().count()
    weighed = own.join(everywhere, "word").withColumn("weight", F.col("n") * F.log(F.lit(float(n_files)) / F.col("files")))
    ranked = positions(weighed, [F.round("weight", 6).desc(), F.asc("word")], group_cols=["file"])
    return ranked.select("file", "word", "n", "total", "files", "weight", F.col("rank").cast("long").alias("rank"))


def tuple_lines(counts: DataFrame) -> DataFrame:
    """'(word,n)' text lines, in rank order."""
    return counts.orderBy("rank").select(
        F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("n").cast("string"), F.lit(")"))
        .alias("line"))


def write_text_lines(lines: DataFrame, out_dir: str) -> str:
    """Write one text line per row (column ``line``); a rerun replaces the output."""
    lines.write.mode("overwrite").text(out_dir)
    return out_dir


def _pickled_pair(pair: tuple[str, int]) -> bytes:
    """A (text, integer) tuple in pickle protocol 2, the integer always with 8 bytes.

    Python's own pickles shorten small integers, and Spark writes those as 32-bit values.
    """
    key = pair[0].encode()
    return (b"\x80\x02X" + len(key).to_bytes(4, "little") + key
            + b"\x8a\x08" + pair[1].to_bytes(8, "little", signed=True) + b"\x86.")


def write_sequence_file(pairs: DataFrame, out_dir: str, key: str = "word",
                        value: str = "n") -> str:
    """Write (key, count) pairs as a Hadoop SequenceFile of Text keys and LongWritable values.

    This is the one place rows pass through Python workers: the SequenceFile writer is
    only reachable from the RDD API.
    """
    pickles = pairs.select(key, value).rdd.map(_pickled_pair)
    pickles._jrdd_deserializer = NoOpSerializer()
    pairs.sparkSession.sparkContext._jvm.PythonRDD.saveAsSequenceFile(pickles._jrdd, False, out_dir, None)
    return out_dir


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    rdd = spark.sparkContext.sequenceFile(path)
    return spark.createDataFrame(rdd, "key string, value bigint")


# ------------------------------------------------------------------------------ jobs

def word_count_job(spark, root):
    return word_count(_lines(spark, root))


def char_count_job(spark, root):
    return char_count(_lines(spark, root))


def seeded_word_counts_job(spark, root):
    return seeded_word_counts(_lines(spark, root))


def words_by_length_job(spark, root):
    return words_by_length(_lines(spark, root))


def zip_by_position_job(spark, root):
    return zip_by_position(_lines(spark, root))


def file_keywords_job(spark, root):
    return file_keywords(_lines(spark, root))


def text_export_job(spark, root):
    """Write '(word,n)' lines and return them as read back from the output folder."""
    out = write_text_lines(tuple_lines(word_count(_lines(spark, root))),
                           new_run_dir(spark, "text_export"))
    publish_run(spark, "text_export", out)
    return spark.read.text(out, lineSep="\n").select(F.col("value").alias("line"))


def sequence_file_export_job(spark, root):
    """Write word counts as a SequenceFile and return the pairs read back."""
    out = write_sequence_file(word_counts(_lines(spark, root)),
                              new_run_dir(spark, "sequence_file_export"))
    return read_sequence_file(spark, out)


# ------------------------------------ expected results as DuckDB SQL (for tests)

# Tokens: DuckDB's string_split keeps every empty token, so trailing spaces are
# removed first; an empty line stays one empty token and a blank-only line none.
TOKENS_SQL = """
SELECT file, unnest(CASE WHEN value = '' THEN [''::VARCHAR]
                         WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ' '), ' ') END) AS word
FROM text_lines
"""

WORD_COUNT_SQL = f"""
WITH t AS ({TOKENS_SQL}), c AS (SELECT word, count(*) AS n FROM t GROUP BY word)
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM c
"""

CHAR_COUNT_SQL = """
WITH ch AS (SELECT unnest(string_split(value, '')) AS ch FROM text_lines WHERE value <> ''),
c AS (SELECT ch, count(*) AS n FROM ch GROUP BY ch)
SELECT ch, n, row_number() OVER (ORDER BY n, ch) AS rank FROM c
"""

SEEDED_WORD_COUNTS_SQL = f"""
WITH t AS ({TOKENS_SQL}), f AS (SELECT word, file, count(*) AS n FROM t GROUP BY word, file)
SELECT word, count(*) AS files, sum(n + 10) AS total FROM f GROUP BY word
"""

WORDS_BY_LENGTH_SQL = f"""
WITH t AS (SELECT DISTINCT word FROM ({TOKENS_SQL}) WHERE word <> '')
SELECT CAST(length(word) AS INTEGER) AS len, count(*) AS words,
       string_agg(word, '' ORDER BY word) AS joined
FROM t GROUP BY length(word)
"""

ZIP_BY_POSITION_SQL = """
WITH files AS (SELECT DISTINCT file FROM text_lines ORDER BY file LIMIT 2),
a AS (SELECT min(file) AS f FROM files), b AS (SELECT max(file) AS f FROM files),
la AS (SELECT row_number() OVER (ORDER BY line_no) AS pos, value FROM text_lines
       WHERE file = (SELECT f FROM a)),
lb AS (SELECT row_number() OVER (ORDER BY line_no) AS pos, value FROM text_lines
       WHERE file = (SELECT f FROM b))
SELECT la.pos, la.value AS "left", lb.value AS "right" FROM la JOIN lb ON la.pos = lb.pos
"""

FILE_KEYWORDS_SQL = r"""
WITH l AS (SELECT file, regexp_replace(value, '[ \t\n\v\f\r]', ' ', 'g') AS v, value FROM text_lines),
t AS (SELECT file, unnest(CASE WHEN value = '' THEN [''::VARCHAR] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
                               ELSE string_split(rtrim(v, ' '), ' ') END) AS word FROM l),
o AS (SELECT file, word, count(*) AS n FROM t GROUP BY file, word),
e AS (SELECT word, sum(n) AS total, count(*) AS files FROM o GROUP BY word),
w AS (SELECT file, word, n, total, files,
             n * ln((SELECT count(DISTINCT file) FROM text_lines) / files) AS weight FROM o JOIN e USING (word))
SELECT *, row_number() OVER (PARTITION BY file ORDER BY round(weight, 6) DESC, word) AS rank FROM w
"""

TEXT_EXPORT_SQL = f"""
WITH t AS ({TOKENS_SQL})
SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS line FROM t GROUP BY word
"""

SEQUENCE_FILE_EXPORT_SQL = f"""
WITH t AS ({TOKENS_SQL}) SELECT word AS key, count(*) AS value FROM t GROUP BY word
"""

STREAM_RUNNING_COUNTS_SQL = f"""
WITH t AS ({TOKENS_SQL}) SELECT word, count(*) AS n FROM t GROUP BY word
"""
