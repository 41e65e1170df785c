"""From raw documents to packed training sequences, stage by stage.

Every stage takes what the one before has kept, and its result is written before the next
one starts.  All but the last return documents with their columns unchanged; the language
stage adds the column ``language``, by which packing keeps languages apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.benchmark_leaks import without_leaks
from tidewater.llm.language import in_known_languages
from tidewater.llm.mixture import pack_mixture
from tidewater.llm.quality import classify_quality
from tidewater.llm.similar_sets import without_near_copies
from tidewater.llm.storage import stored
from tidewater.llm.tokens import default_tokenizer


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return classify_quality(docs).where("accepted").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that some documents are labelled with; all that have letters if none is labelled.

    Adds ``language``, the language that the text is in.
    """
    return in_known_languages(docs, docs, found="language")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 4096 tokens in one language each, with a steady mixture of its sources."""
    return pack_mixture(docs, default_tokenizer(), apart="language")


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
