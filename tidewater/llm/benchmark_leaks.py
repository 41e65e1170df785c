"""Benchmark items found inside documents, however long the documents are.

Items are put into size classes.  Of each item a MinHash sketch is kept: its shingles with
the smallest hashes.  A document that holds most of the item holds most of the sketch, so
documents are searched for sketch values only; the class says how many must be there.
Every document found is then checked with all shingles of the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.bitmaps import BITS, bitmap, has, position
from tidewater.llm.storage import stored, unused
from tidewater.llm.words import shingle_sets, slices, utf8, word_spans

# Shingles of an item at most -> size of its sketch.  Items up to the first size are looked up whole.
SIZE_CLASSES = [(16, 16), (64, 24), (1024, 32), (2**62, 48)]
MISSED = 1e-6       # share of wanted items that have too little of their sketch in the document


def least_hits(sketch: int, part: float) -> int:
    """Values of a sketch that a document with this part of the item has but for a chance of ``MISSED``."""
    fewer, hits = 0.0, 0
    while hits <= sketch:
        fewer += comb(sketch, hits) * part**hits * (1 - part)**(sketch - hits)
        if fewer > MISSED:
            return hits
        hits += 1
    return sketch


def _place(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BITS)).astype(np.int64)


def _rows(ids: pa.Array, begin: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """One row per value, each with the id of the row it belongs to."""
    owner = pa.array(np.repeat(np.arange(len(begin) - 1), np.diff(begin)))
    return pa.RecordBatch.from_pydict({"id": ids.take(owner), **{k: pa.array(v) for k, v in values.items()}})


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Pairs (doc_id, item_id) where the document has most of the item, with ``containment``.

    Containment is the share of the item's distinct ``shingle_words``-word shingles that
    are in the document, at least ``percent`` hundredths.  An item of fewer words is found
    wherever these words follow one another; an item without text is found nowhere.  Items
    that share an id are searched as one.  Rows without id are skipped.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    spark = docs.sparkSession
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = np.diff(word_spans(*utf8(batch.column("text")))[2])
            for size in range(1, shingle_words + 1):
                own = batch.filter(pa.array(np.minimum(words, shingle_words) == size))
                shingles, begin = shingle_sets(own.column("text"), size)
                yield _rows(own.column("item_id"), begin, shingle=shingles.view(np.int64), at=_place(shingles),
                            words=np.full(len(shingles), size, np.int32))

    items = stored(benchmark.where("item_id is not null").select("item_id", "text")
                   .mapInArrow(spread, f"id {item_type}, shingle long, at long, words int")
                   .withColumnRenamed("id", "item_id").distinct(), "items")
    run_lengths = [r.words for r in items.select("words").distinct().collect()]
    sizes = items.groupBy("item_id").agg(F.count("shingle").alias("n"))
    part = percent / 100
    enough = ceil(log(MISSED) / log(1 - part)) if part < 1 else 1       # below it, a sketch may well have no hit at all
    kept, least = F.lit(0), F.lit(0)
    for most, sketch in reversed(SIZE_CLASSES):
        sketch = max(sketch, enough)
        kept, least = (F.when(F.col("n") <= most, x).otherwise(y) for x, y in ((sketch, kept), (max(1, least_hits(sketch, part)), least)))
    least = F.when(F.col("n") <= F.col("kept"), F.ceil(F.col("n") * percent / 100 - 1e-9)).otherwise(least)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("at", "shingle"))
    sketches = stored(items.withColumn("rank", rank).join(sizes.withColumn("kept", kept), "item_id")
                      .where("rank <= kept").select("item_id", "shingle", "at", "n", least.alias("least")), "sketches")

    texts = docs.where("doc_id is not null").select("doc_id", "text", position("doc_id").alias("at"))

    def search(values: DataFrame, among: DataFrame | None = None) -> DataFrame:
        """Shingles of all texts, or of the documents ``among``, that are among ``values`` or share a bit with one."""
        shared = spark.sparkContext.broadcast(bitmap(values.select("at")))
        chosen = among and spark.sparkContext.broadcast(bitmap(among.select(position("doc_id").alias("at"))))

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                if chosen:
                    batch = batch.filter(pa.array(has(chosen.value, batch.column("at").to_numpy(zero_copy_only=False))))
                for size in run_lengths:
                    shingles, begin = shingle_sets(batch.column("text"), size)
                    hit = has(shared.value, _place(shingles))
                    yield _rows(batch.column("doc_id"), np.append(0, np.cumsum(hit))[begin], shingle=shingles[hit].view(np.int64))

        return texts.mapInArrow(found, f"id {doc_type}, shingle long").withColumnRenamed("id", "doc_id")

    likely = stored(search(sketches).join(sketches, "shingle").groupBy("doc_id", "item_id")
                    .agg(F.countDistinct("shingle").alias("hits"), F.first("least").alias("least"))
                    .where("hits >= least").select("doc_id", "item_id"), "likely")
    common = (search(items, likely).join(items, "shingle").groupBy("doc_id", "item_id")
              .agg(F.countDistinct("shingle").alias("common")))
    return (common.join(likely, ["doc_id", "item_id"]).join(sizes, "item_id")
            .where(F.col("common") * 100 >= F.col("n") * percent)
            .select("doc_id", "item_id", (F.col("common") / F.col("n")).alias("containment")))


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """All benchmark items in all documents: doc_id, item_id and containment."""
    return benchmark_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with or without an id."""
    text_hash = unused(docs, "text_hash")
    hashed = docs.withColumn(text_hash, F.xxhash64("text"))
    leaks = benchmark_leaks(hashed.select(F.col(text_hash).alias("doc_id"), "text"), benchmark)
    return hashed.join(leaks.select(F.col("doc_id").alias(text_hash)).distinct(), text_hash, "left_anti").select(*docs.columns)
