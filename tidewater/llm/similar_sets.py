"""Groups of documents whose shingle sets have a high Jaccard similarity.

Documents with equal sets become one.  Sets that agree on one of many small samples of
their shingles are gathered in groups.  Within a group, a token-group matrix tells which
shingles occur in which small block of similar sets; a set is compared with the members
of a block only if the block's shingles could make up the wanted overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bitmaps import bitmap, has, position
from tidewater.llm.components import connected_components
from tidewater.llm.storage import stored, unused
from tidewater.llm.words import mix, shingle_sets, slices

SEEDS, STARTS = 8, 8            # samples of a set: orders of the shingles, places where a sample starts in each
SAMPLE, SMALL_SAMPLE = 8, 4     # shingles of a sample, and for small sets
SMALL_SET = 48                  # sets around this size have samples of both kinds
GROUP_SHINGLES = 1 << 20        # shingles that one task compares at once
BLOCK = 32                      # sets of a block

_ODD = np.random.Generator(np.random.PCG64(77)).integers(1, 2**63, SEEDS, dtype=np.uint64) | np.uint64(1)
_STARTS = (np.arange(STARTS, dtype=np.uint64) << np.uint64(61))
_WEIGHTS = np.random.Generator(np.random.PCG64(78)).integers(1, 2**63, SAMPLE, dtype=np.uint64) | np.uint64(1)


def sample_keys(shingles: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Hashes of samples of one set, equal in two sets where all sampled shingles are in both.

    A sample is a run of neighbours in one of SEEDS orders.  With a similarity of 0.85,
    a sample agrees with a chance of a quarter, and all 64 differ in one case of 10^7.
    """
    n = len(shingles)
    orders = np.sort(mix(shingles[None, :] * _ODD[:, None]), axis=1)
    begin = np.stack([order.searchsorted(_STARTS) for order in orders])
    keys = []
    for k in {SMALL_SAMPLE if n * threshold < SMALL_SET else SAMPLE, SAMPLE if n >= SMALL_SET * threshold else SMALL_SAMPLE}:
        if n >= k:
            at = (begin[:, :, None] + np.arange(k)) % n
            own = np.take_along_axis(orders, at.reshape(SEEDS, -1), axis=1).reshape(SEEDS, STARTS, k)
            keys.append(mix((own * _WEIGHTS[:k]).sum(axis=2, dtype=np.uint64)).ravel())
    return keys


class BlockMatrix:
    """Which shingles occur in which block of similar sets."""

    def __init__(self, tokens: np.ndarray, begin: np.ndarray, side: np.ndarray):
        """``tokens``: small numbers for the shingles of all sets; a new block starts where the side changes."""
        n = len(begin) - 1
        turn = np.flatnonzero(np.append(True, side[1:] != side[:-1]))
        self.first = np.unique(np.concatenate([np.arange(a, b, BLOCK) for a, b in zip(turn, np.append(turn[1:], n))]))
        self.last = np.append(self.first[1:], n)
        block = np.repeat(np.searchsorted(self.first, np.arange(n), side="right") - 1, np.diff(begin))
        entries = np.unique(tokens.astype(np.int64) * len(self.first) + block)
        self.block = entries % len(self.first)
        self.row = np.searchsorted(entries // len(self.first), np.arange(tokens.max() + 2))

    def overlap(self, query: np.ndarray) -> np.ndarray:
        """How many of the query's shingles each block has."""
        a, n = self.row[query], self.row[query + 1] - self.row[query]
        at = np.arange(n.sum()) + np.repeat(a - np.append(0, np.cumsum(n)[:-1]), n)
        return np.bincount(self.block[at], minlength=len(self.first))


def links_within(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all pairs of sets with a similarity of ``percent`` or more.

    Of the links among sets that are connected already, only some are given.  Where
    ``side`` has two values, only pairs across them are compared.
    """
    sizes = np.array([len(s) for s in sets])
    least = -(-sizes * percent // 100)      # shingles that a similar set shares at least
    keep = np.arange(len(sets))
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.append(0, np.cumsum(sizes))
    while True:     # drop the sets for which all others together don't have enough
        times = np.bincount(tokens, minlength=1)
        shared = np.append(0, np.cumsum(times[tokens] > 1))
        enough = shared[begin[1:]] - shared[begin[:-1]] >= least[keep]
        if enough.all():
            break
        tokens, keep = tokens[np.repeat(enough, np.diff(begin))], keep[enough]
        begin = np.append(0, np.cumsum(sizes[keep]))
        if len(keep) < 2:
            return []
    lowest = np.minimum.reduceat(tokens, begin[:-1])
    order = np.lexsort((lowest, side[keep]))
    tokens = np.concatenate([tokens[begin[i]:begin[i + 1]] for i in order])
    keep = keep[order]
    begin = np.append(0, np.cumsum(sizes[keep]))
    size, least, side = sizes[keep], least[keep], side[keep]
    across = side[0] != side[-1]
    matrix = BlockMatrix(tokens, begin, side)

    label = np.arange(len(keep))
    marked = np.zeros(tokens.max() + 1, bool)
    found = []
    for q in range(len(keep)):
        query = tokens[begin[q]:begin[q + 1]]
        marked[query] = True
        for g in np.flatnonzero(matrix.overlap(query) >= least[q]):
            a, b = max(matrix.first[g], q + 1), matrix.last[g]
            if a >= b or across and side[a] == side[q] or (label[a:b] == label[q]).all():
                continue
            common = np.add.reduceat(marked[tokens[begin[a]:begin[b]]], begin[a:b] - begin[a], dtype=np.int64)
            alike = common * 100 >= percent * (size[q] + size[a:b] - common)
            for s in np.flatnonzero(alike & (label[a:b] != label[q])) + a:
                if label[s] != label[q]:
                    found.append((int(ids[keep[q]]), int(ids[keep[s]])))
                    label[label == label[s]] = label[q]
        marked[query] = False
    return found


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80, also: tuple[str, ...] = ()) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest id reachable by links.

    Two documents link if their sets of distinct ``shingle_words``-word shingles have a
    Jaccard similarity of ``percent`` hundredths or more.  A text with fewer words has
    one shingle; a null text or one without words has none and links with nothing.
    Rows that share an id count as linked; a row without an id is its own group of null.
    Only doc_id and text are read, and the columns ``also``, which the result then has too.
    """
    spark = docs.sparkSession
    rows, docs = docs.select("doc_id", "text", *also), docs.select("doc_id", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, begin = shingle_sets(batch.column("text"), shingle_words)
            first, second = (np.append(np.uint64(0), np.cumsum(mix(shingles * odd), dtype=np.uint64)) for odd in _ODD[:2])
            keys = [np.concatenate([*sample_keys(shingles[a:b], percent / 100), np.zeros(0, np.uint64)]).view(np.int64)
                    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist())]
            ends = np.append(0, np.cumsum([len(k) for k in keys]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": np.diff(begin).astype(np.int64),
                "set_a": (first[begin[1:]] - first[begin[:-1]]).view(np.int64),
                "set_b": (second[begin[1:]] - second[begin[:-1]]).view(np.int64),
                "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys))),
                **{c: batch.column(c) for c in also}})

    ids = docs.schema["doc_id"].dataType.simpleString()
    kinds = "".join(f", {c} {rows.schema[c].dataType.simpleString()}" for c in also)
    described = stored(rows.mapInArrow(describe, f"doc_id {ids}, n_shingles long, set_a long, set_b long, keys array<long>{kinds}"), "sets")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(described.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                     .agg(F.min("doc_id").alias("first_id")), "classes")

    keys = stored(described.join(classes.select(F.col("first_id").alias("doc_id"), *same), ["doc_id", *same])
                  .select("doc_id", F.explode("keys").alias("key")), "keys")
    leaders = keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("_last")).where("_last > leader")
    groups = stored(connected_components(
        keys.join(leaders, "key").where("doc_id > leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
        .join(classes.select(F.col("first_id").alias("node"), "n_shingles"), "node"), "groups")

    wanted = spark.sparkContext.broadcast(bitmap(groups.select(position("node").alias("at"))))

    def chosen_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(has(wanted.value, batch.column("at").to_numpy(zero_copy_only=False))))
            if batch.num_rows:
                shingles, begin = shingle_sets(batch.column("text"), shingle_words)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "shingles": [
                    shingles[a:b].tobytes() for a, b in zip(begin[:-1].tolist(), begin[1:].tolist())]})

    sets = (docs.withColumn("at", position("doc_id"))
            .mapInArrow(chosen_sets, f"doc_id {ids}, shingles binary"))

    # Small groups share a task; a large one is cut into parts, and each task compares two parts.
    totals = groups.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    tasks = 1 + (totals.agg(F.sum("total")).first()[0] or 0) // GROUP_SHINGLES
    parts = F.ceil(F.col("total") / F.lit(GROUP_SHINGLES / 2)).cast("int")
    placed = (groups.join(totals, "component").withColumn("parts", parts)
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
              .select(F.col("node").alias("doc_id"), "part",
                      F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.col("component")).alias("group"),
                      F.when(F.col("parts") == 1, -1).otherwise(F.least("part", "other")).alias("low"),
                      F.when(F.col("parts") == 1, -1).otherwise(F.greatest("part", "other")).alias("high")))

    def compare(table: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        found = links_within(table["doc_id"].to_numpy(), own, table["part"].to_numpy() * (table["low"][0].as_py() >= 0), percent)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    links = placed.join(sets, "doc_id").groupBy("group", "low", "high").applyInArrow(compare, "a long, b long")
    linked = connected_components(links)
    named = (classes.join(linked, F.col("first_id") == F.col("node"), "left")
             .select(*same, F.coalesce("component", "first_id").alias("component_id")))
    return (described.drop("keys").join(named, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), *also))


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, similarity of 0.85 or more."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=4, percent=85)


def without_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of every group of similar ones, with all columns.

    Rows with the same id and text are one document, and rows with the same id but quite
    different texts are several.  Rows without an id all stay.
    """
    text_hash = unused(docs, "text_hash")
    hashed = docs.withColumn(text_hash, F.xxhash64("text"))
    rows = hashed.where("doc_id is not null").select(
        F.xxhash64("doc_id", text_hash).alias("doc_id"), "text", F.struct("doc_id", text_hash).alias("row"))
    first = (similar_documents(rows, shingle_words, percent, also=("row",)).groupBy("component_id")
             .agg(F.min("row").alias("row")).select("row.*"))
    key = ["doc_id", text_hash]
    return hashed.join(first, key).dropDuplicates(key).select(*docs.columns).unionByName(docs.where("doc_id is null"))
