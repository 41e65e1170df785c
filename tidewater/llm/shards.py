"""Shards of nearly equal bytes, by a histogram sort.

Rows are ordered by a hash.  The boundaries between shards are found by counting exactly
how many bytes lie below some hundred candidates each, and again between the two nearest
candidates, until all are close enough.  Only then are the rows exchanged, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import stored, unused
from tidewater.operators.ranking import positions

PROBES = 255            # candidates of a boundary in each round
TOLERANCE = 0.001       # allowed error of a boundary, as a part of a shard
GROUP = 0.04            # equal texts of up to this part of a shard stay together
HALF = 53               # a row's place is two whole numbers of 53 bits, compared one after the other


def _places(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Complex numbers, which numpy orders by their real and then their imaginary part."""
    return high.astype(np.float64) + 1j * low.astype(np.float64)


def _places_of(values: list[int]) -> np.ndarray:
    return np.array([complex(v >> HALF, v & (1 << HALF) - 1) for v in values], np.complex128)


def find_boundaries(rows: DataFrame, shards: int) -> list[int]:
    """Places that cut ``rows`` (high, low, size) into shards of nearly equal size."""

    def below(values: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Exact size and number of the rows below each of the sorted places, and of all rows."""
        edges = _places_of(values)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            size, number = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
            for b in batches:
                high, low, own = (b.column(k).to_numpy(zero_copy_only=False) for k in range(3))
                at = edges.searchsorted(_places(high, low), side="right")
                np.add.at(size, at, own)
                number += np.bincount(at, minlength=len(number))
            used = np.flatnonzero(number)
            yield pa.RecordBatch.from_pydict({"at": used, "size": size[used], "n": number[used]})

        size, number = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        counted = rows.select("high", "low", "size").mapInArrow(count, "at long, size long, n long")
        for r in counted.groupBy("at").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).collect():
            size[r["at"]], number[r["at"]] = r["size"], r["n"]
        return np.cumsum(size), np.cumsum(number)

    size, _ = below([])
    wanted = [int(size[-1]) * k // shards for k in range(1, shards)]
    near = int(size[-1]) / shards * TOLERANCE
    found: dict[int, int] = {}
    between = {k: (0, 1 << 2 * HALF) for k in range(len(wanted))}
    while between:
        probes = {k: sorted({a + (b - a) * i // (PROBES + 1) for i in range(PROBES + 2)}) for k, (a, b) in between.items()}
        values = sorted(set().union(*probes.values()))
        size, number = below(values)
        at = {v: i for i, v in enumerate(values)}
        for k, own in probes.items():
            sizes = np.array([size[at[v]] for v in own])
            best = int(np.abs(sizes - wanted[k]).argmin())
            after = min(max(int(sizes.searchsorted(wanted[k], side="right")), 1), len(own) - 1)
            a, b = own[after - 1], own[after]
            if abs(sizes[best] - wanted[k]) <= near or b - a <= 1 or number[at[b]] - number[at[a]] <= 1:
                found[k] = own[best]
                del between[k]
            else:
                between[k] = (a, b)
    # A boundary within equal texts moves to the nearer edge of their group, unless it is large.
    groups = {v: (v >> HALF << HALF, (v >> HALF) + 1 << HALF) for v in set(found.values())}
    values = sorted({*groups, *(edge for edges in groups.values() for edge in edges)})
    at = dict(zip(values, below(values)[0].tolist())) if values else {}
    for v, (a, b) in groups.items():
        if at[b] - at[a] <= GROUP * int(size[-1]) / shards:
            groups[v] = a if at[v] - at[a] <= at[b] - at[v] else b
        else:
            groups[v] = v
    return sorted(groups[found[k]] for k in range(len(wanted)))


def shards_of_equal_bytes(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0) to rows with ``doc_id``, ``size`` and ``text_hash``.

    Rows are ordered by their text's hash, so equal texts share a shard, unless they take
    more than a small part of one and a boundary falls among them; within such a group a hash
    of the id decides.  Null hashes and ids are ordinary values.  Equal rows get different slots.
    """
    high, low = unused(rows, "high"), unused(rows, "low")
    rows = stored(rows.withColumn(high, F.shiftrightunsigned(F.coalesce("text_hash", F.lit(0)), 64 - HALF))
                  .withColumn(low, F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HALF)), "sizes")
    edges = _places_of(find_boundaries(rows.select(F.col(high).alias("high"), F.col(low).alias("low"), "size"), shards))
    names = rows.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            places = _places(*(b.column(names.index(c)).to_numpy(zero_copy_only=False) for c in (high, low)))
            shard = edges.searchsorted(places, side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(shard)], names=[*names, "shard"])

    placed = positions(rows.mapInArrow(assign, rows.select("*").schema.add("shard", "integer")),
                       [F.col(high), F.col(low), F.col("doc_id")], group_cols=["shard"], pos_col="slot")
    return placed.withColumn("slot", F.col("slot") - 1).drop(high, low)


def document_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes: UTF-8 bytes of the text plus 16 each."""
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    return shards_of_equal_bytes(rows, 40).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                                  F.lit(None).cast("int").alias("grown_shard"))
