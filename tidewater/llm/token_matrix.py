"""Token matrices with little padding, by best-fit-decreasing packing.

Documents are dealt to packers by a hash.  Each packer cuts overlong documents, takes all
pieces from the longest to the shortest, and puts each into the sequence with the least
room that still holds it.  A segment tree over the amounts of room finds that sequence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.tokens import default_tokenizer, encoder, tokenized

PACKER_TOKENS = 4 << 20     # tokens that one task packs


class RoomTree:
    """Open sequences by the room left in them; finds the least room that is enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of ``length`` or more."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Item, start, length and sequence of every piece, in the order they were placed."""
    parts = -(-lengths // window)
    item = np.repeat(np.arange(len(lengths)), parts)
    start = (np.arange(parts.sum()) - np.repeat(np.append(0, np.cumsum(parts)[:-1]), parts)) * window
    length = np.minimum(lengths[item] - start, window)
    order = np.argsort(-length, kind="stable")
    tree, sequence, used = RoomTree(window), np.empty(len(order), np.int64), 0
    for k, n in enumerate(length[order].tolist()):
        found = tree.take(n)
        room, own = found or (window, used)
        used += found is None
        sequence[k] = own
        if room > n:
            tree.add(room - n, own)
    return item[order], start[order], length[order], sequence


def token_matrix(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2, padding_id: int = 0) -> DataFrame:
    """Rows of a matrix of token ids that holds every document once.

    A row has sequence_id; n_tokens; lists doc_ids and starts, a document and the number of
    its tokens that lie in other pieces before this one; segment_ends, the cumulative
    lengths from 0; and two binary rows of ``window`` little-endian unsigned integers:
    ids (2 bytes each, or 4 for a vocabulary over 65,536), padded with ``padding_id``, and
    positions (4 bytes), which begin at 0 in every segment and in the padding.  A null or
    empty text is its end id alone; repeated rows are written as often as they occur.
    """
    tokens = stored(tokenized(docs.select("doc_id", "text"), tokenizer, end_id), "tokens")
    packers = 1 + (tokens.agg(F.sum("n_tokens")).first()[0] or 0) // PACKER_TOKENS
    tokens = tokens.withColumn("packer", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(packers)))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"sequence_id long, n_tokens int, doc_ids array<{doc_type}>, starts array<long>, "
              "segment_ends array<int>, ids binary, positions binary")

    def pack(table: pa.Table) -> pa.Table:
        kind, data = encoder(tokenizer).dtype, table["ids"]
        item, start, length, sequence = best_fit(table["n_tokens"].to_numpy(), window)
        order = np.argsort(sequence, kind="stable")
        item, start, length, sequence = item[order], start[order], length[order], sequence[order]
        first = np.searchsorted(sequence, np.arange(sequence[-1] + 2))
        rows = []
        for a, b in zip(first.tolist(), first[1:].tolist()):
            ends = np.append(0, np.cumsum(length[a:b])).astype(np.int32)
            ids, positions = np.full(window, padding_id, kind), np.arange(window, dtype="<u4")
            for i in range(a, b):
                ids[ends[i - a]:ends[i - a + 1]] = np.frombuffer(data[int(item[i])].as_buffer(), kind, length[i], start[i] * kind.itemsize)
            positions -= np.repeat(ends, np.append(length[a:b], window - ends[-1])).astype("<u4")
            rows.append((ends, ids.tobytes(), positions.tobytes()))
        begin = pa.array(first, pa.int32())
        ends = np.concatenate([r[0] for r in rows])
        return pa.table({
            "sequence_id": np.arange(len(rows)) + (table["packer"][0].as_py() << 32),
            "n_tokens": np.array([r[0][-1] for r in rows], np.int32),
            "doc_ids": pa.ListArray.from_arrays(begin, table["doc_id"].take(item).combine_chunks()),
            "starts": pa.ListArray.from_arrays(begin, pa.array(start, pa.int64())),
            "segment_ends": pa.ListArray.from_arrays(pa.array(first + np.arange(len(first)), pa.int32()), pa.array(ends)),
            "ids": pa.array([r[1] for r in rows], pa.binary()), "positions": pa.array([r[2] for r in rows], pa.binary())})

    return tokens.groupBy("packer").applyInArrow(pack, schema)


def token_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents as rows of a matrix of 4096 token ids, with segment ends and positions."""
    return token_matrix(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer())
