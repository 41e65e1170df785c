"""Few, full token sequences, by exchanging documents between them.

Documents are dealt to packers at random.  A packer first puts each document where the least
room is left for it.  Then it empties the emptiest sequence: documents move from there into
fuller ones or change places there with one or two shorter ones, always so that the squared
fills add up to more, until the sequence is empty and goes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.token_matrix import RoomTree
from tidewater.llm.tokens import default_tokenizer, encoder, tokenized

PACKER_TOKENS = 4 << 20     # tokens that one task packs; at most one sequence each could be saved beyond it


def first_places(lengths: list[int], window: int) -> tuple[np.ndarray, int]:
    """Sequence of each item when taken in order into the least room that holds it, and their number."""
    tree, place, used = RoomTree(window), np.empty(len(lengths), np.int64), 0
    for i, n in enumerate(lengths):
        found = tree.take(n)
        room, place[i] = found or (window, used)
        used += found is None
        if room > n:
            tree.add(room - n, int(place[i]))
    return place, used


def _pairs(items: np.ndarray, lengths: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Pairs of items of the same sequence (2 x n), one for each two lengths there.

    A sequence has few different lengths, as they add up to its window at most.
    """
    items = items[np.lexsort((lengths[items], place[items]))]
    same = np.zeros((2, len(items)), bool)      # equal in length to the one before, and to the one before that
    for k in (1, 2):
        same[k - 1, k:] = (place[items[k:]] == place[items[:-k]]) & (lengths[items[k:]] == lengths[items[:-k]])
    twins = np.flatnonzero(same[0] & ~same[1])
    found = [np.stack([items[twins - 1], items[twins]])]
    items = items[~same[0]]
    step = 1
    while True:
        left = np.flatnonzero(place[items[step:]] == place[items[:-step]])
        if not len(left):
            return np.concatenate(found, axis=1)
        found.append(np.stack([items[left], items[left + step]]))
        step += 1


def _best(out: np.ndarray, back: np.ndarray, room: np.ndarray) -> tuple[int, int] | None:
    """Which of the sorted lengths ``out`` to give for which of ``back`` so that the least room stays there."""
    if not len(out) or not len(back):
        return None
    at = np.searchsorted(out, back + room, "right") - 1
    left = np.where((at >= 0) & (out[at] > back), back + room - out[at], np.iinfo(np.int64).max)
    best = int(np.argmin(left))
    return None if left[best] == np.iinfo(np.int64).max else (int(at[best]), best)


def exchange(lengths: np.ndarray, place: np.ndarray, used: int, window: int) -> np.ndarray:
    """Places with fewer sequences in use, from exchanges that each add to the squared fills.

    It ends when the room left could not hold one more sequence, or no exchange is left.
    """
    place = place.copy()
    room = window - np.bincount(place, lengths, used).astype(np.int64)
    movable = np.ones(used, bool)
    while room[room < window].sum() >= window and movable.any():
        emptiest = int(np.argmax(np.where(movable & (room < window), room, -1)))
        if room[emptiest] <= 0 or room[emptiest] == window or not movable[emptiest]:
            break
        while room[emptiest] < window:
            own = np.flatnonzero(place == emptiest)
            own = own[np.argsort(lengths[own], kind="stable")]
            bins = np.flatnonzero((room > 0) & (room < window) & (np.arange(used) != emptiest))
            open_bin = np.zeros(used, bool)
            open_bin[bins] = True
            others = np.flatnonzero(open_bin[place])
            found = _best(lengths[own], np.append(np.zeros(len(bins), np.int64), lengths[others]),
                          room[np.append(bins, place[others])])
            if found:
                given, taken = own[[found[0]]], others[[found[1] - len(bins)]] if found[1] >= len(bins) else others[:0]
                to = bins[found[1]] if found[1] < len(bins) else place[taken[0]]
            else:
                two = _pairs(own, lengths, place)
                two = two[:, np.argsort(lengths[two].sum(0), kind="stable")]
                found = _best(lengths[two].sum(0), lengths[others], room[place[others]])
                if found:
                    given, taken = two[:, found[0]], others[[found[1]]]
                else:
                    two = _pairs(others, lengths, place)
                    found = _best(lengths[own], lengths[two].sum(0), room[place[two[0]]])
                    if not found:
                        break
                    given, taken = own[[found[0]]], two[:, found[1]]
                to = place[taken[0]]
            gain = lengths[given].sum() - lengths[taken].sum()
            place[given], place[taken] = to, emptiest
            room[to] -= gain
            room[emptiest] += gain
        movable[emptiest] = False
    return place


def full_sequences(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into few sequences of at most ``window`` tokens.

    Only a document longer than ``window`` is cut, into pieces of ``window`` tokens and a rest.
    Returns one row per piece: doc_id, piece (from 0), start (tokens of its document before
    it), length, ids (little-endian unsigned 32-bit), sequence_id and offset, the place in the
    sequence, without gaps.  A null or empty text is its end id alone; repeated rows are packed
    as often as they occur.  Other columns are dropped.
    """
    tokens = stored(tokenized(docs.select("doc_id", "text"), tokenizer, end_id), "tokens")
    packers = 1 + (tokens.agg(F.sum("n_tokens")).first()[0] or 0) // PACKER_TOKENS
    # By row number, so that repeated rows spread as well.
    tokens = tokens.withColumn("packer", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(packers)))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, piece int, start long, length long, ids binary, sequence_id long, offset long"

    def pack(table: pa.Table) -> pa.Table:
        kind, ids, sizes = encoder(tokenizer).dtype, table["ids"], table["n_tokens"].to_numpy()
        parts = -(-sizes // window)
        item = np.repeat(np.arange(len(sizes)), parts)
        piece = np.arange(len(item)) - np.repeat(np.cumsum(parts) - parts, parts)
        length = np.minimum(sizes[item] - piece * window, window)
        place = exchange(length, *first_places(length.tolist(), window), window)
        order = np.argsort(place, kind="stable")
        item, piece, length, place = item[order], piece[order], length[order], place[order]
        before = np.cumsum(length) - length
        cut = [np.frombuffer(ids[i].as_buffer(), kind, n, a * kind.itemsize).astype("<u4").tobytes()
               for i, n, a in zip(item.tolist(), length.tolist(), (piece * window).tolist())]
        return pa.table({"doc_id": table["doc_id"].take(item), "piece": piece.astype(np.int32), "start": piece * window, "length": length,
                         "ids": pa.array(cut, pa.binary()), "sequence_id": place + (table["packer"][0].as_py() << 32),
                         "offset": before - before[np.searchsorted(place, place)]})

    return tokens.groupBy("packer").applyInArrow(pack, schema)


def full_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents in few sequences of 2048 tokens; the ids of each piece as a CRC-32."""
    packed = full_sequences(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
