"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers split the same bytes.  An interval of a text is cut at a byte offset near
its middle where tokens of both end, found by bisection, and both halves are cut in the same
way; an interval without such an offset is a group.  All intervals of many texts are cut at
once, level by level.  Tokens of a group that share bytes are linked, and each link is
weighed by how often the whole corpus links the same two ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tidewater.llm.storage import small_batches, stored
from tidewater.llm.tokens import LATIN_SMALL, MARK
from tidewater.llm.words import row_sums, slices, utf8

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
REMEMBERED = 80_000             # stretches of text whose ids a worker keeps, as many again if used lately
SLICE_BYTES = 1 << 19           # text aligned at once
LINK_BYTES = 2 << 20            # links counted or looked up at once
ROW_GROUP = 16 << 20            # bytes of links that a reader holds at once
NEAR = 8                        # token ends tried around the middle of all intervals at once
COMMON = 1 << 20                # most frequent id pairs that every task looks up in memory
HELD = 1 << 18                  # id pairs that a task adds up before it passes them on
SPACE_MARK = "▁"
JOINED = re.compile(rf"[^{SPACE_MARK}]{SPACE_MARK}|\n|[a-zß-ÿ][{re.escape(''.join(map(chr, np.flatnonzero(MARK))))}]")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _gathered(parts: list[bytes], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids in ``parts[i]`` for each i in ``at``, one after another, and where each i's begin."""
    size = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    begin = np.cumsum(size) - size
    ends = np.append(0, np.cumsum(size[at]))
    taken = np.arange(ends[-1]) + np.repeat(begin[at] - ends[:-1], size[at])
    return np.frombuffer(b"".join(parts), "<u4")[taken], ends


class TwoTokenizers:
    """Ids of texts by a byte-level BPE file and by a piece model.

    Neither joins a space or line feed to other text before it, nor a mark other than an
    apostrophe to a small letter.  So texts are encoded in stretches cut there, each distinct one once.
    """

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.bytewise = Tokenizer.from_file(byte_file)
        self.bytewise.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=piece_file)
        letters = _byte_letters()
        size = self.bytewise.get_vocab_size(with_added_tokens=False)
        entries = [self.bytewise.id_to_token(i) or "" for i in range(size)]
        self.bytes_a = [bytes(letters[c] for c in e) if all(c in letters for c in e) else b"" for e in entries]
        self.bytes_b = []
        for i in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(i)
            if self.pieces.is_byte(i):
                self.bytes_b.append(bytes([int(piece[3:5], 16)]))
                continue
            if JOINED.search(piece) and not self.pieces.is_control(i) and not self.pieces.is_unknown(i):
                raise ValueError(f"{piece_file}: piece {piece!r} joins words or marks")
            self.bytes_b.append(piece.replace(SPACE_MARK, " ").encode())
        self.sizes_a = np.array(list(map(len, self.bytes_a)))
        self.sizes_b = np.array(list(map(len, self.bytes_b)))
        # Every id as text with what follows it: more of its side, the end of its side, the end of the text.
        self.labels = pa.array([f"{i}{mark}" for n, marks in ((len(self.bytes_a), ",|?"), (len(self.bytes_b), (",", ";", "")))
                                for i in range(n) for mark in marks], pa.large_string())
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.older: dict[str, tuple[bytes, bytes]] = {}

    def _learn(self, stretches: list[str]) -> None:
        ids_a = [e.ids for e in self.bytewise.encode_batch_fast(stretches, add_special_tokens=False)]
        # A line feed keeps apart the space that the model puts before every text.
        ids_b = self.pieces.encode(["\n" + s for s in stretches], num_threads=1)
        for s, a, b in zip(stretches, ids_a, ids_b):
            whole, b = s.encode(), b[2:]
            same = (b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b)))
            self.known[s] = (np.array(a, "<u4").tobytes(), np.array(b, "<u4").tobytes()) if same else (b"", b"")

    @staticmethod
    def _stretches(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All texts, each after a space, cut before spaces and line feeds that follow other text."""
        empty, space = (pa.scalar(c, pa.large_string()) for c in ("", " "))
        spaced = pc.binary_join_element_wise(empty, texts.cast(pa.large_string()), space)
        data, offsets = utf8(pc.if_else(pc.equal(texts, ""), "", spaced))
        cut = np.zeros(len(data) + 1, bool)
        # The last byte but one tells letters from the white space beyond ASCII (some letters count as such).
        solid = (data[1:-1] > 0x20) & ((data[1:-1] < 0x80) | ~np.isin(data[:-2], (0x80, 0x81, 0x9A, 0xC2)))
        small = ((data[1:-1] >= 0x61) & (data[1:-1] <= 0x7A)) | ((data[:-2] == 0xC3) & LATIN_SMALL[data[1:-1]])
        cut[2:-1] = solid & ((data[2:] == 0x20) | (data[2:] == 0x0A)) | small & MARK[data[2:]]
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        found = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
        return found, np.searchsorted(bounds, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts by both tokenizers, and where each text's begin in either.

        A text that is null or empty, or whose tokens do not spell it, has none.
        """
        stretches, first = self._stretches(texts)
        coded = stretches.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        new = [s for s in distinct if s not in self.known]
        self.known |= {s: self.older[s] for s in new if s in self.older}
        self._learn([s for s in new if s not in self.older])
        ids = [self.known[s] for s in distinct]
        at = coded.indices.to_numpy()
        odd = np.array([not a for a, _ in ids], bool)[at] if len(at) else np.zeros(0, bool)
        spelled = row_sums(odd, first) == 0
        kept = np.repeat(spelled, np.diff(first))
        first = np.append(0, np.cumsum(np.diff(first) * spelled))
        ids_a, begin_a = _gathered([a for a, _ in ids], at[kept])
        ids_b, begin_b = _gathered([b for _, b in ids], at[kept])
        return ids_a, ids_b, begin_a[first], begin_b[first]


def _far_cut(own: np.ndarray, other: np.ndarray) -> tuple[int, int]:
    """Places of a shared value of two sorted arrays near the middle of the first, or -1, -1."""
    middle, width = len(own) // 2, 2 * NEAR
    while True:
        low, high = max(middle - width, 0), min(middle + width, len(own))
        there = np.searchsorted(other, own[low:high])
        hits = np.flatnonzero(other[np.minimum(there, len(other) - 1)] == own[low:high])
        if len(hits):
            nearest = hits[np.argmin(np.abs(hits + low - middle))]
            return nearest + low, there[nearest]
        if high - low == len(own):
            return -1, -1
        width *= 4


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of either tokenizer, whether a group ends with it.

    ``ends_*`` are the byte offsets where tokens end, rising over all texts; ``first_*`` the
    first token of each text, and the number of tokens last.
    """
    last_a, last_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    parts = np.stack([first_a[:-1], first_a[1:], first_b[:-1], first_b[1:]])
    parts = parts[:, parts[0] < parts[1]]
    last_a[parts[1] - 1] = last_b[parts[3] - 1] = True
    while True:
        parts = parts[:, (parts[1] - parts[0] > 1) & (parts[3] - parts[2] > 1)]
        if not parts.shape[1]:
            return last_a, last_b
        from_a, to_a, from_b, to_b = parts
        middle = (from_a + to_a) // 2 - 1
        cut_a, cut_b = np.full((2, len(middle)), -1)
        left = np.arange(len(middle))
        for step in range(NEAR):
            tried = middle[left] + (step + 1) // 2 * (1 if step % 2 else -1)
            inside = (tried >= from_a[left]) & (tried < to_a[left] - 1)
            own, tried = left[inside], tried[inside]
            there = np.searchsorted(ends_b, ends_a[tried])
            hit = ends_b[there] == ends_a[tried]
            cut_a[own[hit]], cut_b[own[hit]] = tried[hit], there[hit]
            left = left[(cut_a[left] < 0) & (step + 1 < to_a[left] - from_a[left])]
            if not len(left):
                break
        for i in left.tolist():
            a, b = _far_cut(ends_a[from_a[i]:to_a[i] - 1], ends_b[from_b[i]:to_b[i] - 1])
            if a >= 0:
                cut_a[i], cut_b[i] = a + from_a[i], b + from_b[i]
        found = cut_a >= 0
        cut_a, cut_b = cut_a[found] + 1, cut_b[found] + 1
        last_a[cut_a - 1] = last_b[cut_b - 1] = True
        from_a, to_a, from_b, to_b = parts[:, found]
        parts = np.stack([np.stack([from_a, cut_a], 1), np.stack([cut_a, to_a], 1),
                          np.stack([from_b, cut_b], 1), np.stack([cut_b, to_b], 1)]).reshape(4, -1)


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share bytes, in text order.

    Going through the bytes, a new pair begins wherever a token ends, at a shared end but one.
    """
    inner = np.flatnonzero(~last_b)
    over = np.searchsorted(ends_a, ends_b[inner])
    from_b = np.zeros(len(ends_a) + len(inner), bool)
    from_b[np.arange(len(inner)) + over] = True
    link_a, link_b = np.empty((2, len(from_b)), np.int64)
    link_a[from_b], link_b[from_b] = over, inner
    link_a[~from_b], link_b[~from_b] = np.arange(len(ends_a)), np.searchsorted(ends_b, ends_a)
    return link_a, link_b


def group_texts(tokens: TwoTokenizers, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray,
                first_a: np.ndarray, first_b: np.ndarray) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3`` for each text: the ids of each group by either tokenizer."""
    begin_a, begin_b = (np.append(0, np.flatnonzero(last) + 1) for last in (last_a, last_b))
    mark_b = last_b.astype(np.int64)
    mark_b[first_b[1:][first_b[1:] > first_b[:-1]] - 1] = 2
    label = np.empty(len(ids_a) + len(ids_b), np.int64)
    label[np.arange(len(ids_a)) + begin_b[np.cumsum(last_a) - last_a]] = 3 * ids_a.astype(np.int64) + last_a
    label[np.arange(len(ids_b)) + begin_a[np.cumsum(last_b) - last_b + 1]] = 3 * (ids_b + len(tokens.bytes_a)) + mark_b
    joined = tokens.labels.take(pa.array(label))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[first_a + first_b]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), joined.buffers()[2]).cast(pa.string())


_loaded: dict[tuple[str, str], TwoTokenizers] = {}


def two_tokenizers(byte_file: str, piece_file: str) -> TwoTokenizers:
    """The worker's pair of tokenizers, loaded once."""
    if (byte_file, piece_file) not in _loaded:
        _loaded[byte_file, piece_file] = TwoTokenizers(byte_file, piece_file)
    return _loaded[byte_file, piece_file]


def token_groups(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Tokens of both tokenizers in the smallest groups that cover the same bytes.

    Returns doc_id; n_a, n_b, the numbers of tokens; n_groups; groups, the ids as
    ``a1,a2|b1;a3|b2,b3``; and links, a little-endian unsigned 64-bit number for each pair of
    tokens that share bytes, with A's id in the upper half and B's in the lower.  The byte-level tokenizer (A)
    reads the text after a space, as the piece model (B) puts one there itself.  A text that is
    null or empty, or that either one cannot spell, has no tokens.  Every row gives one row.
    """
    schema = docs.select("doc_id").schema
    for name, kind in (("n_a", "long"), ("n_b", "long"), ("n_groups", "long"), ("groups", "string"), ("links", "binary")):
        schema = schema.add(name, kind)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = two_tokenizers(byte_file, piece_file)
        for batch in slices(batches, most=SLICE_BYTES):
            ids_a, ids_b, first_a, first_b = own.encode(batch.column("text"))
            ends_a, ends_b = np.cumsum(own.sizes_a[ids_a]), np.cumsum(own.sizes_b[ids_b])
            last_a, last_b = shared_cuts(ends_a, ends_b, first_a, first_b)
            link_a, link_b = overlaps(ends_a, ends_b, last_b)
            pairs = ids_a[link_a].astype("<u8") << np.uint64(32) | ids_b[link_b]
            n_groups = row_sums(last_b, first_b)
            begin = 8 * (first_a + first_b - np.append(0, np.cumsum(n_groups)))
            # From buffers: pyarrow never frees memoryviews that it turns into an array.
            links = pa.BinaryArray.from_buffers(pa.binary(), len(n_groups), [None, pa.py_buffer(begin.astype("<i4")), pa.py_buffer(pairs)])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(first_a)), pa.array(np.diff(first_b)), pa.array(n_groups),
                group_texts(own, ids_a, ids_b, last_a, last_b, first_a, first_b), links], names=schema.names)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(align, schema)


def _added_up(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
    return pairs[first], np.add.reduceat(counts, first) if len(first) else counts


def link_counts(groups: DataFrame) -> DataFrame:
    """How often each id pair is linked: pair, n, and best, whether no id of A is linked to B's more often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _loaded.clear()     # a worker that has aligned texts gives their memory back
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in slices(batches, "links", LINK_BYTES):
            column = batch.column("links")
            new, n = np.unique(np.frombuffer(b"".join(column.to_pylist()), "<i8"), return_counts=True)
            pairs, counts = _added_up(np.append(pairs, new), np.append(counts, n))
            if len(pairs) > HELD:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])
                pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    counts = groups.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def link_figures(groups: DataFrame) -> DataFrame:
    """The columns of ``groups`` but links, and what the whole corpus says about each row's links.

    Adds n_links; n_best, the links to the id of A that B's id is linked to most often, ties
    included; and count_sum, the sum over the links of how often their ids are linked.
    ``groups`` must be a stored table.  The most frequent pairs are looked up in memory, all
    others are joined.
    """
    groups = groups.withColumn("_row", F.monotonically_increasing_id())
    spark = groups.sparkSession
    with small_batches(spark):
        counts = stored(link_counts(groups), "link-counts")
    common = counts.orderBy(F.desc("n"), "pair").limit(COMMON).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "n", "best")])
    kept = [c for c in groups.columns if c != "links"]
    schema = groups.select(*kept).schema
    for name, kind in (("n_links", "long"), ("_best", "long"), ("_sum", "long"), ("_rare", ArrayType(LongType()))):
        schema = schema.add(name, kind)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = shared.value
        for batch in slices(batches, "links", LINK_BYTES):
            links = batch.column("links")
            first = np.append(0, np.cumsum(pc.binary_length(links).to_numpy() // 8))
            own = np.frombuffer(b"".join(links.to_pylist()), "<i8")
            distinct, back = np.unique(own, return_inverse=True)
            at = np.minimum(np.searchsorted(pair, distinct), len(pair) - 1)
            known = pair[at] == distinct if len(pair) else np.zeros(0, bool)
            rare = ~known[back]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in kept), pa.array(np.diff(first)), pa.array(row_sums((best[at] & known)[back], first)),
                pa.array(row_sums((n[at] * known)[back], first)),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(row_sums(rare, first))), pa.int32()), pa.array(own[rare]))],
                names=schema.names)

    with small_batches(spark):
        found = stored(groups.mapInArrow(look_up, schema), "link-figures")
    rare = (found.select("_row", F.explode("_rare").alias("pair")).join(counts, "pair").groupBy("_row")
            .agg(F.count_if("best").alias("_more_best"), F.sum("n").alias("_more")))
    whole = {"n_best": ("_best", "_more_best"), "count_sum": ("_sum", "_more")}
    return found.join(rare, "_row", "left").select(
        *(c for c in kept if c != "_row"), "n_links",
        *((F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(c) for c, (a, b) in whole.items()))


def aligned_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents: groups and links of the tokens of two tokenizers; the groups as a SHA-256."""
    folder = os.environ["TOKENIZER_DIR"]
    groups = token_groups(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    with small_batches(spark):
        groups = stored(groups.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"), "token-groups", ROW_GROUP)
    figures = link_figures(groups)
    return figures.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
