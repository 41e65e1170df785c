"""Token ids of whole texts by a public tokenizer file."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import LOWER, slices, utf8

WORD_FILE = "word_bpe_49k.json"
REMEMBERED = 500_000            # words whose ids a worker keeps
SLICE_BYTES = 8 << 20           # text encoded at once; its repeated words are looked up once

PLAIN = LOWER.copy()
PLAIN[0x0A] = 0x20
# A small letter before a mark other than an apostrophe is always a border between two pieces.
SMALL, MARK, LATIN_SMALL = np.zeros((3, 256), bool)
SMALL[list(string.ascii_letters.encode())] = True
MARK[list(string.punctuation.replace("'", "").encode())] = True
LATIN_SMALL[[*range(0x9F, 0xB7), *range(0xB8, 0xC0)]] = True    # after byte C3


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins what a space or line feed parts.

    Each distinct word is encoded once.  Strings of special tokens count as plain text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # The same for words of small letters alone, which the tokenizer's patterns leave whole.
        self.for_letters = Tokenizer.from_file(path)
        self.for_letters.normalizer = normalizers.NFC()
        self.for_letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.CharDelimiterSplit(" "), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.stop = self._ids("\x01")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)

    def _learn_with(self, tokenizer, words: list[str]) -> None:
        """Encode words in few texts, parted by a control character that none of them has."""
        width = self.dtype.itemsize
        parts = [words[a:a + 250] for a in range(0, len(words), 250)]
        joined = [" \x01 ".join([*part, ""]) for part in parts]
        for part, encoded in zip(parts, tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(encoded.ids, self.dtype)
            data, begin = ids.tobytes(), 0
            for w, end in zip(part, (np.flatnonzero(ids == self.stop[0]) * width).tolist()):
                self.known[w] = data[begin:end]
                begin = end + width

    def _learn(self, words: list[str]) -> None:
        odd = [w for w in words if "\x01" in w]
        letters = [w for w in words if w.isalpha() and w == w.lower()]
        self._learn_with(self.for_letters, letters)
        self._learn_with(self.tokenizer, list(set(words).difference(letters, odd)))
        for w in odd:
            self.known[w] = self._ids(w).tobytes()

    @staticmethod
    def _parted(texts: pa.Array) -> pa.Array:
        """Texts in small letters with a space for each line feed, and before marks that follow a letter."""
        data, offsets = utf8(texts)
        latin = np.append(False, data[:-1] == 0xC3) & LATIN_SMALL[data]
        border = np.flatnonzero((latin[:-1] | SMALL[data[:-1]]) & MARK[data[1:]]) + 1
        border = border[~np.isin(border, offsets)]
        data = np.insert(PLAIN[data], border, 0x20)
        offsets = offsets + border.searchsorted(offsets)
        return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; of a null text none."""
        split = pc.split_pattern(self._parted(texts), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:    # keep what is in use now, the common words among it
            self.known = {w: self.known[w] for w in words if w in self.known}
        self._learn([w for w in words if w not in self.known])
        ids = list(map(self.known.__getitem__, words))
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // self.dtype.itemsize
        begin = np.cumsum(size) - size
        at = coded.indices.to_numpy()
        ends = np.append(0, np.cumsum(size[at]))
        taken = np.arange(ends[-1]) + np.repeat(begin[at] - ends[:-1], size[at])
        found = np.frombuffer(b"".join(ids), self.dtype)[taken]
        return np.split(found, ends[split.offsets.to_numpy()[1:-1]]) if len(texts) else []


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, keep: list[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep``, ``n_tokens`` and ``ids``: the text's ids, then ``end_id``.

    ``ids`` holds little-endian unsigned integers of 2 bytes, or 4 if the vocabulary has
    more than 65,536 entries.  A null or empty text has the end id alone.
    """
    columns = ["doc_id", *keep]
    schema = docs.select(*columns).schema.add("n_tokens", "long").add("ids", "binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        end = np.array([end_id], own.dtype).tobytes()
        for batch in slices(batches, most=SLICE_BYTES):
            ids = [x.tobytes() + end for x in own.encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array([len(x) // own.dtype.itemsize for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())], names=[*columns, "n_tokens", "ids"])

    return docs.select(*columns, F.col("text")).mapInArrow(encode, schema)
