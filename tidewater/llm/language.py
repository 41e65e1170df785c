"""Language identification by cross-parsing.

One suffix automaton per language holds every substring of a bounded labelled sample.
A text is parsed greedily into the longest phrases that occur in the sample: the fewer
phrases a language needs for the text's length, the closer the text is to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.storage import unused
from tidewater.llm.words import LOWER, slices, utf8

SAMPLE_DOCUMENTS = 400      # labelled documents per language at most
TEXT_CHARS = 250            # characters at the beginning of each that are learned from
LANGUAGE_BYTES = 25_000     # characters learned from per language at most
LANE = 256                  # a text is parsed in stretches of this many bytes, all at once
FAR_WORSE = 1.4             # times the bits per byte of labelled texts; a text that needs more is in another language
FREE_PHRASES = 3            # phrases of a text that don't speak against a language, as short texts have few others

OTHER, FOREIGN = 0, 1       # symbols for all that is no letter, and for letters unseen in the samples


def symbols_of(samples: dict[str, bytes]) -> np.ndarray:
    """Symbol of every byte value: own ones for the letter bytes of the samples."""
    seen = np.zeros(256, bool)
    for text in samples.values():
        seen[np.frombuffer(text, np.uint8)] = True
    letter = np.zeros(256, bool)
    letter[97:123] = letter[128:] = True
    table = np.where(letter, FOREIGN, OTHER)
    table[letter & seen] = np.arange(2, 2 + (letter & seen).sum())
    return table[LOWER].astype(np.int32)


def automaton(text: list[int], width: int) -> np.ndarray:
    """Transition table of the suffix automaton of ``text`` over ``width`` symbols.

    Entry [state, symbol] is the next state's row offset times two, plus one where the
    text so far can't be continued by the symbol and a new phrase starts with it.  The
    last symbol is padding and changes nothing.
    """
    moves, link, length, last_symbol = [{}], [-1], [0], [-1]
    last = 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        last_symbol.append(c)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                last_symbol.append(c)
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    states = len(moves)
    source = np.repeat(np.arange(states), [len(m) for m in moves])
    symbol = np.fromiter((c for m in moves for c in m), np.int64)
    target = np.fromiter((t for m in moves for t in m.values()), np.int64)
    start = np.zeros(width, np.int64)           # where a new phrase begins; the root if never seen
    start[list(moves[0])] = list(moves[0].values())
    table = np.tile(start * width * 2 + 1, (states, 1))
    table[source, symbol] = target * width * 2
    after_other = np.flatnonzero(np.array(last_symbol) == OTHER)
    table[after_other, OTHER] = after_other * width * 2     # runs of non-letters count as one
    table[:, width - 1] = np.arange(states) * width * 2
    return table.astype(np.int32).ravel()


class PhraseCounter:
    """Phrases that each language needs for each text."""

    def __init__(self, samples: dict[str, str]):
        texts = {k: v.lower().encode() for k, v in sorted(samples.items())}
        self.languages = list(texts)
        self.symbols = symbols_of(texts)
        self.width = int(self.symbols.max()) + 2
        self.tables, self.bits = [], []
        for text in texts.values():
            own = self.symbols[np.frombuffer(text, np.uint8)]
            own = own[np.append(True, (own[1:] != OTHER) | (own[:-1] != OTHER))] if len(own) else own
            self.tables.append(automaton(own.tolist(), self.width))
            self.bits.append(np.log2(len(own) + 2))

    def rates(self, column: pa.Array) -> np.ndarray:
        """Bits per byte, phrases times the bits that point at one, for [row, language]."""
        data, offsets = utf8(column)
        sizes = np.diff(offsets)
        lanes = -(-sizes // LANE)
        first = np.append(0, np.cumsum(lanes))
        padded = np.full(first[-1] * LANE, self.width - 1, np.int32)
        padded[np.arange(len(data)) + np.repeat(first[:-1] * LANE - offsets[:-1], sizes)] = self.symbols[data]
        steps = np.ascontiguousarray(padded.reshape(-1, LANE).T)
        out = np.zeros((len(sizes), len(self.languages)))
        for k, table in enumerate(self.tables):
            state, phrases = np.zeros(first[-1], np.int32), np.ones(first[-1], np.int32)
            for symbol in steps:
                reached = table.take(state + symbol, mode="clip")
                phrases += reached & 1
                state = reached >> 1
            total = np.append(0, np.cumsum(phrases))
            out[:, k] = (total[first[1:]] - total[first[:-1]]) * self.bits[k] / np.maximum(sizes, 1)
        return out


def labelled_texts(labelled: DataFrame) -> dict[str, list[str]]:
    """Beginnings of at most SAMPLE_DOCUMENTS documents a language, in the order of a hash of their id."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy("place", "row")
    keyed = usable.select("lang", "text", F.xxhash64("doc_id").alias("place"), F.xxhash64("doc_id", "text").alias("row"))
    # Hashes alone are ranked; the few texts chosen are fetched after it.
    chosen = (keyed.select("lang", "place", "row").withColumn("at", F.row_number().over(order)).where(F.col("at") <= SAMPLE_DOCUMENTS)
              .groupBy("lang", "place", "row").agg(F.min("at").alias("at")))
    rows = (keyed.join(F.broadcast(chosen), ["lang", "place", "row"])
            .select("lang", F.expr(f"left(text, {TEXT_CHARS})").alias("text"), "at")
            .dropDuplicates(["lang", "at"]).collect())
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r["at"])):
        texts.setdefault(row.lang, []).append(row.text)
    return texts


def samples_of(texts: dict[str, list[str]]) -> dict[str, str]:
    """One text of LANGUAGE_BYTES at most per language, however many there are."""
    return {lang: "\n".join(own)[:LANGUAGE_BYTES] for lang, own in texts.items()}


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, learning from ``labelled`` only.

    Only the text of a row counts.  ``score`` says by which part the best language needs
    fewer bits than the second.  A text that is null or has no letter is ``und`` with
    score 0; so is every text if nothing is labelled.  Ties go to the first language in
    alphabetical order.  Other columns stay.
    """
    counter = PhraseCounter(samples_of(labelled_texts(labelled)))
    shared = docs.sparkSession.sparkContext.broadcast(counter)
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    text = F.lower("text") if "text" in names else F.lit(None).cast("string")
    lower, letter = unused(docs, "lower"), unused(docs, "letter")
    rows = docs.select(*names, text.alias(lower), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias(letter))
    kept = docs.select(*names).schema
    schema = kept.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for batch in slices(batches, lower):
            letters = batch.column(letter).to_numpy(zero_copy_only=False)
            if counter.languages:
                rates = counter.rates(batch.column(lower))
                best = rates.argmin(axis=1)
                least = rates[np.arange(len(rates)), best]
                rest = rates.copy()
                rest[np.arange(len(rates)), best] = np.inf
                second = rest.min(axis=1) if rates.shape[1] > 1 else np.full(len(rates), np.inf)
                score = np.where(letters, 1 - least / np.where(second > 0, second, 1), 0.0).clip(0, 1)
                lang = np.where(letters, np.array(counter.languages, object)[best], "und")
            else:
                lang, score = np.full(len(letters), "und", object), np.zeros(len(letters))
            columns = [batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                             names=[*names, "lang_pred", "score"])

    return rows.mapInArrow(predict, schema)


def in_known_languages(docs: DataFrame, labelled: DataFrame, found: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages of ``labelled`` (doc_id, text, lang).

    One half of the labelled texts shows what the languages look like, the other half how
    many bits per byte a text in its own language needs.  A text that needs far more even
    in its best language is in none of them, unless it has a label itself, and neither
    is one without letters.  Where a language has a single labelled text, or nothing is
    labelled, there is no such limit.

    ``found`` names a column to add with the language that the text is in: its own label
    if it is far from all languages, and ``und`` if nothing is labelled.
    """
    texts = {lang: list(dict.fromkeys(own)) for lang, own in labelled_texts(labelled.where("lang != 'und'")).items()}
    counter = PhraseCounter(samples_of({lang: own[::2] for lang, own in texts.items()}))
    limits = np.full(len(counter.languages), np.inf)
    for k, lang in enumerate(counter.languages):
        if len(texts[lang]) > 1:
            others = pa.array([x.lower() for x in texts[lang][1::2]])
            limits[k] = FAR_WORSE * np.quantile(counter.rates(others)[:, k], 0.95)
    shared = docs.sparkSession.sparkContext.broadcast((counter, limits))
    with_letters, names = docs.where(F.col("text").rlike(r"\p{L}")), [c for c in docs.columns if c != found]
    if not counter.languages:
        return with_letters.withColumn(found, F.lit("und")) if found else with_letters
    schema = docs.select(*names).schema
    schema = schema.add(found, "string") if found else schema

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, limits = shared.value
        for batch in slices(batches, lower):
            rates, sizes = counter.rates(batch.column(lower)), np.diff(utf8(batch.column(lower))[1])
            best = rates.argmin(axis=1)
            free = FREE_PHRASES * np.array(counter.bits)[best] / np.maximum(sizes, 1)
            near = rates[np.arange(len(rates)), best] <= limits[best] + free
            own = batch.column(label)
            columns = [batch.column(c) for c in names]
            if found:
                columns.append(pc.if_else(pa.array(near), pa.array(np.array(counter.languages, object)[best], pa.string()), own))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names).filter(pc.or_(pa.array(near), own.is_valid()))

    lower, label = unused(docs, "lower"), unused(docs, "label")
    own = F.when(F.col("lang") != "und", F.col("lang").cast("string")) if "lang" in docs.columns else F.lit(None).cast("string")
    return with_letters.withColumns({lower: F.lower("text"), label: own}).mapInArrow(known, schema)


def held_out(doc_id: str = "doc_id"):
    """True for the third of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labels of two thirds of them.

    Returns doc_id, held_out (label not used for learning), lang_pred and score.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labelled = docs.where(~held_out()).select("doc_id", "text", "lang")
    found = identify_language(docs.select("doc_id", "text"), labelled)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
