"""Quality classifier without hand-made labels.

Simple heuristics vote on every text, each good, bad or no opinion.  Expectation-
maximisation over the counts of all vote patterns estimates how reliable each heuristic
is and how likely each pattern means good text.  These likelihoods are the labels for a
linear scorer over hashed character shapes, which then judges every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.storage import stored
from tidewater.llm.words import row_sums, slices, utf8, word_hashes, word_spans

BUCKETS = 2048              # features of the linear scorer
TRAINING_DOCUMENTS = 2000   # of each likely class at most
GOOD, BAD, NONE = 1, 0, 2

# Heuristic: (good at or below, bad at or above); for reversed ones good at or above, bad at or below.
LIMITS = {
    "symbols": (0.03, 0.08),            # share of bytes that are neither letters, digits, space nor usual punctuation
    "capitals": (0.10, 0.40),           # share of ASCII letters that are capitals
    "repeated_words": (0.02, 0.10),     # share of words equal to the word before
    "echoed_words": (0.03, 0.10),       # share of words equal to the word two before
    "droned_words": (0.04, 0.10),       # share of words equal to the word three before
    "wordless": (0.04, 0.15),           # share of words without a letter
    "long_sentences": (60.0, 200.0),    # words per sentence mark
    "loud_marks": (0.01, 0.05),         # exclamation and question marks per word
}
REVERSED = {"letters": (0.72, 0.60)}    # share of bytes that are letters

_BYTE = np.arange(256)
LETTER = ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122) | (_BYTE >= 128)
CAPITAL = (_BYTE >= 65) & (_BYTE <= 90)
DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
MARK = np.isin(_BYTE, list(b".!?"))
LOUD = np.isin(_BYTE, list(b"!?"))
PLAIN = LETTER | DIGIT | np.isin(_BYTE, list(b" \t\r\n.,;:'\"()-!?"))
# Capitals, small letters and digits count as one character each; all others as themselves.
SHAPE = np.where(CAPITAL, 65, np.where(LETTER, 97, np.where(DIGIT, 48, _BYTE))).astype(np.uint32)


def text_features(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Measures behind the heuristics per row; hashed features of all texts and their row offsets; words per row."""
    data, offsets = utf8(column)
    starts, ends, first = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    count = np.diff(first)
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[first[:-1][count > 0]] = False
    row = np.repeat(np.arange(len(count)), count)
    echo = [np.append(np.zeros(min(k, len(row)), bool), (hashes[k:] == hashes[:-k]) & (row[k:] == row[:-k])) for k in (2, 3)]
    size, words = np.maximum(np.diff(offsets), 1), np.maximum(count, 1)
    letters = LETTER[data]
    running = np.append(0, np.cumsum(letters))
    total = row_sums(letters, offsets)
    ascii_letters = total - row_sums(data >= 128, offsets)
    measures = {
        "symbols": 1 - row_sums(PLAIN[data], offsets) / size,
        "capitals": row_sums(CAPITAL[data], offsets) / np.maximum(ascii_letters, 1),
        "repeated_words": row_sums(same, first) / words,
        "echoed_words": row_sums(echo[0], first) / words,
        "droned_words": row_sums(echo[1], first) / words,
        "wordless": row_sums(running[ends] == running[starts], first) / words,
        "long_sentences": words / np.maximum(row_sums(MARK[data], offsets), 1),
        "loud_marks": row_sums(LOUD[data], offsets) / words,
        "letters": total / size,
    }
    shape = SHAPE[data]
    code = shape.copy()
    code[1:] += shape[:-1] * np.uint32(0x9E3779B1)
    code[2:] += shape[:-2] * np.uint32(0x85EBCA77)
    code = ((code * np.uint32(0xC2B2AE35)) >> np.uint32(21)).astype(np.int32)      # 11 bits: BUCKETS values
    code[starts[same]] = 0                                                          # marks a repeated word
    return measures, code, offsets, count


def votes(measures: dict[str, np.ndarray]) -> np.ndarray:
    """One digit per heuristic, read as a number in base 3."""
    pattern = np.zeros(len(measures["letters"]), np.int64)
    for name, (good, bad) in LIMITS.items():
        x = measures[name]
        pattern = pattern * 3 + np.where(x >= bad, BAD, np.where(x <= good, GOOD, NONE))
    for name, (good, bad) in REVERSED.items():
        x = measures[name]
        pattern = pattern * 3 + np.where(x <= bad, BAD, np.where(x >= good, GOOD, NONE))
    return pattern


def pattern_likelihoods(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """Probability that texts with each vote pattern are good, by expectation-maximisation.

    Starts from the view that poor text shows in one fault or more, not in all.  Heuristics
    are taken as independent given the class; one that has no opinion says nothing.
    """
    if not counts:
        return {}
    patterns = np.array(sorted(counts))
    weight = np.array([counts[p] for p in patterns.tolist()], float)
    n = len(LIMITS) + len(REVERSED)
    digits = patterns[:, None] // 3 ** np.arange(n) % 3
    good, bad = (digits == GOOD).astype(float), (digits == BAD).astype(float)
    likely = 0.95 * 0.1 ** bad.sum(1)
    for _ in range(rounds):
        says_good = []
        for p in (likely * weight, (1 - likely) * weight):
            says_good.append(((p @ good) + 1) / (p @ (good + bad) + 2))
        says_good[0] = np.maximum(says_good[0], 0.5)        # a vote never speaks against itself
        says_good[1] = np.minimum(says_good[1], says_good[0])
        share = np.clip((likely @ weight) / weight.sum(), 0.01, 0.99)
        odds = np.log(share / (1 - share)) + good @ np.log(says_good[0] / says_good[1]) \
            + bad @ np.log((1 - says_good[0]) / (1 - says_good[1]))
        likely = 1 / (1 + np.exp(-odds.clip(-30, 30)))
    return dict(zip(patterns.tolist(), likely.tolist()))


def histogram(code: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the feature shares for [row, bucket]."""
    rows = len(offsets) - 1
    at = np.repeat(np.arange(rows), np.diff(offsets)) * BUCKETS + code
    found = np.bincount(at, minlength=rows * BUCKETS).reshape(rows, BUCKETS)
    return np.sqrt(found / np.maximum(np.diff(offsets), 1)[:, None]).astype(np.float32)


def train(features: np.ndarray, likely: np.ndarray, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer for soft labels, by gradient steps with momentum."""
    weights, bias = np.zeros(features.shape[1], np.float32), 0.0
    speed, bias_speed = np.zeros_like(weights), 0.0
    balance = np.where(likely > 0.5, 0.5 / max((likely > 0.5).sum(), 1), 0.5 / max((likely <= 0.5).sum(), 1)).astype(np.float32)
    likely = likely.astype(np.float32)
    for _ in range(rounds):
        gap = (1 / (1 + np.exp(-(features @ weights + np.float32(bias)).clip(-30, 30))) - likely) * balance
        speed = 0.9 * speed - 4.0 * (features.T @ gap + 1e-5 * weights)
        bias_speed = 0.9 * bias_speed - 4.0 * gap.sum()
        weights, bias = weights + speed, bias + bias_speed
    return weights, float(bias)


def classify_quality(docs: DataFrame) -> DataFrame:
    """Add ``quality`` (probability of good text) and ``accepted`` (at least one half).

    The votes of all texts are counted; the scorer learns from TRAINING_DOCUMENTS likely
    good and as many likely bad texts at most, chosen by a hash of the text.  A text that
    is null or has no word gets quality 0 and is not accepted.  Other columns stay.
    """
    spark = docs.sparkSession

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            measures, _, _, count = text_features(batch.column("text"))
            keep = count > 0
            yield pa.RecordBatch.from_pydict({"pattern": votes(measures)[keep],
                                              "text_hash": batch.column("text_hash").filter(pa.array(keep))})

    hashed = docs.select("text", F.xxhash64("text").alias("text_hash"))
    voted = stored(hashed.mapInArrow(vote, "pattern long, text_hash long"), "votes")
    counts = {r.pattern: r["count"] for r in voted.groupBy("pattern").count().collect()}    # 3^9 patterns at most
    likely = pattern_likelihoods(counts)

    weights, bias = np.zeros(BUCKETS), 0.0
    if likely:
        good = F.col("pattern").isin([p for p, x in likely.items() if x > 0.5])
        order = Window.partitionBy("good").orderBy("text_hash")
        chosen = (voted.select("text_hash", "pattern", good.alias("good")).distinct()
                  .withColumn("at", F.row_number().over(order)).where(F.col("at") <= TRAINING_DOCUMENTS))
        labels = {r.text_hash: likely[r.pattern] for r in chosen.select("text_hash", "pattern").collect()}
        shared_labels = spark.sparkContext.broadcast(np.array(sorted(labels), np.int64))

        def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = shared_labels.value
            for batch in slices(batches):
                own = batch.column("text_hash").to_numpy(zero_copy_only=False)
                batch = batch.filter(pa.array(np.isin(own, wanted)))
                if batch.num_rows:
                    _, code, offsets, _ = text_features(batch.column("text"))
                    for i in range(batch.num_rows):
                        row = histogram(code[offsets[i]:offsets[i + 1]], np.array([0, offsets[i + 1] - offsets[i]]))
                        yield pa.RecordBatch.from_pydict({"text_hash": batch.column("text_hash").slice(i, 1),
                                                          "row": pa.array([row.tobytes()], pa.binary())})

        rows = (hashed.mapInArrow(features, "text_hash long, row binary")
                .groupBy("text_hash").agg(F.min("row").alias("row")).toPandas().sort_values("text_hash"))
        if len(rows):
            weights, bias = train(np.stack([np.frombuffer(x, np.float32) for x in rows["row"]]),
                                  np.array([labels[h] for h in rows["text_hash"]]))
    model = spark.sparkContext.broadcast((weights, bias))

    names = [c for c in docs.columns if c not in ("quality", "accepted")]
    schema = docs.select(*names).schema.add("quality", "double").add("accepted", "boolean")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        for batch in slices(batches):
            _, code, offsets, count = text_features(batch.column("text"))
            score = np.zeros(batch.num_rows)
            for a in range(0, batch.num_rows, 256):
                b = min(a + 256, batch.num_rows)
                part = histogram(code[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                score[a:b] = 1 / (1 + np.exp(-(part @ weights + bias).clip(-30, 30)))
            score[count == 0] = 0.0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array(score >= 0.5)],
                                             names=[*names, "quality", "accepted"])

    return docs.select(*names).mapInArrow(judge, schema)


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: doc_id, quality from 0 to 1, accepted."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return classify_quality(docs).select("doc_id", "quality", "accepted")
