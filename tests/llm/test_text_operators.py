"""Operators on small tables of made-up texts with odd rows, against brute force or a round trip."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm.benchmark_leaks import benchmark_leaks, without_leaks
from tidewater.llm.language import identify_language, in_known_languages
from tidewater.llm.mixture import fill_windows, pack_mixture
from tidewater.llm.quality import classify_quality
from tidewater.llm.shards import shards_of_equal_bytes
from tidewater.llm.similar_sets import similar_documents, without_near_copies
from tidewater.llm.token_matrix import RoomTree, token_matrix
from tidewater.llm.tokens import default_tokenizer, encoder

SCHEMA = "doc_id long, text string, lang string, source string, at long, score double"


def prose(seed, words, vocabulary=400):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200).split()
    near = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in (20, 90, 150)]
    far = [" ".join(w if i % 12 else "other" for i, w in enumerate(base))]
    texts = [" ".join(base), " ".join(base).upper(), *near, *far, None, "", "  \n ", "one two", "One  two", "word",
             prose(2, 30000), prose(3, 50), "\u00fcber \u4e2d\u6587 \U0001f600", " ".join(base)]
    return spark.createDataFrame([(i, t, None, "a" if i % 3 else None, i, 0.5) for i, t in enumerate(texts)], SCHEMA)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_copies_equal_brute_force(docs):
    rows = docs.collect()
    sets = {r.doc_id: shingles(r.text, 5) for r in rows}
    label = {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(label.values())


def test_one_row_per_id_and_all_rows_without_id_stay(spark):
    a, b, c = prose(21, 60), prose(22, 60), prose(23, 60)
    rows = [(1, a), (1, a), (2, b), (2, b), (3, a), (4, a), (4, c), (None, a), (None, c), (None, None), (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, None, "a", k, 0.5) for k, (i, t) in enumerate(rows)], SCHEMA)
    kept = [(r.doc_id, r.text) for r in without_near_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (4, c), (5, None), (None, a), (None, c), (None, None)], key=str)


def test_leaks_need_most_of_an_item(spark, docs):
    long_text = docs.where("doc_id = 12").first().text.split()
    items = spark.createDataFrame([(1, " ".join(long_text[7000:7040])), (2, " ".join([*long_text[50:70], *prose(9, 20).split()])),
                                   (3, None), (4, "ONE two"), (1, " ".join(long_text[7000:7040]))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in benchmark_leaks(docs, items).collect()}
    assert got == {(12, 1): 1.0, (9, 4): 1.0, (10, 4): 1.0}
    assert without_leaks(docs, items).count() == docs.count() - 3


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for out in (similar_documents(none), identify_language(none, none), classify_quality(none), pack_mixture(none, default_tokenizer()),
                token_matrix(none, default_tokenizer()), benchmark_leaks(docs, docs.selectExpr("doc_id item_id", "text").limit(0))):
        assert out.count() == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    words = {"aa": ["the", "ship", "thing", "shore", "with"], "bb": ["und", "nacht", "schon", "acht", "dung"]}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(40)), lang, None, 0, 0.0) for i, lang in enumerate(["aa", "bb"] * 20)]
    known = spark.createDataFrame(rows[:20], SCHEMA)
    asked = spark.createDataFrame([*rows[20:], (90, None, "aa", None, 0, 0.0), (91, "12 !", "aa", None, 0, 0.0)], SCHEMA)
    got = {r.doc_id: r for r in identify_language(asked, known).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang, *_ in rows[20:])
    assert (got[90].lang_pred, got[91].lang_pred, got[91].score) == ("und", "und", 0.0)
    assert {r.lang_pred for r in identify_language(asked, known.limit(0)).collect()} == {"und"}


def test_only_texts_in_known_languages_stay(spark):
    # Made-up languages; no label covers the third.
    rng = random.Random(5)
    words = {"aa": ["the", "ship", "thing", "shore", "with"], "bb": ["und", "nacht", "schon", "acht", "dung"],
             None: ["joka", "my\u00f6s", "kuva", "pullo", "vyyhti"]}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(40)), lang, None, 0, 0.0) for i, lang in enumerate(["aa", "bb", None] * 20)]
    rows += [(90, "12 !", "aa", None, 0, 0.0), (91, None, None, None, 0, 0.0), (92, "ship", None, None, 0, 0.0),
             (93, "\u0441\u0435\u0433\u043e\u0434\u043d\u044f " * 9, None, None, 0, 0.0), (None, "with the thing", None, None, 0, 0.0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = in_known_languages(docs, docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows[:60] if r[2]} | {92, None}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert in_known_languages(unlabelled, unlabelled).count() == len(rows) - 2


def test_languages_found_are_packed_apart(spark):
    # Made-up languages; half of the texts have no label, and the last text is in neither.
    rng = random.Random(6)
    words = {"aa": ["the", "ship", "thing", "shore", "with"], "bb": ["und", "nacht", "schon", "acht", "dung"]}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(40)), lang if i % 4 < 2 else None, "s", 0, 0.0)
            for i, lang in enumerate(["aa", "bb"] * 20)] + [(90, "joka my\u00f6s kuva pullo vyyhti " * 8, "cc", "s", 0, 0.0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = corpus_pipeline.keep_known_languages(spark, docs, "")
    want = {i: ["aa", "bb"][i % 2] for i in range(40)} | {90: "cc"}
    assert {r.doc_id: r.language for r in found.collect()} == want
    pieces = corpus_pipeline.pack_sequences(spark, found, "").collect()
    assert {r.doc_id: r.language for r in pieces} == want
    assert len({r.sequence_id for r in pieces}) == len({(r.sequence_id, r.language) for r in pieces}) == 3


def test_quality_agrees_with_labels(spark):
    # Held-out labels of the smallest data set; the classifier never sees them.
    root = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").selectExpr("doc_id", "quality = 1 as good")
    found = classify_quality(docs).join(labels, "doc_id").collect()
    assert sum(r.accepted == r.good for r in found) >= 0.95 * len(found)


def test_packed_tokens_round_trip(docs):
    own = encoder(default_tokenizer())
    want = {r.doc_id: [*own.tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    got, places = {}, {}
    for r in sorted(pack_mixture(docs, default_tokenizer(), window=512).collect(), key=lambda r: (r.doc_id, r.start)):
        got.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert got == want
    for own_places in places.values():
        end = 0
        for offset, length in sorted(own_places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(places) == -(-sum(map(len, want.values())) // 512)
    parts = {}
    for r in token_matrix(docs, default_tokenizer(), window=512).collect():
        ids, positions = np.frombuffer(r.ids, own.dtype), np.frombuffer(r.positions, "<u4")
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.segment_ends, r.segment_ends[1:]):
            parts.setdefault(doc, {})[start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    assert {d: [x for _, own_ids in sorted(p.items()) for x in own_ids] for d, p in parts.items()} == want


def test_every_window_has_the_mixture():
    pieces = fill_windows({"a": [900] * 40, "b": [100] * 120, "c": [12000]}, {}, 1000)
    for window in range(5, 55):
        share = {s: sum(p[3] for p in pieces if p[4] == window and p[0] == s) for s in "abc"}
        assert abs(share["a"] - 600) <= 130 and abs(share["b"] - 200) <= 130 and sum(share.values()) == 1000


def test_least_room_that_is_enough():
    rng, tree, rooms = random.Random(3), RoomTree(60), []
    for k in range(500):
        if rng.random() < 0.6:
            rooms.append(rng.randint(1, 60))
            tree.add(rooms[-1], k)
        else:
            n = rng.randint(1, 60)
            best = min((r for r in rooms if r >= n), default=None)
            found = tree.take(n)
            assert (found and found[0]) == best
            if best:
                rooms.remove(best)


def test_shards_have_equal_bytes_even_with_a_hot_text(spark):
    rows = spark.range(3000).selectExpr("id as doc_id", "100L + id % 7 as size", "if(id % 3 = 0, 42L, xxhash64(id)) as text_hash")
    got = shards_of_equal_bytes(rows, 7).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3000 and len(sizes) == 7 and sizes.max() - sizes.min() <= 300
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
