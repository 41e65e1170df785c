"""Very short texts, short benchmark items, shared ids, many packers and unseen page layouts; all rows are made up."""

import random
import time
from collections import Counter

import pytest

from tidewater.llm.benchmark_leaks import benchmark_leaks, least_hits, without_leaks
from tidewater.llm.language import in_known_languages
from tidewater.llm.main_text import Model
from tidewater.llm.mixture import pack_mixture
from tidewater.llm.labelled_pages import PAGES
from tidewater.llm.shards import shards_of_equal_bytes
from tidewater.llm.similar_sets import similar_documents, without_near_copies
from tidewater.llm.tokens import default_tokenizer

TEXT = "doc_id long, text string"


def runs(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


@pytest.mark.parametrize("words", range(7))
def test_a_table_with_one_short_text(spark, words):
    docs = spark.createDataFrame([(1, " ".join("one two three four five six".split()[:words]))], TEXT)
    for size in (4, 5):
        assert similar_documents(docs, size).first().n_shingles == (words > 0) * max(1, words - size + 1)
    assert without_near_copies(docs).count() == 1
    assert benchmark_leaks(docs, docs.withColumnRenamed("doc_id", "item_id")).count() == (words > 0)


@pytest.mark.parametrize("percent", [40, 80, 100])
def test_leaks_equal_plain_containment(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([1, 2, 3, 4, 5, 6, 12, 25, 60, 90, 300])]
    docs = [(None, "no id")]
    for k in range(60):
        own = rng.choice(items)[1].split()
        own = own[:max(1, len(own) * rng.randint(3, 10) // 10)]
        docs.append((k, " ".join([*rng.choices(vocabulary, k=rng.randint(0, 40)), *own, *rng.choices(vocabulary, k=rng.randint(0, 40))])))
    want = set()
    for item, text in items:
        size = min(5, len(text.split()))
        own = runs(text, size)
        want |= {(d, item) for d, t in docs[1:] if 100 * len(own & runs(t, size)) >= percent * len(own)}
    found = benchmark_leaks(spark.createDataFrame(docs, TEXT), spark.createDataFrame(items, "item_id long, text string"), percent=percent)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and want
    assert 0 < least_hits(24, 0.8) < 24 * 0.8


def test_leaks_without_id_go_and_clashing_columns_stay(spark):
    docs = spark.createDataFrame([(None, "the capital of France is old", "x"), (None, "nothing here", "y"), (1, "capital of", "z")],
                                 TEXT + ", text_hash string")
    items = spark.createDataFrame([(1, "capital of France")], "item_id long, text string")
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns and {r.text_hash for r in kept.collect()} == {"y", "z"}


def test_different_texts_with_one_id_stay(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(40)) for x in "ab")
    docs = spark.createDataFrame([(1, a), (1, b), (2, a + " end"), (3, b), (1, a)], TEXT)
    assert sorted(map(tuple, without_near_copies(docs).collect())) == [(1, a), (1, b)]


def test_labelled_documents_stay_whatever_their_text(spark):
    rng, strange = random.Random(9), "żółć gęś jaźń " * 9
    rows = [(i, " ".join(rng.choices("the ship and shore with this thing".split(), k=40)), "en", "x") for i in range(20)]
    rows += [(50, strange, "en", "x"), (51, strange, None, "x")]
    docs = spark.createDataFrame(rows, TEXT + ", lang string, lower string")
    kept = {r.doc_id: r.lower for r in in_known_languages(docs, docs.where("doc_id < 20")).collect()}
    assert kept == dict.fromkeys([*range(20), 50], "x")


def test_equal_texts_share_a_shard_unless_they_are_many(spark):
    rows = spark.range(6000).selectExpr("id as doc_id", "100L as size", "if(id < 900, 7L, xxhash64(id div 3)) as text_hash", "'x' as high")
    got = shards_of_equal_bytes(rows, 10).toPandas()
    assert (got[got.text_hash != 7].groupby("text_hash")["shard"].nunique() == 1).all() and (got.high == "x").all()
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() <= 1.05 * sizes.min()


@pytest.mark.parametrize("mixture", [None, {"a": 1, "b": 1}])
def test_many_packers_aim_at_one_mixture(spark, monkeypatch, mixture):
    monkeypatch.setattr("tidewater.llm.mixture.PACKER_TOKENS", 4000)
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, " ".join(rng.choices(["sea", "ship", "shore"], k=rng.randint(20, 200))), "aaab"[i % 4]) for i in range(900)],
                                 TEXT + ", source string")
    pieces = pack_mixture(docs, default_tokenizer(), window=400, mixture=mixture).collect()
    assert len({r.sequence_id >> 32 for r in pieces}) >= 10
    first = Counter()
    for r in pieces:
        if r.sequence_id & 0xFFFFFFFF < 3:
            first[r.source] += r.length
    share = first["b"] / sum(first.values())
    # Half of the tokens can't be of source b, so a packer also owes it up to a window's share of earlier ones.
    assert 0.45 < share <= 2 / 3 + 0.01 if mixture else abs(share - 0.25) < 0.08


ARTICLE = """<h1>Wind and water</h1><p>The mill stood on the hill for three hundred years, and its sails were seen from all around the lake.</p>
<p>It burned down.</p><ul><li><a href="/a">Old photographs</a></li><li><a href="/b">The miller's diary</a></li></ul>
<p>A new one is being built by volunteers who learned the craft from books and from each other.</p>"""
BLOCKS = ["Wind and water", "The mill stood on the hill for three hundred years, and its sails were seen from all around the lake.", "It burned down.",
          "Old photographs", "The miller's diary", "A new one is being built by volunteers who learned the craft from books and from each other."]
LAYOUTS = {
    "plain": "{}",
    "frame": "<nav><ul><li><a href='/'>Home</a></li></ul></nav>{}<footer>Mill friends. All rights reserved.</footer>",
    **{name: f"<div><div>{{}}</div><div class='{name}'><p>I went there with my children, and we had a very good time, thank you for the tip!</p></div></div>"
       for name in ("talkback comments", "replies", "discussion", "feedback", "newsletter-box", "cookie-bar")},
}


@pytest.fixture(scope="module")
def model():
    return Model(PAGES)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_the_whole_article_of_an_unseen_layout(model, layout):
    assert model.text(f"<html><body>{LAYOUTS[layout].format(ARTICLE)}</body></html>").split("\n\n") == BLOCKS


@pytest.mark.parametrize("part", ["<a ", "<", '<a "', "<script ", "<!--", "</p", "<" + "a" * 999])
def test_damaged_pages_take_seconds_at_most(model, part):
    began = time.monotonic()
    for end in ("", ">"):
        model.text(part * (1_000_000 // len(part)) + end)
    assert time.monotonic() - began < 10
