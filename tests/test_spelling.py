"""Near terms and spelling suggestions against plain comparisons of all pairs."""

import random

from tidewater.plans import search as S


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_terms_equal_all_pairs(spark):
    # Made-up words of few letters, so that many are near each other.
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("abé漢😀", k=rng.randint(1, 9))) for _ in range(500)})
    terms, queries = words[::2], [*words[1::2][:150], words[0], ""]
    vocabulary = spark.createDataFrame([(t,) for t in [*terms, terms[0]]], "term string")
    asked = spark.createDataFrame([(q,) for q in [*queries, None]], "query string")
    for k in (0, 1, 2):
        got = [tuple(r) for r in S.near_terms(vocabulary, asked, k).collect()]
        want = {(q, t, distance(q, t)) for q in queries for t in terms if distance(q, t) <= k}
        assert len(got) == len(set(got)) and set(got) == want


def test_title_spellings(spark):
    rows = [("i", d, f, t, 1) for d, f, t in [
        ("1", "title", "spork"), ("2", "title", "spork"), ("1", "title", "stream"), ("3", "title", "zygote"), ("3", "title", "x"),
        ("1", "content", "spark"), ("2", "content", "spark"), ("3", "content", "sport"), ("3", "content", "stream"), ("3", "content", "c")]]
    terms = spark.createDataFrame(rows, "index_name string, doc_id string, field string, term string, tf bigint")
    assert {tuple(r) for r in S.title_spellings(terms).collect()} == {
        ("spork", 2, "spark", 1), ("zygote", 1, None, None), ("x", 1, None, None)}
