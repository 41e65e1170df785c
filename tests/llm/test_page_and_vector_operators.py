"""Pages, archives and vectors: held-out pages, an exact round trip and brute force."""

import base64
import gzip
import hashlib
import io

import numpy as np

from tidewater.llm.main_text import main_text
from tidewater.llm.similar_vectors import similar_vectors
from tidewater.llm.warc import archived_pages_job, read_archives, record, records_in, write_archives

# Made-up pages that the model has not learned from.
PAGE = """<html><head><title>No</title></head><body class=x><div class="site-header">Fox daily</div><nav><a href=/>Start</a></nav>
<article class="story"><h1>Fish &amp; chips</h1><p>We went to the   shore and ate.<p>Good.<script>var a = "<p>no</p>";</script>
<div class="comments"><p>I liked it there as well, and the weather was fine all day long.</p></div></article>
<aside>See also our other pages about food. They are new.</aside><footer>&copy; Fox daily. All rights reserved.</footer></body></html>"""


def test_main_text_of_unseen_page(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<p", "x")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in main_text(pages).collect()}
    assert got[1] == "Fish & chips\n\nWe went to the shore and ate.\n\nGood."
    assert got[2] == got[3] == ""


def test_formulas_stay_in_their_sentence(spark):
    formula = '<math display="inline"><mrow><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mfrac><mi>y</mi><mn>3</mn></mfrac></mrow></math>'
    pages = spark.createDataFrame([(1, PAGE.replace("the   shore", f"the {formula} shore"))], "page_id long, html string")
    assert main_text(pages).first().text == "Fish & chips\n\nWe went to the x2=y3 shore and ate.\n\nGood."


def test_archives_round_trip(spark):
    rows = [(1, "http://a.test/\u00fc x", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "u", None), (4, "u", ""), (5, "u", "z" * 300000)]
    read = read_archives(write_archives(spark.createDataFrame(rows, "page_id long, url string, html string")))
    got = {r.page_id: (r.record_type, r.refers_to, bytes(r.payload)) for r in read.collect()}
    assert got == {1: ("response", None, b"<p>one</p>"), 2: ("revisit", 1, b""), 3: ("response", None, b""),
                   4: ("revisit", 3, b""), 5: ("response", None, b"z" * 300000)}


def test_pages_fetched_twice_and_pages_without_id(spark, tmp_path):
    rows = [(1, "first"), (1, "second one"), (2, "second one"), (3, "first"), (None, "first"), (None, "alone"), (None, None)]
    spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archived_pages_job(spark, str(tmp_path)).collect()]
    first = {"first": 1, "second one": 1}
    want = [(i, len(h or ""), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
             *(("response", None) if first.get(h) in (i, None) else ("revisit", 1))) for i, h in rows]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_every_byte_range_owns_its_records():
    import pyarrow as pa

    # Random payloads, so that gzip signatures also occur inside records.
    rng = np.random.default_rng(1)
    payloads = [rng.bytes(n) + b"\x1f\x8b\x08" for n in (10, 70000, 3, 5000)]
    data = b"".join(record(i, None, p, "x", None, "2026-03-01T00:00:00Z") for i, p in enumerate(payloads))
    whole = gzip.GzipFile(fileobj=io.BytesIO(data)).read()
    for step in (997, 20011, len(data)):
        found = [r for a in range(0, len(data), step) for r in records_in(pa.BufferReader(data), a, min(a + step, len(data)))]
        assert b"".join(found) == whole


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((30, 16))
    rows = np.concatenate([base, base[:10] + 0.05 * rng.standard_normal((10, 16)), base[:5], 3 * base[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf"), 1.0], [1.0, 2.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*(r.tolist() for r in rows), *odd])], "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in similar_vectors(table).collect()}
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    alike = units @ units.T >= 0.9
    assert [got[i].n_links for i in range(len(rows))] == (alike.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(rows))] == alike.argmax(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(len(rows), len(rows) + len(odd)))


def test_isolated_pairs_near_the_limit_are_found(spark):
    rng = np.random.default_rng(6)
    for width in (16, 64):
        cosines = np.repeat([0.9001, 0.91, 0.92, 0.93], 1000)
        a, b = rng.standard_normal((2, len(cosines), width))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b /= np.linalg.norm(b, axis=1, keepdims=True)
        b = cosines[:, None] * a + np.sqrt(1 - cosines[:, None] ** 2) * b
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([a, b]))], "vec_id long, embedding array<double>")
        group = similar_vectors(table).toPandas().set_index("vec_id").component_id.sort_index().to_numpy()
        found = group[:len(a)] == group[len(a):]
        assert all(found[cosines == c].mean() >= 0.98 for c in np.unique(cosines))
