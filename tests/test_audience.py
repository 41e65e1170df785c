import numpy as np
import pytest

from tidewater.plans import audience as A
from tidewater.session import cut_lineage
from tests.conftest import assert_same


@pytest.mark.parametrize("job,sql", [(A.visitor_retention_job, A.VISITOR_RETENTION_SQL),
                                     (A.capacity_pooling_job, A.CAPACITY_POOLING_SQL)], ids=["retention", "pooling"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}", ["access_log"])


def test_no_valid_request_gives_zero_load(spark, sf0001):
    row = A.capacity_pooling(A._log(spark, sf0001).where("false")).first()
    assert tuple(row) == (0, 0, 0, None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_page_scores_solve_the_equations(spark, data_root, folder):
    log = A._log(spark, f"{data_root}/{folder}")
    links = [tuple(r) for r in log.where("referer != '-' and url != '-'").select("referer", "url").collect()]
    pages = sorted({p for link in links for p in link})
    at = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    w = np.zeros((n, n))
    for source, page in links:
        w[at[page], at[source]] += 1
    out = w.sum(axis=0)
    move = np.where(out > 0, w / np.maximum(out, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    got = {r.page: r for r in A.page_importance(log).collect()}
    assert got.keys() == at.keys()
    for page, i in at.items():
        assert got[page].score == pytest.approx(want[i], rel=1e-3)
        assert got[page].links_in == (w[i] > 0).sum()


def test_page_scores_of_an_empty_log(spark, sf0001):
    assert A.page_importance(A._log(spark, sf0001).where("false")).count() == 0


def test_page_scores_need_few_passes_where_visitors_go_back_and_forth(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(A, "cut_lineage", lambda df: steps.append(df) or cut_lineage(df))
    links = [link for i in range(50) for link in (("home", f"p{i}"), (f"p{i}", "home"))]
    got = {r.page: r.score for r in A.page_importance(spark.createDataFrame(links, "referer string, url string")).collect()}
    home = (0.15 / 51 + 0.85) / 1.85
    assert got == {p: pytest.approx(home if p == "home" else (1 - home) / 50, rel=1e-3) for p in got}
    assert len(got) == 51 and len(steps) < 10


def test_page_scores_of_a_chain_and_a_closed_pair(spark):
    # Visitors never leave the pair, and every page of the chain is reached from the one before only.
    links = [("a", "b"), ("b", "a"), *((f"c{i}", f"c{i + 1}") for i in range(6)), *((f"x{i}", "c0") for i in range(9))]
    got = {r.page: r.score for r in A.page_importance(spark.createDataFrame(links, "referer string, url string")).collect()}
    pages = sorted(got)
    move = np.full((len(pages), len(pages)), 0.0)
    for source, page in links:
        move[pages.index(page), pages.index(source)] = 1
    move[:, move.sum(axis=0) == 0] = 1 / len(pages)
    want = np.linalg.solve(np.eye(len(pages)) - 0.85 * move, np.full(len(pages), 0.15 / len(pages)))
    assert [got[p] for p in pages] == pytest.approx(want.tolist(), rel=1e-3)
