import json

import pytest

from tidewater.plans import people as P
from tidewater.plans import workforce as W
from tests.conftest import assert_same, rows_of

CASES = [
    ("department_stats", W.department_stats_job, W.DEPARTMENT_STATS_SQL),
    ("department_top_earners", W.department_top_earners_job, W.DEPARTMENT_TOP_EARNERS_SQL),
    ("department_cogroup", W.department_cogroup_job, W.DEPARTMENT_COGROUP_SQL),
    ("department_coverage", W.department_coverage_job, W.DEPARTMENT_COVERAGE_SQL),
    ("people_shortlist", P.people_shortlist_job, P.PEOPLE_SHORTLIST_SQL),
    ("people_ranking", P.people_ranking_job, P.PEOPLE_RANKING_SQL),
    ("snapshot_roundtrip", P.snapshot_roundtrip_job, P.SNAPSHOT_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), sql, root, ["employees", "departments", "people"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_employee_dedupe_takes_one_whole_row(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    emp = W._emp(spark, root)
    out = W.employee_dedupe(emp)
    assert out.count() == emp.filter("name IS NOT NULL").select("name").distinct().count()
    # every output row is an input row
    assert out.exceptAll(emp.select(*out.columns)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_roundtrip_restores_values(spark, data_root, folder):
    people = P._people(spark, f"{data_root}/{folder}")
    out = P.json_column_roundtrip(people)
    assert rows_of(out.select("id", "name", "age", "face")) == rows_of(people)
    sample = out.select("json").first()[0]
    assert set(json.loads(sample)) <= {"id", "name", "age", "face"}


def test_random_column_is_partition_independent(spark, data_root):
    people = P._people(spark, f"{data_root}/sf0.01")
    a = P.random_column(people.repartition(7))
    b = P.random_column(people.coalesce(1))
    assert rows_of(a) == rows_of(b)
    stats = a.agg({"r": "min"}).first()[0], a.agg({"r": "max"}).first()[0]
    assert 0 <= stats[0] and stats[1] < 1
    mean = a.agg({"r": "avg"}).first()[0]
    assert abs(mean - 0.5) < 0.05


def test_department_stats_from_json(spark, tmp_path):
    # Made-up staff rows for the test; one duplicate, one under 21, mixed salary forms.
    emp = tmp_path / "emp.json"
    emp.write_text("\n".join([
        '{"name":"a","age":30,"dep_id":1,"gender":"male","salary":100}',
        '{"name":"a","age":30,"dep_id":1,"gender":"male","salary":100}',
        '{"name":"b","age":40,"dep_id":1,"gender":"male","salary":200.5}',
        '{"name":"c","age":19,"dep_id":1,"gender":"male","salary":999}',
        '{"name":"d","age":50,"dep_id":2,"gender":"female","salary":300.25}',
    ]))
    dep = tmp_path / "dep.json"
    dep.write_text('{"id":1,"name":"One"}\n{"id":2,"name":"Two"}\n')
    out = W.department_stats(W.read_employees_json(spark, str(emp)),
                             W.read_departments_json(spark, str(dep)))
    got = {(r.department, r.gender): (round(r.avg_salary, 4), r.avg_age, r["count"])
           for r in out.collect()}
    assert got == {("One", "male"): (133.5, 100 / 3, 3), ("Two", "female"): (300.25, 50.0, 1)}
