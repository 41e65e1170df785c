import pytest

from tidewater.plans import presence as P
from tests.conftest import assert_same, rows_of

CASES = [
    ("dwell_totals", P.dwell_totals_job, P.DWELL_TOTALS_SQL),
    ("dwell_totals_packed", P.dwell_totals_packed_job, P.DWELL_TOTALS_PACKED_SQL),
    ("top_stations_per_user", P.top_stations_per_user_job, P.TOP_STATIONS_PER_USER_SQL),
    ("top_users_per_station", P.top_users_per_station_job, P.TOP_USERS_PER_STATION_SQL),
    ("daily_station_dwell", P.daily_station_dwell_job, P.DAILY_STATION_DWELL_SQL),
    ("unknown_station_events", P.unknown_station_events_job, P.UNKNOWN_STATION_EVENTS_SQL),
    ("station_visitors", P.station_visitors_job, P.STATION_VISITORS_SQL),
    ("station_flows", P.station_flows_job, P.STATION_FLOWS_SQL),
    ("station_hourly_occupancy", P.station_hourly_occupancy_job, P.STATION_HOURLY_OCCUPANCY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), sql, root, ["presence", "stations"])


def _events(spark, rows):
    return spark.createDataFrame(rows, "phone string, ts bigint, station string, flag int")


def test_visits_known_answer(spark):
    # Made-up visits, one of them over midnight: 90 s + 600 s at P, 2 h at Q, 40 s at P.
    ev = _events(spark, [
        ("C", 20260307120000, "P", 1), ("C", 20260307120130, "P", 0),
        ("C", 20260307235500, "P", 1), ("C", 20260308000500, "P", 0),
        ("C", 20260309030000, "Q", 1), ("C", 20260309050000, "Q", 0),
        ("D", 20260310091510, "P", 1), ("D", 20260310091550, "P", 0),
    ])
    got = {(r.phone, r.station): (r.visits, r.seconds) for r in P.dwell_totals(ev).collect()}
    assert got == {("C", "P"): (2, 690), ("C", "Q"): (1, 7200), ("D", "P"): (1, 40)}
    packed = {(r.phone, r.station): r.packed_total for r in P.dwell_totals_packed(ev).collect()}
    assert packed == {("C", "P"): 130 + 765000, ("C", "Q"): 20000, ("D", "P"): 40}


def test_unpaired_and_repeated_events_add_nothing(spark):
    ev = _events(spark, [
        ("A", 20260301100000, "X", 1), ("A", 20260301100000, "X", 1),  # repeated enter
        ("A", 20260301110000, "X", 0), ("A", 20260301110000, "X", 0),  # repeated leave
        ("A", 20260301120000, "X", 2),                                  # stray leave
        ("A", 20260301130000, "X", None),                               # no flag
        ("A", 20260301140000, "X", 1),                                  # unpaired enter
    ])
    assert rows_of(P.dwell_totals(ev)) == rows_of(
        spark.createDataFrame([("A", "X", 1, 3600)], "phone string, station string, visits bigint, seconds bigint"))


def test_leave_sorts_before_enter_at_equal_time(spark):
    ev = _events(spark, [("A", 20260301100000, "X", 1), ("A", 20260301110000, "X", 0),
                         ("A", 20260301110000, "X", 1), ("A", 20260301120000, "X", 0)])
    r = P.dwell_totals(ev).collect()[0]
    assert (r.visits, r.seconds) == (2, 7200)
