"""Hand-worked cases: the daily mart and the cross-source mart on a few made-up requests and
crashes, and the refresh scenarios (late arrival, coverage advance, moved key). All rows here are
made up for the test."""

import datetime as dt
import json

import pytest

from tests.builders import feed_row, write_tables
from tideline.plans import cross_source as X
from tideline.plans.context import Load
from tideline.plans.cross_source_jobs import cross_source_daily_build, publish_mart, refresh_changed
from tideline.plans.operations import final_failure_alerts
from tideline.plans.request_jobs import complaints_daily_build
from tideline.storage import run_dir

D = dt.datetime(2026, 5, 1)


def at(hour):
    return dt.datetime(2026, 6, 1, hour)


def ts(day, hms):
    return f"2026-05-0{day}T{hms}.000"


COMPLAINTS = [
    # key, created, closed, due, borough, type, loaded hour
    ("c1", ts(1, "10:00:59"), ts(1, "10:01:00"), ts(1, "12:00:00"), "BROOKLYN", "Noise", 3),
    ("c2", ts(1, "11:00:00"), ts(1, "11:10:30"), ts(1, "11:10:30"), " BROOKLYN ", "Noise", 3),
    ("c3", ts(1, "12:00:00"), ts(1, "13:40:00"), ts(1, "13:00:00"), "BROOKLYN", "Noise", 3),
    ("c4", ts(1, "23:59:59"), None, ts(2, "01:00:00"), "BROOKLYN", "Noise", 4),
    ("c5", ts(1, "09:00:00"), ts(1, "08:30:00"), None, "", "Heat", 3),
    ("c6", ts(2, "08:00:00"), "n/a", None, "Unspecified", "Heat", 3),
    ("c7", ts(2, "09:00:00"), ts(2, "09:20:00"), None, "queens", "Heat", 3),
    ("c8", ts(3, "07:00:00"), None, None, "BRONX", "Heat", 3),
]
CRASHES = [
    # key, day, borough, injured, killed, loaded hour
    ("x1", 1, "BROOKLYN", 2, 0, 1),
    ("x2", 1, "BROOKLYN", 1, None, 1),
    ("x3", 2, "QUEENS", 0, 0, 1),
    ("x4", 2, None, None, 0, 1),
    ("x5", 2, "MANHATTAN", 1, 1, 1),
]


def complaint_payload(c):
    key, created, closed, due, borough, ctype, _ = c
    return {"unique_key": key, "created_date": created, "closed_date": closed, "due_date": due,
            "borough": borough, "complaint_type": ctype, ":updated_at": closed or created}


def crash_payload(x):
    key, day, borough, injured, killed, _ = x
    p = {"collision_id": key, "crash_date": f"2026-05-0{day}T00:00:00.000"}
    if borough is not None:
        p["borough"] = borough
    if injured is not None:
        p["number_of_persons_injured"] = str(injured)
    if killed is not None:
        p["number_of_persons_killed"] = killed
    return p


def request_rows():
    rows = []
    for i, c in enumerate(COMPLAINTS):
        rows.append(feed_row(10 + c[6], "service_requests", D, at(c[6]), i, complaint_payload(c)))
        if c[5] == "Noise":
            rows.append(feed_row(20 + c[6], "noise_requests", D, at(c[6]), i, complaint_payload(c)))
    return rows


def crash_rows(crashes=CRASHES):
    return [feed_row(30 + x[5], "crashes", D, at(x[5]), i, crash_payload(x)) for i, x in enumerate(crashes)]


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("golden")), request_rows(), crash_rows())


def test_daily_mart(spark, golden):
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in complaints_daily_build(spark, golden).collect()}
    d1, d2, d3 = dt.date(2026, 5, 1), dt.date(2026, 5, 2), dt.date(2026, 5, 3)
    assert got[(d1, "BROOKLYN", "Noise")][:4] == (4, 3, 10.0, pytest.approx(91.0))
    assert got[(d1, "BROOKLYN", "Noise")][4] == pytest.approx(1 / 3)
    assert got[(d1, None, "Heat")] == (1, 1, -30.0, -30.0, 0.0)
    assert got[(d2, "Unspecified", "Heat")] == (1, 0, None, None, None)
    assert got[(d2, "queens", "Heat")] == (1, 1, 20.0, 20.0, 0.0)
    assert got[(d3, "BRONX", "Heat")] == (1, 0, None, None, None)
    assert len(got) == 5


def _cross(rows):
    cols = ["complaint_count", "crash_count", "persons_injured", "persons_killed", "crashes_covered", "noise_count",
            "complaints_per_crash", "complaints_per_person_injured"]
    return {(r["activity_date"], r["borough"]): tuple(r[c] for c in cols) for r in rows}


def test_cross_source_mart(spark, golden):
    rows = cross_source_daily_build(spark, golden).collect()
    assert all(r["c311_covered"] and r["noise_covered"] for r in rows)
    got = _cross(rows)
    d1, d2, d3 = dt.date(2026, 5, 1), dt.date(2026, 5, 2), dt.date(2026, 5, 3)
    assert got == {
        (d1, "BROOKLYN"): (4, 2, 3, None, True, 4, 2.0, pytest.approx(4 / 3)),
        (d1, "Unknown"): (1, 0, 0, 0, True, 0, None, None),
        (d2, "MANHATTAN"): (0, 1, 1, 1, True, 0, 0.0, 0.0),
        (d2, "QUEENS"): (1, 1, 0, 0, True, 0, 1.0, None),
        (d2, "Unknown"): (1, 1, None, 0, True, 0, 1.0, None),
        (d3, "BRONX"): (1, None, None, None, False, 0, None, None),
    }


def _refresh(spark, tmp, first_crashes, second_crashes):
    first = write_tables(str(tmp / "first"), request_rows(), crash_rows(first_crashes))
    second = write_tables(str(tmp / "second"), request_rows(), crash_rows(second_crashes))
    work = run_dir(spark, "golden_refresh")

    def inputs(folder):
        load = Load(spark, folder)
        return X.Inputs(load.staged_requests(), load.staged_noise(), load.staged_crashes())

    publish_mart(spark, X.cross_source_daily(inputs(first)), f"{work}/mart")
    return _cross(refresh_changed(spark, inputs(second), f"{work}/mart", f"{work}/refresh").collect())


def test_late_arrival_is_caught_by_its_own_watermark(spark, tmp_path):
    got = _refresh(spark, tmp_path, CRASHES, CRASHES + [("x6", 1, None, 1, 0, 2)])
    assert got[(dt.date(2026, 5, 1), "Unknown")] == (1, 1, 1, 0, True, 0, 1.0, 1.0)


def test_coverage_advance_refreshes_untouched_keys(spark, tmp_path):
    got = _refresh(spark, tmp_path, CRASHES, CRASHES + [("x7", 4, "QUEENS", 1, 0, 5)])
    assert got[(dt.date(2026, 5, 3), "BRONX")] == (1, 0, 0, 0, True, 0, None, None)
    assert got[(dt.date(2026, 5, 4), "QUEENS")] == (None, 1, 1, 0, True, None, None, None)


def test_moved_key_leaves_old_key_too_high(spark, tmp_path):
    moved = [x if x[0] != "x4" else ("x4", 2, "QUEENS", None, 0, 5) for x in CRASHES]
    got = _refresh(spark, tmp_path, CRASHES, moved)
    assert got[(dt.date(2026, 5, 2), "QUEENS")][1:3] == (2, None)
    assert got[(dt.date(2026, 5, 2), "Unknown")][1] == 1


def test_replay_changes_nothing(spark, tmp_path):
    got = _refresh(spark, tmp_path, CRASHES, CRASHES)
    base = _cross(cross_source_daily_build(spark, write_tables(str(tmp_path / "base"), request_rows(), crash_rows())).collect())
    assert got == base


def test_final_failure_alerts(spark, tmp_path):
    start = dt.datetime(2026, 5, 1)
    attempts = [
        ("dag", "t", "scheduled__2026-05-01T00:00:00+00:00", 2, 2, start, start + dt.timedelta(days=1), "E", "boom\n  line", None, start),
        ("dag", "t", "r2", 3, 2, start, None, None, None, "http://x", start),
        ("dag", "t", "r3", None, 2, start + dt.timedelta(microseconds=500000), None, None, None, None, start),
    ]
    folder = write_tables(str(tmp_path / "alerts"), attempts=attempts)
    rows = sorted(final_failure_alerts(spark, folder).collect(), key=lambda r: r["run_id"])
    assert [r["run_id"] for r in rows] == ["r2", "r3"]
    a = json.loads(rows[1]["alert"])
    assert list(a) == ["event", "dag_id", "task_id", "run_id", "try_number", "max_tries", "data_interval_start",
                       "data_interval_end", "exception_type", "exception_message", "log_url"]
    assert a["event"] == "task_failed" and a["try_number"] is None and a["max_tries"] == 2
    assert a["data_interval_start"] == "2026-05-01T00:00:00.500000" and a["data_interval_end"] is None
    assert json.loads(rows[0]["alert"])["data_interval_start"] == "2026-05-01T00:00:00"
