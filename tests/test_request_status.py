"""Request history, borough backlog, alert digest, gated ingest and catch-up, against brute force and hand-worked
rows. All rows written here are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import feed_row, write_tables
from tideline.functions import canonical_borough
from tideline.plans import loaders
from tideline.plans.context import Load
from tideline.plans.operations import alert_digest
from tideline.plans.request_status import daily_open_backlog, request_history
from tideline.plans.source_jobs import gated_source_ingest

DAY = dt.datetime(2026, 5, 1)


def test_backlog_equals_a_count_of_each_day(spark, sf0001):
    staged = Load(spark, sf0001).staged_requests().where("created_at is not null").select(
        canonical_borough(F.col("borough")).alias("borough"), *[F.to_date(c) for c in ("created_at", "closed_at", "due_at")]).collect()
    want = set()
    for date, borough in {(d, r[0]) for r in staged for d in r[1:3] if d}:
        own = [r[1:] for r in staged if r[0] == borough]
        still = [r for r in own if r[0] <= date and (r[1] is None or r[1] > date)]
        want.add((date, borough, sum(r[0] == date for r in own), sum(r[1] == date for r in own), len(still),
                  sum(r[2] is not None and r[2] <= date for r in still)))
    got = [tuple(r) for r in daily_open_backlog(spark, sf0001).collect()]
    assert len(got) == len(want) and set(got) == want


def revision(run, updated_hour, status, borough=None):
    payload = {"unique_key": "r1", "status": status, "borough": borough}
    if updated_hour is not None:
        payload[":updated_at"] = f"2026-05-01T{updated_hour:02d}:00:00.000"
    return feed_row(run, "service_requests", DAY, DAY + dt.timedelta(days=1, hours=run), 0, payload)


def test_history_follows_update_times(spark, tmp_path):
    rows = [revision(1, 1, "Open"), revision(2, 3, "Closed"), revision(3, 2, "Open", " "), revision(4, 5, "Open"),
            revision(5, 3, "Closed", "BRONX"), revision(6, None, "Lost")]
    got = request_history(spark, write_tables(str(tmp_path), request_rows=rows)).orderBy("valid_from").collect()
    assert [(r.valid_from.hour, r.valid_to and r.valid_to.hour, r.is_current, r.status, r.borough) for r in got] == [
        (1, 3, False, "Open", None), (3, 5, False, "Closed", "BRONX"), (5, None, True, "Open", None)]


def test_digest_sends_one_alert_in_ten_minutes(spark, tmp_path):
    def attempt(dag, task, minute, max_tries=0):
        return (dag, task, "run", 1, max_tries, None, None, None, None, None, DAY + dt.timedelta(minutes=minute))

    attempts = [attempt("a", "t1", 0), attempt("a", "t1", 0), attempt("a", "t2", 0), attempt("a", "t1", 6), attempt("a", "t1", 10),
                attempt("a", "t3", 16), attempt("a", "t3", 19.99), attempt("a", "t1", 90), attempt("b", "t1", 5), attempt("a", "t1", 30, 3)]
    got = alert_digest(spark, write_tables(str(tmp_path), attempts=attempts)).collect()
    assert {(r.dag_id, (r.sent_at - DAY).seconds // 60, r.alert_count, r.task_count) for r in got} == {
        ("a", 0, 3, 2), ("a", 10, 3, 2), ("a", 90, 1, 1), ("b", 5, 1, 1)}


def test_a_window_lands_once_upstream_has_passed_its_start(spark, tmp_path):
    fetched = DAY + dt.timedelta(days=5)
    crash = lambda key, day: feed_row(9, "crashes", DAY, fetched, int(key[1:]), {"collision_id": key, "crash_date": f"2026-05-0{day}T00:00:00.000"})
    request = lambda key, kind, at: feed_row(8, "service_requests", DAY, fetched, int(key[1:]), {
        "unique_key": key, "complaint_type": kind, ":updated_at": at})
    folder = write_tables(str(tmp_path), crash_rows=[crash("x1", 1), crash("x2", 2)], request_rows=[
        request("r1", "Noise", "2026-05-01T10:30:00.000"), request("r2", "noise", "2026-05-02T23:59:59.000"), request("r3", "Noise", "n/a")])
    got = {(r.source, r.key, r.window_start) for r in gated_source_ingest(spark, folder).collect()}
    next_day = DAY + dt.timedelta(days=1)
    assert got == {("crashes", "x1", DAY), ("service_requests", "r1", DAY), ("service_requests", "r2", next_day), ("noise_requests", "r1", DAY)}


def test_catch_up_applies_a_run_that_appears_among_earlier_ones(spark, tmp_path):
    runs = [revision(n, n, f"state {n}") for n in range(1, 6)]
    target, stop = str(tmp_path / "landing"), DAY + dt.timedelta(days=1, hours=2)
    some = write_tables(str(tmp_path / "some"), request_rows=[runs[0], runs[2], runs[4]])
    loaders.catch_up_requests(spark, some, target, stop, max_steps=1)
    every = write_tables(str(tmp_path / "every"), request_rows=runs)
    got = loaders.catch_up_requests(spark, every, target, stop).collect()
    assert [r.status for r in got] == ["state 5"]
    assert loaders.VersionedTable(spark, target, loaders.LOG_SCHEMA).versions() == [loaders.SNAPSHOT, 2, 3, 4, 5]
