"""The live cross-source mart against rebuilds. All records written here are made up for the test."""

import datetime as dt
import os

import pytest

from tests.builders import feed_row, write_tables
from tests.compare import assert_same_rows, duck, rows_of_spark
from tideline.operators.keyed_table import KeyedTable
from tideline.plans import reference_sql as R
from tideline.plans.cross_source_jobs import cross_source_daily_build
from tideline.streaming.cross_source import LiveMart, cross_source_live

DAY = dt.datetime(2026, 5, 1)


def crash(run, key, day, borough="BRONX", injured="1"):
    record = {"collision_id": key, "crash_date": f"2026-05-{day:02d}T00:00:00.000", "borough": borough,
              "number_of_persons_injured": injured, "number_of_persons_killed": "0"}
    return feed_row(run, "crashes", DAY, DAY + dt.timedelta(days=run), int(key), record)


def request(run, key, day, source="service_requests"):
    record = {"unique_key": key, "created_date": f"2026-05-{day:02d}T08:00:00", "complaint_type": "Noise", "borough": "BRONX"}
    return feed_row(run, source, DAY, DAY + dt.timedelta(days=run), int(key), record)


def rebuilt(spark, folder, requests, crashes):
    return sorted(rows_of_spark(cross_source_daily_build(spark, write_tables(folder, requests, crashes))), key=str)


def take_in(mart, folder, suffix=""):
    for feed in mart.ledgers:
        mart.take_in(folder, feed, feed + suffix)
    return sorted(rows_of_spark(mart.publish()), key=str)


def test_moved_records_lower_their_old_keys(spark, tmp_path, monkeypatch):
    requests = [[request(1, "1", 1), request(1, "2", 9), request(1, "2", 9, "noise_requests")], [request(2, "2", 3), request(2, "2", 3)]]
    crashes = [[crash(1, "1", 1), crash(1, "2", 4, injured="n/a"), crash(1, "3", 7)], [crash(2, "3", 1, "QUEENS"), crash(2, "2", 4), crash(2, "4", 2)]]
    folder, second = (write_tables(str(tmp_path / name), r, c) for name, r, c in zip("ab", requests, crashes))
    for feed in ("request_feed", "crash_feed"):
        os.rename(f"{second}/{feed}.parquet", f"{folder}/{feed}_next.parquet")
    work = str(tmp_path / "work")
    assert take_in(LiveMart(spark, work), folder) == rebuilt(spark, str(tmp_path / "r1"), requests[0], crashes[0])

    with monkeypatch.context() as stopped:  # after a batch's changes are written, before its records are
        stopped.setattr(KeyedTable, "merge", lambda *_: 1 / 0)
        for feed in ("request_feed", "crash_feed"):
            with pytest.raises(Exception, match="ZeroDivisionError"):
                LiveMart(spark, work).take_in(folder, feed, f"{feed}_next")
    want = rebuilt(spark, str(tmp_path / "r2"), sum(requests, []), sum(crashes, []))
    assert take_in(LiveMart(spark, work), folder, "_next") == want
    assert not any(r[0] == dt.date(2026, 5, 7) for r in want)  # its only crash moved away

    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "work" / "mart").rglob("*.parquet")}
    assert take_in(LiveMart(spark, work), folder, "_next") == want
    assert files == {p: p.stat().st_mtime_ns for p in (tmp_path / "work" / "mart").rglob("*.parquet")}


def test_two_deliveries_equal_one_feed(spark, tmp_path, sf001):
    folder, con = sf001, duck(sf001)
    con.execute(f"CREATE VIEW crash_feed_next AS SELECT * FROM read_parquet('{folder}/crash_feed_next.parquet')")
    got = cross_source_live(spark, folder, str(tmp_path))
    assert_same_rows(got, con, R.CROSS_SOURCE_LIVE_SQL)
    assert rows_of_spark(cross_source_live(spark, folder, str(tmp_path)).orderBy("activity_date", "borough")) == \
        rows_of_spark(got.orderBy("activity_date", "borough"))
