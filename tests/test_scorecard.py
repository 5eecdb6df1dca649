"""A scorecard that takes loads one by one. All requests are invented."""

import datetime as dt

import pytest

from tests.builders import feed_row, write_tables
from tideline.operators.keyed_table import KeyedTable
from tideline.plans.scorecard import AgencyScorecard
from tideline.sources.feeds import read_feed

DAY = dt.datetime(2026, 5, 1)


def request(run, key, hours=None, **fields):
    record = {"unique_key": key, "created_date": "2026-05-01T08:00:00", "complaint_type": "Noise", "agency": "A", "borough": "BRONX"} | fields
    if hours is not None:
        record["closed_date"] = f"2026-05-01T{8 + hours:02d}:00:00"
    return feed_row(run, "service_requests", DAY, DAY + dt.timedelta(days=run), int(key), record)


def rows(card):
    return {(r.level, r.agency, r.borough): (r.complaint_count, r.closed_count, r.median_resolution_minutes) for r in card.read().collect()}


def test_requests_that_close_move_and_repeat(spark, tmp_path, monkeypatch):
    first = write_tables(str(tmp_path / "1"), [request(1, "1", 1), request(1, "2"), request(1, "3", 3)])
    second = write_tables(str(tmp_path / "2"), [request(2, "2", 5), request(2, "3", borough="QUEENS"), request(2, "3", borough="QUEENS")])
    card = AgencyScorecard(spark, str(tmp_path / "work"))
    card.load(read_feed(spark, first, "request_feed"), 0)
    assert rows(card) == dict.fromkeys([("borough", "A", "BRONX"), ("agency", "A", None), ("city", None, None)], (3, 2, 120.0))

    with monkeypatch.context() as stopped:  # after the counts are written, before the requests are
        stopped.setattr(KeyedTable, "merge", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            card.load(read_feed(spark, second, "request_feed"), 1)
    want = {("borough", "A", "BRONX"): (2, 2, 180.0), ("borough", "A", "QUEENS"): (1, 0, None),
            ("agency", "A", None): (3, 2, 180.0), ("city", None, None): (3, 2, 180.0)}
    for number in (1, 1, 2):
        card.load(read_feed(spark, second, "request_feed"), number)
        assert rows(card) == want
    card.load(read_feed(spark, first, "request_feed"), 3)  # older revisions that come again change nothing
    assert rows(card) == want
