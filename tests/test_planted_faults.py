"""The checks of the cross-source mart find faults planted in it, and changes and pages equal brute force. All records
written here are made up for the test."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import write_tables
from tests.compare import rows_of_spark
from tests.test_live_mart import crash, request
from tideline.operators.merge import changes_by_part
from tideline.operators.paging import StoredPages, ordered_page
from tideline.plans import cross_source as X
from tideline.plans import cross_source_jobs
from tideline.plans.context import Load
from tideline.plans.cross_source_jobs import TwoLoads, inputs_of, shown_past_frontier, unreconciled_counts, wrong_severities
from tideline.plans.request_jobs import last_page_of_extract, ordered_page_of_extract
from tideline.storage import checkpoint_table, read_table, run_dir

day = lambda n: dt.date(2026, 5, n)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    crashes = [crash(1, "1", 1), crash(1, "2", 1, injured="2"), crash(1, "3", 4, "QUEENS")]
    requests = [request(1, "1", 1), request(1, "2", 1), request(1, "3", 9), request(1, "3", 9, "noise_requests")]
    load = Load(spark, write_tables(str(tmp_path_factory.mktemp("feeds")), requests, crashes))
    inputs = inputs_of(load)
    return load.staged_crashes(), inputs, checkpoint_table(spark, X.cross_source_daily(inputs), run_dir(spark, "test-mart"), X.MART_SCHEMA)


def planted(mart, n, column, value):
    return mart.withColumn(column, F.when(F.col("activity_date") == day(n), value).otherwise(F.col(column)))


def test_wrong_severities_are_found(small):
    crashes, _, mart = small
    assert rows_of_spark(wrong_severities(mart, crashes)) == []
    got = wrong_severities(planted(mart, 1, "persons_injured", F.lit(5)), crashes)
    assert rows_of_spark(got) == [(day(1), "BRONX", 5, 3, 0, 0)]
    assert len(rows_of_spark(wrong_severities(planted(mart, 4, "persons_killed", F.lit(None)), crashes))) == 1


def test_counts_that_do_not_reconcile_are_found(small):
    _, inputs, mart = small
    assert rows_of_spark(unreconciled_counts(mart, inputs)) == []
    got = rows_of_spark(unreconciled_counts(planted(mart, 1, "crash_count", F.lit(7)), inputs))
    assert got == [(day(1), "BRONX", "crashes", 7, 2, True)]
    got = rows_of_spark(unreconciled_counts(planted(mart, 9, "crash_count", F.lit(0)), inputs))  # not published yet: no count
    assert got == [(day(9), "BRONX", "crashes", 0, None, False)]


def test_rows_past_a_frontier_are_found(small):
    _, inputs, mart = small
    assert rows_of_spark(shown_past_frontier(mart, inputs)) == []
    for column, value in (("crashes_covered", True), ("crash_count", 0), ("persons_killed", 0)):
        assert rows_of_spark(shown_past_frontier(planted(mart, 9, column, F.lit(value)), inputs)) == [(day(9), "BRONX", "crashes")]


def test_changes_count_repeated_rows_and_nulls(spark):
    before = [("a", 1, None), ("a", 1, None), ("a", None, 1), ("b", 1, 2), ("b", 2, 1), ("c", 1, 1), (None, 1, 1)]
    after = [("a", 1, None), ("a", None, 1), ("a", None, 1), ("b", 2, 1), ("b", 1, 2), ("d", 1, 1), (None, 1, 1), (None, 1, 2)]
    frame = lambda rows: spark.createDataFrame(rows, "part string, x int, y int")
    lost, added = Counter(before) - Counter(after), Counter(after) - Counter(before)
    want = {(p, sum(n for r, n in lost.items() if r[0] == p), sum(n for r, n in added.items() if r[0] == p))
            for p in {r[0] for r in [*lost, *added]}}
    assert set(rows_of_spark(changes_by_part(frame(before), frame(after), "part"))) == want == {
        ("a", 1, 1), ("c", 1, 0), ("d", 0, 1), (None, 0, 1)}
    assert rows_of_spark(changes_by_part(frame(before), frame(before[::-1]), "part")) == []


def test_stored_pages_hold_every_row_once(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("tied"), F.col("id").cast("string").alias("key"))
    order = [F.col("tied"), F.col("key")]
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several ranges, though few rows
    try:
        pages = StoredPages(rows, order, 300)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    assert len(pages.before) > 4 and pages.last == 3
    got = [rows_of_spark(pages.page(n)) for n in range(5)]
    assert got == [rows_of_spark(ordered_page(rows, order, n, 300)) for n in range(5)]
    assert [len(p) for p in got] == [300, 300, 300, 100, 0]
    assert StoredPages(rows.limit(0), order, 300).page(0).isEmpty()


def test_last_page_of_an_extract(spark, sf0001):
    got = rows_of_spark(last_page_of_extract(spark, sf0001, 100))
    assert got and got == rows_of_spark(ordered_page_of_extract(spark, sf0001, got[0][0] // 100, 100))
    assert rows_of_spark(ordered_page_of_extract(spark, sf0001, got[0][0] // 100 + 1, 100)) == []


def test_changes_by_date_add_up(spark, sf0001, monkeypatch):
    loads = TwoLoads(spark, sf0001, "test-changes")
    monkeypatch.setattr(cross_source_jobs, "TwoLoads", lambda *_: loads)
    got = {r[0]: r[1:] for r in rows_of_spark(cross_source_jobs.mart_changes_by_date(spark, sf0001))}
    columns = [c for c in X.MART_COLUMNS if not c.endswith("_hwm")]
    refreshed = read_table(spark, loads.mart_path, X.MART_SCHEMA)
    before, after = (Counter(rows_of_spark(m.select(*columns))) for m in (loads.m1, refreshed))
    lost, added = before - after, after - before
    assert got and got == {d: (sum(r[0] == d for r in lost), sum(r[0] == d for r in added)) for d in {r[0] for r in [*lost, *added]}}
