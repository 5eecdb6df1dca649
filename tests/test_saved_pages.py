"""Saved API pages against plain paging, and the table that their slices are merged into. Pages made here are invented."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tideline.operators.keyed_table import KeyedTable
from tideline.plans import page_jobs
from tideline.sources.saved_pages import SAVED_PAGE_SCHEMA, array_items, read_saved_pages

DAY = dt.datetime(2026, 6, 1)


def paged(pages):
    """(records in order, incomplete slices) of pages read one after another, as the API's client would."""
    bodies = {(p.slice_id, p.page_no): p for p in pages}
    records, incomplete = [], set()
    for slice_id, start in sorted({(p.slice_id, p.slice_start) for p in pages}, key=lambda s: (s[1], s[0])):
        found, page = [], 0
        while True:
            at = bodies.get((slice_id, page))
            items = array_items(at.body) if at else None
            if items is None:
                incomplete.add(slice_id)
                break
            found += [(slice_id, page, i, at.saved_at, item) for i, item in enumerate(items)]
            page += 1
            if len(items) < 1000:
                records += found
                break
    return records, incomplete


def test_items_of_arrays():
    assert array_items(' [ {"a" : 1.50},\n"é]" ,[ ] ] ') == ['{"a" : 1.50}', '"é]"', "[ ]"]
    assert array_items("[]") == array_items(" [ ] ") == []
    for body in (None, "", "[", "[1", "[1,", "[1,]", "[,1]", "[1 2]", "[1[2]", '{"a": 1}', "[1] x", "oops"):
        assert array_items(body) is None, body


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pages_are_landed_as_plain_paging_would(spark, scale):
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    pages = read_saved_pages(spark, folder).where("source = 'service_requests'").collect()
    records, _ = paged(pages)
    last = {}
    for slice_id, page, _, saved_at, raw in records:
        if key := json.loads(raw).get("unique_key"):
            last[str(key)] = (slice_id, page, saved_at, raw)
    got = page_jobs.saved_pages_ingest(spark, folder).collect()
    assert {r.unique_key: (r.slice_id, r.page_no, r._loaded_at, r.raw) for r in got} == last and len(got) == len(last)


@pytest.fixture
def pages(spark):
    """Slice 1 is sound, with a page left over and a copy; 2 lacks a page, 3 its end, and 4 has a cut-off page."""
    record = lambda i, status="Open": json.dumps({"unique_key": str(i), "status": status})
    full = lambda first: "[" + ",\n".join(record(i) for i in range(first, first + 1000)) + "]"
    bodies = [(1, 0, full(0)), (1, 1, f"[{record(999)}, {record(5, 'Closed')}]"), (1, 2, f"[{record(7777)}]"), (1, 0, full(0)),
              (2, 0, full(2000)), (2, 2, "[]"), (3, 0, full(3000)), (4, 0, full(4000)[:-9]), (4, 1, "[]"), (5, 0, "[]")]
    hour = lambda n: DAY + dt.timedelta(hours=n)
    return spark.createDataFrame([(s, "service_requests", hour(s), hour(s + 1), p, hour(30), b) for s, p, b in bodies], SAVED_PAGE_SCHEMA)


def test_incomplete_slices_land_nothing_until_they_are_whole(spark, pages, tmp_path):
    landing, incomplete = page_jobs.load_saved_pages(pages, str(tmp_path))
    assert sorted(r.slice_id for r in incomplete.collect()) == [2, 3, 4]
    got = {r.unique_key: r.status for r in landing.read().collect()}
    assert len(got) == 1000 and got["5"] == "Closed" and "7777" not in got
    missing = pages.where("slice_id = 2").unionByName(
        pages.where("slice_id = 1 and page_no = 2").withColumn("slice_id", F.lit(2).cast("long")).withColumn("page_no", F.lit(1)))
    landing, incomplete = page_jobs.load_saved_pages(missing, str(tmp_path))
    assert incomplete.isEmpty() and landing.read().count() == 2001


def test_scan_returns_each_record_once_or_fails(spark, pages, tmp_path):
    os.makedirs(tmp_path / "sound")
    pages.write.parquet(str(tmp_path / "saved_pages.parquet"))
    scan = lambda **window: page_jobs.paged_scan(spark, str(tmp_path), **window)
    rows = scan(end=DAY + dt.timedelta(hours=2)).collect()
    assert len(rows) == len({r.payload for r in rows}) == 1001 and {r.page_no for r in rows if '"999"' in r.payload} == {0}
    with pytest.raises(ValueError, match="2, 3, 4"):
        scan()


def files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_small_load_leaves_other_partitions_alone(spark, tmp_path):
    rows = spark.range(500).select(F.col("id").cast("string").alias("key"), F.lit("old").alias("value"), F.lit(1).alias("at"))
    table = KeyedTable(spark, str(tmp_path / "t"), rows.schema, ["key"], "at", buckets=8)
    table.merge(rows)
    before = files(tmp_path / "t")
    load = rows.where("key in ('7', '8')").withColumn("value", F.lit("new"))
    table.merge(load.withColumn("at", F.when(F.col("key") == "7", 2).otherwise(0)))
    assert {r.key for r in table.read().where("value = 'new'").collect()} == {"7"} and table.read().count() == 500
    assert 6 <= len(before & files(tmp_path / "t")) < len(before)
    after = files(tmp_path / "t")
    table.merge(rows.limit(0))
    assert files(tmp_path / "t") == after


def test_load_that_stopped_while_publishing_is_finished(spark, tmp_path, monkeypatch):
    from tideline.operators import keyed_table

    rows = spark.createDataFrame([("a", 1), ("b", 1)], "key string, at int")
    table = KeyedTable(spark, str(tmp_path / "t"), rows.schema, ["key"], "at", buckets=2)
    with monkeypatch.context() as stopped:
        stopped.setattr(keyed_table, "publish_partitions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(rows)
    assert table.read().count() == 2
