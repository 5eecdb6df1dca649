"""Loads whose work must grow with their rows, not with the number of runs, sources or refreshes."""

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import DEFAULT_SPECS, feed_row, write_tables
from tideline.operators import keyed_table
from tideline.operators.keyed_table import KeyedTable
from tideline.plans import landing as L
from tideline.plans import loaders, source_jobs
from tideline.plans.context import NOISE, REQUESTS
from tideline.streaming import marts

DAY = dt.datetime(2026, 4, 10)


def requests(days):
    """Made-up requests: one run a day, each revising the request before."""
    return [feed_row(i + 1, "service_requests", DAY + dt.timedelta(days=i), DAY + dt.timedelta(days=i + 1), n,
                     {"unique_key": str(i + n), "created_date": "2026-04-10", "complaint_type": "Noise", ":updated_at": f"2026-04-{10 + i}"})
            for i in range(days) for n in range(2)]


def test_catch_up_reads_the_feed_once_for_all_runs(spark, tmp_path, monkeypatch):
    folder, typed = write_tables(str(tmp_path / "in"), requests(6)), []
    read = L.typed_request_rows
    monkeypatch.setattr(L, "typed_request_rows", lambda *a, **k: typed.append(1) or read(*a, **k))
    got = loaders.catch_up_requests(spark, folder, str(tmp_path / "landing"), DAY + dt.timedelta(days=2)).collect()
    assert {r.unique_key: r._loaded_at.day for r in got} == {"0": 11, "1": 12, "2": 13, "3": 14, "4": 15, "5": 16, "6": 16}
    assert len(typed) == 2  # the snapshot, then every later run together


def test_run_written_but_not_committed_is_written_again(spark, tmp_path, monkeypatch):
    folder, target = write_tables(str(tmp_path / "in"), requests(4)), str(tmp_path / "landing")
    with monkeypatch.context() as stopped:
        commit = loaders.VersionedTable.commit
        stopped.setattr(loaders.VersionedTable, "commit", lambda table, v: commit(table, v) if v < 3 else 1 / 0)
        try:
            loaders.catch_up_requests(spark, folder, target, DAY + dt.timedelta(days=2))
        except ZeroDivisionError:
            pass
    log = loaders.VersionedTable(spark, target, loaders.LOG_SCHEMA)
    assert 3 not in log.versions()
    loaders.catch_up_requests(spark, folder, target, DAY + dt.timedelta(days=2))
    assert log.read_all().count() == 8 and {3, 4} <= set(log.versions())


def test_gated_windows_land_per_asset_without_a_shuffle_by_dataset(spark, tmp_path, monkeypatch):
    specs = [(*s[:4], "raw: a/b" if s[0] == "noise_requests" else s[4], *s[5:]) for s in DEFAULT_SPECS]
    written, write = {}, source_jobs.write_table
    monkeypatch.setattr(source_jobs, "write_table", lambda df, path, *a: written.update({path.split("/")[-1]: df}) or write(df, path, *a))
    monkeypatch.setattr(source_jobs, "run_dir", lambda *_: str(tmp_path / "out"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = source_jobs.gated_source_ingest(spark, write_tables(str(tmp_path / "in"), requests(3), specs=specs)).collect()
        plan = written["held_windows"]._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted((r.source, r.key) for r in got) == [("noise_requests", k) for k in "01"] + [("service_requests", k) for k in "01"]
    assets = spark.read.parquet(str(tmp_path / "out/landing")).groupBy("asset").count().collect()
    assert {r.asset: r["count"] for r in assets} == {"raw: a/b": 2, "raw_requests": 2}


def test_first_load_of_a_source_writes_its_rows_once(spark, tmp_path, monkeypatch):
    again, publish = [], keyed_table.publish_partitions
    monkeypatch.setattr(keyed_table, "publish_partitions", lambda s, df, *a: again.append(df.count()) or publish(s, df, *a))
    rows = spark.range(50).select(F.lit("a").alias("source"), F.col("id").cast("string").alias("key"), F.lit(1).alias("at"))
    table = KeyedTable(spark, str(tmp_path / "t"), rows.schema, ["source", "key"], "at", buckets=4, apart=["source"])
    table.merge(rows)
    table.merge(rows.withColumn("source", F.lit("b")))
    assert again == [0, 0] and table.read().count() == 100
    table.merge(rows.where("key = '7'").withColumn("at", F.lit(2)))
    assert 0 < again[2] < 50 and table.read().count() == 100 and table.read().where("at = 2").count() == 1


def test_refresh_reduces_only_the_landing_that_received_rows(spark, sf0001, monkeypatch):
    viewed, view = [], marts.Landings.view
    monkeypatch.setattr(marts.Landings, "view", lambda self, s: viewed.append(s) or view(self, s))
    assert marts.refresh_on_arrival(spark, sf0001).count() > 0
    assert viewed.count(REQUESTS) == 3 and viewed.count(NOISE) == 3
