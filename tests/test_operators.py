"""Operators on small built rows: upsert order, keyed replacement, gates, paging, checks."""

import datetime as dt

from pyspark.sql import functions as F

from tideline.operators.checks import check_rules, check_unique_combination
from tideline.operators.filters import interval_filter
from tideline.operators.gates import freshness_status, gate_stats, volume_ready
from tideline.operators.landing import last_arrival, upsert, without_copies
from tideline.operators.merge import replace_by_key, snapshot_diff
from tideline.operators.paging import ordered_page
from tideline.plans import landing as L
from tideline.plans.context import Load


def test_last_arrival_wins_even_when_older(spark):
    rows = [("k", 1, "new", 10), ("k", 2, "old", None), ("j", 1, "a", 1), ("j", 1, "a", 1)]
    df = spark.createDataFrame(rows, "key string, seq int, version string, v int")
    got = {r["key"]: (r["version"], r["v"]) for r in last_arrival(df, ["key"], F.struct("seq")).collect()}
    assert got == {"k": ("old", None), "j": ("a", 1)}


def test_upsert_replaces_whole_rows_and_empty_batch_is_noop(spark):
    target = spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], "key string, v int, seq int")
    batch = spark.createDataFrame([("b", 20, 5), ("c", 3, 6)], "key string, v int, seq int")
    got = sorted(tuple(r) for r in upsert(target, batch, ["key"], "seq").collect())
    assert got == [("a", 1, 1), ("b", 20, 5), ("c", 3, 6)]
    empty = spark.createDataFrame([], "key string, v int, seq int")
    assert sorted(tuple(r) for r in upsert(target, empty, ["key"], "seq").collect()) == [("a", 1, 1), ("b", 2, 1)]


def test_replace_by_key_is_null_safe_and_idempotent(spark):
    target = spark.createDataFrame([(None, "x", 1), ("q", "x", 2), ("q", "y", 3)], "b string, t string, n int")
    delta = spark.createDataFrame([(None, "x", 10), ("q", "x", 20)], "b string, t string, n int")
    once = replace_by_key(target, delta, ["b", "t"])
    twice = replace_by_key(once, delta, ["b", "t"])
    want = sorted([(None, "x", 10), ("q", "x", 20), ("q", "y", 3)], key=str)
    assert sorted((tuple(r) for r in once.collect()), key=str) == want
    assert sorted((tuple(r) for r in twice.collect()), key=str) == want


def test_interval_edges(spark):
    df = spark.createDataFrame([("2026-05-01 00:00:00",), ("2026-05-02 00:00:00",), (None,)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t"))
    got = interval_filter(df, "t", dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 2)).collect()
    assert [r[0] for r in got] == [dt.datetime(2026, 5, 1)]


def test_gate_is_strict_and_lag_aware(spark):
    start = dt.datetime(2026, 5, 31)
    df = spark.createDataFrame([("s", "2026-05-31 00:00:00"), ("t", "2026-05-20 00:00:00"), ("u", "2026-04-01 00:00:00"),
                                ("v", None)], "src string, ts string").select("src", F.col("ts").cast("timestamp_ntz").alias("ts"))
    stats = gate_stats(df, "ts", start, ["src"])
    lag = F.when(F.col("src") == "t", F.lit(35)).when(F.col("src") == "u", F.lit(35))
    got = {r["src"]: (r["status"], r["ready"]) for r in stats.select(
        "src", freshness_status(F.col("max_freshness"), start, lag).alias("status"),
        volume_ready(F.col("max_freshness"), F.col("rows_since"), start).alias("ready")).collect()}
    assert got == {"s": ("stale", False), "t": ("skipped", False), "u": ("stale", False), "v": ("stale", False)}


def test_ordered_page_total_order_with_ties(spark):
    rows = [(f"{i}", dt.datetime(2026, 3, 1) + dt.timedelta(minutes=i // 3)) for i in range(25)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz").repartition(4)
    seen = []
    for page in range(4):
        seen += [(r["position"], r["k"]) for r in ordered_page(df, [F.col("t"), F.col("k")], page, 7).collect()]
    assert sorted(p for p, _ in seen) == list(range(25))
    assert sorted(k for _, k in seen) == sorted(r[0] for r in rows)


def test_snapshot_diff_and_checks(spark):
    a = spark.createDataFrame([(1, None), (2, 2.0), (2, 2.0)], "k int, v double")
    b = spark.createDataFrame([(1, None), (2, 3.0), (3, 1.0)], "k int, v double")
    assert tuple(snapshot_diff(a, a).collect()[0]) == (0, 0)
    assert tuple(snapshot_diff(a, b).collect()[0]) == (1, 2)
    assert check_unique_combination(a, ["k"]).count() == 1
    broken = check_rules(a, ["k"], {"positive": F.col("v") > 0, "small": F.col("v") < 1})
    assert sorted(tuple(r) for r in broken.collect()) == [(2, "small"), (2, "small")]


def test_wide_rows_are_shuffled_before_they_are_sorted(spark):
    rows = spark.range(40).selectExpr("cast(id % 10 as string) unique_key", "id _arrival", "repeat('x', 50) raw", "id v")
    landed = L.land_typed(rows, ["unique_key", "raw", "v"])
    assert sorted((r.unique_key, r.v) for r in landed.collect()) == [(str(k), 30 + k) for k in range(10)]
    plan = landed._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" in plan and plan.rindex("Aggregate") < plan.index("Exchange")


def test_staged_requests_are_shuffled_before_they_are_sorted(spark, sf0001):
    plan = Load(spark, sf0001).staged_requests()._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" in plan and plan.rindex("Aggregate") < plan.index("Exchange")


def test_copies_are_shuffled_before_they_are_sorted(spark):
    rows = spark.range(40).select((F.col("id") % 10).alias("row_no"), F.concat(F.lit("payload "), F.col("id") % 10).alias("payload"))
    kept = without_copies(rows, ["row_no"])
    assert sorted(tuple(r) for r in kept.collect()) == [(k, f"payload {k}") for k in range(10)]
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" in plan and plan.rindex("Aggregate") < plan.index("Exchange")
