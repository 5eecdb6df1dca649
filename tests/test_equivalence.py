"""Jobs without a single reference statement, checked against a brute-force or batch equivalent."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tideline.operators.merge import replace_by_key
from tideline.plans import complaints as C
from tideline.plans import cross_source as X
from tideline.plans import landing as L
from tideline.plans import loaders, operations, request_jobs, source_jobs
from tideline.plans.context import Load
from tideline.plans.cross_source_jobs import TwoLoads
from tideline.streaming import alerts, landing, marts, status


def same(a, b):
    def key(t):
        return tuple((x is None, str(x)) for x in t)

    assert sorted(rows_of_spark(a), key=key) == sorted(rows_of_spark(b.select(*a.columns)), key=key)


def test_streaming_mart_equals_batch_build(spark, sf0001):
    same(marts.streaming_complaints_daily(spark, sf0001), C.complaints_daily(Load(spark, sf0001).staged_requests()))


def test_streaming_mart_reads_a_feed_stored_as_a_folder(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/request_feed.parquet")
    feed.repartition(3).write.parquet(f"{tmp_path}/request_feed.parquet")
    same(marts.streaming_complaints_daily(spark, str(tmp_path)), C.complaints_daily(Load(spark, sf0001).staged_requests()))


def test_streaming_landing_equals_batch_landing(spark, sf0001):
    same(landing.streaming_landing(spark, sf0001), Load(spark, sf0001).generic_landing())


def test_streaming_alerts_equal_batch_alerts(spark, sf0001):
    same(alerts.streaming_failure_alerts(spark, sf0001), operations.final_failure_alerts(spark, sf0001))


def test_streaming_status_equals_batch_aggregate(spark, sf0001):
    load = Load(spark, sf0001)
    rows = L.envelope_rows(load.feeds(), load.specs, keyed_only=False, configured_only=False)
    want = rows.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.max("_loaded_at").alias("latest_fetched_at"),
                                      F.max("freshness_at").alias("max_freshness"))
    same(status.streaming_source_status(spark, sf0001), want)


def test_catch_up_ends_where_an_uninterrupted_load_does(spark, sf0001):
    same(loaders.catchup_after_stop(spark, sf0001), Load(spark, sf0001).typed_landing())


def test_backfill_equals_window_by_window(spark, sf0001):
    got = loaders.request_backfill(spark, sf0001)
    feed = Load(spark, sf0001).feed("request_feed").where(F.col("source") == "service_requests")
    landing = None
    day = loaders.BACKFILL_START
    while day < loaders.BACKFILL_END:
        w = feed.where((F.col("interval_start") == F.lit(day)) & (F.col("interval_end") == F.lit(day + dt.timedelta(days=1))))
        runs = w.select("fetched_at", "run_id").distinct().orderBy(F.desc("fetched_at"), F.desc("run_id")).limit(1).collect()
        if runs:
            rows = L.typed_request_rows(w.where(F.col("run_id") == runs[0]["run_id"]), order=("page_no", "row_no"))
            latest = L.land_typed(rows)
            landing = latest if landing is None else landing.join(latest.select("unique_key"), "unique_key", "left_anti").unionByName(latest)
            landing = spark.createDataFrame(landing.collect(), landing.schema)
        day += dt.timedelta(days=1)
    same(got, landing)


def test_complaints_refresh_matches_its_definition(spark, sf0001):
    got = request_jobs.complaints_daily_refresh(spark, sf0001)
    m1 = C.complaints_daily(Load(spark, sf0001, fetched_before=request_jobs.SECOND_LOAD_FROM).staged_requests())
    h = m1.agg(F.max("complaint_date")).collect()[0][0] or dt.date(1900, 1, 1)
    staged = Load(spark, sf0001).staged_requests()
    r = C.complaints_daily(staged.where(F.col("complaint_date") >= F.lit(h)))
    same(got, replace_by_key(m1, r, C.MART_KEYS))


def test_cross_source_refresh_matches_its_definition(spark, sf0001):
    t = TwoLoads(spark, sf0001, "test_refresh")
    got = t.refresh()
    m1 = t.m1
    r = t.rebuild()
    w = {s: m1.agg(F.max(X.SOURCE_COLUMNS[s][2])).collect()[0][0] or dt.datetime(1900, 1, 1) for s in X.SOURCES}
    front = {s: t.inputs2.frame("requests" if s == "noise" else s).agg(F.max("activity_date")).collect()[0][0] for s in X.SOURCES}
    touched = None
    for s in X.SOURCES:
        c = F.col(X.SOURCE_COLUMNS[s][2]) >= F.lit(w[s])
        touched = c if touched is None else touched | c
    advanced = None
    for s in X.SOURCES:
        c = ~F.col(X.SOURCE_COLUMNS[s][1]) & (F.col("activity_date") <= F.lit(front[s])) if front[s] else F.lit(False)
        advanced = c if advanced is None else advanced | c
    adv_keys = m1.where(advanced).select(*X.KEYS)
    selected = r.where(F.coalesce(touched, F.lit(False))).unionByName(r.join(adv_keys, X.KEYS, "left_semi")).distinct()
    want = m1.join(selected.select(*X.KEYS), X.KEYS, "left_anti").unionByName(selected)
    same(got, want)


def test_approximations_stay_within_their_bounds(spark, sf001):
    approx = request_jobs.approx_daily_distinct_requests(spark, sf001).collect()
    rows = Load(spark, sf001).typed_rows()
    feed = Load(spark, sf001).feed("request_feed").where(F.col("source") == "service_requests")
    exact = {r[0]: r[1] for r in rows.join(feed.select("run_id", "page_no", "row_no", "fetched_at").distinct(),
                                           ["run_id", "page_no", "row_no"])
             .groupBy(F.to_date("fetched_at")).agg(F.countDistinct("unique_key")).collect()}
    for r in approx:
        assert abs(r["distinct_keys"] - exact.get(r["fetch_date"], 0)) <= 0.05 * max(exact.get(r["fetch_date"], 0), 1)
    q = request_jobs.approx_resolution_quantiles(spark, sf001).collect()
    vals = C.with_resolution(Load(spark, sf001).staged_requests()).withColumn("month", F.trunc("complaint_date", "month"))
    groups = {}
    for r in vals.where(F.col("resolution_minutes").isNotNull()).select("complaint_type", "month", "resolution_minutes").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for r in q:
        v = sorted(groups.get((r["complaint_type"], r["month"]), []))
        assert r["closed"] == len(v)
        for qq, got in ((0.5, r["median_minutes"]), (0.95, r["p95_minutes"])):
            if not v:
                assert got is None
                continue
            below = sum(1 for x in v if x < got) / len(v)
            at_or_below = sum(1 for x in v if x <= got) / len(v)
            assert got in v and below <= qq + 0.01 and at_or_below >= qq - 0.01


def test_payload_profile_matches_a_plain_count(spark, sf0001):
    import json

    got = {(r["source"], r["field"]): tuple(r[2:]) for r in source_jobs.payload_field_profile(spark, sf0001).collect()}
    feeds = Load(spark, sf0001).feeds().select("source", "payload").collect()
    totals, want = {}, {}
    for src, payload in feeds:
        totals[src] = totals.get(src, 0) + 1
        try:
            obj = json.loads(payload)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            c = want.setdefault((src, k), [0, 0, 0, 0, 0])
            c[0] += 1
            c[1] += v is None
            c[2] += v == ""
            c[3] += isinstance(v, (int, float)) and not isinstance(v, bool)
            c[4] += isinstance(v, (dict, list))
    assert got == {k: (totals[k[0]], *v) for k, v in want.items()}


@pytest.mark.parametrize("job", [source_jobs.freshness_gate, source_jobs.volume_gate])
def test_gates_report_every_source(spark, sf0001, job):
    assert sorted(r["source"] for r in job(spark, sf0001).collect()) == sorted(s.name for s in Load(spark, sf0001).specs)


def test_streaming_landing_resumes_in_its_folder(spark, sf0001, tmp_path):
    landing.keep_landing_current(spark, sf0001, str(tmp_path), ["crash_feed"])
    same(landing.streaming_landing(spark, sf0001, str(tmp_path)), Load(spark, sf0001).generic_landing())
    before = sorted(tmp_path.glob("landing/*/*.parquet"))
    landing.keep_landing_current(spark, sf0001, str(tmp_path))
    assert before and sorted(tmp_path.glob("landing/*/*.parquet")) == before
