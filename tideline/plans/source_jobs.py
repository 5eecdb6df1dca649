"""Configuration-driven jobs over every configured source: envelopes, generic landings, gates,
staging of noise, crashes and trips, and the feed-health reports (keys, lateness, gaps, drift)."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions import elapsed_minutes, json_fields
from tideline.operators.gates import freshness_status, gate_stats, volume_ready
from tideline.operators.landing import key_presence, last_arrival
from tideline.plans import landing as L
from tideline.plans.context import Load
from tideline.sources.feeds import FEEDS, read_specs
from tideline.storage import partition_folder, read_table, run_dir, write_table
from pyspark.sql import types as T

GATE_START = dt.datetime(2026, 5, 31)

GENERIC_LANDING_SCHEMA = T.StructType(L.ENVELOPE_SCHEMA.fields + [T.StructField("asset", T.StringType())])


def land_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every keyed row of every configured source wrapped as key, freshness time, payload, load time."""
    env = Load(spark, data_dir).envelopes()
    return env.select("source", "run_id", "page_no", "row_no", "key", "freshness_at", "raw", "_loaded_at")


def _by_source(specs, value, default=None):
    expr = None
    for s in specs:
        v = F.lit(value(s))
        expr = F.when(F.col("source") == s.name, v) if expr is None else expr.when(F.col("source") == s.name, v)
    return expr if default is None else expr.otherwise(default)


def config_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every configured source into its own landing table (one folder per asset) and report
    per source: fetched rows, keyed rows of accepted runs, refused runs and landed keys. Beside the landings,
    ``windows`` tells which windows were open and how many rows lie outside theirs or the source's filter."""
    load = Load(spark, data_dir)
    specs = load.specs
    rd = run_dir(spark, "config_source_ingest")
    rows = L.envelope_rows(load.feeds(), specs, keyed_only=False)
    runs = key_presence(rows, "key", ["source", "run_id"]).withColumn(
        "refused", (F.col("rows") > 0) & (F.col("generic_keyed") == 0)
    )
    report = runs.groupBy("source").agg(
        F.sum("rows").alias("fetched_rows"),
        F.sum(F.when(~F.col("refused"), F.col("generic_keyed")).otherwise(0)).alias("keyed_rows"),
        F.count_if("refused").alias("failed_runs"),
    )
    accepted = rows.where(F.col("key").isNotNull()).join(
        runs.where("refused").select("source", "run_id"), ["source", "run_id"], "left_anti"
    )
    landing = L.land_envelopes(accepted).withColumn("asset", _by_source(specs, lambda s: s.asset))
    path = f"{rd}/landing"
    write_table(landing, path, "asset")
    write_table(window_report(rows, specs, freshness_gate(spark, data_dir)), f"{rd}/windows")
    landed = read_table(spark, path, GENERIC_LANDING_SCHEMA).groupBy("source").agg(
        F.count(F.lit(1)).alias("landed_keys")
    )
    out = (
        read_specs(spark, data_dir).select(F.col("name").alias("source"))
        .join(report, "source", "left").join(landed, "source", "left")
    )
    return out.select(
        "source",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("fetched_rows", "keyed_rows", "failed_runs", "landed_keys")],
    )


def _meets_filter(specs, raw):
    """Whether a payload meets its source's ``where_filter``, FIELD='VALUE'; always where there is none."""
    out = F.lit(True)
    for s in specs:
        if s.where_filter:
            parts = re.fullmatch(r"\s*(\S+?)\s*=\s*'(.*)'\s*", s.where_filter, re.DOTALL)
            if not parts:
                raise ValueError(f"{s.name}: where_filter must read FIELD='VALUE', not {s.where_filter!r}")
            field, value = parts[1], parts[2].replace("''", "'")
            matches = F.coalesce(json_fields(raw, [field])[field] == value, F.lit(False))
            out = F.when(F.col("source") == s.name, matches).otherwise(out)
    return out


def window_report(rows: DataFrame, specs, gate: DataFrame) -> DataFrame:
    """Per source and window of ``rows`` (all envelopes, keyed or not): rows fetched, without a freshness time, outside
    the window and outside the source's filter, and whether upstream (``gate``: source, max_freshness) had passed its start."""
    fresh = F.col("freshness_at")
    return (rows.groupBy("source", "interval_start", "interval_end").agg(
                F.count("*").alias("fetched_rows"),
                F.count_if(fresh.isNull()).alias("no_freshness"),
                F.count_if((fresh < F.col("interval_start")) | (fresh >= F.col("interval_end"))).alias("outside_window"),
                F.count_if(~_meets_filter(specs, F.col("raw"))).alias("outside_filter"))
            .join(F.broadcast(gate.select("source", "max_freshness")), "source", "left")  # one row per configured source
            .withColumn("gate_open", F.coalesce(F.col("max_freshness") > F.col("interval_start"), F.lit(False))).drop("max_freshness"))


def source_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each run's window asked for against what was fetched, over every source and window."""
    load = Load(spark, data_dir)
    return window_report(L.envelope_rows(load.feeds(), load.specs, keyed_only=False), load.specs, freshness_gate(spark, data_dir))


GATED_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("freshness_at", T.TimestampNTZType()),
        T.StructField("raw", T.StringType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
        T.StructField("asset", T.StringType()),
    ]
)


def gated_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every window of every configured source from its dataset into one landing table per asset.

    A window lands only if the dataset has moved past its start; its rows must meet the source's filter. What
    was held back is written beside the landings as ``held_windows`` (source, window_start, rows).
    """
    load, work = Load(spark, data_dir), run_dir(spark, "gated_source_ingest")
    specs = load.specs
    datasets = load.envelopes().withColumn("dataset_id", _by_source(specs, lambda s: s.dataset_id))
    keys = ["dataset_id", "key"]
    write_table(last_arrival(datasets, keys, "_arrival", ["freshness_at", "raw", "_loaded_at"], gather_by=keys), f"{work}/upstream")
    upstream = spark.read.parquet(f"{work}/upstream")
    newest = upstream.groupBy("dataset_id").agg(F.max("freshness_at").alias("newest"))
    sources = read_specs(spark, data_dir).select(F.col("name").alias("source"), "dataset_id", "asset", "schedule")
    hours = F.when(F.col("schedule") == "@hourly", F.hour("freshness_at")).otherwise(0)
    start = F.to_date("freshness_at").cast("timestamp_ntz") + F.make_dt_interval(hours=hours)
    gates = F.broadcast(sources.join(F.broadcast(newest), "dataset_id"))  # one row per configured source
    rows = (upstream.where(F.col("freshness_at").isNotNull()).join(gates, "dataset_id")
            .withColumn("window_start", start).where(_meets_filter(specs, F.col("raw"))))
    passed = F.col("newest") > F.col("window_start")
    write_table(rows.where(~passed).groupBy("source", "window_start").agg(F.count("*").alias("rows")), f"{work}/held_windows")
    # One load per source: a write into several partitions at once would sort all payloads that a task holds.
    for s in specs:
        landed = rows.where(passed & (F.col("source") == s.name) & (F.col("dataset_id") == s.dataset_id))
        landed.select(*[c for c in GATED_SCHEMA.fieldNames() if c != "asset"]).write.mode("append").parquet(
            f"{work}/landing/{partition_folder('asset', s.asset)}")
    return read_table(spark, f"{work}/landing", GATED_SCHEMA).drop("asset")


def crash_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landing row per collision (last arrival wins), written and read back."""
    rd = run_dir(spark, "crash_landing")
    schema = T.StructType([T.StructField("collision_id", T.StringType())] + L.ENVELOPE_SCHEMA.fields[2:])
    write_table(Load(spark, data_dir).crash_landing(), f"{rd}/landing")
    return read_table(spark, f"{rd}/landing", schema)


def stage_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    return Load(spark, data_dir).staged_noise()


def stage_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Load(spark, data_dir).staged_crashes()


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Load(spark, data_dir).staged_trips()


def key_presence_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, keyed rows under the typed and the generic rule, and whether ingest refuses it."""
    load = Load(spark, data_dir)
    rows = L.envelope_rows(load.feeds(), load.specs, keyed_only=False, configured_only=False)
    return key_presence(rows, "key", ["run_id", "source"]).select(
        "run_id", "source", "rows", "typed_keyed", "generic_keyed",
        ((F.col("rows") > 0) & (F.col("generic_keyed") == 0)).alias("refused"),
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, keys fetched on more than one row (whole repeats included), with their runs."""
    env = Load(spark, data_dir).envelopes()
    return env.groupBy("source", "key").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("run_id").alias("runs")
    ).where(F.col("rows") >= 2)


def _dataset_gate(spark: SparkSession, data_dir: str, start: dt.datetime) -> DataFrame:
    """Per configured source: gate statistics over the latest envelope of each key of its dataset."""
    load = Load(spark, data_dir)
    specs = load.specs
    env = load.envelopes().withColumn("dataset_id", _by_source(specs, lambda s: s.dataset_id))
    latest = last_arrival(env, ["dataset_id", "key"], "_arrival", values=["freshness_at"])
    stats = gate_stats(latest, "freshness_at", start, ["dataset_id"])
    return read_specs(spark, data_dir).join(stats, "dataset_id", "left")


def freshness_gate(spark: SparkSession, data_dir: str, start: dt.datetime = GATE_START) -> DataFrame:
    g = _dataset_gate(spark, data_dir, start)
    return g.select(
        F.col("name").alias("source"),
        "max_freshness",
        freshness_status(F.col("max_freshness"), start, F.col("expected_lag_days")).alias("status"),
    )


def volume_gate(spark: SparkSession, data_dir: str, start: dt.datetime = GATE_START, min_rows: int = 1) -> DataFrame:
    g = _dataset_gate(spark, data_dir, start)
    rows_since = F.coalesce(F.col("rows_since"), F.lit(0)).cast("long")
    return g.select(
        F.col("name").alias("source"),
        "max_freshness",
        rows_since.alias("rows_since"),
        volume_ready(F.col("max_freshness"), rows_since, start, min_rows).alias("ready"),
    )


def run_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: its window, first fetch, rows, lateness after the window closed, earlier reruns."""
    feeds = Load(spark, data_dir).feeds()
    runs = feeds.groupBy("run_id").agg(
        F.first("source").alias("source"),
        F.first("interval_start").alias("interval_start"),
        F.first("interval_end").alias("interval_end"),
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("rows"),
    )
    w = Window.partitionBy("source", "interval_start").orderBy("fetched_at")
    return runs.select(
        "run_id", "source", "interval_start", "interval_end", "fetched_at", "rows",
        elapsed_minutes(F.col("interval_end"), F.col("fetched_at")).alias("lateness_minutes"),
        (F.rank().over(w) - 1).cast("long").alias("reruns"),
    )


def missing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows between a source's first and last fetched window that no fetched row belongs to."""
    load = Load(spark, data_dir)
    specs = load.specs
    step = _by_source(specs, lambda s: 3600 if s.hourly else 86400)
    feeds = load.feeds().where(F.col("source").isin(*[s.name for s in specs]))
    present = feeds.select("source", "interval_start").distinct()
    spans = present.groupBy("source").agg(F.min("interval_start").alias("lo"), F.max("interval_start").alias("hi"))
    expected = spans.select(
        "source",
        F.explode(F.sequence("lo", "hi", F.make_dt_interval(secs=step))).alias("interval_start"),
    )
    return expected.join(present, ["source", "interval_start"], "left_anti")


def _kind(value: F.Column) -> F.Column:
    t = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), F.lit("null"))
        .when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit("object"))
        .when(t == "STRING", F.when(value.cast("string") == "", F.lit("empty")).otherwise(F.lit("text")))
        .when(t.isin("BOOLEAN"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and top-level payload field: presence, nulls, empties, numbers and nested values."""
    feeds = Load(spark, data_dir).feeds()
    totals = feeds.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    fields = feeds.select(
        "source", F.explode(F.try_variant_get(F.try_parse_json("payload"), "$", "map<string,variant>"))
    ).select("source", F.col("key").alias("field"), _kind(F.col("value")).alias("kind"))
    profile = fields.groupBy("source", "field").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("kind") == "null").alias("nulls"),
        F.count_if(F.col("kind") == "empty").alias("empties"),
        F.count_if(F.col("kind") == "number").alias("numbers"),
        F.count_if(F.col("kind") == "object").alias("objects"),
    )
    return profile.join(totals, "source").select(
        "source", "field", "rows", "present", "nulls", "empties", "numbers", "objects"
    )


def late_crash_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes first fetched after their window had already been loaded once."""
    load = Load(spark, data_dir)
    crash = load.feed("crash_feed")
    env = L.envelope_rows(crash, [load.spec("crashes")], keyed_only=True, configured_only=False)
    first_loads = crash.groupBy("interval_start").agg(F.min("fetched_at").alias("window_first_load"))
    per_key = env.groupBy(F.col("key").alias("collision_id")).agg(
        F.min_by("interval_start", "_arrival").alias("interval_start"),
        F.min("_loaded_at").alias("first_fetched_at"),
    )
    return per_key.join(first_loads, "interval_start").where(
        F.col("first_fetched_at") > F.col("window_first_load")
    ).select(
        "collision_id", "interval_start", "first_fetched_at", "window_first_load",
        elapsed_minutes(F.col("window_first_load"), F.col("first_fetched_at")).alias("delay_minutes"),
    )
