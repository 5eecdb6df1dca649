"""Jobs over the service-request feed: typed landing, staging, the daily mart, its refresh and the
reports and checks built on them. Each ``*`` job takes a session and the folder holding the feed
tables; tables it writes go to a fresh folder under the shared work folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import parse_timestamp
from tideline.functions.json import json_fields
from tideline.operators.checks import assert_empty, check_accepted_values, check_unique_combination
from tideline.operators.filters import interval_filter, since_high_water, source_filter
from tideline.operators.landing import without_copies
from tideline.operators.merge import null_safe_on, replace_by_key
from tideline.operators.paging import StoredPages, ordered_page
from tideline.plans import complaints as C
from tideline.plans import landing as L
from tideline.plans import staging as S
from tideline.plans.context import REQUESTS, Load
from tideline.sources.feeds import read_feeds
from tideline.storage import (
    VersionedTable,
    checkpoint_table,
    publish_partitions,
    read_table,
    run_dir,
    write_table,
)

# The point in time that splits the feeds into a first and a second load in the refresh jobs.
SECOND_LOAD_FROM = dt.datetime(2026, 4, 15)
ALLOWED_BOROUGHS = ("BROOKLYN", "QUEENS", "MANHATTAN", "BRONX", "STATEN ISLAND", "Unknown")


# ----- landing ---------------------------------------------------------------------------------------


def land_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every keyed service-request row typed into the landing columns, with its delivery position."""
    rows = Load(spark, data_dir).typed_rows()
    return rows.select("run_id", "page_no", "row_no", *L.TYPED_COLUMNS)


def typed_request_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land service requests as one typed row per key (last arrival wins) and write the landing.

    Also writes, per run, the keyed input rows (repeats included) and the freshness verdict of its
    window: upstream strictly past the window start, which for a volume floor of one row is the same
    as the volume gate.
    """
    load = Load(spark, data_dir)
    rd = run_dir(spark, "typed_request_ingest")
    rows = load.typed_rows()
    latest = rows.select(F.max("updated_at")).scalar()
    report = rows.groupBy("run_id").agg(
        F.min("_loaded_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("keyed_rows"),
    )
    windows = load.feed("request_feed").where(F.col("source") == REQUESTS).select("run_id", "interval_start").distinct()
    report = report.join(windows, "run_id", "left").withColumn("window_ready", F.coalesce(latest > F.col("interval_start"), F.lit(False)))
    report.write.parquet(f"{rd}/run_report")
    table = VersionedTable(spark, f"{rd}/landing", L.TYPED_LANDING_SCHEMA)
    return table.write(L.land_typed(rows), 1)


# ----- staging and reports ---------------------------------------------------------------------------


def stage_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Load(spark, data_dir).staged_requests()


def request_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.request_resolution(Load(spark, data_dir).staged_requests())


def daily_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.daily_type_counts(Load(spark, data_dir).staged_requests())


def type_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.type_resolution_quantiles(Load(spark, data_dir).staged_requests())


def monthly_overdue_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.monthly_overdue_rate(Load(spark, data_dir).staged_requests())


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.approx_resolution_quantiles(Load(spark, data_dir).staged_requests())


def approx_daily_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch date: rows fetched (exact) and distinct request keys (HyperLogLog++, ~1% error)."""
    feed = Load(spark, data_dir).feed("request_feed").where(F.col("source") == REQUESTS)
    key = json_fields(F.col("payload"), ["unique_key"])["unique_key"]
    return feed.groupBy(F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("fetched_rows"),
        F.approx_count_distinct(F.nullif(key, F.lit("")), 0.01).alias("distinct_keys"),
    )


# ----- the daily mart --------------------------------------------------------------------------------


def _publish_mart(spark: SparkSession, mart: DataFrame, path: str) -> DataFrame:
    """Test the grain on a staged copy, then publish it; a failing test leaves the stored mart as it was."""
    staged = checkpoint_table(spark, mart, run_dir(spark, "staged_complaints_daily"), C.MART_SCHEMA)
    assert_empty(check_unique_combination(staged, C.MART_KEYS), "complaints_daily grain")
    publish_partitions(spark, staged, path, "complaint_date")
    return read_table(spark, path, C.MART_SCHEMA)


def complaints_daily_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart over all fetched rows, test its grain, publish it partitioned by date."""
    rd = run_dir(spark, "complaints_daily_build")
    return _publish_mart(spark, C.complaints_daily(Load(spark, data_dir).staged_requests()), f"{rd}/mart")


def materialize_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart as a date-partitioned table (created on first use), publish a subset of its
    dates again (only those partitions are rewritten) and read the table back with its schema."""
    rd = run_dir(spark, "materialize_mart")
    path = f"{rd}/mart"
    built = checkpoint_table(spark, C.complaints_daily(Load(spark, data_dir).staged_requests()),
                             f"{rd}/built", C.MART_SCHEMA)
    publish_partitions(spark, built, path, "complaint_date")
    latest_month = built.where(F.col("complaint_date") >= F.date_sub(built.select(F.max("complaint_date")).scalar(), 30))
    publish_partitions(spark, latest_month, path, "complaint_date")
    return read_table(spark, path, C.MART_SCHEMA)


def refresh_by_date(spark: SparkSession, staged: DataFrame, mart_path: str, work: str) -> DataFrame:
    """Date-window refresh of a stored mart: recompute groups dated on or after the stored latest
    date, delete matching keys (NULL equal to NULL), insert, rewriting only those date partitions.

    Changes to older dates are not seen; a full rebuild repairs them.
    """
    stored = read_table(spark, mart_path, C.MART_SCHEMA)
    delta = checkpoint_table(spark, C.complaints_daily(since_high_water(staged, "complaint_date", stored)),
                             f"{work}/delta", C.MART_SCHEMA)
    touched = delta.select("complaint_date").distinct()
    current = stored.join(touched, "complaint_date", "left_semi")
    replaced = checkpoint_table(spark, replace_by_key(current, delta, C.MART_KEYS), f"{work}/replaced",
                                C.MART_SCHEMA, "complaint_date")
    return _publish_mart(spark, replaced, mart_path)


def _two_load_mart(spark: SparkSession, data_dir: str, job: str):
    """First load and build, then the second load upserted into the stored landing."""
    rd = run_dir(spark, job)
    first = Load(spark, data_dir, fetched_before=SECOND_LOAD_FROM)
    landing = VersionedTable(spark, f"{rd}/landing", L.TYPED_LANDING_SCHEMA)
    l1 = landing.write(first.typed_landing(), 1)
    mart_path = f"{rd}/mart"
    m1 = checkpoint_table(spark, C.complaints_daily(S.stage_requests(l1)), f"{rd}/m1", C.MART_SCHEMA)
    _publish_mart(spark, m1, mart_path)
    everything = Load(spark, data_dir)
    new_rows = L.typed_request_rows(
        everything.feed("request_feed").where(
            (F.col("source") == REQUESTS) & (F.col("fetched_at") >= F.lit(SECOND_LOAD_FROM).cast("timestamp_ntz"))
        )
    )
    l2 = landing.write(L.upsert_typed(l1, new_rows), 2)
    return rd, mart_path, m1, l2


def complaints_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from a first load, upsert a second load, then refresh the stored mart by date."""
    rd, mart_path, _, l2 = _two_load_mart(spark, data_dir, "complaints_daily_refresh")
    return refresh_by_date(spark, S.stage_requests(l2), mart_path, f"{rd}/refresh")


def since_high_water_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged requests a date-window refresh would reprocess after the second load."""
    rd, mart_path, m1, l2 = _two_load_mart(spark, data_dir, "since_high_water")
    stored = read_table(spark, mart_path, C.MART_SCHEMA)
    return since_high_water(S.stage_requests(l2), "complaint_date", stored).select("unique_key", "complaint_date")


def replace_recent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the first-load mart's groups of 2026-04-01..14 with a rebuilt delta, null-safely."""
    first = Load(spark, data_dir, fetched_before=SECOND_LOAD_FROM)
    target = C.complaints_daily(first.staged_requests())
    full = C.complaints_daily(Load(spark, data_dir).staged_requests())
    delta = full.where(F.col("complaint_date").between(dt.date(2026, 4, 1), dt.date(2026, 4, 14)))
    return replace_by_key(target, delta, C.MART_KEYS)


def refresh_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the date-window refresh differs from a full rebuild (e.g. late closes)."""
    a = complaints_daily_refresh(spark, data_dir)
    b = C.complaints_daily(Load(spark, data_dir).staged_requests())
    j = a.alias("a").join(b.alias("b"), null_safe_on(a, b, C.MART_KEYS), "full")

    def close(x: str) -> F.Column:
        av, bv = F.col(f"a.{x}"), F.col(f"b.{x}")
        near = F.abs(av - bv) <= F.lit(1e-9) * F.greatest(F.abs(av), F.abs(bv))
        return (av.isNull() & bv.isNull()) | F.coalesce(near, F.lit(False))

    a_present, b_present = F.col("a.complaint_count").isNotNull(), F.col("b.complaint_count").isNotNull()
    same = (
        a_present & b_present
        & F.col("a.complaint_count").eqNullSafe(F.col("b.complaint_count"))
        & F.col("a.closed_count").eqNullSafe(F.col("b.closed_count"))
        & close("median_resolution_minutes") & close("p95_resolution_minutes") & close("pct_overdue")
    )
    return j.where(~same).select(
        *[F.when(a_present, F.col(f"a.{k}")).otherwise(F.col(f"b.{k}")).alias(k) for k in C.MART_KEYS],
        F.col("a.complaint_count").alias("a_count"),
        F.col("b.complaint_count").alias("b_count"),
        F.col("a.closed_count").alias("a_closed"),
        F.col("b.closed_count").alias("b_closed"),
    )


# ----- extracts ----------------------------------------------------------------------------------------

EXTRACT_START = dt.datetime(2026, 3, 1)
EXTRACT_END = dt.datetime(2026, 3, 8)


def window_extract(spark: SparkSession, data_dir: str, predicate: str | None = "complaint_type = 'Noise'") -> DataFrame:
    """Current requests updated in [start, end) that match the predicate, as an extract would see them."""
    staged = Load(spark, data_dir).staged_requests()
    rows = source_filter(interval_filter(staged, "updated_at", EXTRACT_START, EXTRACT_END), predicate)
    return rows.select("unique_key", "updated_at", "complaint_type", "borough", "complaint_date")


def ordered_page_of_extract(spark: SparkSession, data_dir: str, page: int = 2, size: int = 1000) -> DataFrame:
    """Page ``page`` of the unfiltered window extract in the total order (updated_at, unique_key)."""
    rows = window_extract(spark, data_dir, predicate=None)
    page_rows = ordered_page(rows, [F.col("updated_at"), F.col("unique_key")], page, size)
    return page_rows.select("position", "unique_key", "updated_at")


def last_page_of_extract(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """The last page of the same order, without gathering the pages before it."""
    rows = window_extract(spark, data_dir, predicate=None).select("unique_key", "updated_at")
    pages = StoredPages(rows, [F.col("updated_at"), F.col("unique_key")], size)
    return pages.page(pages.last).select("position", "unique_key", "updated_at")


# ----- checks and diagnostics ------------------------------------------------------------------------


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged requests breaking a not-null rule, one row per (row, rule)."""
    staged = Load(spark, data_dir).staged_requests()
    rules = ["unique_key", "complaint_date", "complaint_type"]
    broken = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in rules]))
    return staged.select("unique_key", F.explode(broken).alias("column_name"))


def borough_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = Load(spark, data_dir).staged_requests()
    return check_accepted_values(staged, "borough", ALLOWED_BOROUGHS).groupBy("borough").agg(
        F.count(F.lit(1)).alias("rows")
    )


def noise_feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the noise landing with service requests of type exactly 'Noise'."""
    load = Load(spark, data_dir)
    a = load.staged_noise().select("unique_key", "updated_at", "closed_at", "borough").alias("a")
    b = load.staged_requests().where(F.col("complaint_type") == "Noise").select(
        "unique_key", "updated_at", "closed_at", "borough").alias("b")
    j = a.join(b, F.col("a.unique_key") == F.col("b.unique_key"), "full")
    in_a, in_b = F.col("a.unique_key").isNotNull(), F.col("b.unique_key").isNotNull()
    same = (
        F.col("a.updated_at").eqNullSafe(F.col("b.updated_at"))
        & F.col("a.closed_at").eqNullSafe(F.col("b.closed_at"))
        & F.col("a.borough").eqNullSafe(F.col("b.borough"))
    )
    status = (
        F.when(~in_b, F.lit("only_noise")).when(~in_a, F.lit("only_requests")).when(~same, F.lit("differs"))
    )
    return j.select(
        F.coalesce(F.col("a.unique_key"), F.col("b.unique_key")).alias("unique_key"),
        status.alias("status"),
        F.col("a.updated_at").alias("noise_updated_at"),
        F.col("b.updated_at").alias("requests_updated_at"),
    ).where(F.col("status").isNotNull())


def stale_replay_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose landed row (the last arrival) is older than a revision fetched before it.

    One aggregate per key gives both the last arrival and the newest revision."""
    rows = Load(spark, data_dir).typed_rows()
    per_key = rows.groupBy("unique_key").agg(
        F.max_by(F.struct("updated_at", "run_id"), "_arrival").alias("landed"),
        F.max("updated_at").alias("newest_updated_at"),
    )
    landed = F.col("landed.updated_at")
    return per_key.where(
        F.col("newest_updated_at").isNotNull() & (landed.isNull() | (landed < F.col("newest_updated_at")))
    ).select(
        "unique_key",
        landed.alias("landed_updated_at"),
        "newest_updated_at",
        F.col("landed.run_id").alias("landed_run_id"),
    )


def reopened_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests closed in one revision and open again in a later one (by update time)."""
    rows = Load(spark, data_dir).typed_rows().where(F.col("updated_at").isNotNull()).select(
        "unique_key", "updated_at", "closed_date")
    first_closed = rows.where(F.col("closed_date").isNotNull()).groupBy("unique_key").agg(
        F.min("updated_at").alias("first_closed_at"))
    later_open = rows.where(F.col("closed_date").isNull()).join(first_closed, "unique_key").where(
        F.col("updated_at") > F.col("first_closed_at"))
    return later_open.groupBy("unique_key", "first_closed_at").agg(F.min("updated_at").alias("reopened_at"))


TIME_FIELDS = ("created_date", "closed_date", "due_date", ":updated_at", "updated_at")


def unparseable_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and time field: values present as text or number that do not parse, with an example."""
    feed = Load(spark, data_dir).feed("request_feed")
    parsed = feed.select("run_id", json_fields(F.col("payload"), TIME_FIELDS).alias("j"))
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col("j").getField(f).alias("value")) for f in TIME_FIELDS])
    cells = parsed.select("run_id", F.explode(pairs).alias("c")).select("run_id", "c.field", "c.value")
    bad = cells.where(F.col("value").isNotNull() & (F.col("value") != "") & parse_timestamp(F.col("value")).isNull())
    return bad.groupBy("run_id", "field").agg(F.count(F.lit(1)).alias("failures"), F.min("value").alias("example"))


def validated_request_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the requests that keep the declared rules and account for every delivered record: landed, superseded by a
    later sound revision, or quarantined with the rules it breaks.

    The typed landing and the quarantine (with payloads and reasons) are written below a fresh folder. A broken revision never
    replaces a sound one.
    """
    work = run_dir(spark, "validated_request_ingest")
    feed = read_feeds(spark, data_dir, ("request_feed", "request_feed_next")).where(F.col("source") == REQUESTS)
    key = F.nullif(F.col("unique_key"), F.lit(""))
    broken = {"no_key": key.isNull(), "no_created_date": F.col("created_date").isNull(), "no_complaint_type": F.col("complaint_type").isNull()}
    reasons = F.array_compact(F.array(*(F.when(rule, name) for name, rule in broken.items())))
    rows = L.typed_request_rows(feed, keyed_only=False).withColumn("reasons", reasons)
    delivery = ["run_id", "page_no", "row_no"]
    write_table(L.land_typed(rows.where(F.size("reasons") == 0)), f"{work}/landing")
    broken_rows = rows.where(F.size("reasons") > 0).select(*delivery, "reasons", F.col("raw").alias("payload"))
    write_table(without_copies(broken_rows, delivery), f"{work}/quarantine")
    # Payloads stay out of the shuffles that decide what became of each record.
    write_table(without_copies(rows.select(*delivery, key.alias("unique_key"), "reasons", "_arrival"), delivery), f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    last = (records.where(F.size("reasons") == 0).groupBy("unique_key").agg(F.max("_arrival").alias("last"))
            .select("last.run_id", "last.page_no", "last.row_no", F.lit("landed").alias("landed")))
    outcome = F.when(F.size("reasons") > 0, "quarantined").otherwise(F.coalesce("landed", F.lit("superseded")))
    return records.join(last, delivery, "left").select(*delivery, "unique_key", outcome.alias("outcome"), "reasons")
