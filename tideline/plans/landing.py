"""Landing fetched records: typed service-request rows, generic envelopes, and their upserts.

Two loaders exist, as in the pipeline this library serves:

* the typed loader promotes the service-request fields to typed columns and drops rows whose key is
  absent, null or ``""``;
* the generic, configuration-driven loader wraps any source's record as (key, freshness time, payload,
  load time) and keeps ``""`` as a key, but refuses a run in which no row carries a key at all.

Both upsert by key with the last arrival winning, where arrival order is
(fetched_at, run_id, page_no, row_no). Payloads are parsed once per row (one ``from_json``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions import first_present, json_fields, parse_timestamp
from tideline.operators.landing import drop_keyless, key_presence, last_arrival
from tideline.sources.feeds import ARRIVAL_ORDER, SourceSpec

# Payload fields the typed service-request landing reads.
REQUEST_FIELDS = (
    "unique_key",
    "created_date",
    "closed_date",
    "due_date",
    "complaint_type",
    "descriptor",
    "borough",
    "status",
    "resolution_description",
    ":updated_at",
    "updated_at",
)

TYPED_LANDING_SCHEMA = T.StructType(
    [
        T.StructField("unique_key", T.StringType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("closed_date", T.TimestampNTZType()),
        T.StructField("complaint_type", T.StringType()),
        T.StructField("descriptor", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("due_date", T.TimestampNTZType()),
        T.StructField("resolution_description", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("raw", T.StringType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
    ]
)
TYPED_COLUMNS = TYPED_LANDING_SCHEMA.fieldNames()

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("freshness_at", T.TimestampNTZType()),
        T.StructField("raw", T.StringType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
    ]
)


def arrival(order: Sequence[str] = ARRIVAL_ORDER) -> Column:
    """Arrival order of a fetched row (by default fetched_at, run_id, page_no, row_no)."""
    return F.struct(*[F.col(c) for c in order])


def typed_request_rows(feed: DataFrame, order: Sequence[str] = ARRIVAL_ORDER, keyed_only: bool = True) -> DataFrame:
    """Every fetched service-request row typed into the landing columns, before any upsert.

    Keeps run_id, page_no and row_no (the delivery position) and an ``_arrival`` struct; with ``keyed_only`` drops
    rows whose key is absent, null or ``""``. Timestamps that do not parse become NULL; text is unchanged.
    """
    j = F.col("j")
    parsed = feed.select(
        "run_id", "page_no", "row_no", "fetched_at", "payload", arrival(order).alias("_arrival"),
        json_fields(F.col("payload"), REQUEST_FIELDS).alias("j"),
    )
    rows = parsed.select(
        "run_id",
        "page_no",
        "row_no",
        j["unique_key"].alias("unique_key"),
        parse_timestamp(j["created_date"]).alias("created_date"),
        parse_timestamp(j["closed_date"]).alias("closed_date"),
        j["complaint_type"].alias("complaint_type"),
        j["descriptor"].alias("descriptor"),
        j["borough"].alias("borough"),
        j["status"].alias("status"),
        parse_timestamp(j["due_date"]).alias("due_date"),
        j["resolution_description"].alias("resolution_description"),
        parse_timestamp(first_present(j[":updated_at"], j["updated_at"])).alias("updated_at"),
        F.col("payload").alias("raw"),
        F.col("fetched_at").alias("_loaded_at"),
        "_arrival",
    )
    return drop_keyless(rows, "unique_key", drop_empty=True) if keyed_only else rows


def land_typed(rows: DataFrame, columns: Sequence[str] = TYPED_COLUMNS, gather: bool = True) -> DataFrame:
    """One landing row per key: the last arrival wins whole (NULLs overwrite, replays settle). Only
    ``columns`` are shuffled, so a reader that needs no payload should leave it out. Without ``gather``, rows are
    reduced before their shuffle, which moves less of them but sorts all that a task has read."""
    values = [c for c in columns if c != "unique_key"]
    return last_arrival(rows, ["unique_key"], "_arrival", values, ["unique_key"] if gather else []).select(*columns)


def upsert_typed(landing: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert a later load's typed rows into an existing typed landing."""
    latest = land_typed(rows)
    kept = landing.join(latest.select("unique_key"), "unique_key", "left_anti")
    return kept.unionByName(latest)


def _case(specs: Sequence[SourceSpec], value) -> Column:
    """A per-source expression chosen by the row's source name (the configuration is a few rows)."""
    expr = None
    for s in specs:
        v = value(s)
        expr = F.when(F.col("source") == s.name, v) if expr is None else expr.when(F.col("source") == s.name, v)
    return expr


def envelope_rows(feed: DataFrame, specs: Sequence[SourceSpec], keyed_only: bool = True,
                  configured_only: bool = True) -> DataFrame:
    """Every fetched row of a configured source as source, position, key, freshness time, payload
    and load time.

    key = the source's primary-key field as text (a number as its JSON text; ``""`` kept);
    freshness_at = the freshness field without its leading colon, else with it, the first neither
    NULL nor ``""``, parsed as a timestamp. With ``keyed_only`` rows without a key are dropped.
    """
    names = [s.name for s in specs]
    fields = [s.primary_key for s in specs] + [f for s in specs for f in s.freshness_candidates]
    j = F.col("j")
    rows = feed.where(F.col("source").isin(*names)) if configured_only else feed
    parsed = rows.select(
        "source", "run_id", "interval_start", "interval_end", "page_no", "row_no", "fetched_at", "payload",
        json_fields(F.col("payload"), fields).alias("j"),
    )
    out = parsed.select(
        "source",
        "run_id",
        "interval_start",
        "interval_end",
        "page_no",
        "row_no",
        _case(specs, lambda s: j[s.primary_key]).alias("key"),
        parse_timestamp(_case(specs, lambda s: first_present(*[j[f] for f in s.freshness_candidates]))).alias(
            "freshness_at"
        ),
        F.col("payload").alias("raw"),
        F.col("fetched_at").alias("_loaded_at"),
        arrival().alias("_arrival"),
    )
    return out.where(F.col("key").isNotNull()) if keyed_only else out


def refused_runs(feed: DataFrame, specs: Sequence[SourceSpec]) -> DataFrame:
    """Runs that have rows but not one keyed row: the generic loader refuses them and lands nothing."""
    rows = envelope_rows(feed, specs, keyed_only=False)
    return (
        key_presence(rows, "key", ["source", "run_id"])
        .where((F.col("rows") > 0) & (F.col("generic_keyed") == 0))
        .select("source", "run_id")
    )


def accepted_envelopes(feed: DataFrame, specs: Sequence[SourceSpec]) -> DataFrame:
    """Keyed envelope rows of the runs the generic loader accepts.

    A refused run has no keyed row, so the keyed rows are already exactly the accepted runs' rows;
    the refusal matters for reporting and for stopping a live load.
    """
    return envelope_rows(feed, specs, keyed_only=True)


def land_envelopes(envelopes: DataFrame) -> DataFrame:
    """One landing row per (source, key): the last arrival wins whole."""
    keys = ["source", "key"]
    return last_arrival(envelopes, keys, "_arrival", ["freshness_at", "raw", "_loaded_at"], gather_by=keys).select(
        *ENVELOPE_SCHEMA.fieldNames()
    )


def upsert_envelopes(landing: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Upsert a later load's envelopes into an existing generic landing."""
    latest = land_envelopes(envelopes)
    kept = landing.join(latest.select("source", "key"), ["source", "key"], "left_anti")
    return kept.unionByName(latest)


def source_landing(landing: DataFrame, spec: SourceSpec) -> DataFrame:
    """One source's landing with its key column named after the source's primary key."""
    return landing.where(F.col("source") == spec.name).select(
        F.col("key").alias(spec.primary_key), "freshness_at", "raw", "_loaded_at"
    )
