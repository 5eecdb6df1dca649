"""Marts kept current by streams: the daily complaints mart from the request feed, and both marts
refreshed whenever any one landing receives rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators.landing import last_arrival
from tideline.operators.merge import null_safe_on, semi_by_key
from tideline.plans import complaints as C
from tideline.plans import cross_source as X
from tideline.plans import landing as L
from tideline.plans import staging as S
from tideline.plans.context import CRASHES, NOISE, REQUESTS, Load
from tideline.plans.cross_source_jobs import publish_mart, refresh_changed
from tideline.plans.request_jobs import refresh_by_date
from tideline.sources.feeds import stream_feed
from tideline.storage import VersionedTable, checkpoint_table, empty, publish_partitions, read_table, run_dir
from tideline.streaming.landing import ARRIVAL_TYPE, STREAM_LANDING_SCHEMA
from tideline.streaming.runner import batch_writer, run_available

TYPED_LOG_SCHEMA = T.StructType(L.TYPED_LANDING_SCHEMA.fields + [T.StructField("_arrival", ARRIVAL_TYPE)])


def _drop_groups(mart: DataFrame, groups: DataFrame) -> DataFrame:
    return mart.join(groups, null_safe_on(mart, groups, C.MART_KEYS), "left_anti")


def streaming_complaints_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request feed as a stream; per micro-batch upsert the typed landing (by arrival order)
    and recompute, from the landing, every mart group the batch's keys touch before or after the
    batch: a revision moving a request updates its old and new group, and an emptied group
    disappears. Landing and mart are versioned per batch id, so a replayed batch changes nothing."""
    work = run_dir(spark, "streaming_complaints_daily")
    landing = VersionedTable(spark, f"{work}/landing", TYPED_LOG_SCHEMA)
    mart = VersionedTable(spark, f"{work}/mart", C.MART_SCHEMA, partition_by="complaint_date")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = L.typed_request_rows(batch.where(F.col("source") == REQUESTS)).select(*TYPED_LOG_SCHEMA.fieldNames())
        prev_v = landing.latest(before=batch_id)
        previous = landing.read(prev_v) if prev_v is not None else empty(spark, TYPED_LOG_SCHEMA)
        current = landing.write(last_arrival(previous.unionByName(rows), ["unique_key"], "_arrival", gather_by=["unique_key"]), batch_id)
        keys = rows.select("unique_key").distinct()
        before = S.stage_requests(previous.join(keys, "unique_key", "left_semi")).select(*C.MART_KEYS)
        after = S.stage_requests(current.join(keys, "unique_key", "left_semi")).select(*C.MART_KEYS)
        touched = before.unionByName(after).distinct()
        recomputed = C.complaints_daily(semi_by_key(S.stage_requests(current), touched, C.MART_KEYS))
        mart_v = mart.latest(before=batch_id)
        stored = mart.read(mart_v) if mart_v is not None else empty(spark, C.MART_SCHEMA)
        mart.write(_drop_groups(stored, touched).unionByName(recomputed), batch_id)

    stream = stream_feed(spark, data_dir, "request_feed")
    run_available(batch_writer(stream, apply), f"{work}/checkpoint")
    run_available(batch_writer(stream, apply), f"{work}/checkpoint")
    return mart.read()


# ----- refresh on arrival ------------------------------------------------------------------------------

SECOND_LOAD_FROM = dt.datetime(2026, 4, 15)


class Landings:
    """Append-only landing logs, one folder per source; each load appends files, which is what the
    refresh stream watches. The current landing is the last arrival per key over a log; its staged rows are
    stored when the source has landed, and all refreshes until it lands again read those."""

    def __init__(self, spark: SparkSession, work: str, load: Load):
        self.spark, self.work, self.load = spark, work, load
        self.paths = {s: f"{work}/landing_{s}" for s in (REQUESTS, NOISE, CRASHES)}
        self.staged: dict[str, DataFrame] = {}

    def append(self, source: str, fetched: DataFrame) -> None:
        if source == REQUESTS:
            rows = L.typed_request_rows(fetched).select(*TYPED_LOG_SCHEMA.fieldNames())
        else:
            rows = L.accepted_envelopes(fetched, [self.load.spec(source)]).select(*STREAM_LANDING_SCHEMA.fieldNames())
        rows.write.mode("append").parquet(self.paths[source])

    def schema(self, source: str) -> T.StructType:
        return TYPED_LOG_SCHEMA if source == REQUESTS else STREAM_LANDING_SCHEMA

    def view(self, source: str) -> DataFrame:
        log = read_table(self.spark, self.paths[source], self.schema(source))
        if source == REQUESTS:
            return L.land_typed(log, [c for c in L.TYPED_COLUMNS if c != "raw"], gather=False)
        env = last_arrival(log, ["source", "key"], "_arrival", gather_by=["source", "key"]).select(*L.ENVELOPE_SCHEMA.fieldNames())
        return L.source_landing(env, self.load.spec(source))

    def stage(self, sources: Iterable[str]) -> None:
        """Store the staged rows of the sources that have landed."""
        for s in sources:
            rows = {REQUESTS: S.stage_requests, NOISE: S.stage_noise, CRASHES: S.stage_crashes}[s](self.view(s))
            rows = rows.drop("descriptor", "status", "resolution_description")  # no mart reads these texts
            self.staged[s] = checkpoint_table(self.spark, rows, run_dir(self.spark, f"staged_{s}"), rows.schema)

    def inputs(self) -> X.Inputs:
        return X.Inputs(self.staged[REQUESTS], self.staged[NOISE], self.staged[CRASHES])

    def stream(self) -> DataFrame:
        out = None
        for s, path in self.paths.items():
            st = self.spark.readStream.schema(self.schema(s)).parquet(path).select(F.lit(s).alias("landed"))
            out = st if out is None else out.unionByName(st)
        return out


def refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both marts built from a first load; then the second load lands source by source, and each
    landing alone triggers a refresh of both marts from the landing streams (date-window refresh of
    the daily mart, change-driven refresh of the cross-source mart), without waiting for the other
    sources. Returns the cross-source mart after the last refresh."""
    work = run_dir(spark, "refresh_on_arrival")
    everything = Load(spark, data_dir)
    landings = Landings(spark, work, everything)
    cut = F.lit(SECOND_LOAD_FROM).cast("timestamp_ntz")

    def fetched(source: str, first: bool) -> DataFrame:
        rows = everything.feeds().where(F.col("source") == source)
        return rows.where(F.col("fetched_at") < cut) if first else rows.where(F.col("fetched_at") >= cut)

    for s in landings.paths:
        landings.append(s, fetched(s, True))
    landings.stage(landings.paths)
    complaints_path, cross_path = f"{work}/complaints_mart", f"{work}/cross_source_mart"
    publish_partitions(spark, C.complaints_daily(landings.staged[REQUESTS]), complaints_path, "complaint_date")
    publish_mart(spark, X.cross_source_daily(landings.inputs()), cross_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        landed = [r["landed"] for r in batch.select("landed").distinct().collect()]
        if not landed:
            return
        landings.stage(landed)
        step = run_dir(spark, "refresh_step")  # a batch that is tried again after a crash finds no half-written folder
        refresh_by_date(spark, landings.staged[REQUESTS], complaints_path, f"{step}/complaints")
        refresh_changed(spark, landings.inputs(), cross_path, f"{step}/cross_source")

    checkpoint = f"{work}/checkpoint"
    run_available(batch_writer(landings.stream(), apply), checkpoint)
    for s in (REQUESTS, CRASHES, NOISE):
        landings.append(s, fetched(s, False))
        run_available(batch_writer(landings.stream(), apply), checkpoint)
    return read_table(spark, cross_path, X.MART_SCHEMA)
