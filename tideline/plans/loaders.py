"""Resumable loaders of the typed service-request landing: a ranged backfill and a catch-up after a
stop. Both persist their progress next to the landing, so a restarted job continues where the last
committed step ended and never applies a step twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators.landing import last_arrival
from tideline.plans import landing as L
from tideline.plans.context import REQUESTS, Load
from tideline.storage import VersionedTable, run_dir

LOG_SCHEMA = T.StructType(
    L.TYPED_LANDING_SCHEMA.fields
    + [
        T.StructField(
            "_arrival",
            T.StructType([T.StructField("k1", T.TimestampNTZType()), T.StructField("k2", T.LongType()),
                          T.StructField("k3", T.IntegerType()), T.StructField("k4", T.IntegerType())]),
        )
    ]
)


def _as_log(rows: DataFrame) -> DataFrame:
    """Typed rows with a generic four-part arrival key, so different orders share one table layout."""
    a = F.col("_arrival")
    fields = rows.schema["_arrival"].dataType.fieldNames()
    return rows.select(*L.TYPED_COLUMNS, F.struct(*[a.getField(f).alias(f"k{i + 1}") for i, f in enumerate(fields)]).alias("_arrival"))


def backfill_requests(spark: SparkSession, data_dir: str, target: str, start: dt.datetime, end: dt.datetime,
                      step: dt.timedelta = dt.timedelta(days=1), windows_per_step: int = 7) -> DataFrame:
    """Load the windows ``[start + i*step, start + (i+1)*step)`` inside ``[start, end)`` of the service
    requests into the typed landing at ``target``.

    One scan of the range; each row is tagged with its half-open window. Per window only its latest
    run counts (greatest fetched_at, then run_id), as a fresh extract would return it. Windows are
    applied in ascending order and rows within a window by (page_no, row_no); per key the last
    applied row wins. Steps of ``windows_per_step`` windows are committed one by one, so a restart
    continues at the first window not yet loaded and ends with the same rows as loading each window
    in turn.
    """
    s = F.lit(start).cast("timestamp_ntz")
    e = F.lit(end).cast("timestamp_ntz")
    span = F.make_dt_interval(secs=F.lit(int(step.total_seconds())))
    feed = Load(spark, data_dir).feed("request_feed").where(
        (F.col("source") == REQUESTS) & (F.col("interval_start") >= s) & (F.col("interval_end") <= e)
        & (F.col("interval_end") == F.col("interval_start") + span)
    )
    latest_runs = feed.groupBy("interval_start").agg(
        F.max_by("run_id", F.struct("fetched_at", "run_id")).alias("run_id")
    )
    rows = feed.join(latest_runs, ["interval_start", "run_id"], "left_semi")
    n_windows = int((end - start) / step)
    table = VersionedTable(spark, target, LOG_SCHEMA)
    done = table.latest() or 0
    n_steps = -(-n_windows // windows_per_step)
    for k in range(done + 1, n_steps + 1):
        lo = start + step * (windows_per_step * (k - 1))
        hi = min(start + step * (windows_per_step * k), end)
        part = rows.where((F.col("interval_start") >= F.lit(lo).cast("timestamp_ntz"))
                          & (F.col("interval_start") < F.lit(hi).cast("timestamp_ntz")))
        typed = _as_log(L.typed_request_rows(part, order=("interval_start", "run_id", "page_no", "row_no")))
        merged = typed if k == 1 else table.read(k - 1).unionByName(typed)
        table.write(last_arrival(merged, ["unique_key"], "_arrival", gather_by=["unique_key"]), k)
    return table.read().select(*L.TYPED_COLUMNS)


BACKFILL_START = dt.datetime(2026, 3, 1)
BACKFILL_END = dt.datetime(2026, 4, 1)


def request_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill March 2026 of service requests, a week of daily windows per committed step."""
    return backfill_requests(spark, data_dir, f"{run_dir(spark, 'request_backfill')}/landing",
                             BACKFILL_START, BACKFILL_END)


STOPPED_AT = dt.datetime(2026, 4, 11)

#: The version that holds the landing as it was at the stop; every other version is the run it is named for.
SNAPSHOT = -1

RUN = "_arrival.k2"  # the run in a typed row's arrival order
SLICES = 4  # tasks that share the rows of one run


def catch_up_requests(spark: SparkSession, data_dir: str, target: str, stopped_at: dt.datetime,
                      max_steps: int | None = None) -> DataFrame:
    """Resume loading service requests after a stop: the landing at ``target`` holds everything
    fetched before ``stopped_at``; each later run is then applied in arrival order (fetched_at,
    run_id), one committed step per run. ``max_steps`` lets a caller stop early; calling again
    applies the runs not yet committed, even one that only now appears among earlier ones.

    The landing is append-only: a snapshot at the stop, then one version per run, named by the run's
    id. One pass over the feed writes the rows of all runs still to apply, each into its version; a version counts only once it is
    committed, and rows of one that isn't are written anew. The landing view is the last arrival per key over all committed versions.
    """
    load = Load(spark, data_dir)
    feed = load.feed("request_feed").where(F.col("source") == REQUESTS)
    log = VersionedTable(spark, target, LOG_SCHEMA)
    cut = F.lit(stopped_at).cast("timestamp_ntz")
    applied = set(log.versions())
    if SNAPSHOT not in applied:
        before = _as_log(L.typed_request_rows(feed.where(F.col("fetched_at") < cut)))
        log.write(last_arrival(before, ["unique_key"], "_arrival", gather_by=["unique_key"]), SNAPSHOT)
    # The runs still to apply: a run is identified by (fetched_at, run_id); a few per day.
    runs = (
        feed.where(F.col("fetched_at") >= cut)
        .groupBy("run_id").agg(F.min("fetched_at").alias("fetched_at"))
        .orderBy("fetched_at", "run_id").collect()
    )
    missing = [run["run_id"] for run in runs if run["run_id"] not in applied][:max_steps]
    if missing:
        rows = _as_log(L.typed_request_rows(feed.where(F.col("run_id").isin(missing))))
        log.write_all(rows.repartition(RUN, F.pmod(F.hash("unique_key"), F.lit(SLICES))), RUN)
    for run_id in missing:
        log.commit(run_id)
    return landing_view(log)


def landing_view(log: VersionedTable) -> DataFrame:
    """Last arrival per key over every committed step of an append-only landing."""
    return last_arrival(log.read_all(), ["unique_key"], "_arrival", gather_by=["unique_key"]).select(*L.TYPED_COLUMNS)


def catchup_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop after a few runs, restart, and finish: the landing equals an uninterrupted load."""
    target = f"{run_dir(spark, 'catchup_after_stop')}/landing"
    catch_up_requests(spark, data_dir, target, STOPPED_AT, max_steps=3)
    return catch_up_requests(spark, data_dir, target, STOPPED_AT)
