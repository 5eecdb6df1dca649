"""Fetched feeds, source configuration and failed attempts, always read with explicit schemas.

A feed row is one record as an extract run delivered it: the run, its half-open window, the page and
row position (the delivery order), the fetch time (the load time) and the raw JSON payload.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.storage import is_folder

# The three fetched feeds; all share FEED_SCHEMA.
FEEDS = ("request_feed", "crash_feed", "trip_feed")

FEED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("interval_start", T.TimestampNTZType()),
        T.StructField("interval_end", T.TimestampNTZType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

SPEC_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("primary_key", T.StringType()),
        T.StructField("freshness_field", T.StringType()),
        T.StructField("asset", T.StringType()),
        T.StructField("schedule", T.StringType()),
        T.StructField("where_filter", T.StringType()),
        T.StructField("soft_fail", T.BooleanType()),
        T.StructField("expected_lag_days", T.IntegerType()),
    ]
)

ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("dag_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("max_tries", T.IntegerType()),
        T.StructField("data_interval_start", T.TimestampNTZType()),
        T.StructField("data_interval_end", T.TimestampNTZType()),
        T.StructField("exception_type", T.StringType()),
        T.StructField("exception_message", T.StringType()),
        T.StructField("log_url", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

# Arrival order of fetched rows: later fetch first, then run, page and row position.
ARRIVAL_ORDER = ("fetched_at", "run_id", "page_no", "row_no")


@dataclass(frozen=True)
class SourceSpec:
    """One configured source: where its records come from and how they are keyed and windowed."""

    name: str
    dataset_id: str
    primary_key: str
    freshness_field: str
    asset: str
    schedule: str | None = None
    where_filter: str | None = None
    soft_fail: bool | None = None
    expected_lag_days: int | None = None

    @property
    def hourly(self) -> bool:
        return self.schedule == "@hourly"

    @property
    def freshness_candidates(self) -> tuple[str, ...]:
        """Payload fields tried for the freshness time: the name without a leading colon, then with it."""
        bare = self.freshness_field.lstrip(":")
        return tuple(dict.fromkeys((bare, self.freshness_field)))


def _path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One fetched feed table."""
    return spark.read.schema(FEED_SCHEMA).parquet(_path(data_dir, name))


def read_feeds(spark: SparkSession, data_dir: str, names=FEEDS) -> DataFrame:
    """Several feeds as one DataFrame (same schema), e.g. for per-run or per-source reports."""
    frames = [read_feed(spark, data_dir, n) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SPEC_SCHEMA).parquet(_path(data_dir, "source_specs"))


def load_specs(spark: SparkSession, data_dir: str) -> list[SourceSpec]:
    """The source configuration as driver-side objects.

    The configuration is a handful of rows that does not grow with the data; it parameterises the
    plans (field names, filters, schedules), so it is read on the driver like any job config.
    """
    rows = read_specs(spark, data_dir).orderBy("name").collect()
    return [SourceSpec(**r.asDict()) for r in rows]


def read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ATTEMPT_SCHEMA).parquet(_path(data_dir, "task_attempts"))


def _stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, max_files: int | None):
    """A table as a stream, be it one file or a folder that new files arrive in."""
    reader, path = spark.readStream.schema(schema), _path(data_dir, name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)  # a stream reads folders only


def stream_feed(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A feed as a stream: every new file of the feed is read once, in order of arrival."""
    return _stream(spark, data_dir, name, FEED_SCHEMA, max_files)


def stream_attempts(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return _stream(spark, data_dir, "task_attempts", ATTEMPT_SCHEMA, max_files)
