"""Per-source feed status kept current as the feeds stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.plans import landing as L
from tideline.sources.feeds import load_specs
from tideline.storage import VersionedTable, run_dir
from tideline.streaming.landing import feed_streams
from tideline.streaming.runner import batch_writer, run_available

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("latest_fetched_at", T.TimestampNTZType()),
        T.StructField("max_freshness", T.TimestampNTZType()),
    ]
)


def streaming_source_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """A streaming aggregation per source (state: one small row per source, partially aggregated
    before the shuffle), published as a snapshot per micro-batch; restarts resume from the state."""
    work = run_dir(spark, "streaming_source_status")
    specs = load_specs(spark, data_dir)
    rows = L.envelope_rows(feed_streams(spark, data_dir), specs, keyed_only=False, configured_only=False)
    status = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("_loaded_at").alias("latest_fetched_at"),
        F.max("freshness_at").alias("max_freshness"),
    )
    table = VersionedTable(spark, f"{work}/status", STATUS_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    def writer():
        return batch_writer(status, apply)().outputMode("complete")

    run_available(writer, f"{work}/checkpoint")
    run_available(writer, f"{work}/checkpoint")
    return table.read()
