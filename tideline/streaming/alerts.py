"""Final-failure alerts emitted continuously from failed task attempts read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tideline.plans.operations import final_failure_alerts_of
from tideline.sources.feeds import stream_attempts
from tideline.storage import read_table, run_dir
from tideline.streaming.runner import run_available

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("dag_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("max_tries", T.IntegerType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("alert", T.StringType()),
    ]
)


def streaming_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stateless stream into a file sink: the sink's commit log makes each input row's alert
    appear exactly once, across stops and restarts."""
    work = run_dir(spark, "streaming_failure_alerts")
    alerts = final_failure_alerts_of(stream_attempts(spark, data_dir))
    sink = f"{work}/alerts"

    def writer():
        return alerts.writeStream.format("parquet").option("path", sink)

    run_available(writer, f"{work}/checkpoint")
    run_available(writer, f"{work}/checkpoint")
    return read_table(spark, sink, ALERT_SCHEMA)
