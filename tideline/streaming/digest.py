"""The digest of final-failure alerts, kept as failed attempts stream in."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tideline.plans.operations import digest_of, is_final_failure
from tideline.sources.feeds import stream_attempts
from tideline.storage import read_table, run_dir
from tideline.streaming.runner import run_available

DIGEST_SCHEMA = T.StructType(
    [
        T.StructField("dag_id", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("alert_count", T.LongType()),
        T.StructField("task_count", T.LongType()),
    ]
)

_MINUTE, _HOUR = 60_000_000, 3_600_000_000


class AlertDigest(StatefulProcessor):
    """Holds the alerts of a DAG until no more can come for the time they belong to.

    The earliest alert that waits is always one that is sent: all that it holds back leave the state with it.
    Alerts wait by hour, so that only those around one digest are in memory, and a row that repeats is found again.
    """

    def __init__(self, quiet_minutes: int):
        self.quiet = quiet_minutes * _MINUTE

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "hour long", "times array<long>, rows array<long>, tasks array<string>")

    def _alerts(self, hour: int) -> set[tuple[int, int, str]]:
        return set(zip(*self.waiting.getValue((hour,)))) if self.waiting.containsKey((hour,)) else set()

    def _keep(self, hour: int, alerts: set[tuple[int, int, str]]) -> None:
        self.waiting.updateValue((hour,), tuple(list(part) for part in zip(*sorted(alerts))))

    def _wake(self, first: int) -> None:
        """Come back when the digest that starts with ``first`` is complete."""
        self.handle.registerTimer(-(-(first + self.quiet) // 1000))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first = None
        for batch in rows:
            for hour, new in batch.groupby(batch["micros"] // _HOUR):
                alerts = set(zip(new["micros"].tolist(), new["row"].tolist(), new["task_id"].tolist()))
                self._keep(int(hour), self._alerts(int(hour)) | alerts)
            first = min(int(batch["micros"].min()), first or int(batch["micros"].min()))
        if first is not None:
            self._wake(first)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        complete, sent, alerts = timerValues.getCurrentWatermarkInMs() * 1000, [], []
        hours = sorted((hour for (hour,) in self.waiting.keys()), reverse=True)
        while hours or alerts:
            while hours and (not alerts or hours[-1] * _HOUR < alerts[0][0] + self.quiet):
                alerts += sorted(self._alerts(hours[-1]))
                self.waiting.removeKey((hours.pop(),))
            first = alerts[0][0]
            if first + self.quiet > complete:
                self._wake(first)
                break
            held = bisect_left(alerts, (first + self.quiet,))
            sent.append((key[0], pd.Timestamp(first, unit="us"), held, len({task for _, _, task in alerts[:held]})))
            alerts = alerts[held:]
        for hour, left in groupby(alerts, lambda alert: alert[0] // _HOUR):
            self._keep(hour, set(left))
        if sent:
            yield pd.DataFrame(sent, columns=DIGEST_SCHEMA.fieldNames())


def streaming_alert_digest(spark: SparkSession, data_dir: str, work: str | None = None, quiet_minutes: int = 10,
                           late_hours: int = 24) -> DataFrame:
    """The alert digest, one row per alert sent, from failed attempts read as a stream.

    Digests are written once, when attempts up to ``late_hours`` late can no longer change them; those still open are
    worked out from the alerts in the stream's state. Attempts that come later than that behind the newest one of an
    earlier batch are left out. A later call with the same folder as ``work`` continues there.
    """
    work = work or run_dir(spark, "streaming_alert_digest")
    session = spark.newSession()  # keeps the choice of state store out of the caller's session
    session.conf.set("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    attempts = stream_attempts(session, data_dir)
    at = F.concat(F.col("logged_at").cast("string"), F.lit("+00:00")).cast("timestamp")  # the same in every time zone
    alerts = (attempts.where(is_final_failure(F.col("try_number"), F.col("max_tries")))
              .select("dag_id", "task_id", F.xxhash64(*attempts.columns).alias("row"), at.alias("at"), F.unix_micros(at).alias("micros"))
              .withWatermark("at", f"{late_hours} hours"))
    digests = alerts.groupBy("dag_id").transformWithStateInPandas(AlertDigest(quiet_minutes), DIGEST_SCHEMA, "Append", "EventTime")
    run_available(lambda: digests.writeStream.format("parquet").option("path", f"{work}/digests"), f"{work}/checkpoint")

    waiting = spark.read.format("statestore").option("stateVarName", "waiting").load(f"{work}/checkpoint")
    is_open = (waiting.select(F.col("key.dag_id").alias("dag_id"), F.explode(F.arrays_zip("user_map_value.times", "user_map_value.tasks")).alias("alert"))
               .select("dag_id", F.col("alert.tasks").alias("task_id"), _ntz(F.col("alert.times")).alias("logged_at")))
    return read_table(spark, f"{work}/digests", DIGEST_SCHEMA).unionByName(digest_of(is_open, quiet_minutes))


def _ntz(micros):
    """Microseconds since 1970 as a time without a zone."""
    seconds = (micros / F.lit(1_000_000).cast("decimal(20,0)")).cast("decimal(18,6)")
    return F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
