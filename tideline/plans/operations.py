"""Operations: final-failure alerts from failed task attempts, a failure summary, and the declared
data-test suite over landings, staging and the daily mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions import iso_text, json_record
from tideline.plans import complaints as C
from tideline.plans.context import NOISE, TRIPS, Load
from tideline.sources.feeds import read_attempts

ALERT_EVENT = "task_failed"


def is_final_failure(try_number: Column, max_tries: Column) -> Column:
    """No retry is left, unless both counts are known and the attempt is within the allowed tries."""
    return ~F.coalesce(try_number <= max_tries, F.lit(False))


def alert_json() -> Column:
    """One alert record: a JSON object with a fixed key order; NULLs are written as JSON null."""
    return json_record(
        F.lit(ALERT_EVENT).alias("event"),
        F.col("dag_id"),
        F.col("task_id"),
        F.col("run_id"),
        F.col("try_number"),
        F.col("max_tries"),
        iso_text(F.col("data_interval_start")).alias("data_interval_start"),
        iso_text(F.col("data_interval_end")).alias("data_interval_end"),
        F.col("exception_type"),
        F.col("exception_message"),
        F.col("log_url"),
    )


def final_failure_alerts_of(attempts: DataFrame) -> DataFrame:
    """Works on a batch or a streaming frame of attempts alike (a stateless filter and projection)."""
    return attempts.where(is_final_failure(F.col("try_number"), F.col("max_tries"))).select(
        "dag_id", "task_id", "run_id", "try_number", "max_tries", "logged_at", alert_json().alias("alert")
    )


def final_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_failure_alerts_of(read_attempts(spark, data_dir))


def digest_of(alerts: DataFrame, quiet_minutes: int = 10) -> DataFrame:
    """One row per alert sent: the first of a DAG, then each that comes ``quiet_minutes`` or more after the last one
    sent. Alerts held back meanwhile are counted with it.

    An alert that follows a gap of that length is sent whatever came before. So only each run of alerts without
    such a gap has to be walked through in order.
    """
    quiet = F.make_dt_interval(mins=F.lit(quiet_minutes))
    in_order = Window.partitionBy("dag_id").orderBy("logged_at")
    times = alerts.select("dag_id", "logged_at").distinct()
    after_gap = F.coalesce(F.col("logged_at") >= F.lag("logged_at").over(in_order) + quiet, F.lit(True))
    runs = (times.withColumn("after_gap", after_gap)
            .withColumn("run", F.count_if("after_gap").over(in_order))
            .groupBy("dag_id", "run").agg(F.sort_array(F.collect_list("logged_at")).alias("times")))
    sent = F.aggregate(
        F.expr("slice(times, 2, size(times))"), F.expr("slice(times, 1, 1)"),
        lambda sent, time: F.when(time >= F.element_at(sent, -1) + quiet, F.array_append(sent, time)).otherwise(sent))
    starts = runs.select("dag_id", F.explode(sent).alias("logged_at")).withColumn("start", F.col("logged_at"))
    return (alerts.join(starts, ["dag_id", "logged_at"], "left")
            .withColumn("sent_at", F.last("start", ignorenulls=True).over(in_order))
            .groupBy("dag_id", "sent_at")
            .agg(F.count("*").alias("alert_count"), F.countDistinct("task_id").alias("task_count")))


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-failure alerts, at most one per DAG in ten minutes; a callback logged twice counts once."""
    return digest_of(final_failure_alerts_of(read_attempts(spark, data_dir).distinct()))


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task and day: failed attempts, final failures and distinct runs."""
    a = read_attempts(spark, data_dir)
    return a.groupBy("dag_id", "task_id", F.to_date("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_final_failure(F.col("try_number"), F.col("max_tries"))).alias("final_failures"),
        F.countDistinct("run_id").alias("runs"),
    )


# The declared data tests: model -> (not-null columns, unique columns).
DECLARED_TESTS = {
    "requests_landing": (["unique_key", "created_date"], ["unique_key"]),
    "noise_landing": (["unique_key"], ["unique_key"]),
    "trips_landing": (["trip_id"], ["trip_id"]),
    "stage_requests": (["unique_key", "complaint_date", "complaint_type"], ["unique_key"]),
    "stage_noise": (["unique_key", "complaint_date"], ["unique_key"]),
    "stage_trips": (["trip_id", "pickup_at"], ["trip_id"]),
    "complaints_daily": (["complaint_date", "complaint_count"], []),
}


def _model_results(model: str, df: DataFrame, not_null: list[str], unique: list[str]) -> list[DataFrame]:
    out = []
    if not_null:
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        for c in not_null:
            out.append(nulls.select(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                                    F.lit("not_null").alias("test"), F.col(c).cast("long").alias("failures")))
    for c in unique:
        dup = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        out.append(dup.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.lit("unique").alias("test"),
            F.col("failures").cast("long")))
    return out


def mart_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared data test with its failing-row count; the build helpers raise on a failure so
    dependent models are not published."""
    load = Load(spark, data_dir)
    requests_landing = load.typed_landing()
    models = {
        "requests_landing": requests_landing,
        "noise_landing": load.landing_of(NOISE),
        "trips_landing": load.landing_of(TRIPS),
        "stage_requests": load.staged_requests(),
        "stage_noise": load.staged_noise(),
        "stage_trips": load.staged_trips(),
        "complaints_daily": C.complaints_daily(load.staged_requests()),
    }
    parts = []
    for model, (not_null, unique) in DECLARED_TESTS.items():
        parts += _model_results(model, models[model], not_null, unique)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
