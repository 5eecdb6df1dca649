"""The daily complaints mart and the reports derived from staged service requests.

Grain: (complaint_date, borough, complaint_type); NULLs form their own groups. Measures: requests
filed and closed, exact median and 95th-percentile resolution minutes (minute boundaries crossed on
the wall clock), and the share of closed requests that closed after their due time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions import is_overdue, minutes_between
from tideline.operators.aggregates import approx_quantiles, exact_quantiles, overdue_rate

MART_KEYS = ["complaint_date", "borough", "complaint_type"]

MART_SCHEMA = T.StructType(
    [
        T.StructField("complaint_date", T.DateType()),
        T.StructField("borough", T.StringType()),
        T.StructField("complaint_type", T.StringType()),
        T.StructField("complaint_count", T.LongType()),
        T.StructField("closed_count", T.LongType()),
        T.StructField("median_resolution_minutes", T.DoubleType()),
        T.StructField("p95_resolution_minutes", T.DoubleType()),
        T.StructField("pct_overdue", T.DoubleType()),
    ]
)


def with_resolution(staged: DataFrame) -> DataFrame:
    """Staged requests with resolution_minutes and is_overdue."""
    return staged.withColumns(
        {
            "resolution_minutes": minutes_between(F.col("created_at"), F.col("closed_at")),
            "is_overdue": is_overdue(F.col("closed_at"), F.col("due_at")),
        }
    )


def request_resolution(staged: DataFrame) -> DataFrame:
    """Per staged request: minute boundaries crossed until closing, and whether it closed late."""
    return with_resolution(staged).select("unique_key", "resolution_minutes", "is_overdue")


def daily_type_counts(staged: DataFrame) -> DataFrame:
    """Requests filed and closed per complaint date and exact complaint type."""
    return staged.groupBy("complaint_date", "complaint_type").agg(
        F.count(F.lit(1)).alias("requests"), F.count("closed_at").alias("closed")
    )


def type_resolution_quantiles(staged: DataFrame) -> DataFrame:
    """Exact median and p95 resolution minutes per complaint type over the whole history.

    Equal minutes are counted first, so a common type reaches its one task as counts, not as rows."""
    counted = with_resolution(staged).groupBy("complaint_type", "resolution_minutes").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile("resolution_minutes", [0.5, 0.95], F.col("n"))
    return counted.groupBy("complaint_type").agg(
        F.coalesce(F.sum(F.when(F.col("resolution_minutes").isNotNull(), F.col("n"))), F.lit(0)).alias("closed"), q.alias("q")
    ).select("complaint_type", "closed", F.col("q")[0].alias("median_minutes"), F.col("q")[1].alias("p95_minutes"))


def monthly_overdue_rate(staged: DataFrame) -> DataFrame:
    """Share of closed requests that closed late, per borough and month of filing."""
    r = with_resolution(staged).withColumn("month", F.trunc("complaint_date", "month"))
    return r.groupBy("borough", "month").agg(
        F.count("closed_at").alias("closed"),
        F.sum("is_overdue").cast("long").alias("overdue"),
        overdue_rate(F.col("is_overdue"), F.col("closed_at")).alias("pct_overdue"),
    )


def approx_resolution_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based median and p95 per complaint type and month (rank error within 1/accuracy)."""
    r = with_resolution(staged).withColumn("month", F.trunc("complaint_date", "month"))
    q = approx_quantiles(F.col("resolution_minutes"), accuracy=accuracy)
    return r.groupBy("complaint_type", "month").agg(
        F.count("resolution_minutes").alias("closed"), q.alias("q")
    ).select(
        "complaint_type",
        "month",
        "closed",
        F.col("q")[0].cast("double").alias("median_minutes"),
        F.col("q")[1].cast("double").alias("p95_minutes"),
    )


def complaints_daily(staged: DataFrame) -> DataFrame:
    """The daily mart: one aggregation (one shuffle) with exact quantiles per group."""
    r = with_resolution(staged)
    q = exact_quantiles(F.col("resolution_minutes"))
    agg = r.groupBy(*MART_KEYS).agg(
        F.count(F.lit(1)).alias("complaint_count"),
        F.count("closed_at").alias("closed_count"),
        q.alias("q"),
        overdue_rate(F.col("is_overdue"), F.col("closed_at")).alias("pct_overdue"),
    )
    return agg.select(
        *MART_KEYS,
        "complaint_count",
        "closed_count",
        F.col("q")[0].alias("median_resolution_minutes"),
        F.col("q")[1].alias("p95_resolution_minutes"),
        "pct_overdue",
    )
