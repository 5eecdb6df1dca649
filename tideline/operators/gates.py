"""Freshness and volume gates: has upstream moved past the window start?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gate_stats(df: DataFrame, ts: str, start: dt.datetime, group: list[str] | None = None) -> DataFrame:
    """One pass: the latest time and the rows at or after ``start`` (no upper bound), per group."""
    c = F.col(ts)
    s = F.lit(start).cast("timestamp_ntz")
    g = df.groupBy(*group) if group else df.groupBy()
    return g.agg(F.max(c).alias("max_freshness"), F.count_if(c >= s).alias("rows_since"))


def freshness_status(max_freshness: Column, start: dt.datetime, expected_lag_days: Column) -> Column:
    """'ready' if upstream is strictly past ``start``; 'skipped' if it lags by no more than its
    declared publication lag; otherwise 'stale' (an empty source is stale)."""
    s = F.lit(start).cast("timestamp_ntz")
    lagged_start = s - F.make_dt_interval(days=expected_lag_days)
    return (
        F.when(max_freshness > s, F.lit("ready"))
        .when(expected_lag_days.isNotNull() & (max_freshness > lagged_start), F.lit("skipped"))
        .otherwise(F.lit("stale"))
    )


def volume_ready(max_freshness: Column, rows_since: Column, start: dt.datetime, min_rows: int = 1) -> Column:
    """Ready when upstream is strictly past ``start`` and holds at least ``min_rows`` rows from it on."""
    s = F.lit(start).cast("timestamp_ntz")
    return F.coalesce((max_freshness > s) & (rows_since >= F.lit(min_rows)), F.lit(False))
