"""Row filters: half-open windows, optional source predicates, high-water marks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interval_filter(df: DataFrame, ts: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Keep ``start <= ts < end``: adjacent windows never share a row; NULL times never match.

    The bounds are literals, so the filter reaches the Parquet scan as pushed predicates.
    """
    c = F.col(ts)
    return df.where((c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz")))


def source_filter(df: DataFrame, predicate: str | Column | None = None) -> DataFrame:
    """AND an optional predicate (SQL text or Column) onto a frame; NULL results do not match."""
    if predicate is None:
        return df
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def high_water(stored: DataFrame, date_col: str, floor: dt.date = dt.date(1900, 1, 1)) -> Column:
    """The stored table's latest date as a scalar subquery, or ``floor`` when it is empty."""
    return stored.select(F.coalesce(F.max(date_col), F.lit(floor))).scalar()


def since_high_water(df: DataFrame, date_col: str, stored: DataFrame | None,
                     floor: dt.date = dt.date(1900, 1, 1)) -> DataFrame:
    """Rows dated on or after the stored table's latest date; every row when nothing is stored yet.
    NULL dates never qualify once a table is stored."""
    if stored is None:
        return df
    return df.where(F.col(date_col) >= high_water(stored, date_col, floor))
