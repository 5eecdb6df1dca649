"""Aggregate expressions for the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_quantiles(col: Column, qs=(0.5, 0.95)) -> Column:
    """Continuous, linearly interpolated quantiles over the non-NULL values (exact, no sketch).

    Returns an array with one double per requested quantile, NULL when the group has no value.
    One ``percentile`` call computes all of them from one value-count map per group.
    """
    return F.percentile(col, list(qs))


def approx_quantiles(col: Column, qs=(0.5, 0.95), accuracy: int = 10000) -> Column:
    """Quantiles from a mergeable sketch: each result is a value of the group whose rank error is at
    most 1/accuracy; memory per group is bounded however large the group grows."""
    return F.percentile_approx(col, list(qs), accuracy)


def sum_all_or_null(col: Column) -> Column:
    """The sum only if every row of the group reports the field (a reported 0 counts), else NULL."""
    return F.when(F.count(col) == F.count(F.lit(1)), F.sum(col).cast("long"))


def overdue_rate(overdue_flag: Column, closed: Column) -> Column:
    """Overdue rows over closed rows, as a 0..1 fraction; NULL when nothing closed."""
    return F.try_divide(F.sum(overdue_flag).cast("double"), F.count(closed).cast("double"))
