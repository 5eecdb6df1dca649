"""Data checks. Each returns the violations; an empty result means the check passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataTestFailure(RuntimeError):
    """Raised when a declared data test fails, so that dependent builds do not run."""


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values that occur more than once, with their count (pre-aggregated per task)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Composite keys (NULLs equal) that occur more than once."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Non-null values outside the accepted set, compared exactly."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.isin(*values))


def check_rules(df: DataFrame, keys: Sequence[str], rules: dict[str, Column]) -> DataFrame:
    """One row per (row, named rule) broken; a rule that evaluates to NULL passes."""
    broken = F.array(*[F.when(~F.coalesce(pred, F.lit(True)), F.lit(name)) for name, pred in rules.items()])
    return (
        df.select(*keys, F.explode(F.array_compact(broken)).alias("rule"))
    )


def assert_empty(violations: DataFrame, name: str) -> None:
    """Stop the job if a check finds anything (one small action: a single row is fetched)."""
    if violations.limit(1).count() > 0:
        raise DataTestFailure(f"data test failed: {name}")


def assert_all_empty(tests: dict[str, DataFrame], prefix: str = "") -> None:
    """Run several checks in one job (a union of per-check counts) and stop on the first failure."""
    parts = [v.limit(1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("test"), "n")
             for name, v in tests.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    failed = sorted(r["test"] for r in out.where("n > 0").collect())
    if failed:
        raise DataTestFailure(f"data tests failed: {prefix}{', '.join(failed)}")
