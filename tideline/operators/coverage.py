"""Key spines and coverage: tell 'nothing happened' from 'not published yet'."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_spine(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """The distinct union of observed keys; not a dense calendar."""
    out = frames[0].select(*keys)
    for f in frames[1:]:
        out = out.unionByName(f.select(*keys))
    return out.distinct()


def spine_join(spine: DataFrame, rollups: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left-join each rollup to the spine, so no spine key is lost."""
    out = spine
    for r in rollups:
        out = out.join(r, list(keys), "left")
    return out


def covered(date: Column, frontier: Column) -> Column:
    """A date is covered when it is on or before the source's frontier; a NULL frontier covers nothing."""
    return F.coalesce(date <= frontier, F.lit(False))


def covered_metric(value: Column, present: Column, is_covered: Column) -> Column:
    """NULL if uncovered; 0 if covered with no rows; otherwise the value (which may itself be NULL)."""
    return F.when(is_covered, F.when(present, value).otherwise(F.lit(0).cast("long")))
