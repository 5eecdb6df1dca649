"""Keyed replacement and snapshot comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.storage import checkpoint_table, run_dir


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition comparing keys with NULL equal to NULL (still planned as an equi-join)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def replace_by_key(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete target rows whose composite key is in ``delta`` (NULL keys match), then append ``delta``
    as it is. Replaying the same delta on the result gives the same rows."""
    dk = delta.select(*keys).distinct()
    kept = target.join(dk, null_safe_on(target, dk, keys), "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def semi_by_key(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose composite key appears in ``keys_df`` (NULL keys match)."""
    k = keys_df.select(*keys).distinct()
    return df.join(k, null_safe_on(df, k, keys), "left_semi")


def snapshot_diff(before: DataFrame, after: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Distinct rows lost or changed, and distinct rows added or changed, comparing every column
    except ``ignore`` with NULL equal to NULL. One row."""
    cols = [c for c in before.columns if c not in ignore]
    b, a = before.select(*cols), after.select(*cols)
    lost = b.subtract(a).agg(F.count(F.lit(1)).alias("lost_or_changed"))
    added = a.subtract(b).agg(F.count(F.lit(1)).alias("added_or_changed"))
    return lost.select("lost_or_changed", added.scalar().alias("added_or_changed"))


def fingerprints(df: DataFrame, part: str) -> DataFrame:
    """Per value of ``part``: the number of rows and two checksums that don't depend on their order."""
    # A hash skips NULLs, so it also takes in which columns are NULL.
    row = [F.col(c) for c in df.columns] + [F.col(c).isNull() for c in df.columns]
    checksum = lambda n: F.sum(F.xxhash64(F.lit(n), *row).cast("decimal(28,0)"))
    return df.groupBy(part).agg(F.struct(F.count("*").alias("rows"), checksum(1).alias("one"), checksum(2).alias("two")).alias("fingerprint"))


def changes_by_part(before: DataFrame, after: DataFrame, part: str) -> DataFrame:
    """Per value of ``part`` (such as a date) where two snapshots differ: rows_lost and rows_added. Rows that repeat
    count as often as they occur, and NULLs are equal.

    Only parts whose fingerprints differ are compared row by row; all others are read once and never shuffled.
    """
    spark, after = before.sparkSession, after.select(*before.columns)
    old, new = fingerprints(before, part), fingerprints(after, part)
    differ = (old.join(new, null_safe_on(old, new, [part]), "full")
              .where(~old["fingerprint"].eqNullSafe(new["fingerprint"])).select(F.coalesce(old[part], new[part]).alias(part)))
    differ = checkpoint_table(spark, differ, run_dir(spark, "differing-parts"), differ.schema)
    side = lambda df, sign: semi_by_key(df, differ, [part]).withColumn("_change", F.lit(sign))
    rows = side(before, -1).unionByName(side(after, 1)).groupBy(*before.columns).agg(F.sum("_change").alias("_change"))
    return rows.where("_change <> 0").groupBy(part).agg(
        F.sum(F.greatest(-F.col("_change"), F.lit(0))).alias("rows_lost"), F.sum(F.greatest("_change", F.lit(0))).alias("rows_added"))
