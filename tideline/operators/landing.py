"""Landing: keys, last-arrival-wins reduction and keyed upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_keyless(df: DataFrame, key: str, drop_empty: bool) -> DataFrame:
    """Drop rows without a key. The typed loader also drops ``""``; the generic loader keeps it."""
    cond = F.col(key).isNotNull()
    if drop_empty:
        cond = cond & (F.col(key) != F.lit(""))
    return df.where(cond)


def last_arrival(df: DataFrame, keys: Sequence[str], order: Column | str = "_arrival",
                 values: Sequence[str] | None = None, gather_by: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (the last to arrive) wins whole,
    NULLs included, even when it carries an older revision.

    This is an aggregate, not a window: each map task reduces its rows to one per key before the
    shuffle, so a hot key costs one row per task, and whole repeated rows collapse for free. For that
    a task sorts all rows it has read, which for payloads takes many times the memory of their
    compressed files. Wide rows should be given ``gather_by``, some of the keys: rows are then shuffled by
    these first, and a task sorts only its share of the shuffle.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    keys = list(keys)
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    if gather_by:
        df = df.repartition(*gather_by)
    reduced = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in values]), order_col).alias("_w"))
    return reduced.select(*[F.col(k) for k in keys], *[F.col(f"_w.{c}").alias(c) for c in values])


def without_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of those equal in ``keys``, for tables where such rows are copies. Rows are shuffled by
    ``keys`` first, so that a task sorts only its share of the shuffle, not all it has read of a file."""
    return df.repartition(*keys).dropDuplicates(list(keys))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Column | str = "_arrival") -> DataFrame:
    """Replace whole target rows by key with the batch's last arrival per key.

    Every batch row arrives after every target row, so target rows survive only for keys the batch
    does not carry. An empty batch leaves the target as it is.
    """
    latest = last_arrival(batch, keys, order)
    latest = latest.select(*target.columns)
    kept = target.join(latest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(latest)


def key_presence(df: DataFrame, key: str, group: Sequence[str]) -> DataFrame:
    """Per group (e.g. run): rows, rows with a non-empty key and rows with any non-null key."""
    k = F.col(key)
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(k.isNotNull() & (k != F.lit(""))).alias("typed_keyed"),
        F.count(k).alias("generic_keyed"),
    )


def check_key_present(df: DataFrame, key: str, group: Sequence[str]) -> DataFrame:
    """Groups that have rows but not one keyed row: a loader must refuse them and land nothing."""
    return (
        key_presence(df, key, group)
        .where((F.col("rows") > 0) & (F.col("generic_keyed") == 0))
        .select(*group)
    )
