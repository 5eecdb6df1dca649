"""A landing table that takes one load after another and rewrites only the partitions a load touches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators.landing import last_arrival
from tideline.storage import empty, list_children, move_partitions, path_exists, publish_partitions, read_table, read_text, run_dir, write_table, write_text

BUCKET = "bucket"
SLICES = 4  # tasks that share the rows of one partition


class KeyedTable:
    """One row per key, in Parquet partitions by a hash of the key.

    Of the stored row and those of a load, the one greatest in ``order`` stays, whole. So loads may come in any order
    and grouping, and loading rows again changes nothing. ``order`` is computed from the table's own columns.
    Rows that differ in the keys ``apart`` are kept in different partitions, so that a load of one source leaves those of others alone.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], order: Column | str,
                 buckets: int = 64, apart: Sequence[str] = ()):
        self.spark, self.path, self.keys, self.order, self.buckets = spark, path, list(keys), order, buckets
        self.columns = schema.fieldNames()
        self.schema = T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])
        self._pending = f"{path}.pending"
        self._bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        if apart:
            self._bucket += F.pmod(F.xxhash64(*apart), F.lit(10_000)).cast("int") * buckets

    def _stored(self) -> DataFrame:
        return read_table(self.spark, self.path, self.schema) if path_exists(self.spark, self.path) else empty(self.spark, self.schema)

    def read(self) -> DataFrame:
        self._finish()
        return self._stored().select(*self.columns)

    def _finish(self) -> None:
        """Publish what an earlier load had merged when it stopped."""
        merged = read_text(self.spark, self._pending)
        if merged:
            move_partitions(self.spark, merged, self.path)
            publish_partitions(self.spark, read_table(self.spark, merged, self.schema), self.path, BUCKET)
            write_text(self.spark, self._pending, "")

    def _write_latest(self, rows: DataFrame, path: str) -> None:
        piece = F.pmod(F.hash(*self.keys), F.lit(SLICES)).alias("_slice")
        parts = [BUCKET, "_slice"]
        latest = last_arrival(rows.select(*self.schema.fieldNames(), piece), [*parts, *self.keys], self.order, gather_by=parts)
        write_table(latest.select(*self.schema.fieldNames()), path, BUCKET)

    def merge(self, rows: DataFrame) -> None:
        """Load ``rows``. Partitions without a key of theirs are neither read nor written."""
        self._finish()
        work = run_dir(self.spark, "merge")
        self._write_latest(rows.select(*self.columns, self._bucket.alias(BUCKET)), f"{work}/new")
        touched = {name for name in list_children(self.spark, f"{work}/new") if name.startswith(f"{BUCKET}=")}
        if not touched:
            return
        known = [int(name.split("=")[1]) for name in touched & set(list_children(self.spark, self.path))]
        if known:
            both = self._stored().unionByName(read_table(self.spark, f"{work}/new", self.schema))
            self._write_latest(both.where(F.col(BUCKET).isin(known)), f"{work}/merged")
        move_partitions(self.spark, f"{work}/new", f"{work}/merged")
        write_text(self.spark, self._pending, f"{work}/merged")
        self._finish()
