"""Total orders, pages and top-n looks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.storage import run_dir, write_table


def ordered_page(df: DataFrame, order_by: Sequence[Column], page: int, size: int,
                 position: str = "position") -> DataFrame:
    """Rows ``page*size`` to ``page*size + size - 1`` of a total order, with their zero-based position.

    The order must be total (end it with a unique key) so that pages never overlap or miss a row.
    Planned as a bounded top-k per task (TakeOrderedAndProject with an offset), not a global sort.
    """
    start = page * size
    rows = df.orderBy(*order_by).offset(start).limit(size)
    w = Window.orderBy(*order_by)
    return rows.withColumn(position, (F.row_number().over(w) - 1 + F.lit(start)).cast("long"))


def top_rows(df: DataFrame, order_by: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of a total order with their 1-based rank (bounded top-k, then rank)."""
    rows = df.orderBy(*order_by).limit(n)
    return rows.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


class StoredPages:
    """Rows stored in ranges of a total order, so that a page deep in a large table reads only the ranges it lies in.

    Storing takes one shuffle; how many rows precede a range is known from a count per range.
    """

    def __init__(self, df: DataFrame, order_by: Sequence[Column], size: int):
        spark, path = df.sparkSession, run_dir(df.sparkSession, "stored-pages")
        ranged = df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
        write_table(ranged, path, "_range")
        self.rows, self.order_by, self.size = spark.read.schema(ranged.schema).parquet(path), list(order_by), size
        self.before, self.total = {}, 0
        for row in self.rows.groupBy("_range").agg(F.count("*").alias("n")).orderBy("_range").collect():
            self.before[row["_range"]] = (self.total, self.total + row["n"])
            self.total += row["n"]

    @property
    def last(self) -> int:
        """The number of the last page, counting from 0."""
        return max(self.total - 1, 0) // self.size

    def page(self, number: int, position: str = "position") -> DataFrame:
        """The rows of a page with their zero-based position in the whole order."""
        start = number * self.size
        ranges = [r for r, (low, high) in self.before.items() if low < start + self.size and high > start]
        first = self.before[ranges[0]][0] if ranges else start
        rows = self.rows.where(F.col("_range").isin(ranges)).drop("_range").orderBy(*self.order_by).offset(start - first).limit(self.size)
        return rows.withColumn(position, (F.row_number().over(Window.orderBy(*self.order_by)) - 1 + F.lit(start)).cast("long"))
