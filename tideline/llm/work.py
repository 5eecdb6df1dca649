"""Tables that a job writes on its way, and the folds that keep evaluation rows out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import storage


class WorkTables:
    """Intermediate tables of one job run, written to the shared work folder and read back.

    A written table cuts lineage, is computed once, and outlives a lost executor.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.count = spark, storage.run_dir(spark, job), 0

    def save(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def fold(doc_id: Column, folds: int) -> Column:
    """A row's fold, from 0 to folds - 1: the CRC-32 of its id as text; 0 where the id is null."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))
