"""Jobs on saved API pages: the paged scan, and a landing that takes slices in any order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators.keyed_table import KeyedTable
from tideline.plans import landing as L
from tideline.plans.context import REQUESTS
from tideline.sources import saved_pages as P
from tideline.storage import run_dir, write_table

#: Of two records with a key, the one of the later slice, page and position stays.
SLICE_ORDER = ("slice_start", "run_id", "page_no", "row_no")
PAGE_LANDING_SCHEMA = T.StructType(
    L.TYPED_LANDING_SCHEMA.fields
    + [T.StructField("slice_id", T.LongType()), T.StructField("page_no", T.IntegerType()),
       T.StructField("_arrival", T.StructType([
           T.StructField("slice_start", T.TimestampNTZType()), T.StructField("run_id", T.LongType()),
           T.StructField("page_no", T.IntegerType()), T.StructField("row_no", T.IntegerType())]))])


def paged_scan(spark: SparkSession, data_dir: str, source: str = REQUESTS, start: dt.datetime | None = None,
               end: dt.datetime | None = None) -> DataFrame:
    """Every record of a source's saved slices, once, with its slice, page and position; of the slices that start in a
    time window, if one is given. A record that moved to the next page while the slice was read counts where it came
    first. An incomplete slice is an error."""
    pages = P.read_saved_pages(spark, data_dir).where(F.col("source") == source)
    if start:
        pages = pages.where(F.col("slice_start") >= F.lit(start).cast("timestamp_ntz"))
    if end:
        pages = pages.where(F.col("slice_start") < F.lit(end).cast("timestamp_ntz"))
    path = f"{run_dir(spark, 'paged_scan')}/rows"
    write_table(P.page_rows(pages), path)
    rows = spark.read.parquet(path)
    ends = P.slice_ends(rows)
    broken = [r.slice_id for r in ends.where("not complete").orderBy("slice_id").limit(10).collect()]
    if broken:
        raise ValueError(f"slices with missing, cut-off or unreadable pages, the first of them {broken}")
    first = F.min(F.struct("page_no", "row_no", "saved_at")).alias("first")
    return (P.complete_rows(rows, ends).groupBy("source", "slice_id", "slice_start", "payload").agg(first)
            .select("source", "slice_id", "slice_start", "first.page_no", "first.row_no", "first.saved_at", "payload"))


def load_saved_pages(pages: DataFrame, work: str) -> tuple[KeyedTable, DataFrame]:
    """Merge the complete slices of ``pages`` into the request landing in the folder ``work``: (landing, incomplete slices).

    A later call with other slices, or with a slice that was incomplete, continues the same landing.
    """
    spark = pages.sparkSession
    load = run_dir(spark, "page-load")
    write_table(P.page_rows(pages), f"{load}/rows")
    rows = spark.read.parquet(f"{load}/rows")
    write_table(P.slice_ends(rows), f"{load}/slices")
    ends = spark.read.parquet(f"{load}/slices")
    feed = P.complete_rows(rows, ends).withColumnsRenamed({"slice_id": "run_id", "saved_at": "fetched_at"})
    landing = KeyedTable(spark, f"{work}/landing", PAGE_LANDING_SCHEMA, ["unique_key"], "_arrival")
    landing.merge(L.typed_request_rows(feed, SLICE_ORDER).withColumn("slice_id", F.col("run_id")))
    return landing, ends.where("not complete").select("source", "slice_id", "last_page")


def saved_pages_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Land the service requests of all saved pages. Incomplete slices land nothing; they are written to
    ``incomplete_slices`` beside the landing, in ``work`` or a fresh folder."""
    work = work or run_dir(spark, "saved_pages_ingest")
    landing, incomplete = load_saved_pages(P.read_saved_pages(spark, data_dir).where(F.col("source") == REQUESTS), work)
    incomplete.write.mode("overwrite").parquet(f"{work}/incomplete_slices")
    return landing.read().drop("_arrival")
