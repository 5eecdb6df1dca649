"""Saved answers of the JSON API, read as the API itself is paged: each time slice up to its first short page."""

from __future__ import annotations

import json
import os
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Records that the API returns at most; a page with fewer is a slice's last.
PAGE_SIZE = 1000

SAVED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("slice_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("slice_start", T.TimestampNTZType()),
        T.StructField("slice_end", T.TimestampNTZType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

_GAP = re.compile(r"[ \t\n\r]*")
_DECODER = json.JSONDecoder()


def read_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SAVED_PAGE_SCHEMA).parquet(os.path.join(data_dir, "saved_pages.parquet"))


def array_items(body: str | None) -> list[str] | None:
    """The elements of a JSON array, each exactly as written; None if ``body`` isn't a JSON array."""
    body = body or ""
    after_gap = lambda at: _GAP.match(body, at).end()
    at = after_gap(0)
    mark, at, items = body[at:at + 1], after_gap(at + 1), []
    if mark == "[" and body[at:at + 1] == "]":
        mark, at = "]", after_gap(at + 1)
    while mark and mark in "[,":
        try:
            _, end = _DECODER.raw_decode(body, at)
        except (ValueError, RecursionError):
            return None
        items.append(body[at:end])
        at = after_gap(end)
        mark, at = body[at:at + 1], after_gap(at + 1)
        if mark == "[":
            return None
    return items if mark == "]" and at == len(body) else None


@F.pandas_udf(T.ArrayType(T.StringType()))
def page_records(bodies: pd.Series) -> pd.Series:
    return bodies.map(array_items)


def page_rows(pages: DataFrame) -> DataFrame:
    """A row for each record: its slice, page, position and text (``payload``), and how many its page has
    (``records``, null if the page isn't a JSON array). A page without records has one row, without a payload."""
    read = pages.select("source", "slice_id", "slice_start", "page_no", "saved_at", page_records("body").alias("items"))
    return read.select("source", "slice_id", "slice_start", "page_no", "saved_at",
                       F.when(F.col("items").isNotNull(), F.size("items")).alias("records"),
                       F.posexplode_outer("items").alias("row_no", "payload"))


def slice_ends(rows: DataFrame) -> DataFrame:
    """Per slice of ``page_rows``: last_page, its first short page, and complete: whether that exists and every page before
    it is there and is a JSON array. Copies of a page count once."""
    pages = rows.groupBy("source", "slice_id", "page_no").agg(F.max("records").alias("records"))
    ends = pages.groupBy("source", "slice_id").agg(F.min(F.when(F.col("records") < PAGE_SIZE, F.col("page_no"))).alias("last_page"))
    full = pages.where("records is not null").join(ends.select("slice_id", "last_page"), "slice_id").where("page_no <= last_page")
    read = full.groupBy("slice_id").agg(F.count("*").alias("read"))
    return ends.join(read, "slice_id", "left").select(
        "source", "slice_id", "last_page", F.coalesce(F.col("read") == F.col("last_page") + 1, F.lit(False)).alias("complete"))


def complete_rows(rows: DataFrame, ends: DataFrame) -> DataFrame:
    """The records of complete slices, without those of pages left over after a slice's end."""
    known = ends.where("complete").select("slice_id", "last_page")
    return rows.join(known, "slice_id").where("page_no <= last_page and payload is not null").drop("last_page", "records")
