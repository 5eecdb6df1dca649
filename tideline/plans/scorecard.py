"""A monthly scorecard per agency that takes loads one by one and always equals a rebuild.

Stored quantiles can't be merged, but counts can. So the scorecard keeps how many requests each group has for every
number of resolution minutes. A load changes those counts: minus one where a request stood, plus one where it stands
now. Requests that are closed, reopened or moved to another borough are thus counted once, and exact quantiles come from the
counts at any level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions import canonical_borough, json_fields
from tideline.operators.keyed_table import KeyedTable
from tideline.operators.landing import last_arrival
from tideline.plans import landing as L
from tideline.plans.complaints import with_resolution
from tideline.plans.context import REQUESTS
from tideline.sources.feeds import read_feed
from tideline.storage import VersionedTable, run_dir, write_table

#: What a request adds to the scorecard.
STANDING = ["month", "agency", "borough", "closed", "resolution_minutes", "is_overdue"]
STANDING_FIELDS = [
    T.StructField("month", T.DateType()),
    T.StructField("agency", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("closed", T.BooleanType()),
    T.StructField("resolution_minutes", T.LongType()),
    T.StructField("is_overdue", T.IntegerType()),
]
REQUEST_SCHEMA = T.StructType([
    T.StructField("unique_key", T.StringType()), *STANDING_FIELDS,
    T.StructField("_arrival", T.StructType([
        T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("run_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()), T.StructField("row_no", T.IntegerType())]))])
TALLY_SCHEMA = T.StructType([*STANDING_FIELDS, T.StructField("requests", T.LongType())])


def standings(feed: DataFrame) -> DataFrame:
    """What each fetched revision of a request would add; payloads are read here and go no further."""
    rows = L.typed_request_rows(feed.where(F.col("source") == REQUESTS)).withColumnsRenamed(
        {"created_date": "created_at", "closed_date": "closed_at", "due_date": "due_at"})
    return with_resolution(rows).select(
        "unique_key", F.trunc(F.to_date("created_at"), "month").alias("month"), json_fields(F.col("raw"), ["agency"])["agency"].alias("agency"),
        canonical_borough(F.col("borough")).alias("borough"), F.col("closed_at").isNotNull().alias("closed"),
        F.col("resolution_minutes").cast("long").alias("resolution_minutes"), F.col("is_overdue").cast("int").alias("is_overdue"), "_arrival")


class AgencyScorecard:
    """The scorecard kept in the folder ``work``."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.requests = KeyedTable(spark, f"{work}/requests", REQUEST_SCHEMA, ["unique_key"], "_arrival")
        self.tallies = VersionedTable(spark, f"{work}/tallies", TALLY_SCHEMA)

    def load(self, feed: DataFrame, number: int) -> None:
        """Take in fetched rows as load ``number``, counted up from 0. The counts are written before the requests, so a load
        that stopped halfway can be run again, and one that is repeated changes nothing."""
        path = f"{run_dir(self.spark, 'scorecard-load')}/rows"
        write_table(last_arrival(standings(feed), ["unique_key"]).select(*REQUEST_SCHEMA.fieldNames()), path)
        rows = self.spark.read.schema(REQUEST_SCHEMA).parquet(path)
        if number not in self.tallies.versions():
            before = self.requests.read().join(rows.select("unique_key"), "unique_key", "left_semi").select(*rows.columns)
            after = last_arrival(before.unionByName(rows), ["unique_key"])
            signed = lambda df, n: df.select(*STANDING, F.lit(n).cast("long").alias("requests"))
            every = self.tallies.read(self.tallies.latest(before=number)).unionByName(signed(before, -1)).unionByName(signed(after, 1))
            self.tallies.write(every.groupBy(*STANDING).agg(F.sum("requests").alias("requests")).where("requests <> 0"), number)
        self.requests.merge(rows)

    def read(self) -> DataFrame:
        """Per month: a row for each agency and borough, for each agency, and for the city."""
        none = F.lit(None).cast("string")
        level = lambda name, agency, borough: F.struct(F.lit(name).alias("level"), agency.alias("agency"), borough.alias("borough"))
        levels = F.array(level("borough", F.col("agency"), F.col("borough")), level("agency", F.col("agency"), none), level("city", none, none))
        keys = ["month", "level", "agency", "borough"]
        # Equal minutes are added up first, so that the city's quantiles are made of counts, not of rows.
        counted = (self.tallies.read().where("month is not null")
                   .select("month", F.explode(levels).alias("at"), "closed", "resolution_minutes", "is_overdue", "requests")
                   .groupBy("month", "at.level", "at.agency", "at.borough", "resolution_minutes")
                   .agg(F.sum("requests").alias("requests"), F.sum(F.col("closed").cast("int") * F.col("requests")).alias("closed"),
                        F.sum(F.col("is_overdue") * F.col("requests")).alias("overdue")))
        quantiles = F.percentile("resolution_minutes", [0.5, 0.95], F.col("requests"))
        return (counted.groupBy(*keys)
                .agg(F.sum("requests").alias("complaint_count"), F.sum("closed").alias("closed_count"), quantiles.alias("q"), F.sum("overdue").alias("overdue"))
                .select(*keys, "complaint_count", "closed_count", F.col("q")[0].alias("median_resolution_minutes"),
                        F.col("q")[1].alias("p95_resolution_minutes"),
                        F.try_divide(F.col("overdue").cast("double"), F.col("closed_count").cast("double")).alias("pct_overdue")))


def agency_scorecard(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Build the scorecard from the first delivery of requests, refresh it with the second, and write it."""
    work = work or run_dir(spark, "agency_scorecard")
    card = AgencyScorecard(spark, work)
    for number, name in enumerate(("request_feed", "request_feed_next")):
        card.load(read_feed(spark, data_dir, name), number)
    card.read().write.mode("overwrite").parquet(f"{work}/scorecard")
    return spark.read.parquet(f"{work}/scorecard")
