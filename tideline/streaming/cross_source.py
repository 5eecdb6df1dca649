"""The cross-source mart kept equal to a rebuild while requests and crashes stream in.

For every record it is stored which date and borough it counts for. When a later revision arrives, the record is taken
off its old date and borough and added to its new ones, so nothing is counted twice and no feed is read again. Those
signed counts are kept per load time too, so that the latest load of a key can also go back. They are small, and the
mart is derived from them after each delivery; only date partitions that differ are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions import canonical_borough
from tideline.operators.checks import assert_all_empty
from tideline.operators.keyed_table import KeyedTable
from tideline.operators.landing import last_arrival
from tideline.plans import cross_source as X
from tideline.plans import landing as L
from tideline.plans import staging as S
from tideline.plans.context import CRASHES, NOISE, REQUESTS
from tideline.plans.cross_source_jobs import mart_tests
from tideline.sources.feeds import SourceSpec, load_specs, stream_feed
from tideline.storage import (
    VersionedTable,
    checkpoint_table,
    empty,
    list_children,
    path_exists,
    publish_partitions,
    read_table,
    read_text,
    run_dir,
    write_text,
)
from tideline.streaming.landing import ARRIVAL_TYPE
from tideline.streaming.runner import batch_writer, run_available

RECORD_KEY = ["source", "key"]
RECORD_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("activity_date", T.DateType()),
    T.StructField("borough", T.StringType()),
    T.StructField("persons_injured", T.IntegerType()),
    T.StructField("persons_killed", T.IntegerType()),
    T.StructField("_arrival", ARRIVAL_TYPE),
])
COUNT_KEY = ["source", *X.KEYS, "loaded_at"]
#: Rows of a count key, how many of them report injured and killed persons, and the sums of those.
COUNTS = ["rows", "injured_known", "injured", "killed_known", "killed"]
COUNT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("activity_date", T.DateType()),
    T.StructField("borough", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    *[T.StructField(c, T.LongType()) for c in COUNTS],
])
FEEDS = ("request_feed", "crash_feed")


def standings(feed: DataFrame, specs: dict[str, SourceSpec]) -> DataFrame:
    """The date and borough that each fetched row gives its record, for all three sources."""
    unknown = F.lit(None).cast("int")

    def landed(source: str) -> DataFrame:
        # The arrival takes the place of the load time, which staging hands on as it is.
        rows = L.accepted_envelopes(feed, [specs[source]])
        return rows.select(F.col("key").alias(specs[source].primary_key), "freshness_at", "raw", F.col("_arrival").alias("_loaded_at"))

    def requests(rows: DataFrame, source: str, date: str, arrival: str) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.col("unique_key").alias("key"), F.to_date(date).alias("activity_date"),
                           canonical_borough(F.col("borough")).alias("borough"), unknown.alias("persons_injured"),
                           unknown.alias("persons_killed"), F.col(arrival).alias("_arrival"))

    typed = L.typed_request_rows(feed.where(F.col("source") == REQUESTS))
    crashes = S.stage_crashes(landed(CRASHES)).select(
        F.lit(CRASHES).alias("source"), F.col("collision_id").alias("key"), F.col("crash_date").alias("activity_date"), "borough",
        "persons_injured", "persons_killed", F.col("_loaded_at").alias("_arrival"))
    return (requests(typed, REQUESTS, "created_date", "_arrival")
            .unionByName(requests(S.stage_noise(landed(NOISE)), NOISE, "complaint_date", "_loaded_at")).unionByName(crashes))


def counted(records: DataFrame, sign: int) -> DataFrame:
    """What each record adds to the counts (``sign`` 1) or takes off them (-1)."""
    injured, killed = F.col("persons_injured"), F.col("persons_killed")
    values = [F.lit(1), injured.isNotNull().cast("int"), F.coalesce(injured, F.lit(0)), killed.isNotNull().cast("int"), F.coalesce(killed, F.lit(0))]
    return records.where(F.col("activity_date").isNotNull()).select(
        "source", *X.KEYS, F.col("_arrival.fetched_at").alias("loaded_at"),
        *[(v.cast("long") * sign).alias(c) for v, c in zip(values, COUNTS)])


def summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*COUNT_KEY).agg(*[F.sum(c).alias(c) for c in COUNTS])


class FeedLedger:
    """Where every record of one feed counts, and the counts that follow from it, in the folder ``work``.

    A batch is known by the table it was streamed from and its number there. Its changes are written once; then its records
    are merged, and if that was cut short it is made up for before the next batch, whichever table that comes from.
    """

    def __init__(self, spark: SparkSession, work: str):
        self.spark, self.work = spark, work
        self.records = KeyedTable(spark, f"{work}/records", RECORD_SCHEMA, RECORD_KEY, "_arrival")

    def _counts(self, kind: str, table: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.work}/{kind}/{table}", COUNT_SCHEMA)

    def _settle(self) -> None:
        """Merge the records of the last batch if its changes are written."""
        note = read_text(self.spark, f"{self.work}/unsettled")
        if note:
            table, batch_id, path = note.split("\n")
            if int(batch_id) in self._counts("changes", table).versions():
                self.records.merge(read_table(self.spark, path, RECORD_SCHEMA))
            write_text(self.spark, f"{self.work}/unsettled", "")

    def apply(self, rows: DataFrame, table: str, batch_id: int) -> None:
        """Take in one batch of standings; one that is streamed again changes nothing."""
        self._settle()
        changes = self._counts("changes", table)
        if batch_id in changes.versions():
            return
        path = run_dir(self.spark, "live-batch")
        new = checkpoint_table(self.spark, last_arrival(rows, RECORD_KEY).select(*RECORD_SCHEMA.fieldNames()), path, RECORD_SCHEMA)
        before = self.records.read().join(new.select(*RECORD_KEY), RECORD_KEY, "left_semi").select(*new.columns)
        after = last_arrival(before.unionByName(new), RECORD_KEY)
        changed = summed(counted(before, -1).unionByName(counted(after, 1)))
        write_text(self.spark, f"{self.work}/unsettled", f"{table}\n{batch_id}\n{path}")
        changes.write(changed.where(" or ".join(f"{c} <> 0" for c in COUNTS)), batch_id)
        self._settle()

    def counts(self) -> DataFrame:
        """The counts after all batches. Per table, changes not yet in its stored totals are added to them first."""
        every = empty(self.spark, COUNT_SCHEMA)
        for table in list_children(self.spark, f"{self.work}/changes"):
            changes, totals = self._counts("changes", table), self._counts("totals", table)
            done = totals.latest()
            fresh = [v for v in changes.versions() if done is None or v > done]
            if fresh:
                totals.write(summed(reduce(DataFrame.unionByName, [changes.read(v) for v in fresh], totals.read(done))), fresh[-1])
            every = every.unionByName(totals.read())
        return summed(every).where("rows <> 0")


def mart_of(counts: DataFrame) -> DataFrame:
    """The cross-source mart from the counts of all sources."""

    def own(source: str, column: str):
        return F.when(F.col("source") == source, F.col(column))

    def reported(known: str, value: str):
        return F.when(F.sum(own(CRASHES, known)) == F.sum(own(CRASHES, "rows")), F.sum(own(CRASHES, value)))

    totals = counts.groupBy(*X.KEYS).agg(
        F.sum(own(REQUESTS, "rows")).alias("_c_rows"), F.sum(own(NOISE, "rows")).alias("_n_rows"), F.sum(own(CRASHES, "rows")).alias("_x_rows"),
        reported("injured_known", "injured").alias("_x_injured"), reported("killed_known", "killed").alias("_x_killed"),
        F.max(own(REQUESTS, "loaded_at")).alias("_c311_loaded_at_hwm"), F.max(own(CRASHES, "loaded_at")).alias("_crashes_loaded_at_hwm"),
        F.max(own(NOISE, "loaded_at")).alias("_noise_loaded_at_hwm"))
    frontier = lambda source: counts.select(F.max(own(source, "activity_date"))).scalar()
    return X.with_coverage(totals, frontier(REQUESTS), frontier(CRASHES))


class LiveMart:
    """The mart with its progress, in the folder ``work``; a new object on the same folder goes on from there."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark, self.work, self.path = spark, work, f"{work}/mart"
        self.ledgers = {feed: FeedLedger(spark, f"{work}/{feed}") for feed in FEEDS}

    def take_in(self, data_dir: str, feed: str, table: str, max_files: int | None = None) -> None:
        """Stream in what ``table``, a delivery of ``feed``, holds that isn't taken in yet."""
        specs = {s.name: s for s in load_specs(self.spark, data_dir)}
        apply = lambda batch, batch_id: self.ledgers[feed].apply(standings(batch, specs), table, batch_id)
        run_available(batch_writer(stream_feed(self.spark, data_dir, table, max_files), apply), f"{self.work}/checkpoints/{table}")

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path, X.MART_SCHEMA) if path_exists(self.spark, self.path) else empty(self.spark, X.MART_SCHEMA)

    def publish(self) -> DataFrame:
        """Test the mart and write the date partitions in which it differs from the stored one."""
        work = run_dir(self.spark, "live-mart")
        counts = checkpoint_table(self.spark, reduce(DataFrame.unionByName, [ledger.counts() for ledger in self.ledgers.values()]),
                                  f"{work}/counts", COUNT_SCHEMA)
        mart = checkpoint_table(self.spark, mart_of(counts), f"{work}/mart", X.MART_SCHEMA)
        assert_all_empty(mart_tests(mart), "live cross-source mart ")
        stored = self.read()
        differing = mart.exceptAll(stored).unionByName(stored.exceptAll(mart)).select("activity_date").distinct()
        dates = checkpoint_table(self.spark, differing, f"{work}/dates", T.StructType([X.MART_SCHEMA["activity_date"]]))
        publish_partitions(self.spark, mart.join(dates, "activity_date", "left_semi").select(*X.MART_COLUMNS), self.path, "activity_date")
        # A date that lost its last record gets an empty partition.
        no_rows = empty(self.spark, T.StructType([f for f in X.MART_SCHEMA if f.name != "activity_date"]))
        for left in dates.join(mart, "activity_date", "left_anti").collect():
            no_rows.write.mode("overwrite").parquet(f"{self.path}/activity_date={left.activity_date}")
        return self.read()


def cross_source_live(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream in the first delivery of requests and crashes, publish the mart, then resume with the second one. A later
    call with the same folder ``work`` goes on from what it holds."""
    work = work or run_dir(spark, "cross_source_live")
    for suffix in ("", "_next"):
        mart = LiveMart(spark, work)
        for feed in FEEDS:
            mart.take_in(data_dir, feed, f"{feed}{suffix}")
        mart.publish()
    return mart.read()
