"""How service requests move: the history of each one, and the backlog of each borough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions import blank_to_null, canonical_borough
from tideline.operators.landing import last_arrival
from tideline.plans.context import REQUESTS, Load
from tideline.plans.landing import typed_request_rows
from tideline.sources.feeds import read_feeds

#: A change in any of these opens a new row of a request's history.
TRACKED = ("status", "borough", "complaint_type", "closed_at")


def history_of(rows: DataFrame) -> DataFrame:
    """From when to when each request had which tracked values, from its typed rows.

    Revisions take their place by ``updated_at``, however late they were fetched; of a revision fetched
    repeatedly the last arrival counts. Rows without an update time take no part.
    """
    revisions = last_arrival(
        rows.where(F.col("updated_at").isNotNull()).withColumn("borough", blank_to_null(F.col("borough")))
        .withColumnRenamed("closed_date", "closed_at"),
        ["unique_key", "updated_at"], "_arrival", TRACKED)
    in_order = Window.partitionBy("unique_key").orderBy("updated_at")
    values = F.struct(*TRACKED)
    opening = revisions.withColumn("changed", ~values.eqNullSafe(F.lag(values).over(in_order))).where("changed")
    valid_to = F.lead("updated_at").over(in_order)
    return opening.select("unique_key", F.col("updated_at").alias("valid_from"), valid_to.alias("valid_to"),
                          valid_to.isNull().alias("is_current"), *TRACKED)


def request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_of(Load(spark, data_dir).typed_rows())


def backlog_of(staged: DataFrame) -> DataFrame:
    """Per date and borough with a request created or closed: how many were, and how many stayed open, or open
    and overdue, at the day's end.

    Each request adds to the running totals on the day it opens or falls due and takes itself off on the day it
    closes, so the totals need one small row per date and borough, not a join of dates with requests.
    """
    created, closed, due = (F.to_date(c) for c in ("created_at", "closed_at", "due_at"))
    late = F.when(due.isNotNull(), F.greatest(created, due))

    def change(date, opened=0, done=0, waiting=0, overdue=0):
        return F.struct(date.alias("activity_date"), F.lit(opened).alias("opened"), F.lit(done).alias("closed"),
                        F.lit(waiting).alias("waiting"), F.lit(overdue).alias("overdue"))

    changes = F.array(
        change(created, opened=1, waiting=1),
        change(closed, done=1),
        change(F.when(closed.isNotNull(), F.greatest(created, closed)), waiting=-1),
        change(late, overdue=1),
        change(F.when(closed.isNotNull() & late.isNotNull(), F.greatest(late, closed)), overdue=-1),
    )
    daily = (staged.where(F.col("created_at").isNotNull())
             .select(canonical_borough(F.col("borough")).alias("borough"), F.inline(changes))
             .where(F.col("activity_date").isNotNull())
             .groupBy("activity_date", "borough").agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "waiting", "overdue")]))
    so_far = Window.partitionBy("borough").orderBy("activity_date")
    return daily.select(
        "activity_date", "borough", F.col("opened").alias("opened_count"), F.col("closed").alias("closed_count"),
        F.sum("waiting").over(so_far).alias("open_count"), F.sum("overdue").over(so_far).alias("overdue_open_count"),
    ).where("opened_count > 0 or closed_count > 0")


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return backlog_of(Load(spark, data_dir).staged_requests())


def counts_as_known(rows: DataFrame) -> DataFrame:
    """Requests filed and closed per date and borough as known at the end of each load day, from typed rows: a row holds
    from ``known_from`` until the day before ``known_to``.

    A request adds to its date and borough on the load day that brings it there and takes itself off on the one that
    moves it away, so past figures are running sums of small daily changes, not one count per load day.
    """
    standing = F.struct(F.to_date("created_date").alias("complaint_date"), canonical_borough(F.col("borough")).alias("borough"),
                        F.col("closed_date").isNotNull().cast("int").alias("closed"))
    daily = last_arrival(rows.select("unique_key", F.to_date("_loaded_at").alias("known_from"), standing.alias("now"), "_arrival"),
                         ["unique_key", "known_from"], values=["now"])
    moves = daily.withColumn("before", F.lag("now").over(Window.partitionBy("unique_key").orderBy("known_from")))

    def change(standing: str, sign: int):
        at = F.col(standing)
        return F.struct(at["complaint_date"].alias("complaint_date"), at["borough"].alias("borough"), F.lit(sign).alias("filed"),
                        (at["closed"] * sign).alias("closed"))

    changes = (moves.where(~F.col("now").eqNullSafe(F.col("before")))
               .select("known_from", F.inline(F.array(change("now", 1), change("before", -1)))).where(F.col("complaint_date").isNotNull())
               .groupBy("complaint_date", "borough", "known_from").agg(F.sum("filed").alias("filed"), F.sum("closed").alias("closed"))
               .where("filed <> 0 or closed <> 0"))
    so_far = Window.partitionBy("complaint_date", "borough").orderBy("known_from")
    return changes.select("complaint_date", "borough", "known_from", F.lead("known_from").over(so_far).alias("known_to"),
                          F.sum("filed").over(so_far).alias("complaint_count"), F.sum("closed").over(so_far).alias("closed_count"))


def daily_counts_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier reports of daily counts, reproduced from both deliveries of requests."""
    feed = read_feeds(spark, data_dir, ("request_feed", "request_feed_next"))
    return counts_as_known(typed_request_rows(feed.where(F.col("source") == REQUESTS)))
