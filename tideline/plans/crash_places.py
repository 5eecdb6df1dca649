"""Boroughs for crashes that were reported without one, taken from the nearest service request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import canonical_borough, json_fields, tolerant_double
from tideline.functions.text import UNKNOWN_BOROUGH
from tideline.operators.landing import last_arrival
from tideline.operators.nearest import nearest_within, usable_place
from tideline.plans.context import Load

PLACE = ("latitude", "longitude")


def _place(payload: Column) -> list[Column]:
    fields = json_fields(payload, PLACE)
    return [tolerant_double(fields[c]).alias(c) for c in PLACE]


def known_places(rows: DataFrame) -> DataFrame:
    """Each spot where requests with a known borough were filed: its smallest request key and that request's borough."""
    usable = usable_place(*map(F.col, PLACE)) & (F.col("borough") != UNKNOWN_BOROUGH)
    latest = last_arrival(rows.select("unique_key", canonical_borough(F.col("borough")).alias("borough"), *_place(F.col("raw")), "_arrival"),
                          ["unique_key"], values=["borough", *PLACE])
    return latest.where(usable).groupBy(*PLACE).agg(F.min(F.struct("unique_key", "borough")).alias("first")).select(
        *PLACE, F.col("first.unique_key").alias("nearest_key"), F.col("first.borough").alias("nearby"))


def locate_crashes(spark: SparkSession, data_dir: str, radius_m: float = 1000.0) -> DataFrame:
    """Every crash with its reported borough, else that of the nearest request within ``radius_m``, else 'Unknown'."""
    load = Load(spark, data_dir)
    borough = canonical_borough(json_fields(F.col("raw"), ["borough"])["borough"])
    crashes = load.crash_landing().select("collision_id", borough.alias("reported"), *_place(F.col("raw")))
    lost = F.col("reported") == UNKNOWN_BOROUGH
    nearest = nearest_within(crashes.where(lost & usable_place(*map(F.col, PLACE))), known_places(load.typed_rows()), "nearest_key", radius_m)
    # Crashes with a reported borough look for no spot, wherever they happened.
    asked = [F.when(lost, F.col(c)).alias(c) for c in PLACE]
    return crashes.select("collision_id", "reported", *asked).join(nearest, list(PLACE), "left").select(
        "collision_id", F.when(lost, F.coalesce("nearby", F.lit(UNKNOWN_BOROUGH))).otherwise(F.col("reported")).alias("borough"),
        F.when(~lost, "reported").when(F.col("nearby").isNotNull(), "nearby").otherwise("none").alias("borough_source"),
        "nearest_key", "distance_m")
