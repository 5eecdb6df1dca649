"""Staging: typed, cleaned views over the landings. Staging stays lazy; it is never written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions import (
    blank_to_null,
    canonical_borough,
    json_fields,
    parse_timestamp,
    tolerant_double,
    tolerant_int,
)

STAGED_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("unique_key", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("closed_at", T.TimestampNTZType()),
        T.StructField("due_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("complaint_type", T.StringType()),
        T.StructField("descriptor", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("resolution_description", T.StringType()),
        T.StructField("complaint_date", T.DateType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
    ]
)

STAGED_CRASH_SCHEMA = T.StructType(
    [
        T.StructField("collision_id", T.StringType()),
        T.StructField("crash_at", T.TimestampNTZType()),
        T.StructField("borough", T.StringType()),
        T.StructField("persons_injured", T.IntegerType()),
        T.StructField("persons_killed", T.IntegerType()),
        T.StructField("crash_date", T.DateType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
    ]
)


def stage_requests(landing: DataFrame) -> DataFrame:
    """Rename the typed landing's times, clean the borough (trim spaces and no-break spaces; empty is
    NULL; case, tabs and 'Unspecified' kept) and derive the complaint date."""
    return landing.select(
        "unique_key",
        F.col("created_date").alias("created_at"),
        F.col("closed_date").alias("closed_at"),
        F.col("due_date").alias("due_at"),
        "updated_at",
        "complaint_type",
        "descriptor",
        blank_to_null(F.col("borough")).alias("borough"),
        "status",
        "resolution_description",
        F.to_date("created_date").alias("complaint_date"),
        "_loaded_at",
    )


_NOISE_FIELDS = ("created_date", "closed_date", "due_date", "complaint_type", "descriptor", "status",
                 "resolution_description", "borough")


def stage_noise(landing: DataFrame) -> DataFrame:
    """The noise landing (unique_key, freshness_at, raw, _loaded_at) read from its payloads into the
    same staged columns as service requests; the update time is the landing's freshness time."""
    j = F.col("j")
    parsed = landing.select("unique_key", "freshness_at", "_loaded_at", json_fields(F.col("raw"), _NOISE_FIELDS).alias("j"))
    created = parse_timestamp(j["created_date"])
    return parsed.select(
        "unique_key",
        created.alias("created_at"),
        parse_timestamp(j["closed_date"]).alias("closed_at"),
        parse_timestamp(j["due_date"]).alias("due_at"),
        F.col("freshness_at").alias("updated_at"),
        j["complaint_type"].alias("complaint_type"),
        j["descriptor"].alias("descriptor"),
        blank_to_null(j["borough"]).alias("borough"),
        j["status"].alias("status"),
        j["resolution_description"].alias("resolution_description"),
        F.to_date(created).alias("complaint_date"),
        "_loaded_at",
    )


_CRASH_FIELDS = ("crash_date", "borough", "number_of_persons_injured", "number_of_persons_killed")


def stage_crashes(landing: DataFrame) -> DataFrame:
    """The crash landing (collision_id, freshness_at, raw, _loaded_at) typed: crash time and date, a
    canonical borough ('Unknown' for anything else), injured and killed read tolerantly."""
    j = F.col("j")
    parsed = landing.select("collision_id", "_loaded_at", json_fields(F.col("raw"), _CRASH_FIELDS).alias("j"))
    crash_at = parse_timestamp(j["crash_date"])
    return parsed.select(
        "collision_id",
        crash_at.alias("crash_at"),
        canonical_borough(j["borough"]).alias("borough"),
        tolerant_int(j["number_of_persons_injured"]).alias("persons_injured"),
        tolerant_int(j["number_of_persons_killed"]).alias("persons_killed"),
        F.to_date(crash_at).alias("crash_date"),
        "_loaded_at",
    )


_TRIP_FIELDS = ("tpep_dropoff_datetime", "passenger_count", "trip_distance", "fare_amount", "total_amount")


def stage_trips(landing: DataFrame) -> DataFrame:
    """The trips landing (trip_id, freshness_at, raw, _loaded_at) typed; pickup is the freshness time."""
    j = F.col("j")
    parsed = landing.select("trip_id", "freshness_at", json_fields(F.col("raw"), _TRIP_FIELDS).alias("j"))
    return parsed.select(
        "trip_id",
        F.col("freshness_at").alias("pickup_at"),
        parse_timestamp(j["tpep_dropoff_datetime"]).alias("dropoff_at"),
        tolerant_int(j["passenger_count"]).alias("passenger_count"),
        tolerant_double(j["trip_distance"]).alias("trip_distance"),
        tolerant_double(j["fare_amount"]).alias("fare_amount"),
        tolerant_double(j["total_amount"]).alias("total_amount"),
        F.to_date("freshness_at").alias("trip_date"),
    )
