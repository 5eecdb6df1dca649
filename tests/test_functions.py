"""Column functions on small hand-built rows, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from tideline.functions import (
    blank_to_null,
    canonical_borough,
    elapsed_minutes,
    first_present,
    iso_text,
    minutes_between,
    parse_timestamp,
    tolerant_double,
    tolerant_int,
)


def test_timestamp_grammar(spark):
    cases = {
        "2026-05-01T10:00:59.000": dt.datetime(2026, 5, 1, 10, 0, 59),
        "2026-05-01T10:00:59": dt.datetime(2026, 5, 1, 10, 0, 59),
        "2026-05-01T10:00:59.000Z": dt.datetime(2026, 5, 1, 10, 0, 59),
        "2026-05-01T10:00:59+05:00": dt.datetime(2026, 5, 1, 10, 0, 59),
        "2026-05-01 10:00:59": dt.datetime(2026, 5, 1, 10, 0, 59),
        "2026-05-01": dt.datetime(2026, 5, 1),
        "05/01/2026 10:00:59": None,
        "n/a": None,
        "": None,
        "2026-02-30": None,
        "2024": None,
        " 2026-05-01": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_timestamp(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_minutes_are_boundaries_crossed_and_zone_free(spark):
    rows = [
        ("2026-05-01 10:00:59", "2026-05-01 10:01:00", 1),
        ("2026-05-01 10:00:00", "2026-05-01 10:00:59", 0),
        ("2026-05-01 09:00:00", "2026-05-01 08:30:00", -30),
        ("2026-03-08 01:30:00", "2026-03-08 03:30:00", 120),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10", 1),
    ]
    df = spark.createDataFrame(rows, "a string, b string, want int").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"), "want")
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(minutes_between(F.col("a"), F.col("b"))).collect()]
        assert got == [r[2] for r in rows], zone
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    el = df.select(elapsed_minutes(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in el] == [0, 0, -30, 120, 0]


def test_tolerant_numbers(spark):
    df = spark.createDataFrame([("1.0",), ("2.5",), ("1e2",), ("-2.5",), ("n/a",), ("",), ("1_000",), ("Unknown",), (None,)], "t string")
    got = [(r[0], r[1]) for r in df.select(tolerant_int(F.col("t")), tolerant_double(F.col("t"))).collect()]
    assert got == [(1, 1.0), (3, 2.5), (100, 100.0), (-3, -2.5), (None, None), (None, None), (None, None), (None, None), (None, None)]


def test_borough_rules(spark):
    vals = ["BROOKLYN", " BROOKLYN ", "queens", "Queens ", "\tBRONX", "Unspecified", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "b string")
    got = df.select(blank_to_null(F.col("b")), canonical_borough(F.col("b"))).collect()
    assert [r[0] for r in got] == ["BROOKLYN", "BROOKLYN", "queens", "Queens", "\tBRONX", "Unspecified", None, None]
    assert [r[1] for r in got] == ["BROOKLYN", "BROOKLYN", "QUEENS", "QUEENS", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_first_present_and_iso(spark):
    df = spark.createDataFrame([("", "x"), (None, "y"), ("z", "w")], "a string, b string")
    assert [r[0] for r in df.select(first_present(F.col("a"), F.col("b"))).collect()] == ["x", "y", "z"]
    ts = spark.createDataFrame([("2026-05-01 10:00:59",), ("2026-05-01 10:00:59.5",)], "t string").select(
        iso_text(F.col("t").cast("timestamp_ntz")))
    assert [r[0] for r in ts.collect()] == ["2026-05-01T10:00:59", "2026-05-01T10:00:59.500000"]
