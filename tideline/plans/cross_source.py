"""The cross-source daily mart: complaints, crashes and noise per activity date and canonical borough.

Each source is rolled up on its own first (aggregate before join), then the rollups are left-joined
to the spine of observed keys. A source *covers* a date when the date is on or before the source's
publication frontier (its latest event date; noise borrows the complaints frontier because it is a
filtered subset of the same dataset). Uncovered metrics are NULL, covered ones with no rows are 0, so
"not published yet" is never confused with "nothing happened".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions import canonical_borough, safe_ratio
from tideline.operators.aggregates import sum_all_or_null
from tideline.operators.coverage import covered, covered_metric, key_spine, spine_join
from tideline.operators.merge import null_safe_on, semi_by_key

KEYS = ["activity_date", "borough"]
SOURCES = ("requests", "crashes", "noise")
FLOOR_TS = dt.datetime(1900, 1, 1)

MART_SCHEMA = T.StructType(
    [
        T.StructField("activity_date", T.DateType()),
        T.StructField("borough", T.StringType()),
        T.StructField("complaint_count", T.LongType()),
        T.StructField("c311_covered", T.BooleanType()),
        T.StructField("crash_count", T.LongType()),
        T.StructField("persons_injured", T.LongType()),
        T.StructField("persons_killed", T.LongType()),
        T.StructField("crashes_covered", T.BooleanType()),
        T.StructField("noise_count", T.LongType()),
        T.StructField("noise_covered", T.BooleanType()),
        T.StructField("complaints_per_crash", T.DoubleType()),
        T.StructField("complaints_per_person_injured", T.DoubleType()),
        T.StructField("_c311_loaded_at_hwm", T.TimestampNTZType()),
        T.StructField("_crashes_loaded_at_hwm", T.TimestampNTZType()),
        T.StructField("_noise_loaded_at_hwm", T.TimestampNTZType()),
    ]
)
MART_COLUMNS = MART_SCHEMA.fieldNames()

# Which mart columns belong to which source: (count, covered flag, load watermark).
SOURCE_COLUMNS = {
    "requests": ("complaint_count", "c311_covered", "_c311_loaded_at_hwm"),
    "crashes": ("crash_count", "crashes_covered", "_crashes_loaded_at_hwm"),
    "noise": ("noise_count", "noise_covered", "_noise_loaded_at_hwm"),
}


def _crash_shape(crashes: DataFrame) -> DataFrame:
    return crashes.select(F.col("crash_date").alias("activity_date"), "borough", "persons_injured", "persons_killed", "_loaded_at")


class Inputs:
    """The three staged sources in mart shape: activity_date, canonical borough, load time (and, for
    crashes, injured and killed)."""

    def __init__(self, requests: DataFrame, noise: DataFrame, crashes: DataFrame):
        self.requests = requests.select(
            F.col("complaint_date").alias("activity_date"), canonical_borough(F.col("borough")).alias("borough"), "_loaded_at"
        )
        self.noise = noise.select(
            F.col("complaint_date").alias("activity_date"), canonical_borough(F.col("borough")).alias("borough"), "_loaded_at"
        )
        self.crashes = _crash_shape(crashes)

    def frame(self, source: str) -> DataFrame:
        return {"requests": self.requests, "crashes": self.crashes, "noise": self.noise}[source]

    def frontier(self, source: str) -> Column:
        """The source's latest event date as a scalar subquery (noise borrows the requests frontier)."""
        own = "requests" if source == "noise" else source
        return self.frame(own).select(F.max("activity_date")).scalar()

    def own_latest(self, source: str) -> Column:
        return self.frame(source).select(F.max("activity_date")).scalar()


def rollup(df: DataFrame) -> DataFrame:
    """Per (activity_date, borough) with a date: rows and latest load time."""
    return df.where(F.col("activity_date").isNotNull()).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_loaded_at").alias("loaded_at_max")
    )


def crash_rollup(df: DataFrame) -> DataFrame:
    """Per crash date and borough: crashes, all-or-null injured and killed totals, latest load time."""
    return df.where(F.col("activity_date").isNotNull()).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        sum_all_or_null(F.col("persons_injured")).alias("persons_injured"),
        sum_all_or_null(F.col("persons_killed")).alias("persons_killed"),
        F.max("_loaded_at").alias("loaded_at_max"),
    )


def source_daily(inputs: Inputs) -> DataFrame:
    """Per source, date and canonical borough: staged rows and latest load time."""
    parts = [rollup(inputs.frame(s)).select(F.lit(s).alias("source"), *KEYS, "rows", "loaded_at_max") for s in SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def crash_severity_daily(crashes_staged: DataFrame) -> DataFrame:
    """Per crash date and borough: crashes, and injured and killed totals only where every crash
    reports the field (a reported 0 is a value)."""
    r = crash_rollup(_crash_shape(crashes_staged))
    return r.select(
        F.col("activity_date").alias("crash_date"), "borough", F.col("rows").alias("crash_count"),
        "persons_injured", "persons_killed", "loaded_at_max",
    )


def publication_frontier(inputs: Inputs, spark) -> DataFrame:
    """One row per source: its own latest date and the frontier it is judged by."""
    rows = [
        (s, inputs.own_latest(s), inputs.frontier(s)) for s in SOURCES
    ]
    base = spark.range(1)
    parts = [base.select(F.lit(s).alias("source"), own.alias("own_latest_date"), fr.alias("frontier")) for s, own, fr in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spine_coverage(inputs: Inputs) -> DataFrame:
    """Every observed key with each source's raw daily rows (NULL when none) and coverage flag."""
    rolls = {s: rollup(inputs.frame(s)) for s in SOURCES}
    spine = key_spine(list(rolls.values()), KEYS)
    named = [rolls[s].select(*KEYS, F.col("rows").alias(f"{n}_rows"))
             for s, n in (("requests", "requests"), ("noise", "noise"), ("crashes", "crash"))]
    joined = spine_join(spine, named, KEYS)
    d = F.col("activity_date")
    return joined.select(
        *KEYS, "requests_rows", "noise_rows", "crash_rows",
        covered(d, inputs.frontier("requests")).alias("requests_covered"),
        covered(d, inputs.frontier("noise")).alias("noise_covered"),
        covered(d, inputs.frontier("crashes")).alias("crashes_covered"),
    )


def with_coverage(totals: DataFrame, requests_frontier: Column, crashes_frontier: Column) -> DataFrame:
    """The mart's columns from each key's totals (``_c_rows``, ``_n_rows``, ``_x_rows``, ``_x_injured``, ``_x_killed``
    and the load watermarks; NULL where a source has no row) and the dates up to which the sources have published."""
    d = F.col("activity_date")
    c_cov, x_cov = covered(d, requests_frontier), covered(d, crashes_frontier)
    n_cov = c_cov
    has_x = F.col("_x_rows").isNotNull()
    out = totals.select(
        *KEYS,
        covered_metric(F.col("_c_rows"), F.col("_c_rows").isNotNull(), c_cov).alias("complaint_count"),
        c_cov.alias("c311_covered"),
        covered_metric(F.col("_x_rows"), has_x, x_cov).alias("crash_count"),
        covered_metric(F.col("_x_injured"), has_x, x_cov).alias("persons_injured"),
        covered_metric(F.col("_x_killed"), has_x, x_cov).alias("persons_killed"),
        x_cov.alias("crashes_covered"),
        covered_metric(F.col("_n_rows"), F.col("_n_rows").isNotNull(), n_cov).alias("noise_count"),
        n_cov.alias("noise_covered"),
        "_c311_loaded_at_hwm",
        "_crashes_loaded_at_hwm",
        "_noise_loaded_at_hwm",
    )
    return out.select(
        *KEYS, "complaint_count", "c311_covered", "crash_count", "persons_injured", "persons_killed",
        "crashes_covered", "noise_count", "noise_covered",
        safe_ratio(F.col("complaint_count"), F.col("crash_count")).alias("complaints_per_crash"),
        safe_ratio(F.col("complaint_count"), F.col("persons_injured")).alias("complaints_per_person_injured"),
        "_c311_loaded_at_hwm", "_crashes_loaded_at_hwm", "_noise_loaded_at_hwm",
    )


def cross_source_daily(inputs: Inputs, keys: DataFrame | None = None) -> DataFrame:
    """The mart, one row per observed (activity_date, borough).

    With ``keys``, only those keys are computed: each source's rows are semi-joined to the keys
    before aggregation, while the frontiers still come from the unfiltered sources.
    """

    def src(name: str) -> DataFrame:
        f = inputs.frame(name)
        return f if keys is None else semi_by_key(f, keys, KEYS)

    c = rollup(src("requests")).select(*KEYS, F.col("rows").alias("_c_rows"), F.col("loaded_at_max").alias("_c311_loaded_at_hwm"))
    n = rollup(src("noise")).select(*KEYS, F.col("rows").alias("_n_rows"), F.col("loaded_at_max").alias("_noise_loaded_at_hwm"))
    x = crash_rollup(src("crashes")).select(
        *KEYS,
        F.col("rows").alias("_x_rows"),
        F.col("persons_injured").alias("_x_injured"),
        F.col("persons_killed").alias("_x_killed"),
        F.col("loaded_at_max").alias("_crashes_loaded_at_hwm"),
    )
    spine = key_spine([c, n, x], KEYS)
    j = spine_join(spine, [c, n, x], KEYS)
    return with_coverage(j, inputs.frontier("requests"), inputs.frontier("crashes"))


def stored_watermark(stored: DataFrame, source: str) -> Column:
    """The stored mart's latest load watermark of one source (1900-01-01 if none), as a scalar."""
    col = SOURCE_COLUMNS[source][2]
    return stored.select(F.coalesce(F.max(col), F.lit(FLOOR_TS).cast("timestamp_ntz"))).scalar()


def touched_keys(inputs: Inputs, stored: DataFrame) -> DataFrame:
    """Keys holding a row loaded at or after that same source's stored watermark (per source, never
    one shared watermark), with a flag per source. The comparison is inclusive."""
    parts = []
    for s in SOURCES:
        w = stored_watermark(stored, s)
        f = inputs.frame(s)
        parts.append(
            f.where(F.col("activity_date").isNotNull() & (F.col("_loaded_at") >= w))
            .select(*KEYS, F.lit(s).alias("_src"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy(*KEYS).agg(*[F.max(F.col("_src") == F.lit(s)).alias(f"by_{s}") for s in SOURCES])


def coverage_advanced_keys(inputs: Inputs, stored: DataFrame) -> DataFrame:
    """Stored keys marked uncovered for a source whose frontier now reaches their date."""
    d = F.col("activity_date")
    cond = None
    for s in SOURCES:
        flag = SOURCE_COLUMNS[s][1]
        c = (~F.col(flag)) & F.coalesce(d <= inputs.frontier(s), F.lit(False))
        cond = c if cond is None else cond | c
    return stored.where(cond).select(*KEYS)


def refresh_keys(inputs: Inputs, stored: DataFrame) -> DataFrame:
    """Keys a change-driven refresh recomputes: touched by new rows, or with advanced coverage."""
    return touched_keys(inputs, stored).select(*KEYS).unionByName(coverage_advanced_keys(inputs, stored)).distinct()


# ----- checks on a stored or refreshed mart -------------------------------------------------------


def grain_violations(mart: DataFrame) -> DataFrame:
    return mart.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def rule_predicates() -> dict[str, Column]:
    """The mart's row rules, by name."""
    c = F.col

    def null_iff(count: str, flag: str) -> Column:
        return c(count).isNull() == ~c(flag)

    def ratio_rule(ratio: str, den: str) -> Column:
        unusable = c("complaint_count").isNull() | c(den).isNull() | (c(den) == 0)
        return c(ratio).isNull() == unusable

    non_negative = (
        (~c("c311_covered") | (c("complaint_count") >= 0))
        & (~c("noise_covered") | (c("noise_count") >= 0))
        & (~c("crashes_covered") | ((c("crash_count") >= 0)
                                   & F.coalesce(c("persons_injured") >= 0, F.lit(True))
                                   & F.coalesce(c("persons_killed") >= 0, F.lit(True))))
    )
    return {
        "count_null_iff_uncovered_c311": null_iff("complaint_count", "c311_covered"),
        "count_null_iff_uncovered_crashes": null_iff("crash_count", "crashes_covered"),
        "count_null_iff_uncovered_noise": null_iff("noise_count", "noise_covered"),
        "non_negative": non_negative,
        "ratio_per_crash": ratio_rule("complaints_per_crash", "crash_count"),
        "ratio_per_injured": ratio_rule("complaints_per_person_injured", "persons_injured"),
        "flags_not_null": c("c311_covered").isNotNull() & c("crashes_covered").isNotNull() & c("noise_covered").isNotNull(),
    }
