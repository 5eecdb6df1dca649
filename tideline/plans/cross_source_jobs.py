"""Jobs for the cross-source daily mart: rollups, frontiers, spine and coverage, build, the
change-driven refresh and the checks that prove it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.text import BOROUGHS, UNKNOWN_BOROUGH
from tideline.operators.checks import (
    assert_all_empty,
    check_accepted_values,
    check_not_null,
    check_rules,
    check_unique_combination,
)
from tideline.operators.merge import changes_by_part, replace_by_key, snapshot_diff
from tideline.operators.paging import top_rows
from tideline.plans import cross_source as X
from tideline.plans import landing as L
from tideline.plans import staging as S
from tideline.plans.context import CRASHES, NOISE, REQUESTS, Load
from tideline.storage import VersionedTable, checkpoint_table, publish_partitions, read_table, run_dir

SECOND_LOAD_FROM = dt.datetime(2026, 4, 15)


def inputs_of(load: Load) -> X.Inputs:
    return X.Inputs(load.staged_requests(), load.staged_noise(), load.staged_crashes())


def source_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.source_daily(inputs_of(Load(spark, data_dir)))


def crash_severity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.crash_severity_daily(Load(spark, data_dir).staged_crashes())


def publication_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.publication_frontier(inputs_of(Load(spark, data_dir)), spark)


def key_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.source_daily(inputs_of(Load(spark, data_dir))).select(*X.KEYS).distinct()


def spine_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.spine_coverage(inputs_of(Load(spark, data_dir)))


# ----- build and data tests --------------------------------------------------------------------------


def mart_tests(mart: DataFrame) -> dict[str, DataFrame]:
    """The mart's declared data tests, each as a frame of violations."""
    tests = {
        "grain": check_unique_combination(mart, X.KEYS),
        "borough_accepted": check_accepted_values(mart, "borough", BOROUGHS + (UNKNOWN_BOROUGH,)),
        "row_rules": check_rules(mart, X.KEYS, X.rule_predicates()),
    }
    for c in ("activity_date", "borough", "c311_covered", "crashes_covered", "noise_covered"):
        tests[f"not_null_{c}"] = check_not_null(mart, c)
    return tests


def publish_mart(spark: SparkSession, mart: DataFrame, path: str) -> DataFrame:
    """Run the mart's data tests on a staged copy, then publish it into the date-partitioned mart table; a
    failing test leaves the stored mart as it was."""
    staged = checkpoint_table(spark, mart, run_dir(spark, "staged_cross_source_daily"), X.MART_SCHEMA)
    assert_all_empty(mart_tests(staged), "cross_source_daily ")
    publish_partitions(spark, staged, path, "activity_date")
    return read_table(spark, path, X.MART_SCHEMA)


def cross_source_daily_build(spark: SparkSession, data_dir: str) -> DataFrame:
    rd = run_dir(spark, "cross_source_daily_build")
    return publish_mart(spark, X.cross_source_daily(inputs_of(Load(spark, data_dir))), f"{rd}/mart")


# ----- two loads and the change-driven refresh --------------------------------------------------------


class TwoLoads:
    """A first load (rows fetched before ``SECOND_LOAD_FROM``) landed and built into a stored mart, then
    a second load upserted into the same landings. Landings are versioned tables."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str):
        self.spark = spark
        self.rd = run_dir(spark, job)
        first = Load(spark, data_dir, fetched_before=SECOND_LOAD_FROM)
        everything = Load(spark, data_dir)
        self.everything = everything
        later = F.col("fetched_at") >= F.lit(SECOND_LOAD_FROM).cast("timestamp_ntz")
        noise_spec, crash_spec = everything.spec(NOISE), everything.spec(CRASHES)

        typed = VersionedTable(spark, f"{self.rd}/landing_requests", L.TYPED_LANDING_SCHEMA)
        noise = VersionedTable(spark, f"{self.rd}/landing_noise", L.ENVELOPE_SCHEMA)
        crash = VersionedTable(spark, f"{self.rd}/landing_crashes", L.ENVELOPE_SCHEMA)
        t1 = typed.write(first.typed_landing(), 1)
        n1 = noise.write(first.generic_landing([NOISE]), 1)
        x1 = crash.write(L.land_envelopes(L.accepted_envelopes(first.feed("crash_feed"), [crash_spec])), 1)
        self.inputs1 = self._inputs(t1, n1, x1, noise_spec, crash_spec)

        self.mart_path = f"{self.rd}/mart"
        self.m1 = checkpoint_table(spark, X.cross_source_daily(self.inputs1), f"{self.rd}/m1", X.MART_SCHEMA)
        publish_mart(spark, self.m1, self.mart_path)

        new_requests = L.typed_request_rows(everything.feed("request_feed").where((F.col("source") == REQUESTS) & later))
        new_noise = L.accepted_envelopes(everything.feeds().where((F.col("source") == NOISE) & later), [noise_spec])
        new_crashes = L.accepted_envelopes(everything.feed("crash_feed").where(later), [crash_spec])
        t2 = typed.write(L.upsert_typed(t1, new_requests), 2)
        n2 = noise.write(L.upsert_envelopes(n1, new_noise), 2)
        x2 = crash.write(L.upsert_envelopes(x1, new_crashes), 2)
        self.inputs2 = self._inputs(t2, n2, x2, noise_spec, crash_spec)
        self.staged_crashes1 = S.stage_crashes(L.source_landing(x1, crash_spec))
        self.staged_crashes2 = S.stage_crashes(L.source_landing(x2, crash_spec))

    @staticmethod
    def _inputs(typed, noise, crash, noise_spec, crash_spec) -> X.Inputs:
        return X.Inputs(
            S.stage_requests(typed),
            S.stage_noise(L.source_landing(noise, noise_spec)),
            S.stage_crashes(L.source_landing(crash, crash_spec)),
        )

    def rebuild(self) -> DataFrame:
        """The mart built from scratch over the second load."""
        return X.cross_source_daily(self.inputs2)

    def refresh(self) -> DataFrame:
        return refresh_changed(self.spark, self.inputs2, self.mart_path, f"{self.rd}/refresh")


def refresh_changed(spark: SparkSession, inputs: X.Inputs, mart_path: str, work: str) -> DataFrame:
    """Change-driven refresh of the stored cross-source mart: recompute only keys touched by rows
    loaded since each source's own stored watermark, or whose coverage advanced; replace them
    (delete, then insert) rewriting only their date partitions."""
    stored = read_table(spark, mart_path, X.MART_SCHEMA)
    keys = X.refresh_keys(inputs, stored)
    delta = checkpoint_table(spark, X.cross_source_daily(inputs, keys), f"{work}/delta", X.MART_SCHEMA)
    current = stored.join(delta.select("activity_date").distinct(), "activity_date", "left_semi")
    replaced = checkpoint_table(spark, replace_by_key(current, delta, X.KEYS), f"{work}/replaced",
                                X.MART_SCHEMA, "activity_date")
    return publish_mart(spark, replaced, mart_path)


def cross_source_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return TwoLoads(spark, data_dir, "cross_source_daily_refresh").refresh()


def touched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TwoLoads(spark, data_dir, "touched_keys")
    return X.touched_keys(t.inputs2, t.m1)


def coverage_advanced_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TwoLoads(spark, data_dir, "coverage_advanced_keys")
    return X.coverage_advanced_keys(t.inputs2, t.m1)


def snapshot_diff_of_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the mart rebuilt over the second load differs from the first, ignoring load watermarks."""
    t = TwoLoads(spark, data_dir, "snapshot_diff")
    hwm = [c for c in X.MART_COLUMNS if c.endswith("_hwm")]
    return snapshot_diff(t.m1, t.rebuild(), ignore=hwm)


def mart_changes_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date that a refresh changed: how many mart rows it took away and how many it added, ignoring load watermarks."""
    t = TwoLoads(spark, data_dir, "mart_changes_by_date")
    columns = [c for c in X.MART_COLUMNS if not c.endswith("_hwm")]
    return changes_by_part(t.m1.select(*columns), t.refresh().select(*columns), "activity_date")


def moved_crash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes whose date or canonical borough changed between the first and the second load."""
    first = Load(spark, data_dir, fetched_before=SECOND_LOAD_FROM).staged_crashes()
    second = Load(spark, data_dir).staged_crashes()
    a, b = first.alias("a"), second.alias("b")
    j = a.join(b, F.col("a.collision_id") == F.col("b.collision_id"))
    moved = ~(F.col("a.crash_date").eqNullSafe(F.col("b.crash_date")) & F.col("a.borough").eqNullSafe(F.col("b.borough")))
    return j.where(moved).select(
        F.col("a.collision_id").alias("collision_id"),
        F.col("a.crash_date").alias("old_date"),
        F.col("a.borough").alias("old_borough"),
        F.col("b.crash_date").alias("new_date"),
        F.col("b.borough").alias("new_borough"),
    )


# ----- checks on the refreshed mart --------------------------------------------------------------------


def _refreshed(spark: SparkSession, data_dir: str, job: str):
    t = TwoLoads(spark, data_dir, job)
    return t, t.refresh()


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    _, mart = _refreshed(spark, data_dir, "grain_violations")
    return X.grain_violations(mart)


def cross_source_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    _, mart = _refreshed(spark, data_dir, "cross_source_rule_violations")
    return check_rules(mart, X.KEYS, X.rule_predicates())


def severity_rederived(spark: SparkSession, data_dir: str) -> DataFrame:
    t, mart = _refreshed(spark, data_dir, "severity_rederived")
    return wrong_severities(mart, t.staged_crashes2)


def wrong_severities(mart: DataFrame, staged_crashes: DataFrame) -> DataFrame:
    """Covered keys whose injured or killed totals differ from a re-derivation from staged crashes."""
    expected = X.crash_severity_daily(staged_crashes).select(
        F.col("crash_date").alias("activity_date"), "borough", F.col("crash_count").alias("e_crashes"),
        F.col("persons_injured").alias("e_injured"), F.col("persons_killed").alias("e_killed"),
    )
    j = mart.where("crashes_covered").join(expected, X.KEYS, "left")
    has = F.col("e_crashes").isNotNull()
    exp_inj = F.when(has, F.col("e_injured")).otherwise(F.lit(0).cast("long"))
    exp_kil = F.when(has, F.col("e_killed")).otherwise(F.lit(0).cast("long"))
    out = j.select(
        *X.KEYS,
        F.col("persons_injured").alias("mart_injured"), exp_inj.alias("expected_injured"),
        F.col("persons_killed").alias("mart_killed"), exp_kil.alias("expected_killed"),
    )
    return out.where(
        ~(F.col("mart_injured").eqNullSafe(F.col("expected_injured")) & F.col("mart_killed").eqNullSafe(F.col("expected_killed")))
    )


def _per_source(mart: DataFrame) -> DataFrame:
    """The mart unpivoted to one row per (key, source) with count, flag and, for crashes, severities."""
    parts = []
    for s in X.SOURCES:
        count, flag, _ = X.SOURCE_COLUMNS[s]
        sev = (F.col("persons_injured").isNotNull() | F.col("persons_killed").isNotNull()) if s == "crashes" else F.lit(False)
        parts.append(mart.select(*X.KEYS, F.lit(s).alias("source"), F.col(count).alias("mart_count"),
                                 F.col(flag).alias("covered"), sev.alias("severity_present")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t, mart = _refreshed(spark, data_dir, "reconcile_counts")
    return unreconciled_counts(mart, t.inputs2)


def unreconciled_counts(mart: DataFrame, inputs: X.Inputs) -> DataFrame:
    """Per mart key and source: a covered count must equal the standalone staged count (0 if none);
    an uncovered one must be NULL. Every key is checked."""
    standalone = X.source_daily(inputs).select("source", *X.KEYS, F.col("rows").alias("standalone_count"))
    j = _per_source(mart).join(standalone, ["source", *X.KEYS], "left")
    ok = F.when(
        F.col("covered"), F.col("mart_count").eqNullSafe(F.coalesce(F.col("standalone_count"), F.lit(0).cast("long")))
    ).otherwise(F.col("mart_count").isNull())
    return j.where(~ok).select(*X.KEYS, "source", "mart_count", "standalone_count", "covered")


def frontier_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t, mart = _refreshed(spark, data_dir, "frontier_violations")
    return shown_past_frontier(mart, t.inputs2)


def shown_past_frontier(mart: DataFrame, inputs: X.Inputs) -> DataFrame:
    """Mart rows past a source's frontier that are not shown as unpublished."""
    frontier = F.when(F.col("source") == "crashes", inputs.frontier("crashes")).when(
        F.col("source") == "noise", inputs.frontier("noise")).otherwise(inputs.frontier("requests"))
    rows = _per_source(mart)
    past = F.coalesce(F.col("activity_date") > frontier, F.lit(True))
    shown = F.col("covered") | F.col("mart_count").isNotNull() | F.col("severity_present")
    return rows.where(past & shown).select(*X.KEYS, "source")


def latest_mart_rows(spark: SparkSession, data_dir: str, n: int = 25, exclude: str | None = UNKNOWN_BOROUGH) -> DataFrame:
    """The newest ``n`` mart rows for a quick look, optionally without one borough."""
    mart = X.cross_source_daily(inputs_of(Load(spark, data_dir)))
    if exclude is not None:
        mart = mart.where(F.col("borough") != F.lit(exclude))
    ranked = top_rows(mart, [F.col("activity_date").desc(), F.col("borough").asc()], n)
    return ranked.select("rank", "activity_date", "borough", "complaint_count", "crash_count", "crashes_covered", "noise_count")
