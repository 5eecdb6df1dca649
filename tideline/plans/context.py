"""A load of the feeds: the standard landings and staged views of one data folder.

``Load(spark, data_dir, fetched_before=...)`` stands for what had been fetched up to a point in time:
the first load of a refresh is the feeds' rows fetched before a cutoff, the second load is all rows.
Everything is lazy; a job decides what to materialise.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.plans import landing as L
from tideline.plans import staging as S
from tideline.sources.feeds import FEEDS, SourceSpec, load_specs, read_feed, read_feeds

# Source names the marts are built from, as named in the source configuration.
REQUESTS = "service_requests"
NOISE = "noise_requests"
CRASHES = "crashes"
TRIPS = "trips"


class Load:
    def __init__(self, spark: SparkSession, data_dir: str, fetched_before: dt.datetime | None = None):
        self.spark, self.data_dir, self.fetched_before = spark, data_dir, fetched_before

    def _cut(self, df: DataFrame) -> DataFrame:
        if self.fetched_before is None:
            return df
        return df.where(F.col("fetched_at") < F.lit(self.fetched_before).cast("timestamp_ntz"))

    def feed(self, name: str) -> DataFrame:
        return self._cut(read_feed(self.spark, self.data_dir, name))

    def feeds(self) -> DataFrame:
        return self._cut(read_feeds(self.spark, self.data_dir, FEEDS))

    def source_rows(self, name: str) -> DataFrame:
        """A source's fetched rows, from whichever feed carries them."""
        return self.feeds().where(F.col("source") == name)

    @cached_property
    def specs(self) -> list[SourceSpec]:
        return load_specs(self.spark, self.data_dir)

    def spec(self, name: str) -> SourceSpec:
        for s in self.specs:
            if s.name == name:
                return s
        raise KeyError(f"source {name!r} is not configured")

    # typed service-request landing
    def typed_rows(self) -> DataFrame:
        return L.typed_request_rows(self.feed("request_feed").where(F.col("source") == REQUESTS))

    def typed_landing(self) -> DataFrame:
        return L.land_typed(self.typed_rows())

    # generic landings
    def envelopes(self, names: list[str] | None = None) -> DataFrame:
        specs = self.specs if names is None else [self.spec(n) for n in names]
        rows = self.feeds() if names is None else self.feeds().where(F.col("source").isin(*names))
        return L.accepted_envelopes(rows, specs)

    def generic_landing(self, names: list[str] | None = None) -> DataFrame:
        return L.land_envelopes(self.envelopes(names))

    def landing_of(self, name: str) -> DataFrame:
        return L.source_landing(self.generic_landing([name]), self.spec(name))

    def crash_landing(self) -> DataFrame:
        spec = self.spec(CRASHES)
        env = L.accepted_envelopes(self.feed("crash_feed"), [spec])
        return L.source_landing(L.land_envelopes(env), spec)

    # staging
    def staged_requests(self) -> DataFrame:
        """Staged requests; their payloads are left out before the shuffle."""
        return S.stage_requests(L.land_typed(self.typed_rows(), [c for c in L.TYPED_COLUMNS if c != "raw"]))

    def staged_noise(self) -> DataFrame:
        return S.stage_noise(self.landing_of(NOISE))

    def staged_crashes(self) -> DataFrame:
        return S.stage_crashes(self.crash_landing())

    def staged_trips(self) -> DataFrame:
        return S.stage_trips(self.landing_of(TRIPS))
