"""Read one time window of a source straight from a Socrata-style JSON API, in parallel time slices.

A Python Data Source: ``partitions()`` cuts the half-open window into slices, one task each, and every
task pages its slice on the executor with ``$where``/``$order``/``$limit``/``$offset`` until a short
page. The order is the freshness field then the row id, a total order, so paging never repeats or
skips a row even when many rows share a time. There is no page cap; HTTP errors raise.

Register with ``spark.dataSource.register(PagedApiSource)`` and read with
``spark.read.format("paged_json_api").options(...).load()``. Options: ``base_url``, ``dataset_id``,
``freshness_field``, ``start``, ``end`` (ISO times), ``slices`` (default 8), ``page_size`` (default
1000), optional ``where`` (ANDed onto the window) and ``app_token``.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "slice_start timestamp_ntz, page_no int, row_no int, fetched_at timestamp_ntz, payload string"


class TimeSlice(InputPartition):
    def __init__(self, start: dt.datetime, end: dt.datetime):
        self.start, self.end = start, end


def _iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3]


def http_fetch(url: str, params: dict[str, str], app_token: str | None, timeout: float = 60.0) -> list[dict]:
    """One page: GET with query parameters; a non-2xx status raises."""
    req = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}")
    if app_token:
        req.add_header("X-App-Token", app_token)
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return json.loads(resp.read().decode("utf-8"))


class PagedApiReader(DataSourceReader):
    fetch = staticmethod(http_fetch)

    def __init__(self, options: dict[str, str]):
        self.base_url = options.get("base_url", "")
        self.dataset_id = options.get("dataset_id", "")
        self.field = options["freshness_field"]
        self.start = dt.datetime.fromisoformat(options["start"])
        self.end = dt.datetime.fromisoformat(options["end"])
        self.slices = int(options.get("slices", "8"))
        self.page_size = int(options.get("page_size", "1000"))
        self.where = options.get("where")
        self.app_token = options.get("app_token")

    def partitions(self) -> list[TimeSlice]:
        step = (self.end - self.start) / self.slices
        bounds = [self.start + step * i for i in range(self.slices)] + [self.end]
        return [TimeSlice(a, b) for a, b in zip(bounds, bounds[1:]) if a < b]

    def params(self, part: TimeSlice, page: int) -> dict[str, str]:
        where = f"{self.field} >= '{_iso(part.start)}' AND {self.field} < '{_iso(part.end)}'"
        if self.where:
            where = f"{where} AND ({self.where})"
        return {
            "$select": ":*, *",
            "$where": where,
            "$order": f"{self.field}, :id",
            "$limit": str(self.page_size),
            "$offset": str(page * self.page_size),
        }

    def read(self, partition: TimeSlice) -> Iterator[tuple]:
        url = f"{self.base_url.rstrip('/')}/{self.dataset_id}.json"
        page = 0
        while True:
            rows = type(self).fetch(url, self.params(partition, page), self.app_token)
            fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            for i, record in enumerate(rows):
                yield (partition.start, page, i, fetched_at, json.dumps(record))
            if len(rows) < self.page_size:
                return
            page += 1


class PagedApiSource(DataSource):
    reader_class = PagedApiReader

    @classmethod
    def name(cls) -> str:
        return "paged_json_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return self.reader_class(self.options)
