"""The paged API reader against saved pages served by a stand-in fetch function (no network).
The records are made up for the test."""

import datetime as dt
import json

from tideline.sources.json_api import PagedApiReader, PagedApiSource

START = dt.datetime(2026, 5, 1)


def saved_records(n):
    # Many records share a time, so only the (time, id) order keeps pages disjoint.
    return [{":id": f"r{i:06d}", "t": (START + dt.timedelta(minutes=(i % 500))).strftime("%Y-%m-%dT%H:%M:%S.000")}
            for i in range(n)]


def make_source(records, page_size):
    def fetch(url, params, token):
        where = params["$where"]
        lo = where.split("'")[1]
        hi = where.split("'")[3]
        rows = sorted((r for r in records if lo <= r["t"] < hi), key=lambda r: (r["t"], r[":id"]))
        off, lim = int(params["$offset"]), int(params["$limit"])
        return rows[off: off + lim]

    class Reader(PagedApiReader):
        pass

    Reader.fetch = staticmethod(fetch)

    class Source(PagedApiSource):
        reader_class = Reader

        @classmethod
        def name(cls):
            return f"saved_pages_{page_size}_{len(records)}"

    return Source


def test_every_row_exactly_once(spark):
    for n, size in ((0, 1000), (999, 1000), (1000, 1000), (2501, 100)):
        records = saved_records(n)
        src = make_source(records, size)
        spark.dataSource.register(src)
        df = (spark.read.format(src.name()).option("freshness_field", "t").option("start", START.isoformat())
              .option("end", (START + dt.timedelta(days=1)).isoformat()).option("slices", "4")
              .option("page_size", str(size)).load())
        ids = [json.loads(r["payload"])[":id"] for r in df.collect()]
        assert sorted(ids) == sorted(r[":id"] for r in records), n
