"""Write small feed folders for tests: the same tables and schemas the jobs read."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

FEED = pa.schema([("run_id", pa.int64()), ("source", pa.string()), ("interval_start", pa.timestamp("us")),
                  ("interval_end", pa.timestamp("us")), ("page_no", pa.int32()), ("row_no", pa.int32()),
                  ("fetched_at", pa.timestamp("us")), ("payload", pa.string())])
SPECS = pa.schema([("name", pa.string()), ("dataset_id", pa.string()), ("primary_key", pa.string()),
                   ("freshness_field", pa.string()), ("asset", pa.string()), ("schedule", pa.string()),
                   ("where_filter", pa.string()), ("soft_fail", pa.bool_()), ("expected_lag_days", pa.int32())])
ATTEMPTS = pa.schema([("dag_id", pa.string()), ("task_id", pa.string()), ("run_id", pa.string()),
                      ("try_number", pa.int32()), ("max_tries", pa.int32()), ("data_interval_start", pa.timestamp("us")),
                      ("data_interval_end", pa.timestamp("us")), ("exception_type", pa.string()),
                      ("exception_message", pa.string()), ("log_url", pa.string()), ("logged_at", pa.timestamp("us"))])

# A configuration shaped like the production one: two sources on one dataset, a lagging source.
DEFAULT_SPECS = [
    ("service_requests", "d1", "unique_key", ":updated_at", "raw_requests", "@daily", None, False, 0),
    ("noise_requests", "d1", "unique_key", ":updated_at", "raw_noise", "@daily", "complaint_type='Noise'", None, 0),
    ("crashes", "d2", "collision_id", "crash_date", "raw_crashes", None, None, True, 35),
    ("trips", "d3", "trip_id", "tpep_pickup_datetime", "raw_trips", "@hourly", None, False, None),
]


def feed_row(run_id, source, start, fetched_at, row_no, payload, page_no=0, end=None):
    end = end or start + dt.timedelta(days=1)
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return (run_id, source, start, end, page_no, row_no, fetched_at, text)


def write_tables(folder: str, request_rows=(), crash_rows=(), trip_rows=(), attempts=(), specs=DEFAULT_SPECS) -> str:
    os.makedirs(folder, exist_ok=True)

    def put(name, rows, schema):
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(schema, cols)}, schema=schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))

    put("request_feed", list(request_rows), FEED)
    put("crash_feed", list(crash_rows), FEED)
    put("trip_feed", list(trip_rows), FEED)
    put("source_specs", list(specs), SPECS)
    put("task_attempts", list(attempts), ATTEMPTS)
    return folder
