"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("request_feed", "crash_feed", "trip_feed", "source_specs", "task_attempts", "request_feed_next")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    out = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in out]


def _key(t: tuple):
    return tuple((x is None, str(x)) for x in t)


def assert_same_rows(spark_df, con, sql: str, ignore: tuple[str, ...] = ()) -> None:
    cols = [c for c in spark_df.columns if c not in ignore]
    got = sorted(rows_of_spark(spark_df.select(*cols)), key=_key)
    want = sorted(rows_of_duck(con, sql, cols), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} reference={bad[0][1]}"
