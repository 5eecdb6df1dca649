"""The streamed alert digest against the one worked out at once. All attempts written here are made up for the test."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import ATTEMPTS
from tests.compare import rows_of_spark
from tideline.plans.operations import alert_digest
from tideline.streaming.digest import streaming_alert_digest

DAY = dt.datetime(2026, 3, 28)


def deliver(folder, name, attempts):
    columns = [pa.array(list(c), f.type) for c, f in zip(zip(*attempts), ATTEMPTS)]
    pq.write_table(pa.table(columns, schema=ATTEMPTS), folder / f"{name}.parquet")


def test_digest_continues_over_deliveries(spark, tmp_path):
    pick, folder = random.Random(5), tmp_path / "task_attempts.parquet"
    folder.mkdir()

    def attempt(day):
        at = DAY + dt.timedelta(days=day, seconds=pick.choice([pick.randrange(86400), pick.randrange(3600)]), microseconds=pick.choice([0, 1]))
        return pick.choice("aab"), pick.choice("xyz"), "run", 1, pick.choice([0, 0, 3]), None, None, None, None, None, at

    some = [[attempt(day) for _ in range(150)] for day in range(4)]
    # Each delivery repeats rows of the one before and brings a few that are hours late.
    late = [(*a[:10], a[10] - dt.timedelta(hours=3)) for a in some[1] if a[10] > DAY + dt.timedelta(hours=28)]
    for n, rows in enumerate([some[0] + some[1] + some[0][:9], late + some[1][:99] + some[2] + some[3]]):
        deliver(folder, n, rows)
        got = streaming_alert_digest(spark, str(tmp_path), str(tmp_path / "work"))
        assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(alert_digest(spark, str(tmp_path))))
    written = list((tmp_path / "work" / "digests").glob("*.parquet"))
    assert sum(pq.read_metadata(f).num_rows for f in written) > 50


def test_digest_of_one_delivery(spark, sf0001):
    want = sorted(rows_of_spark(alert_digest(spark, sf0001)))
    assert want and sorted(rows_of_spark(streaming_alert_digest(spark, sf0001))) == want
