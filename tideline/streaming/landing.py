"""Keep every source's landing current from the three feeds read as streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tideline.operators.keyed_table import KeyedTable
from tideline.plans import landing as L
from tideline.sources.feeds import FEEDS, load_specs, stream_feed
from tideline.storage import run_dir, write_text
from tideline.streaming.runner import batch_writer, run_available

ARRIVAL_TYPE = T.StructType(
    [T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("run_id", T.LongType()),
     T.StructField("page_no", T.IntegerType()), T.StructField("row_no", T.IntegerType())]
)
STREAM_LANDING_SCHEMA = T.StructType(L.ENVELOPE_SCHEMA.fields + [T.StructField("_arrival", ARRIVAL_TYPE)])


def feed_streams(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """All feeds as one stream."""
    out = None
    for name in FEEDS:
        s = stream_feed(spark, data_dir, name, max_files)
        out = s if out is None else out.unionByName(s)
    return out


def keep_landing_current(spark: SparkSession, data_dir: str, work: str, feeds: Sequence[str] = FEEDS) -> KeyedTable:
    """Stream each feed into the landing of all sources, with a query and a checkpoint of its own below ``work``.

    A batch merges by arrival order, so batches may come in any grouping, and one that is read again changes nothing;
    it rewrites only the partitions that hold its keys. After each batch a signal file names the sources that landed rows.
    """
    specs = load_specs(spark, data_dir)
    landing = KeyedTable(spark, f"{work}/landing", STREAM_LANDING_SCHEMA, ["source", "key"], "_arrival", apart=["source"])
    for feed in feeds:

        def apply(batch: DataFrame, batch_id: int, feed: str = feed) -> None:
            env = L.accepted_envelopes(batch, specs).select(*STREAM_LANDING_SCHEMA.fieldNames())
            landing.merge(env)
            landed = sorted(r["source"] for r in env.select("source").distinct().collect())
            write_text(spark, f"{work}/signals/{feed}-{batch_id:09d}", "\n".join(landed))

        run_available(batch_writer(stream_feed(spark, data_dir, feed), apply), f"{work}/checkpoints/{feed}")
    return landing


def streaming_landing(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Land what the three feeds hold that isn't landed yet, and return every source's landing. A later call with the
    same folder ``work`` resumes there; without one, a fresh folder is taken."""
    landing = keep_landing_current(spark, data_dir, work or run_dir(spark, "streaming_landing"))
    return landing.read().select(*L.ENVELOPE_SCHEMA.fieldNames())
