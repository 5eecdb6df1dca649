"""Running a stream to completion from its checkpoint, as a scheduled job would."""

from __future__ import annotations

from pyspark.sql import DataFrame


def run_available(writer_factory, checkpoint: str) -> None:
    """Start the stream on ``checkpoint``, process everything available, and stop.

    ``writer_factory`` returns a configured ``DataStreamWriter``; calling this again resumes from the
    checkpoint and reads only files that arrived since, so a restart never reads a file twice.
    """
    q = writer_factory().option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def batch_writer(stream: DataFrame, apply):
    """A ``foreachBatch`` writer for ``apply(batch_df, batch_id)``."""
    return lambda: stream.writeStream.foreachBatch(apply)
