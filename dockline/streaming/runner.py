"""Running streaming queries with checkpointed progress.

A query is either run *bounded* (``availableNow``: process the backlog, then
stop) or as a service on a fixed processing-time trigger.  Either way its
progress lives in a checkpoint folder, so a restart resumes after the last
committed batch and a new checkpoint replays from the earliest offset.

Per-batch sinks written through ``foreachBatch`` write each batch into its own
``batch_id=<n>`` folder in overwrite mode: when a batch is retried after a lost
executor or driver restart, it replaces its own earlier output instead of
adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, bounded: bool, interval: str):
    return writer.trigger(availableNow=True) if bounded else writer.trigger(processingTime=interval)


def run_to_files(stream: DataFrame, sink_dir: str, checkpoint_dir: str, fmt: str = "parquet",
                 bounded: bool = True, interval: str = "5 seconds",
                 options: dict[str, str] | None = None) -> StreamingQuery:
    """Append the stream to a file sink (exactly-once through the sink's log)."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    query = _trigger(writer, bounded, interval).start()
    if bounded:
        query.awaitTermination()
    return query


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                checkpoint_dir: str, bounded: bool = True, interval: str = "5 seconds",
                output_mode: str = "append", cached: bool = False) -> StreamingQuery:
    """Hand every micro-batch to ``handle(batch, batch_id)``.

    A handler that reads its batch for several outputs can have it ``cached``.

    With ``bounded=False`` the query keeps running on its trigger; call
    :func:`drain` to process what has arrived and stop.
    """
    def handle_cached(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle_cached if cached else handle)
              .option("checkpointLocation", checkpoint_dir))
    query = _trigger(writer, bounded, interval).start()
    if bounded:
        query.awaitTermination()
    return query


def drain(query: StreamingQuery) -> None:
    """Process everything available now, then stop gracefully."""
    query.processAllAvailable()
    query.stop()


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"
