"""Helpers for starting streaming jobs and awaiting their termination.

Every job keeps a checkpoint under the lake's root. On restart, Spark replays the in-flight
micro-batch, so each sink is idempotent. No job sets a watermark, so late-arriving payments are
never dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallylake.lake import Lake

# Keep unbounded state off-heap in RocksDB, and checkpoint only each micro-batch's changes.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


def start(
    writer: DataStreamWriter,
    lake: Lake,
    job: str,
    interval: str | None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start ``job`` with the given trigger ``interval``, or with ``availableNow`` if it is None.

    ``large_state`` enables the RocksDB state store, unless the session already sets a provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger).queryName(f"{lake.name}_{job}")
    writer = writer.option("checkpointLocation", f"{lake.state(job)}/checkpoint")
    # A query copies the session config on start, so the overrides can be unset right afterwards.
    with _QUERY_START_LOCK:
        conf = lake.spark.conf
        added_keys = [
            key
            for key in _LARGE_STATE_SETTINGS
            if large_state and not conf.get(key, None)
        ]
        try:
            for key in added_keys:
                conf.set(key, _LARGE_STATE_SETTINGS[key])
            return writer.start()
        finally:
            for key in added_keys:
                conf.unset(key)


def start_foreach_batch(
    df: DataFrame,
    lake: Lake,
    job: str,
    interval: str | None,
    handler: Callable[[DataFrame], object],
) -> StreamingQuery:
    """Start a job that passes each micro-batch to ``handler``, which must be idempotent."""
    return start(
        df.writeStream.foreachBatch(lambda batch_df, _: handler(batch_df)),
        lake,
        job,
        interval,
    )


def start_deduplicated_stream(
    df: DataFrame,
    lake: Lake,
    job: str,
    interval: str | None,
    handler: Callable[[DataFrame, int], object],
) -> StreamingQuery:
    """Start a job that passes each distinct row to ``handler`` once, when it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Partial aggregation
    collapses duplicates map-side instead, and a row is new if it has appeared in only one batch.
    Batch timestamps are stored in the checkpoint, so replays are deterministic.
    """
    timestamped_df = df.withColumn("_batch", current_timestamp())
    flagged_df = timestamped_df.groupBy(*df.columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_new")
    )

    def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df.filter("_new").drop("_new"), batch_id)

    writer = flagged_df.writeStream.outputMode("update").foreachBatch(process_new_rows)
    return start(writer, lake, job, interval, large_state=True)


def start_report_stream(
    agg_df: DataFrame, lake: Lake, report: str, interval: str | None
) -> StreamingQuery:
    """Start a job that overwrites ``report`` with the complete aggregate after each micro-batch.

    Intended for calendar-based groupings, where the number of groups stays small.
    """

    def publish(batch_df: DataFrame, _: int) -> None:
        lake.presentation.overwrite(report, batch_df)

    writer = agg_df.writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, lake, report, interval)


def finish(*queries: StreamingQuery) -> None:
    """Wait for ``queries`` to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
