"""Streaming sinks that write to workspace tables without losing or duplicating rows on restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tabloom.operators.execution import local_table
from tabloom.sources.workspace import Workspace


def append_stream(
    stream_df: DataFrame, store: Workspace, name: str, interval: str | None = None
) -> DataFrame:
    """Append a stream to a Parquet table and return the table. The file sink commits each batch exactly once."""
    _run_streaming_query(
        stream_df.writeStream.format("parquet").option("path", store.path(name)),
        store,
        name,
        interval,
    )
    return store.spark.read.schema(stream_df.schema).parquet(store.path(name))


def upsert_stream(
    stream_df: DataFrame,
    store: Workspace,
    name: str,
    interval: str | None = None,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Upsert a streaming aggregate into a keyed table and return the table.

    Each micro-batch holds the new totals for changed keys rather than increments, so replays are idempotent.
    ``transform_batch`` converts each micro-batch into the rows to upsert.
    """
    table = store.table(name)
    _run_streaming_query(
        stream_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.upsert(transform_batch(batch_df))
        ),
        store,
        name,
        interval,
    )
    return (
        table.read()
        if table.exists()
        else transform_batch(local_table(store.spark, [], stream_df.schema.toDDL()))
    )


def _run_streaming_query(
    writer: DataStreamWriter, store: Workspace, name: str, interval: str | None
) -> None:
    """Process all available data and stop, or run indefinitely given a trigger ``interval`` such as ``1 minute``."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", store.path("stream_checkpoints", name)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
