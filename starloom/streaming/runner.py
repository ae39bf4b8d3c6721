"""Exactly-once streaming writes to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.tables import SOURCE_SCHEMAS
from starloom.storage.scratch import scratch_scope
from starloom.storage.warehouse import Draft, Warehouse

BatchStep = Callable[[Draft, DataFrame], None]


def read_stream(
    spark: SparkSession, name: str, path: str, **options: str | int
) -> DataFrame:
    """Stream a source table's Parquet files directly from ``path``, using its declared schema."""
    return (
        spark.readStream.schema(SOURCE_SCHEMAS[name]).options(**options).parquet(path)
    )


def read_table_stream(
    spark: SparkSession, folder: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the file or directory ``<name>.parquet`` in micro-batches of whole files, up to ``batch_bytes`` each."""
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    # Spark can only stream a single file if the path is a glob pattern.
    return read_stream(spark, name, f"{folder}/{{{name}}}.parquet", **options)


def apply_batch(
    warehouse: Warehouse, name: str, step: BatchStep, batch_df: DataFrame, batch_id: int
) -> None:
    """Run ``step`` on a micro-batch and commit its output with the batch id; replayed batches are skipped."""
    with scratch_scope(warehouse.spark), warehouse.draft() as draft:
        if draft.advance(f"stream.{name}", batch_id):
            step(draft, batch_df)


def start_streaming_query(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    step: BatchStep,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies ``step`` to each micro-batch, resuming from the checkpoint for ``name``.

    ``every`` is the trigger interval, such as ``"5 minutes"``; if omitted, the query processes the available
    data and stops. The checkpoint is stored in the warehouse, alongside the batch ids it must stay in sync with.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{warehouse.location}/_streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(
        lambda df, batch_id: apply_batch(warehouse, name, step, df, batch_id)
    ).start()
