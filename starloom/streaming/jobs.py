"""Streaming jobs that read the source files in ``source_dir`` in place and return the table they maintain.

Each job processes the available files in batches of about ``batch_bytes``, then stops. A rerun with the same
``location`` processes only new files; without a location, the job uses scratch space. To run continuously,
pass the same batch step to ``starloom.streaming.runner.start_streaming_query``.

For merge-on-read tables, ``fold`` compacts the pending changes at the end of the job, leaving a plain table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.scd2 import VALIDITY_COLUMNS, format_validity_bounds
from starloom.schema.core import DIM_INVENTORY
from starloom.settings import CALENDAR
from starloom.sources.tables import Sources
from starloom.storage.incremental import MergeOnReadTable
from starloom.storage.warehouse import Warehouse
from starloom.streaming import checkouts, payments, rentals
from starloom.streaming.runner import (
    BatchStep,
    read_table_stream,
    start_streaming_query,
)
from starloom.streaming.snapshots import merge_disc_snapshots

BATCH_BYTES = 256 << 30


def _process_available_batches(
    stream: DataFrame, location: str | None, name: str, step: BatchStep
) -> Warehouse:
    warehouse = Warehouse(stream.sparkSession, location)
    start_streaming_query(stream, warehouse, name, step).awaitTermination()
    return warehouse


def _run_merge_on_read_stream(
    stream: DataFrame,
    location: str | None,
    step: BatchStep,
    table: MergeOnReadTable,
    fold: bool,
) -> DataFrame:
    warehouse = _process_available_batches(
        stream, location, table.table.bare_name, step
    )
    if fold:
        with warehouse.draft() as draft:
            table.fold(draft)
    return table.read(warehouse.release())


def stream_stage_payment(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stage payments incrementally as they arrive, instead of in a nightly full load.

    Returns the staging table, with exact duplicates removed.
    """
    stream = read_table_stream(spark, source_dir, "payment", batch_bytes)
    warehouse = _process_available_batches(
        stream, location, "staged_payments", payments.stage_new_payments
    )
    return warehouse.read(payments.DISTINCT_PAYMENTS).select(
        payments.DISTINCT_PAYMENTS.columns
    )


def stream_daily_staff_revenue(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    fold: bool = False,
) -> DataFrame:
    """Maintain daily revenue totals between batch loads. A late payment updates the total for its payment date.

    Returns one row per day and employee.
    """
    stream = read_table_stream(spark, source_dir, "payment", batch_bytes)
    return _run_merge_on_read_stream(
        stream, location, payments.add_daily_takings, payments.DAILY_STAFF_REVENUE, fold
    )


def stream_fact_payment(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Enrich payments with their film and store as they arrive.

    Returns one row per payment. ``status`` is ``ok`` for fact rows and names the failed lookup for quarantined rows.
    Rentals, discs and employees are loaded from ``lookup_dir`` (default ``source_dir``) on each run's first batch.
    """
    lookups = Sources.in_folder(spark, lookup_dir or source_dir)
    step = payments.make_payment_facts_step(lookups, CALENDAR)
    warehouse = _process_available_batches(
        read_table_stream(spark, source_dir, "payment", batch_bytes),
        location,
        "payment_facts",
        step,
    )
    facts = warehouse.read(payments.PAYMENT_FACTS).selectExpr(
        *payments.PAYMENT_FACTS.columns, "'ok' AS status"
    )
    return facts.union(
        warehouse.read(payments.UNMATCHED_PAYMENTS).select(facts.columns)
    )


def stream_disc_status(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    fold: bool = False,
) -> DataFrame:
    """Track each disc's most recent customer and whether it has been returned.

    Returns one row per disc ever rented, based on its latest rental regardless of arrival order.
    """
    stream = read_table_stream(spark, source_dir, "rental", batch_bytes)
    return _run_merge_on_read_stream(
        stream, location, rentals.update_disc_status, rentals.DISC_STATUS, fold
    )


def stream_customer_visits(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    fold: bool = False,
) -> DataFrame:
    """Sessionize each customer's rentals into visits, using a 30-minute inactivity gap.

    Returns one row per visit, with its start time, end time and rentals.
    """
    stream = read_table_stream(spark, source_dir, "rental", batch_bytes)
    return _run_merge_on_read_stream(
        stream, location, rentals.update_visits, rentals.VISITS, fold
    )


def stream_rental_payment_match(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    fold: bool = False,
) -> DataFrame:
    """Detect unpaid rentals by joining the rental stream with the payment stream.

    Returns one row per rental with the amount paid in its first hour; ``unpaid`` is true if no payment matched.
    """
    streams = (
        read_table_stream(spark, source_dir, name, batch_bytes)
        for name in ("rental", "payment")
    )
    events = checkouts.checkout_events(*streams)
    return _run_merge_on_read_stream(
        events, location, checkouts.match_checkouts, checkouts.CHECKOUTS, fold
    )


def stream_dim_inventory(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Merge inventory snapshots into the SCD Type 2 dimension as they arrive, without a scheduled load.

    Returns the dimension, one row per version, using the same rules and keys as the batch merge.
    All new files are processed in one batch because they may not be in snapshot order. Films are read
    from ``lookup_dir`` (default ``source_dir``).
    """
    step = partial(
        merge_disc_snapshots, lookups=Sources.in_folder(spark, lookup_dir or source_dir)
    )
    warehouse = _process_available_batches(
        read_table_stream(spark, source_dir, "inventory_snapshots"),
        location,
        "disc_history",
        step,
    )
    versions = format_validity_bounds(warehouse.read(DIM_INVENTORY))
    return versions.select(
        "inventory_pk",
        "inventory_id",
        "version_no",
        "film_id",
        "title",
        *VALIDITY_COLUMNS
    )
