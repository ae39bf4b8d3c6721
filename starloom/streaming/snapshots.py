"""Micro-batch handler for the inventory snapshot stream."""

from pyspark.sql import DataFrame

from starloom.functions.times import BEGINNING_OF_TIME
from starloom.operators.watermarks import filter_changes_by_run, build_log_entries
from starloom.plans.dimensions import INVENTORY_DIMENSION
from starloom.schema.spec import Field, Table, partition_by_day
from starloom.schema.staging import INVENTORY, WATERMARK_LOG
from starloom.session import run_concurrently
from starloom.sources.snapshots import list_snapshot_times, with_run_no
from starloom.sources.tables import Sources
from starloom.storage.incremental import append_new_rows
from starloom.storage.warehouse import Draft

MERGED_CHANGES = Table(
    "stream.inventory_changes",
    [*INVENTORY.fields, Field("snapshot_ts", "timestamp_ntz")],
    partitions=[partition_by_day("snapshot_ts")],
)


def merge_disc_snapshots(draft: Draft, batch_df: DataFrame, lookups: Sources) -> None:
    """Merge snapshot rows, which must arrive in ``snapshot_ts`` order, into the inventory dimension.

    A batch may contain a partial snapshot or several snapshots. Each snapshot time is recorded in the watermark
    log and serves as the watermark for the next snapshot. Changes that were already merged are skipped.
    """
    log_df = (
        draft.read(WATERMARK_LOG)
        .filter(f"table_name = '{INVENTORY.name}'")
        .selectExpr("update_dt AS snapshot_ts")
    )
    logged_times, batch_times = run_concurrently(
        draft.spark,
        lambda: list_snapshot_times(log_df),
        lambda: list_snapshot_times(batch_df),
    )
    times = sorted({*logged_times, *batch_times})
    if times[: len(logged_times)] != logged_times:
        raise ValueError(
            f"a snapshot older than the one of {logged_times[-1]} arrived after it"
        )

    def merge_changes() -> None:
        changes_df = filter_changes_by_run(
            with_run_no(batch_df, times), [BEGINNING_OF_TIME, *times]
        )
        INVENTORY_DIMENSION.merge(
            draft,
            with_run_no(append_new_rows(draft, MERGED_CHANGES, changes_df), times),
            lookups,
        )

    def log_new_watermarks() -> None:
        if new_times := times[len(logged_times) :]:
            draft.append(
                WATERMARK_LOG,
                build_log_entries(draft.spark, [INVENTORY.name], *new_times),
            )

    run_concurrently(draft.spark, merge_changes, log_new_watermarks)
