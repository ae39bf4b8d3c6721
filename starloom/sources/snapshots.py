"""Historical snapshots of the mutable source tables.

``<table>_snapshots`` holds a full snapshot per load, identified by that load's ``snapshot_ts``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from starloom.functions.times import BEGINNING_OF_TIME, timestamp_array, time_literal
from starloom.operators.frames import union_all
from starloom.operators.watermarks import filter_changes_by_run
from starloom.sources.tables import Sources
from starloom.storage.scratch import materialize


def list_snapshot_times(*snapshots: DataFrame) -> list[datetime]:
    """Return the distinct snapshot timestamps across the given tables, in ascending order."""
    snapshot_times = union_all(df.select("snapshot_ts") for df in snapshots).distinct()
    return sorted(row.snapshot_ts for row in snapshot_times.collect())


def get_snapshot_at(snapshots: DataFrame, snapshot_ts: datetime) -> DataFrame:
    """Return the snapshot taken at ``snapshot_ts``."""
    return snapshots.filter(f"snapshot_ts = {time_literal(snapshot_ts)}").drop(
        "snapshot_ts"
    )


def with_run_no(snapshots: DataFrame, times: Sequence[datetime]) -> DataFrame:
    """Add ``run_no``, the 1-based position of the row's ``snapshot_ts`` in ``times``."""
    return snapshots.selectExpr(
        "*",
        f"CAST(array_position({timestamp_array(times)}, snapshot_ts) AS INT) AS run_no",
    )


class SourceHistory:
    """The history of one source table: its snapshots in chronological order, followed by its current state."""

    def __init__(self, sources: Sources, name: str):
        self.snapshots = sources[f"{name}_snapshots"]
        self.current = sources[name]
        self.times = list_snapshot_times(self.snapshots)
        self.watermarks = [BEGINNING_OF_TIME, *self.times]
        self.last_run = len(self.times) + 1

    def states(self) -> DataFrame:
        """Return the union of all snapshots and the current table, tagged with a 1-based ``run_no``."""
        historical = with_run_no(self.snapshots, self.times).drop("snapshot_ts")
        return historical.unionByName(
            self.current.selectExpr("*", f"{self.last_run} AS run_no")
        )

    def changes(self) -> DataFrame:
        """Return each run's incremental changes, using the previous run's timestamp as the watermark."""
        return filter_changes_by_run(self.states(), self.watermarks)

    def current_changes(self) -> DataFrame:
        """Return the latest run's ``changes`` without reading any snapshots."""
        return filter_changes_by_run(
            self.current.selectExpr("*", f"{self.last_run} AS run_no"), self.watermarks
        )

    def changes_run_by_run(self) -> list[DataFrame]:
        """Split ``changes`` into one DataFrame per run, materializing first to avoid rescanning all snapshots."""
        materialized = materialize(self.changes(), partition_by=["run_no"])
        return [
            materialized.filter(f"run_no = {run_no}")
            for run_no in range(1, self.last_run + 1)
        ]


def get_sources_by_run(
    sources: Sources, run_ts: datetime
) -> list[tuple[datetime, Sources]]:
    """Return a (timestamp, sources) pair for each historical load, followed by ``run_ts`` with the current sources.

    Historical loads include rentals and payments only up to their timestamp. Lookup tables have no history.
    """
    inventory = sources["inventory_snapshots"]
    staff = sources["staff_snapshots"]

    def get_sources_as_of(snapshot_ts: datetime) -> Sources:
        return sources.replacing(
            inventory=get_snapshot_at(inventory, snapshot_ts),
            staff=get_snapshot_at(staff, snapshot_ts),
            rental=sources["rental"].filter(
                f"rental_date <= {time_literal(snapshot_ts)}"
            ),
            payment=sources["payment"].filter(
                f"payment_date <= {time_literal(snapshot_ts)}"
            ),
        )

    return [
        *((ts, get_sources_as_of(ts)) for ts in list_snapshot_times(inventory, staff)),
        (run_ts, sources),
    ]
