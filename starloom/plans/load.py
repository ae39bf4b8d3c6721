"""End-to-end load from the sources to the star schema, published atomically as one release."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from starloom.functions.times import DateRange
from starloom.operators.frames import union_all
from starloom.operators.watermarks import build_log_entries
from starloom.plans.calendar import load_calendar
from starloom.plans.dimensions import DIMENSIONS, Dimension
from starloom.plans.facts import rebuild_fact
from starloom.plans.staging import stage, read_staged_sources
from starloom.schema.core import CORE_TABLES, DIM_DATE, FACTS
from starloom.schema.spec import Table
from starloom.schema.staging import (
    DIMENSION_SOURCES,
    FACT_SOURCES,
    STAGING_TABLES,
    WATERMARK_LOG,
)
from starloom.session import run_concurrently
from starloom.settings import CALENDAR
from starloom.sources.snapshots import SourceHistory
from starloom.sources.tables import Sources
from starloom.storage.scratch import scratch_scope
from starloom.storage.warehouse import Draft, Warehouse

Repair = Callable[[Draft, Sources], None]
"""A step that runs after the dimension merges to add missing rows the fact rebuild needs. Must be idempotent."""


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a warehouse load.

    Attributes:
        calendar: the initial date range, used if the date dimension is empty.
        dimensions: the SCD Type 2 dimensions, e.g. with ``UNIQUE_STAFF_DIMENSION`` in place of ``STAFF_DIMENSION``.
        repairs: see ``starloom.maintenance.repairs``.
        facts: ``FACTS`` or ``MONTHLY_FACTS``.
        change_day: a date column in the inventory and staff sources, used to prune unchanged rows from the scan.

    The staff unique constraint and monthly fact partitioning are persisted in the warehouse, so later loads
    need not specify them again.
    """

    calendar: DateRange = CALENDAR
    dimensions: Sequence[Dimension] = DIMENSIONS
    repairs: Sequence[Repair] = ()
    facts: Sequence[Table] = FACTS
    change_day: str | None = None


DEFAULT_LOAD_OPTIONS = LoadOptions()


def set_up(draft: Draft, calendar: DateRange = CALENDAR) -> None:
    """Create any missing staging and core tables, and populate the date dimension if it is empty."""
    for table in (*STAGING_TABLES, *CORE_TABLES):
        draft.create(table)
    if not draft.paths(DIM_DATE.name):
        load_calendar(draft, calendar)


def merge_staged(draft: Draft, dimension: Dimension) -> None:
    """Merge the staged changes into one dimension, looking up attributes in the staging tables."""
    staged_sources = read_staged_sources(draft)
    dimension.merge(
        draft,
        staged_sources[dimension.name].selectExpr("*", "1 AS run_no"),
        staged_sources,
    )


def merge_dimensions(
    draft: Draft, dimensions: Sequence[Dimension] = DIMENSIONS
) -> None:
    """Merge the staged changes into each dimension that this draft has not written yet."""
    pending_dimensions = [
        dimension for dimension in dimensions if not draft.has_written(dimension.table)
    ]
    run_concurrently(
        draft.spark,
        *(partial(merge_staged, draft, dimension) for dimension in pending_dimensions),
    )


def refresh_dimensions(
    draft: Draft,
    sources: Sources,
    run_ts: datetime,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> None:
    """Stage the dimension source tables and merge the changes into the dimensions."""
    stage(draft, sources, run_ts, DIMENSION_SOURCES, options.change_day)
    merge_dimensions(draft, options.dimensions)


def rebuild_facts(draft: Draft, facts: Sequence[Table] = FACTS) -> None:
    """Rebuild each fact table that this draft has not written yet from the staged rentals and payments."""
    staged_sources = read_staged_sources(draft)
    pending_facts = [fact for fact in facts if not draft.has_written(fact)]
    run_concurrently(
        draft.spark,
        *(partial(rebuild_fact, draft, fact, staged_sources) for fact in pending_facts),
    )


def refresh_core(
    draft: Draft,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    facts: Sequence[Table] = FACTS,
) -> None:
    """Merge the dimensions, then rebuild the fact tables, reading only warehouse tables.

    Each call on a new draft merges the staged changes again, so call it once per staging run.
    Tables already written by a resumed draft are skipped.
    """
    merge_dimensions(draft, dimensions)
    rebuild_facts(draft, facts)


def begin_load(warehouse: Warehouse, run_ts: datetime) -> Draft:
    """Open the draft for the load at ``run_ts``, keeping any work completed by an interrupted attempt."""
    return warehouse.draft(resume_as=f"load-{run_ts:%Y%m%dT%H%M%S%f}")


def full_load(
    warehouse: Warehouse,
    sources: Sources,
    run_ts: datetime,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> bool:
    """Stage the sources and refresh the star schema, initializing the warehouse on the first load.

    The load is published atomically, including its watermarks. A ``ConstraintViolation`` rolls back
    the entire load. After any other failure, retrying with the same ``run_ts`` resumes from the
    completed tables. Returns ``False`` without making changes if a load at or after ``run_ts`` has
    already been published.
    """
    with scratch_scope(warehouse.spark), begin_load(warehouse, run_ts) as draft:
        if not draft.advance("full_load", run_ts.isoformat()):
            return False
        # The merges are chains of small Spark stages, so run them concurrently with the two large table copies.
        run_concurrently(
            draft.spark,
            partial(set_up, draft, options.calendar),
            partial(stage, draft, sources, run_ts, FACT_SOURCES),
            partial(refresh_dimensions, draft, sources, run_ts, options),
        )
        for repair in options.repairs:
            repair(draft, sources)
        rebuild_facts(draft, options.facts)
    return True


def backfill_dimensions(
    draft: Draft, sources: Sources, include_current: bool = True
) -> dict[str, datetime]:
    """Load the date dimension and backfill inventory and staff from the snapshots, with one merge per dimension.

    Equivalent to loading each snapshot in order, followed by the current tables if ``include_current``
    is set. Returns the latest snapshot timestamp for each staging table.
    """

    def backfill(dimension: Dimension) -> tuple[str, datetime]:
        history = SourceHistory(sources, dimension.name)
        changes = history.changes()
        dimension.merge(
            draft,
            (
                changes
                if include_current
                else changes.filter(f"run_no < {history.last_run}")
            ),
            sources,
        )
        return dimension.staged.name, history.watermarks[-1]

    backfill_tasks = (partial(backfill, dimension) for dimension in DIMENSIONS)
    _, *watermarks = run_concurrently(
        draft.spark, partial(load_calendar, draft, CALENDAR), *backfill_tasks
    )
    return dict(watermarks)


def bootstrap_from_snapshots(warehouse: Warehouse, sources: Sources) -> None:
    """Publish the dimension history from the snapshots, with the watermarks that ``full_load`` continues from."""
    with warehouse.draft() as draft:
        watermarks = backfill_dimensions(draft, sources, include_current=False)
        log_entries = (
            build_log_entries(draft.spark, [table_name], watermark)
            for table_name, watermark in watermarks.items()
        )
        draft.append(WATERMARK_LOG, union_all(log_entries))
