"""Publishes a warehouse's table definitions once, so the same rules apply to any client that later opens it."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.functions.times import time_literal
from starloom.operators.constraints import ConstraintViolation
from starloom.operators.frames import union_all
from starloom.plans.load import LoadOptions, set_up
from starloom.plans.staging import get_watermark
from starloom.schema.core import DIM_INVENTORY, DIM_STAFF, FACT_PAYMENT, FACTS
from starloom.schema.staging import STAFF
from starloom.storage.warehouse import Release, Warehouse

log = logging.getLogger(__name__)


def publish_declarations(warehouse: Warehouse, options: LoadOptions) -> None:
    """Publish the calendar, constraints and fact layout of ``options`` without loading anything."""
    with warehouse.draft() as draft:
        for table in (
            *(dimension.table for dimension in options.dimensions),
            *options.facts,
        ):
            draft.redeclare(table)
        set_up(draft, options.calendar)


def run_and_count_staff_conflicts(step: Callable[[], object]) -> int:
    """Run a step and return the number of ``unique(staff_id)`` violations that rolled it back, or 0 on success."""
    try:
        step()
    except ConstraintViolation as violation:
        if "unique(staff_id)" not in violation.counts:
            raise
        log.warning("rolled back: %s", violation)
        return violation.counts["unique(staff_id)"]
    return 0


def get_published_counts(release: Release) -> DataFrame:
    """Return one row with the staged staff, dimension and fact row counts, payment month count and staff watermark."""
    tables = {"staged_staff": STAFF} | {
        table.bare_name: table for table in (DIM_INVENTORY, DIM_STAFF, *FACTS)
    }
    count_dfs = [
        release.read(table).selectExpr(f"count(*) AS {name}_rows")
        for name, table in tables.items()
    ]
    month_count_df = release.read(FACT_PAYMENT).selectExpr(
        "count(DISTINCT payment_date_fk DIV 100) AS payment_months"
    )
    metrics_df = union_all([*count_dfs, month_count_df], fill_missing=True)
    watermark_expr = f"{time_literal(get_watermark(release, STAFF))} AS watermark"
    return metrics_df.selectExpr(
        *(f"max({name}) AS {name}" for name in metrics_df.columns), watermark_expr
    )
