"""Repair steps for ``full_load`` that retain events which would otherwise be dropped from the fact tables."""

from pyspark.sql import DataFrame

from starloom.functions.money import amount_or_zero, total
from starloom.maintenance.history import add_inferred_inventory
from starloom.operators.frames import aggregate, union_all
from starloom.plans.calendar import extract_event_dates, extend_calendar
from starloom.plans.facts import with_dimension_columns
from starloom.schema.core import DIM_DATE, FACT_PAYMENT, FACT_RENTAL
from starloom.schema.staging import PAYMENT, RENTAL
from starloom.sources.tables import Sources
from starloom.storage.warehouse import Draft, Release


def add_missing_days(draft: Draft, sources: Sources) -> None:
    """Extend the date dimension to cover every staged rental, return and payment."""
    extend_calendar(draft, extract_event_dates(draft.read(RENTAL), draft.read(PAYMENT)))


def add_missing_discs(draft: Draft, sources: Sources) -> None:
    """Add inferred members for rented items with no version. Reads the source, as staging only has changed inventory."""
    add_inferred_inventory(draft, draft.read(RENTAL), sources["inventory"])


def summarize_repairs(before: Release, after: Release) -> DataFrame:
    """Return the row count and total amount per fact table and repair type: ``inferred_disc``, ``added_day`` or ``none``."""
    fact_rows = union_all(
        with_dimension_columns(after, fact, inventory=["is_inferred"]).selectExpr(
            f"'{fact.name}' AS table_name",
            f"{date_key} AS date_dim_pk",
            "is_inferred",
            "amount",
        )
        for fact, date_key in (
            (FACT_PAYMENT, "payment_date_fk"),
            (FACT_RENTAL, "rental_date_fk"),
        )
    )
    daily_totals = aggregate(
        fact_rows,
        ["table_name", "date_dim_pk", "is_inferred"],
        "count(*) AS row_count",
        f"{total('amount')} AS amount",
    )
    repair_type_expr = "CASE WHEN is_inferred THEN 'inferred_disc' WHEN date_actual IS NULL THEN 'added_day' ELSE 'none' END"
    return aggregate(
        daily_totals.join(before.read(DIM_DATE), "date_dim_pk", "left"),
        ["table_name", f"{repair_type_expr} AS repair"],
        "sum(row_count) AS row_count",
        f"{amount_or_zero('sum(amount)')} AS amount",
    )
