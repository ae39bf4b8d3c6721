"""Micro-batch handlers for the rental stream."""

from datetime import datetime

from pyspark.sql import DataFrame

from starloom.functions.times import month_start, seconds_between, time_literal
from starloom.schema.spec import (
    Field,
    Partition,
    Table,
    partition_by_id_range,
    partition_by_month,
)
from starloom.storage.incremental import MergeOnReadTable, append_new_rows
from starloom.storage.warehouse import Draft

VISIT_GAP_SECONDS = 30 * 60
_VISIT_GAP_INTERVAL = f"INTERVAL {VISIT_GAP_SECONDS} SECONDS"

DISC_STATUS = MergeOnReadTable(
    Table(
        "stream.disc_status",
        [
            Field("inventory_id", "bigint"),
            Field("rental_id", "bigint"),
            Field("customer_id", "bigint"),
            Field("rental_date", "timestamp_ntz"),
            Field("return_date", "timestamp_ntz", nullable=True),
            Field("on_loan", "boolean"),
        ],
        partitions=[partition_by_id_range("inventory_id", 1 << 16)],
    ),
    keys="inventory_id",
    combine="""
        SELECT inventory_id, latest.* FROM (
            SELECT inventory_id, max(struct(rental_date, rental_id, return_date, customer_id, on_loan)) AS latest
            FROM {rows} GROUP BY inventory_id)""",
)

COUNTED_RENTALS = Table(
    "stream.visit_rentals",
    [
        Field("rental_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("rental_date", "timestamp_ntz"),
    ],
    partitions=[partition_by_month("rental_date")],
    sorted_by=["rental_id"],
)

_VISIT_MONTH = f"if({month_start('visit_start')} = {month_start('visit_end')}, string({month_start('visit_end')}), 'several')"
_TIME_BUCKET = f"{seconds_between(time_literal(datetime.min), 'visit_start')} DIV {VISIT_GAP_SECONDS}"
_VISIT_AGGREGATES = "customer_id, min(visit_start) AS visit_start, max(visit_end) AS visit_end, sum(rentals) AS rentals"
_CUSTOMER_WINDOW = "PARTITION BY customer_id ORDER BY visit_start"
_PREVIOUS_MAX_END = f"max(visit_end) OVER ({_CUSTOMER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

VISITS = MergeOnReadTable(
    Table(
        "stream.customer_visits",
        [
            Field("customer_id", "bigint"),
            Field("visit_start", "timestamp_ntz"),
            Field("visit_end", "timestamp_ntz"),
            Field("rentals", "bigint"),
        ],
        partitions=[Partition("month", "string", _VISIT_MONTH)],
    ),
    keys="customer_id",
    # Intervals that start in the same gap-sized time bucket belong to the same visit. Pre-aggregating them
    # limits the window input to 48 rows per customer per day, regardless of the number of rentals.
    combine=f"""
        SELECT {_VISIT_AGGREGATES} FROM (
            SELECT *, sum(begins) OVER ({_CUSTOMER_WINDOW}) AS visit_no FROM (
                SELECT *, if(visit_start <= {_PREVIOUS_MAX_END} + {_VISIT_GAP_INTERVAL}, 0, 1) AS begins FROM (
                    SELECT {_VISIT_AGGREGATES} FROM {{rows}} GROUP BY customer_id, {_TIME_BUCKET})))
        GROUP BY customer_id, visit_no""",
    reach=f"""
        SELECT time AS visit_start, stack(2, time, time + INTERVAL 1 MONTH) AS visit_end FROM (
            SELECT explode(sequence(visit_start - {_VISIT_GAP_INTERVAL}, visit_end + 2 * {_VISIT_GAP_INTERVAL}, {_VISIT_GAP_INTERVAL})) AS time FROM {{rows}})""",
)
"""Compacted by month, with one extra partition for the few visits that cross a month boundary."""


def update_disc_status(
    draft: Draft, batch_df: DataFrame, table: MergeOnReadTable = DISC_STATUS
) -> None:
    """Upsert each disc's latest rental by date, then id; a rental resent with a return date replaces the open one."""
    table.add(draft, batch_df.selectExpr("*", "return_date IS NULL AS on_loan"))


def update_visits(
    draft: Draft,
    batch_df: DataFrame,
    table: MergeOnReadTable = VISITS,
    dedup_table: Table = COUNTED_RENTALS,
) -> None:
    """Sessionize new rentals into customer visits; a late-arriving rental can extend a visit or merge two."""
    new_df = append_new_rows(draft, dedup_table, batch_df)
    visits_df = new_df.selectExpr(
        "customer_id",
        "rental_date AS visit_start",
        "rental_date AS visit_end",
        "1L AS rentals",
    )
    table.add(draft, visits_df)
