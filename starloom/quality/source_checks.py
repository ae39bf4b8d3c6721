"""Referential integrity checks to run on the source tables before a load."""

from pyspark.sql import DataFrame

from starloom.functions.times import DateRange, to_date_key
from starloom.operators.constraints import find_orphan_keys
from starloom.operators.frames import aggregate, union_all
from starloom.sources.rentals import deduplicate_rentals
from starloom.sources.tables import Sources

PARENT_TABLES = {
    "inventory": ("film", "store"),
    "staff": ("store",),
    "store": ("address",),
    "address": ("city",),
    "rental": ("inventory", "staff"),
    "payment": ("rental", "staff"),
}
"""The parent tables that each source references through a ``<parent>_id`` foreign key."""

CALENDAR_COLUMNS = {
    "rental": ("rental_date", "return_date"),
    "payment": ("payment_date",),
}


def find_foreign_key_violations(sources: Sources, calendar: DateRange) -> DataFrame:
    """Return each orphan key and each date outside the calendar (as yyyymmdd), with its child row count."""

    def format_violations(df: DataFrame, child: str, column: str) -> DataFrame:
        return df.selectExpr(
            f"'{child}' AS child_table",
            f"'{column}' AS child_column",
            f"CAST({column} AS BIGINT) AS missing_value",
            "row_count",
        )

    violations = []
    for child, parents in PARENT_TABLES.items():
        for parent in parents:
            key = f"{parent}_id"
            parent_df = (
                deduplicate_rentals(sources[parent])
                if parent == "rental"
                else sources[parent]
            )
            violations.append(
                format_violations(
                    find_orphan_keys(sources[child], key, parent_df, key), child, key
                )
            )
    for child, date_columns in CALENDAR_COLUMNS.items():
        for date_column in date_columns:
            out_of_range = sources[child].filter(f"NOT {calendar.covers(date_column)}")
            daily_counts = aggregate(
                out_of_range,
                [f"{to_date_key(date_column)} AS {date_column}"],
                "count(*) AS row_count",
            )
            violations.append(format_violations(daily_counts, child, date_column))
    return union_all(violations)
