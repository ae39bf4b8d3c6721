"""The calendar dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.calendar import date_dimension_exprs
from starloom.functions.times import DateRange, date_literal, to_date_expr
from starloom.schema.core import DIM_DATE
from starloom.storage.warehouse import Draft

DAYS_PER_TASK = 100_000


def days(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Generate one ``date_actual`` row per day in the date range."""
    offsets_df = spark.range(
        0, date_range.day_count, numPartitions=date_range.day_count // DAYS_PER_TASK + 1
    )
    return offsets_df.selectExpr(
        f"date_add({date_literal(date_range.first)}, CAST(id AS INT)) AS date_actual"
    )


def with_date_attributes(dates_df: DataFrame) -> DataFrame:
    """Derive the calendar dimension columns for each ``date_actual``."""
    return dates_df.selectExpr(
        *(
            f"{expr} AS {name}"
            for name, expr in date_dimension_exprs("date_actual").items()
        )
    )


def load_calendar(draft: Draft, date_range: DateRange) -> None:
    """Append every day in the date range; a day already in the calendar violates its primary key."""
    draft.append(DIM_DATE, with_date_attributes(days(draft.spark, date_range)))


def extract_event_dates(rental_df: DataFrame, payment_df: DataFrame) -> DataFrame:
    """Return the ``date_actual`` of every rental, return and payment, including duplicates."""
    timestamps_df = rental_df.selectExpr(
        "stack(2, rental_date, return_date) AS time"
    ).union(payment_df.select("payment_date"))
    return timestamps_df.filter("time IS NOT NULL").selectExpr(
        f"{to_date_expr('time')} AS date_actual"
    )


def extend_calendar(draft: Draft, required_df: DataFrame) -> None:
    """Append only the days needed to make the calendar gap-free and cover every ``date_actual`` in ``required_df``."""
    existing_df = draft.read(DIM_DATE).select("date_actual")
    min_date, max_date = (
        required_df.unionByName(existing_df)
        .selectExpr("min(date_actual)", "max(date_actual)")
        .first()
    )
    if (
        min_date is not None
        and (date_range := DateRange(min_date, max_date)).day_count
        > existing_df.count()
    ):
        draft.append(
            DIM_DATE,
            with_date_attributes(
                days(draft.spark, date_range).join(
                    existing_df, "date_actual", "left_anti"
                )
            ),
        )


def with_date_key(
    df: DataFrame,
    time_column: str,
    calendar: DataFrame,
    key_column: str,
    how: str = "inner",
) -> DataFrame:
    """Add the calendar key for the date of ``time_column``; an inner join drops rows outside the calendar."""
    # Safe to broadcast: at one row per day, even the years 1 to 9999 are fewer than four million integer pairs.
    date_keys_df = F.broadcast(
        calendar.selectExpr("date_actual AS _day", f"date_dim_pk AS {key_column}")
    )
    return df.join(
        date_keys_df, F.expr(f"{to_date_expr(time_column)} = _day"), how
    ).drop("_day")
