"""Tests for the date dimension."""

import calendar
from datetime import date, timedelta

import pytest

from starloom.functions.times import DateRange
from starloom.operators.constraints import ConstraintViolation
from starloom.plans.calendar import (
    days,
    extend_calendar,
    load_calendar,
    with_date_attributes,
)
from starloom.schema.core import DIM_DATE
from tests.support import make_df, collect_sorted, settings

JANUARY = DateRange(date(2020, 1, 1), date(2020, 1, 31))


def _expected_row(day: date) -> tuple:
    iso = day.isocalendar()
    quarter = (day.month + 2) // 3
    quarter_start = date(day.year, 3 * quarter - 2, 1)
    monday = day - timedelta(day.weekday())
    suffix = (
        "th"
        if 11 <= day.day <= 13
        else {1: "st", 2: "nd", 3: "rd"}.get(day.day % 10, "th")
    )

    def get_month_end(month: int) -> date:
        return date(day.year, month, calendar.monthrange(day.year, month)[1])

    return (
        *(
            int(f"{day:%Y%m%d}"),
            day,
            calendar.timegm(day.timetuple()),
            f"{day.day}{suffix}",
            f"{day:%A}",
        ),
        *(
            iso.weekday,
            day.day,
            (day - quarter_start).days + 1,
            day.timetuple().tm_yday,
            (day.day - 1) // 7 + 1,
        ),
        *(iso.week, f"{day:%G-W%V-%u}", day.month, f"{day:%B}", f"{day:%b}"),
        *(
            quarter,
            ["First", "Second", "Third", "Fourth"][quarter - 1],
            day.year,
            monday,
            monday + timedelta(6),
        ),
        *(
            day.replace(day=1),
            get_month_end(day.month),
            quarter_start,
            get_month_end(3 * quarter),
            date(day.year, 1, 1),
            get_month_end(12),
        ),
        *(f"{day:%m%Y}", f"{day:%m%d%Y}  ", iso.weekday > 5),
    )


def test_date_attributes_match_python_over_two_centuries_in_timezone_with_skipped_day(
    spark,
):
    date_range = DateRange(date(1900, 1, 1), date(2100, 12, 31))
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        dates_df = with_date_attributes(days(spark, date_range))
        assert dates_df.dtypes == [
            (field.name, field.type) for field in DIM_DATE.fields
        ]
        assert collect_sorted(dates_df) == [
            _expected_row(date_range.first + timedelta(n))
            for n in range(date_range.day_count)
        ]


def test_date_range_is_inclusive_and_empty_when_reversed(spark):
    assert days(spark, DateRange(date(2020, 1, 5), date(2020, 1, 5))).count() == 1
    assert days(spark, DateRange(date(2020, 1, 5), date(2020, 1, 1))).count() == 0


def test_load_calendar_rejects_duplicate_dates(warehouse):
    with warehouse.draft() as draft:
        load_calendar(draft, JANUARY)
    with pytest.raises(ConstraintViolation) as exc_info, warehouse.draft() as draft:
        load_calendar(draft, DateRange(date(2020, 1, 30), date(2020, 2, 5)))
    assert exc_info.value.examples == {"primary_key(date_dim_pk)": [20200130, 20200131]}
    assert warehouse.read(DIM_DATE).count() == 31


def test_extend_calendar_fills_gaps_extends_both_ends_and_is_idempotent(
    spark, warehouse
):
    with warehouse.draft() as draft:
        load_calendar(draft, JANUARY)
        load_calendar(draft, DateRange(date(2020, 3, 1), date(2020, 3, 2)))
    original_paths = warehouse.release().paths(DIM_DATE.name)
    required_dates_df = make_df(
        spark, "date_actual date", [(date(2019, 12, 31),), (date(2020, 3, 4),)]
    )
    for _ in range(2):
        with warehouse.draft() as draft:
            extend_calendar(draft, required_dates_df)

    assert collect_sorted(warehouse.read(DIM_DATE), "date_actual") == [
        (date(2019, 12, 31) + timedelta(n),) for n in range(65)
    ]
    assert warehouse.release().number == 2
    assert warehouse.release().paths(DIM_DATE.name)[:2] == original_paths
