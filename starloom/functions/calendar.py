"""Column expressions for the date dimension. Names are in English and weeks follow ISO 8601."""

from starloom.functions.times import to_date_key, is_weekend, month_start

# English names in calendar order, hard-coded to be independent of locale and time zone.
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
MONTH_NAMES = "January February March April May June July August September October November December"
QUARTER_NAMES = "First Second Third Fourth"


def _name(names: str, position: str) -> str:
    return f"element_at(split('{names}', ' '), {position})"


def _format_ordinal(number: str) -> str:
    suffix = (
        f"CASE WHEN {number} IN (1, 21, 31) THEN 'st' WHEN {number} IN (2, 22) THEN 'nd'"
        f" WHEN {number} IN (3, 23) THEN 'rd' ELSE 'th' END"
    )
    return f"concat({number}, {suffix})"


def date_dimension_exprs(day: str) -> dict[str, str]:
    """Return the SQL expression for each date dimension column, derived from the date column ``day``."""
    iso_weekday = f"weekday({day}) + 1"
    iso_year = f"extract(YEAROFWEEK FROM {day})"
    iso_date = (
        f"format_string('%d-W%02d-%d', {iso_year}, weekofyear({day}), {iso_weekday})"
    )
    month_name = _name(MONTH_NAMES, f"month({day})")
    quarter_start = f"trunc({day}, 'quarter')"
    return {
        "date_dim_pk": to_date_key(day),
        "date_actual": day,
        "epoch": f"unix_date({day}) * 86400L",
        "day_suffix": _format_ordinal(f"day({day})"),
        "day_name": _name(DAY_NAMES, iso_weekday),
        "day_of_week": iso_weekday,
        "day_of_month": f"day({day})",
        "day_of_quarter": f"datediff({day}, {quarter_start}) + 1",
        "day_of_year": f"dayofyear({day})",
        "week_of_month": f"CAST((day({day}) + 6) DIV 7 AS INT)",
        "week_of_year": f"weekofyear({day})",
        "week_of_year_iso": f"rpad({iso_date}, 10)",
        "month_actual": f"month({day})",
        "month_name": month_name,
        "month_name_abbreviated": f"left({month_name}, 3)",
        "quarter_actual": f"quarter({day})",
        "quarter_name": _name(QUARTER_NAMES, f"quarter({day})"),
        "year_actual": f"year({day})",
        "first_day_of_week": f"date_sub({day}, weekday({day}))",
        "last_day_of_week": f"date_add({day}, 6 - weekday({day}))",
        "first_day_of_month": month_start(day),
        "last_day_of_month": f"last_day({day})",
        "first_day_of_quarter": quarter_start,
        "last_day_of_quarter": f"last_day(add_months({quarter_start}, 2))",
        "first_day_of_year": f"trunc({day}, 'year')",
        "last_day_of_year": f"make_date(year({day}), 12, 31)",
        "mmyyyy": f"format_string('%02d%04d', month({day}), year({day}))",
        # The column has a fixed width of ten characters, so the digits are padded with two spaces.
        "mmddyyyy": f"rpad(format_string('%02d%02d%04d', month({day}), day({day}), year({day})), 10)",
        "weekend_indr": is_weekend(day),
    }
