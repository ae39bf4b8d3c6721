"""SQL expressions for timestamps without a time zone.

Every timestamp in the warehouse is a ``timestamp_ntz``. ``date_format``, ``date_trunc`` and
``timestampdiff`` convert such values through the session time zone and shift those that fall in a
daylight-saving gap, so this module avoids them.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

BEGINNING_OF_TIME = datetime(1900, 1, 1)
END_OF_TIME = datetime(9999, 1, 1)


def time_literal(value: datetime) -> str:
    """Return a ``timestamp_ntz`` literal; ``lit(datetime)`` would produce a time-zone-aware timestamp."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {value}")
    return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"


def date_literal(value: date) -> str:
    """Return a ``date`` literal."""
    return f"DATE '{value.isoformat()}'"


OPEN_START_LITERAL = time_literal(BEGINNING_OF_TIME)
OPEN_END_LITERAL = time_literal(END_OF_TIME)


def timestamp_array(values: Iterable[datetime]) -> str:
    """Build an array of ``timestamp_ntz`` literals."""
    return (
        f"CAST(array({', '.join(map(time_literal, values))}) AS ARRAY<TIMESTAMP_NTZ>)"
    )


def timestamp_at(values: Iterable[datetime], position: str) -> str:
    """Select the element of ``values`` at the 1-based ``position``."""
    return f"element_at({timestamp_array(values)}, {position})"


def in_time_range(timestamp: str, start: datetime, end: datetime | None) -> str:
    """Build a predicate that ``timestamp`` is in ``[start, end)``, with no upper bound if ``end`` is None."""
    return f"({timestamp} >= {time_literal(start)}" + (
        f" AND {timestamp} < {time_literal(end)})" if end else ")"
    )


def to_date_expr(timestamp: str) -> str:
    """Cast ``timestamp`` to a date."""
    return f"CAST({timestamp} AS DATE)"


def to_date_key(timestamp: str) -> str:
    """Convert ``timestamp`` to an integer date key in yyyymmdd format."""
    return f"(year({timestamp}) * 10000 + month({timestamp}) * 100 + day({timestamp}))"


def month_start(timestamp: str) -> str:
    """Truncate ``timestamp`` to the first day of its month."""
    return f"trunc({to_date_expr(timestamp)}, 'month')"


def to_month_index(timestamp: str) -> str:
    """Convert ``timestamp`` to months since year 0. Subtract two indexes to get their distance in calendar months."""
    return f"(year({timestamp}) * 12 + month({timestamp}) - 1)"


def is_weekend(timestamp: str) -> str:
    """Build a predicate that ``timestamp`` falls on a Saturday or Sunday."""
    return f"(weekday({timestamp}) >= 5)"


def seconds_between(start: str, end: str) -> str:
    """Compute the seconds from ``start`` to ``end``, truncating fractional seconds."""
    return f"CAST({end} - {start} AS BIGINT)"


def format_timestamp(timestamp: str) -> str:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return f"left(CAST({timestamp} AS STRING), 19)"


def format_timestamp_micros(timestamp: str) -> str:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return f"concat({format_timestamp(timestamp)}, '.', rpad(substr(CAST({timestamp} AS STRING), 21), 6, '0'))"


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``, empty if ``last`` is before ``first``."""

    first: date
    last: date

    @property
    def day_count(self) -> int:
        """The number of days in the range."""
        return max((self.last - self.first).days + 1, 0)

    def covers(self, timestamp: str) -> str:
        """Build a predicate that the date of ``timestamp`` is within the range."""
        return f"({to_date_expr(timestamp)} BETWEEN {date_literal(self.first)} AND {date_literal(self.last)})"
