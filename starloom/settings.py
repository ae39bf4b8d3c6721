"""Default business dates, used by jobs when the caller does not provide them."""

from datetime import date, datetime

from starloom.functions.times import DateRange

LOAD_TIME = datetime(2026, 1, 15)
"""Timestamp of the load that reads the current source tables."""

CALENDAR = DateRange(date(2007, 1, 1), date(2026, 1, 1))
"""Date range covered by reports and by a new warehouse's date dimension."""

TRAINING_CUTOFF = datetime(2025, 7, 1)
"""Models are trained on events before this timestamp."""
