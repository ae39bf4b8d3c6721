"""Top-down forecasting of daily rentals per store.

A single store's daily counts are mostly noise, so level, annual seasonality and weekday effects are
estimated for the whole chain, and the forecast is allocated to stores by their recent share of rentals.
Each estimate uses the full history with exponentially decaying weights.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from starloom.functions.times import date_literal, to_date_expr
from starloom.operators.frames import aggregate
from starloom.sources.rentals import join_rentals_with_discs
from starloom.storage.scratch import materialize

DAYS_PER_YEAR = 364
"""Exactly 52 weeks, so that a one-year lag falls on the same weekday."""

LEVEL_HALF_LIFE_DAYS = 14
SEASON_HALF_LIFE_DAYS = 10
GROWTH_HALF_LIFE_DAYS = 63
WEEKDAY_HALF_LIFE_DAYS = 364
SHARE_HALF_LIFE_DAYS = 91

SEASON_WEIGHT = 2 / 3
"""Weight of the prior-year estimate in the level when all recent days have comparable prior-year data."""


def forecast_total_demand(history: dict[int, int], horizon: int) -> list[float]:
    """Forecast chain-wide rentals for days 0 to ``horizon - 1`` from ``history``, keyed by negative day offset.

    The level blends recent weeks with the same period a year earlier, scaled by year-over-year growth. The
    prior year is weighted by how much of it the chain was open for, so its weight ramps up gradually from zero.
    """
    if not history:
        return [0.0] * horizon
    days = np.arange(min(history), 0)
    rentals, prior_year_rentals = (
        np.array([history.get(day - lag, 0) for day in days], float)
        for lag in (0, DAYS_PER_YEAR)
    )
    # A day with no rentals counts as open if its trailing week had any; otherwise the chain was closed.
    is_open, was_open = (
        np.convolve(counts, np.ones(7))[: len(days)] > 0
        for counts in (rentals, prior_year_rentals)
    )

    def decay_weights(half_life: float, center: float = 0) -> np.ndarray:
        return 0.5 ** (abs(days - center) / half_life)

    def weighted_ratio(
        numerators: np.ndarray, denominators: np.ndarray, weights: np.ndarray
    ) -> float:
        return (
            numerators @ weights / (denominators @ weights)
            if denominators @ weights
            else 0.0
        )

    weekday_means = [
        weighted_ratio(
            rentals, is_open, decay_weights(WEEKDAY_HALF_LIFE_DAYS) * (days % 7 == day)
        )
        for day in range(7)
    ]
    baseline = np.take(weekday_means, days % 7)
    growth_weights = decay_weights(GROWTH_HALF_LIFE_DAYS)
    level = weighted_ratio(rentals, baseline, decay_weights(LEVEL_HALF_LIFE_DAYS))
    prior_year_level = weighted_ratio(
        rentals,
        baseline * is_open,
        decay_weights(SEASON_HALF_LIFE_DAYS, horizon / 2 - DAYS_PER_YEAR),
    )
    growth = weighted_ratio(rentals, prior_year_rentals, growth_weights * was_open)
    prior_year_coverage = np.average(was_open, weights=growth_weights)
    level += SEASON_WEIGHT * prior_year_coverage * (growth * prior_year_level - level)
    return [float(level * weekday_means[day % 7]) for day in range(horizon)]


def forecast_demand(
    rental: DataFrame, inventory: DataFrame, store: DataFrame, start: date, horizon: int
) -> DataFrame:
    """Return each store's ``forecast`` and ``actual`` for ``horizon`` days from ``start``, fitted on earlier rentals."""
    rentals_with_offset = rental.selectExpr(
        "rental_id",
        "inventory_id",
        f"datediff({to_date_expr('rental_date')}, {date_literal(start)}) AS day",
    ).filter(f"day < {horizon}")
    rentals = join_rentals_with_discs(
        rentals_with_offset, inventory.select("inventory_id", "store_id")
    )
    demand = materialize(aggregate(rentals, ["store_id", "day"], "count(*) AS actual"))

    history = demand.filter("day < 0")
    # Safe to collect: one row per day, regardless of the number of rentals and stores.
    daily_totals = dict(aggregate(history, ["day"], "sum(actual)").collect())
    decay = 0.5 ** (1 / SHARE_HALF_LIFE_DAYS)
    weighted_total = (
        sum(count * decay**-day for day, count in daily_totals.items()) or 1.0
    )
    store_shares = aggregate(
        history,
        ["store_id"],
        f"sum(actual * pow({decay}D, -day)) / {weighted_total}D AS share",
    )

    total_forecast_expr = f"posexplode(array({', '.join(f'{value}D' for value in forecast_total_demand(daily_totals, horizon))})) AS (day, chain)"
    return (
        store.join(store_shares, "store_id", "left")
        .selectExpr("*", total_forecast_expr)
        .join(demand.filter("day >= 0"), ["store_id", "day"], "left")
        .selectExpr(
            "store_id",
            f"date_add({date_literal(start)}, day) AS forecast_day",
            "coalesce(actual, 0) AS actual",
            "coalesce(share, 0) * chain AS forecast",
        )
    )
