"""Predict the probability of a late return from the features known at checkout.

The model is a logistic regression: an intercept plus effects for the rental duration and weekday, the customer
and the film. The per-customer and per-film effects are too numerous for one machine, so they are stored as
DataFrames. Each is fitted with one aggregation, a Newton step on the residuals of the previously fitted effects.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from starloom.functions.times import time_literal
from starloom.operators.frames import aggregate
from starloom.operators.skew import lookup_join
from starloom.session import run_concurrently
from starloom.sources.rentals import (
    DAYS_RENTED_EXPR,
    join_inventory_with_film,
    join_rentals_with_discs,
)
from starloom.storage.scratch import materialize, materialize_with_metric

SHRINKAGE = {"terms": 5.0, "customer_id": 0.7, "film_id": 20.0}
"""L2 penalty (inverse prior variance of the effects) for each categorical feature, in fitting order."""

_PROBABILITY_EXPR = "1 / (1 + exp(-log_odds))"


def label_rentals(
    rental: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Return distinct rentals of known films with features and ``is_late`` (null without a valid return date)."""
    rentals = join_rentals_with_discs(
        rental.drop("staff_id"),
        join_inventory_with_film(inventory, film, "rental_duration"),
    )
    return rentals.selectExpr(
        "rental_id",
        "customer_id",
        "film_id",
        "rental_duration * 7 + weekday(rental_date) AS terms",
        f"if(return_date >= rental_date, {DAYS_RENTED_EXPR} > rental_duration, NULL) AS is_late",
    )


def _add_effect(
    df: DataFrame, feature_col: str, effects_df: DataFrame, keys_from: DataFrame
) -> DataFrame:
    joined_df = lookup_join(df, effects_df, feature_col, "left", keys_from=keys_from)
    return joined_df.selectExpr(
        "* EXCEPT (log_odds, effect)", "log_odds + coalesce(effect, 0) AS log_odds"
    )


@dataclass(frozen=True)
class LateReturnModel:
    """Logistic model with an intercept and, per feature, a DataFrame of each value's ``effect`` on the log-odds."""

    intercept: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, rentals: DataFrame) -> LateReturnModel:
        """Fit the model on the output of ``label_rentals``, ignoring rows with a null label."""
        labeled_df, (late_count, total_count) = materialize_with_metric(
            rentals.filter("is_late IS NOT NULL"), "struct(count_if(is_late), count(*))"
        )
        intercept = math.log((late_count + 1) / (total_count - late_count + 1))
        df = labeled_df.selectExpr("*", f"{intercept}D AS log_odds")
        effects = {}
        for feature_col, shrinkage in SHRINKAGE.items():
            newton_step = (
                f"sum(int(is_late) - p) / (sum(p * (1 - p)) + {shrinkage}) AS effect"
            )
            effects[feature_col] = materialize(
                aggregate(
                    df.selectExpr("*", f"{_PROBABILITY_EXPR} AS p"),
                    [feature_col],
                    newton_step,
                )
            )
            df = _add_effect(df, feature_col, effects[feature_col], labeled_df)
        return cls(intercept, effects)

    def score(self, rentals: DataFrame) -> DataFrame:
        """Add ``late_probability`` to the output of ``label_rentals``. Unseen customers and films have zero effect."""
        df = rentals.selectExpr("*", f"{self.intercept}D AS log_odds")
        for feature_col, effects_df in self.effects.items():
            df = _add_effect(df, feature_col, effects_df, rentals)
        return df.selectExpr(
            *rentals.columns, f"{_PROBABILITY_EXPR} AS late_probability"
        )


def train_and_score_rentals(
    rental: DataFrame, inventory: DataFrame, film: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on the rentals returned before ``cutoff`` and score those that start at or after it."""
    train_df = label_rentals(
        rental.filter(f"return_date < {time_literal(cutoff)}"), inventory, film
    )
    test_df = label_rentals(
        rental.filter(f"rental_date >= {time_literal(cutoff)}"), inventory, film
    )
    model, materialized_df = run_concurrently(
        rental.sparkSession,
        lambda: LateReturnModel.fit(train_df),
        lambda: materialize(test_df),
    )
    return model.score(materialized_df).select(
        "rental_id", "is_late", "late_probability"
    )
