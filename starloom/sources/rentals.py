"""Shared helpers for deduplicating rentals and enriching them with inventory attributes."""

from pyspark.sql import DataFrame

from starloom.functions.times import to_date_expr
from starloom.operators.frames import aggregate
from starloom.operators.skew import lookup_join

DAYS_RENTED_EXPR = (
    f"datediff({to_date_expr('return_date')}, {to_date_expr('rental_date')})"
)
"""Calendar days from rental to return; a film's ``rental_duration`` is the allowed maximum."""


def deduplicate_rentals(rental: DataFrame) -> DataFrame:
    """Return one row per ``rental_id``.

    Source rows that share a ``rental_id`` are exact duplicates. Grouping by the ID alone lets Spark prune
    unused columns, and leaves the result partitioned for a join on that key.
    """
    value_columns = [column for column in rental.columns if column != "rental_id"]
    return aggregate(
        rental,
        ["rental_id"],
        *(f"min({column}) AS {column}" for column in value_columns),
    )


def join_inventory_with_film(
    inventory: DataFrame, film: DataFrame, *film_columns: str
) -> DataFrame:
    """Return ``inventory_id``, ``film_id`` and ``film_columns`` for each disc with a matching film.

    Soft-deleted discs are included.
    """
    discs = inventory.select("inventory_id", "film_id")
    return lookup_join(discs, film.select("film_id", *film_columns), "film_id")


def join_rentals_with_discs(
    rental: DataFrame, discs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join deduplicated rentals to ``discs``, which must have one row per ``inventory_id``."""
    return lookup_join(
        deduplicate_rentals(rental), discs, "inventory_id", how, keys_from=rental
    )
