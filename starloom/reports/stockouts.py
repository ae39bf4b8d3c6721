"""Detect stockouts: periods when all of a store's copies of a film were on loan.

Uses a running count of checkouts and returns instead of a self-join on loans.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from starloom.functions.times import time_literal
from starloom.operators.frames import aggregate
from starloom.operators.ordered import LAST, MAX, SUM, with_running_aggregate
from starloom.operators.skew import cluster_by_key, lookup_join
from starloom.storage.scratch import materialize

_STORE_FILM_KEY = ["store_id", "film_id"]


def _merge_loan_intervals(
    inventory: DataFrame, rental: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return non-overlapping loan intervals per non-deleted disc, with its store, film and their ``copies`` count."""
    clipped = rental.selectExpr(
        "inventory_id",
        f"greatest(rental_date, {time_literal(start)}) AS begins",
        f"least(return_date, {time_literal(end)}) AS ends",
    ).filter("begins < ends")
    loans = aggregate(
        cluster_by_key(clipped, "inventory_id"),
        ["inventory_id", "begins"],
        "max(ends) AS ends",
    )
    with_max_end = with_running_aggregate(
        loans, "covered", MAX, "ends", ["inventory_id"], ["begins"], keys_from=clipped
    )
    disjoint = with_max_end.selectExpr(
        "inventory_id", "greatest(begins, covered) AS begins", "ends"
    ).filter("begins < ends")

    stock = inventory.filter("deleted IS NULL").select("inventory_id", *_STORE_FILM_KEY)
    stock_with_counts = lookup_join(
        stock, aggregate(stock, _STORE_FILM_KEY, "count(*) AS copies"), _STORE_FILM_KEY
    )
    return lookup_join(disjoint, stock_with_counts, "inventory_id", keys_from=clipped)


def find_stockouts(
    inventory: DataFrame, rental: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the count, duration and first occurrence of stockouts per store and film from ``start`` to ``end``.

    Store and film pairs with no stockout are omitted, and deleted discs do not count as copies.
    Unreturned loans are treated as ongoing, and loans with zero or negative duration are ignored.
    """
    intervals = materialize(_merge_loan_intervals(inventory, rental, start, end))
    events = intervals.selectExpr(
        "* EXCEPT (begins, ends)",
        "stack(2, begins, false, ends, true) AS (time, is_return)",
    )
    # Sort checkouts before returns at the same timestamp, so an immediate re-rental does not end a stockout.
    order_by = ["time", "is_return", "inventory_id"]
    running_counts = with_running_aggregate(
        events,
        "away",
        SUM,
        "if(is_return, -1, 1)",
        _STORE_FILM_KEY,
        order_by,
        keys_from=intervals,
    )
    boundaries = running_counts.filter(
        "coalesce(away, 0) + if(is_return, 0, 1) = copies"
    )
    with_start_time = with_running_aggregate(
        boundaries,
        "began",
        LAST,
        "time",
        _STORE_FILM_KEY,
        order_by,
        keys_from=intervals,
    )
    return aggregate(
        with_start_time.filter("is_return AND began < time"),
        [*_STORE_FILM_KEY, "copies"],
        "count(*) AS stockouts",
        "CAST(sum(time - began) AS BIGINT) AS seconds_out",
        "CAST(max(time - began) AS BIGINT) AS longest_seconds",
        "min(began) AS first_stockout",
    )
