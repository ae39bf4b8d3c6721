"""Tests for the stored output and idempotency of erasure, restatement and dimension repairs."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starloom.maintenance import erasure, lookups, restatement
from starloom.operators.constraints import ConstraintViolation, require_non_overlapping
from starloom.plans.dimensions import INVENTORY_DIMENSION
from starloom.reports.stockouts import find_stockouts
from starloom.schema.core import DIM_INVENTORY
from tests.support import at, make_df, to_local_path, collect_sorted, make_sources

OLD = at("2024-03-01")
CUTOFF = at("2025-01-15")
RECENT = at("2025-09-01")
FILM = (1, "First", None, None, 1, 3, Decimal(1), None, Decimal(9), None, OLD, None, "")


def _read_customer_ids(*directories):
    files = [
        file
        for directory in directories
        for file in to_local_path(directory).rglob("*.parquet")
    ]
    return sorted(
        value
        for file in files
        for value in pq.ParquetFile(file).read()["customer_id"].to_pylist()
    )


def test_repeated_attribute_update_adds_only_one_version(spark, warehouse):
    sources = make_sources(
        spark, film=[FILM], inventory=[(7, 1, 1, OLD, None), (8, 1, 1, OLD, OLD)]
    )
    with warehouse.draft() as draft:
        INVENTORY_DIMENSION.merge(
            draft, sources["inventory"].selectExpr("*", "1 AS run_no"), sources
        )
    updates_df = make_df(spark, "film_id bigint, rating string", [(1, "PG".ljust(30))])
    for _ in range(2):
        with warehouse.draft() as draft:
            lookups.offer_attributes(
                draft, INVENTORY_DIMENSION, updates_df, "film_id", RECENT
            )

    columns = (
        "inventory_pk",
        "inventory_id",
        "version_no",
        "title",
        "rating",
        "effective_date_to",
    )
    assert warehouse.release().number == 2
    assert collect_sorted(warehouse.read(DIM_INVENTORY), *columns) == [
        (1, 7, 1, "First", None, RECENT),
        (2, 8, 1, "First", None, OLD),
        (3, 7, 2, "First", "PG".ljust(10), at("9999-01-01")),
    ]


def test_overlap_check_allows_adjacent_ranges_and_rejects_overlaps(spark):
    ranges_df = make_df(
        spark,
        "key int, low int, high int",
        [(1, 0, 5), (1, 5, 9), (2, 0, 9), (2, 3, 4)],
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        require_non_overlapping(ranges_df, "key", "low", "high", "ranges")
    assert exc_info.value.examples == {"disjoint(key)": [2]}


def test_back_to_back_rental_extends_stockout_and_disc_swap_does_not_start_one(spark):
    rentals = [(1, 1, 3), (2, 3, 8), (1, 4, 5), (1, 5, 7), (1, 5, 6)]
    day_ts = {day: at(f"2025-01-0{day}") for day in range(1, 10)}
    sources = make_sources(
        spark,
        inventory=[(1, 1, 1, OLD, None), (2, 1, 1, OLD, None), (3, 1, 1, OLD, OLD)],
        rental=[
            (rental_id, day_ts[start], inventory_id, 1, day_ts[end], 1)
            for rental_id, (inventory_id, start, end) in enumerate(rentals)
        ],
    )
    stockouts_df = find_stockouts(
        sources["inventory"], sources["rental"], day_ts[1], day_ts[9]
    )
    assert collect_sorted(stockouts_df) == [
        (1, 1, 2, 1, 3 * 86400, 3 * 86400, day_ts[4])
    ]
