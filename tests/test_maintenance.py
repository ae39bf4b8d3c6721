"""Tests for the stored output and idempotency of the maintenance jobs."""

from datetime import date
from decimal import Decimal

import pytest

from starloom.maintenance import history, upserts
from starloom.sources.tables import Sources
from tests.support import at, collect_sorted, count_rows_written, make_sources


def test_events_are_deferred_until_rental_arrives_and_batches_are_idempotent(
    spark, warehouse
):
    rental_ts = at("2025-01-02")
    return_ts = at("2025-01-01")
    payment_rows = [
        (1, 1, 1, 7, Decimal(2), return_ts),
        (1, 1, 1, 7, Decimal(2), return_ts),
        (2, 1, 1, 8, Decimal(5), return_ts),
    ]
    sources = make_sources(
        spark, rental=[(7, rental_ts, 1, 1, return_ts, 1)], payment=payment_rows
    )
    rental_df = sources["rental"]
    payment_df = sources["payment"]
    early_batch = (rental_df.limit(0), rental_df, payment_df)
    late_batch = (rental_df, rental_df.limit(0), payment_df.limit(0))

    balances = []
    for batch_no, batch in [
        (1, early_batch),
        (1, early_batch),
        (2, late_batch),
        (1, early_batch),
    ]:
        with warehouse.draft() as draft:
            upserts.apply_rental_events(draft, batch_no, *batch)
        balances.append(
            collect_sorted(upserts.read_rental_balances(warehouse.release()))
        )
    assert balances == [[], [], *[[(7, rental_ts, return_ts, 1, 2, 2, 2)]] * 2]


def test_new_rental_writes_one_row_and_compaction_rewrites_only_its_partition(
    spark, warehouse, sample
):
    ledger = upserts.build_rental_ledger(ids_per_folder=1000)
    sources = Sources.in_folder(spark, sample)
    new_sources = make_sources(
        spark, rental=[(17_001, at("2026-01-15"), 1, 1, None, 1)]
    )
    with warehouse.draft() as draft:
        upserts.apply_rental_events(
            draft, 1, sources["rental"], sources["rental"], sources["payment"], ledger
        )
        ledger.fold(draft)
    with warehouse.draft() as draft:
        upserts.apply_rental_events(
            draft,
            2,
            new_sources["rental"],
            new_sources["rental"].limit(0),
            new_sources["payment"],
            ledger,
        )
    with warehouse.draft() as draft:
        ledger.fold(draft)

    initial, updated, compacted = map(warehouse.release, (1, 2, 3))
    assert count_rows_written(initial, updated) == 1
    assert (
        len(
            set(compacted.paths(ledger.folded.name))
            - set(initial.paths(ledger.folded.name))
        )
        == 1
    )
    assert len(compacted.paths(ledger.folded.name)) == 18
    assert collect_sorted(ledger.read(compacted)) == collect_sorted(
        ledger.read(updated)
    )


def test_staff_upsert_after_delete_is_treated_as_insert(spark, warehouse):
    change_ts = at("2025-01-01")
    for run_no, deleted in [
        (1, None),
        (2, change_ts),
        (3, None),
        (4, None),
        (2, change_ts),
    ]:
        with warehouse.draft() as draft:
            changes_df = make_sources(
                spark, staff=[(1, "a", "b", run_no, deleted, change_ts)]
            )["staff"]
            upserts.apply_staff_changes(draft, changes_df, run_no)
    assert collect_sorted(warehouse.read(upserts.CURRENT_STAFF)) == [
        (1, "a", "b", 4, change_ts, 3, 4)
    ]
