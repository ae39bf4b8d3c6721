"""Tests for SCD Type 2 merges and validity range queries."""

from dataclasses import astuple
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.functions.times import BEGINNING_OF_TIME as LO
from starloom.functions.times import END_OF_TIME as HI
from starloom.operators.constraints import ConstraintViolation
from starloom.operators.scd2 import (
    Scd2Spec,
    classify_changes,
    merge_changes,
    build_versions,
)
from starloom.operators.validity import (
    find_range_anomalies,
    with_chain_start,
    join_version_as_of,
)
from starloom.storage.scratch import materialize
from tests.row_model import apply_changes
from tests.support import at, make_df, collect_sorted

HISTORY = Scd2Spec("pk", "id", ["value"])
DIMENSION_SCHEMA = (
    "pk bigint, id bigint, version_no int, value string,"
    " effective_date_from timestamp_ntz, effective_date_to timestamp_ntz, is_active boolean"
)
CHANGES_SCHEMA = "id bigint, value string, last_update timestamp_ntz, deleted timestamp_ntz, lookup_found boolean, run_no int"
T1, T2, T3, T4 = TIMES = [at(f"2024-0{month}-01") for month in (1, 2, 3, 4)]

ACTIVE = ("a", LO, HI, True)
CLOSED = ("a", LO, T1, False)
MERGE_CASES = [
    (None, (T2, None, True), "insert", [("b", LO, HI, True)]),
    (None, (T2, T3, True), "insert_deleted", [("b", LO, T3, False)]),
    (None, (T2, None, False), "skip", []),
    (None, (T2, T3, False), "skip", []),
    (ACTIVE, (T2, None, True), "update", [("a", LO, T2, False), ("b", T2, HI, True)]),
    (ACTIVE, (T2, None, False), "close", [("a", LO, T2, False)]),
    (ACTIVE, (T2, T3, True), "delete", [("a", LO, T3, False)]),
    (ACTIVE, (T2, T3, False), "delete", [("a", LO, T3, False)]),
    (CLOSED, (T2, None, True), "restore", [CLOSED, ("b", T2, HI, True)]),
    (CLOSED, (T2, None, False), "ignore", [CLOSED]),
    (CLOSED, (T2, T3, True), "ignore", [CLOSED]),
]


def _changes(spark, runs, first_run=1):
    return make_df(
        spark,
        CHANGES_SCHEMA,
        [
            (*change, run_no)
            for run_no, run in enumerate(runs, first_run)
            for change in run
        ],
    )


def _run_reference_model(runs):
    versions = []
    for run in runs:
        apply_changes(versions, run)
    return sorted(map(astuple, versions))


def test_classifies_and_applies_each_merge_action(spark):
    existing_rows = [
        (100 + key, key, 1, *version)
        for key, (version, *_) in enumerate(MERGE_CASES)
        if version
    ]
    dimension_df = make_df(spark, DIMENSION_SCHEMA, existing_rows)
    changes_df = _changes(
        spark,
        [[(key, "b", *change) for key, (_, change, *_) in enumerate(MERGE_CASES)]],
    )

    actions = collect_sorted(
        classify_changes(dimension_df, changes_df, "id"), "id", "action"
    )
    assert actions == [(key, case[2]) for key, case in enumerate(MERGE_CASES)]
    merged_df = merge_changes(dimension_df, changes_df, HISTORY).drop(
        "pk", "version_no"
    )
    assert collect_sorted(merged_df) == [
        (key, *version) for key, case in enumerate(MERGE_CASES) for version in case[3]
    ]


def test_all_four_change_sequences_match_reference_model_regardless_of_batching(spark):
    change_types = [None, *product([False, True], repeat=2)]
    runs = [[], [], [], []]
    for key, sequence in enumerate(product(change_types, repeat=4)):
        for run, time, flags in zip(runs, TIMES, sequence):
            if flags:
                run.append(
                    (
                        key,
                        str(time),
                        time,
                        time.replace(day=9) if flags[0] else None,
                        flags[1],
                    )
                )
    expected = _run_reference_model(runs)

    for batch_sizes in ([1, 1, 1, 1], [1, 3], [4]):
        dimension_df = make_df(spark, DIMENSION_SCHEMA, [])
        offset = 0
        for batch_size in batch_sizes:
            changes_df = _changes(spark, runs[offset : offset + batch_size], offset + 1)
            dimension_df = materialize(merge_changes(dimension_df, changes_df, HISTORY))
            offset = offset + batch_size
        assert collect_sorted(dimension_df) == expected
    assert collect_sorted(build_versions(_changes(spark, runs), HISTORY)) == sorted(
        row[1:] for row in expected
    )


_CHANGE_STRATEGY = st.tuples(
    st.sampled_from("ab"),
    st.sampled_from(TIMES),
    st.none() | st.sampled_from(TIMES),
    st.booleans(),
)
_RUN_STRATEGY = st.dictionaries(
    st.sampled_from([-(2**63), -1, 0, 7, 2**63 - 1]), _CHANGE_STRATEGY
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    runs=st.lists(_RUN_STRATEGY, min_size=2, max_size=6),
    stored_runs=st.integers(0, 2),
    layout=st.integers(1, 5),
)
def test_merge_matches_reference_model_for_any_timestamp_order_and_partitioning(
    spark, runs, stored_runs, layout
):
    runs = [[(key, *change) for key, change in run.items()] for run in runs]
    dimension_df = make_df(
        spark, DIMENSION_SCHEMA, _run_reference_model(runs[:stored_runs])
    )
    merged_df = merge_changes(
        dimension_df, _changes(spark, runs[stored_runs:]).repartition(layout), HISTORY
    )
    assert collect_sorted(merged_df) == _run_reference_model(runs)


def test_lookup_found_column_is_optional(spark):
    changes_df = _changes(spark, [[(1, "a", T1, None, False)]]).drop("lookup_found")
    assert collect_sorted(
        merge_changes(make_df(spark, DIMENSION_SCHEMA, []), changes_df, HISTORY)
    ) == [(1, 1, 1, *ACTIVE)]


def test_rejects_duplicate_keys_within_run(spark):
    changes_df = _changes(
        spark,
        [
            [
                (5, "a", T1, None, True),
                (5, "b", T2, None, True),
                (6, "a", T1, None, True),
            ]
        ],
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        merge_changes(make_df(spark, DIMENSION_SCHEMA, []), changes_df, HISTORY)
    assert exc_info.value.examples == {"unique(id, run_no)": [5]}


def test_as_of_join_selects_highest_valid_version_for_all_three_range_combinations(
    spark,
):
    histories = list(product(product(TIMES, repeat=2), repeat=3))
    versions = [
        (0, key, n, "", *bounds, False)
        for key, history in enumerate(histories)
        for n, bounds in enumerate(history, 1)
    ]
    events = list(product(range(len(histories)), [LO, *TIMES, T2.replace(day=9)]))

    joined_df = join_version_as_of(
        make_df(spark, "id bigint, time timestamp_ntz", events),
        "time",
        make_df(spark, DIMENSION_SCHEMA, versions),
        "id",
        ["version_no"],
    )

    def get_expected_version(key, time):
        return max(
            (
                n
                for n, (start, end) in enumerate(histories[key], 1)
                if start <= time < end
            ),
            default=None,
        )

    assert collect_sorted(joined_df) == [
        (*event, get_expected_version(*event)) for event in sorted(events)
    ]


def test_detects_range_anomalies_and_version_chains(spark):
    ranges = [
        ("a", LO, T1),
        ("a", T1, T1),
        ("b", T1, T2),
        ("b", T4, T3),
        ("b", T3, T4),
        ("b", LO, HI),
    ]
    versions_df = make_df(
        spark,
        DIMENSION_SCHEMA,
        [(n, 1, n, *version, False) for n, version in enumerate(ranges, 1)],
    )

    anomalies = collect_sorted(
        find_range_anomalies(versions_df, "id"), "version_no", "finding"
    )
    assert anomalies == [(2, "empty"), (4, "gap"), (4, "inverted"), (6, "overlap")]
    chain_starts = collect_sorted(
        with_chain_start(versions_df, "id", ["value"]), "version_no", "first_version"
    )
    assert chain_starts == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 4), (6, 6)]
