"""Tests for warehouse constraints, atomic releases and scratch storage."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from starloom.operators.constraints import ConstraintViolation
from starloom.schema.spec import Field, Table, partition_by_day
from starloom.session import run_concurrently
from starloom.storage.files import Folder
from starloom.storage.incremental import (
    MAX_KEY_RANGES,
    PruningFilter,
    append_new_rows,
    compact,
)
from starloom.storage.scratch import materialize, scratch_scope, get_checkpoint_dir
from starloom.storage.warehouse import Warehouse
from tests.support import make_df, to_local_path, collect_sorted, settings

OWNERS = Table("test.owners", [Field("owner_pk", "bigint")], primary_key="owner_pk")
ITEMS = Table(
    "test.items",
    [
        Field("item_pk", "bigint"),
        Field("name", "string", width=3),
        Field("price", "decimal(4,2)", nullable=True),
        Field("owner_fk", "bigint", nullable=True),
        Field("in_stock", "boolean", default="true"),
    ],
    primary_key="item_pk",
    unique=["name"],
    foreign_keys={"owner_fk": OWNERS},
)
EVENTS = Table(
    "test.events",
    [Field("happened", "date"), Field("n", "int", nullable=True)],
    partitions=[partition_by_day("happened")],
)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)


def _make_owners_df(spark, *keys):
    return make_df(spark, OWNERS.ddl, [(key,) for key in keys])


def _make_items_df(spark, *rows):
    return make_df(
        spark, "item_pk bigint, name string, price decimal(9,3), owner_fk int", rows
    )


def _make_events_df(spark, *rows):
    return make_df(spark, "happened date, n int", rows)


def test_write_casts_types_truncates_padding_and_fills_defaults(spark, warehouse):
    stored_df = warehouse.replace(
        ITEMS,
        _make_items_df(
            spark, (1, "😀😀    ", Decimal("99.994"), None), (2, "", None, None)
        ),
    )
    assert collect_sorted(stored_df) == [
        (1, "😀😀 ", Decimal("99.99"), None, True),
        (2, "", None, None, True),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("row", "broken"),
    [
        ((2, None, None, 7), "not_null(name)"),
        ((2, " abc", None, 7), "width(name)"),
        ((2, "abc\t", None, 7), "width(name)"),
        ((2, "b", Decimal("99.995"), 7), "range(price)"),
        ((1, "b", None, 7), "primary_key(item_pk)"),
        ((2, "a", None, 7), "unique(name)"),
        ((2, "b", None, 8), "foreign_key(owner_fk)"),
    ],
)
def test_constraint_violation_is_reported_and_rolls_back_draft(
    spark, warehouse, row, broken, ansi
):
    warehouse.replace(OWNERS, _make_owners_df(spark, 8))
    original_files = set(to_local_path(warehouse.location).glob("test.*/**/*.parquet"))

    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        ConstraintViolation
    ) as exc_info:
        with warehouse.draft() as draft:
            draft.replace(OWNERS, _make_owners_df(spark, 7))
            draft.replace(ITEMS, _make_items_df(spark, (1, "a", None, 7), row))

    assert exc_info.value.counts == {broken: 1}
    assert collect_sorted(warehouse.read(OWNERS)) == [(8,)]
    assert (
        set(to_local_path(warehouse.location).glob("test.*/**/*.parquet"))
        == original_files
    )


def test_unique_constraints_and_partitioning_persist_until_redeclared(spark, warehouse):
    unconstrained_table = replace(EVENTS, partitions=())
    duplicates_df = _make_events_df(spark, (MONDAY, 1), (FRIDAY, 1))
    warehouse.replace(replace(EVENTS, unique=["n"]), _make_events_df(spark))
    warehouse.replace(
        unconstrained_table, _make_events_df(spark, (MONDAY, 1), (FRIDAY, 2))
    )
    assert collect_sorted(warehouse.release().read(EVENTS, [FRIDAY]), "n") == [(2,)]
    with pytest.raises(ConstraintViolation, match="all keys are listed in") as exc_info:
        warehouse.replace(unconstrained_table, duplicates_df)
    assert collect_sorted(exc_info.value.offenders) == [
        (EVENTS.name, "unique(n)", ["1"], 2)
    ]

    with warehouse.draft() as draft:
        draft.redeclare(unconstrained_table)
        draft.append(unconstrained_table, duplicates_df)
    assert warehouse.read(unconstrained_table).count() == 4
    with pytest.raises(ValueError, match="other partitions"):
        warehouse.release().read(EVENTS, [FRIDAY])


def test_pruning_filter_covers_all_batch_keys_within_range_limit(spark):
    batch_df = spark.range(90).selectExpr(
        f"date_add('{MONDAY}', int(id div 2)) AS happened", "int(id * id) AS n"
    )
    pruning_filter = PruningFilter.of(batch_df, replace(EVENTS, sorted_by=["n"]))
    assert (len(pruning_filter.partitions), pruning_filter.keys.count("BETWEEN")) == (
        45,
        MAX_KEY_RANGES,
    )
    assert batch_df.filter(pruning_filter.keys).count() == 90
    assert (
        spark.range(90 * 90).toDF("n").filter(pruning_filter.keys).count()
        < 0.6 * 90 * 90
    )


def test_extreme_primary_keys_do_not_collide(spark, warehouse):
    keys = [-(2**63), -32769, -32768, -1, 0, 1, 32768, 32769, 2**63 - 1]
    assert warehouse.replace(OWNERS, _make_owners_df(spark, *keys)).count() == len(keys)


def test_enforces_conditional_not_null_constraint(spark, warehouse):
    table = replace(
        EVENTS,
        fields=[
            Field("happened", "date"),
            Field("n", "int", nullable="day(happened) = 1"),
        ],
    )
    warehouse.replace(table, _make_events_df(spark, (MONDAY, None)))
    with pytest.raises(ConstraintViolation, match=r"not_null\(n\)"):
        warehouse.replace(table, _make_events_df(spark, (TUESDAY, None)))


def test_rejects_missing_column_without_default(spark, warehouse):
    with pytest.raises(ValueError, match="lack price"):
        warehouse.replace(ITEMS, _make_items_df(spark).drop("price"))


def test_readers_have_snapshot_isolation(spark, warehouse):
    original_df = warehouse.replace(OWNERS, _make_owners_df(spark, 1))
    with warehouse.draft() as draft:
        draft.replace(OWNERS, draft.read(OWNERS).selectExpr("owner_pk + 1 AS owner_pk"))
        draft.append(OWNERS, _make_owners_df(spark, 3))
        assert collect_sorted(warehouse.read(OWNERS)) == [(1,)]

    assert collect_sorted(warehouse.read(OWNERS)) == [(2,), (3,)]
    assert (
        collect_sorted(original_df)
        == collect_sorted(warehouse.release(1).read_named(OWNERS.name))
        == [(1,)]
    )


def test_rejects_second_concurrent_writer(spark, warehouse):
    first_draft = warehouse.draft()
    second_draft = warehouse.draft()
    first_draft.replace(OWNERS, _make_owners_df(spark, 1))
    second_draft.replace(OWNERS, _make_owners_df(spark, 2))
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert collect_sorted(warehouse.read(OWNERS)) == [(1,)]
    with pytest.raises(FileExistsError):
        Warehouse.new(spark, warehouse.location)


def test_finds_latest_release_for_any_release_number(warehouse):
    for number in range(1, 20):
        with warehouse.draft() as draft:
            assert draft.advance("job", number)
            assert not draft.advance("job", number)
        assert (warehouse.release().number, warehouse.release().marks) == (
            number,
            {"job": number},
        )


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    warehouse.replace(
        EVENTS, _make_events_df(spark, (MONDAY, 1), (TUESDAY, 2), (FRIDAY, 3))
    )
    friday_files = warehouse.release().read(EVENTS, [FRIDAY]).inputFiles()
    with warehouse.draft() as draft:
        draft.replace_partitions(
            EVENTS, _make_events_df(spark, (MONDAY, 9)), [MONDAY, TUESDAY]
        )

    assert collect_sorted(warehouse.read(EVENTS)) == [
        (MONDAY, 9, MONDAY),
        (FRIDAY, 3, FRIDAY),
    ]
    assert warehouse.release().read(EVENTS, [FRIDAY]).inputFiles() == friday_files
    with pytest.raises(
        ValueError, match="outside the replaced"
    ), warehouse.draft() as draft:
        draft.replace_partitions(EVENTS, _make_events_df(spark, (FRIDAY, 9)), [MONDAY])


def test_append_deduplicates_rows_and_compaction_preserves_them(spark, warehouse):
    with warehouse.draft() as draft:
        for n in (1, 2, 3):
            append_new_rows(
                draft,
                EVENTS,
                _make_events_df(
                    spark, (MONDAY, n), (MONDAY, n), (MONDAY, None), (FRIDAY, 0)
                ),
            )
        assert draft.writes_per_partition(EVENTS) == {str(MONDAY): 3, str(FRIDAY): 1}
        compact(draft, EVENTS, most_writes=2)
        assert draft.writes_per_partition(EVENTS) == {str(MONDAY): 1, str(FRIDAY): 1}
    assert collect_sorted(warehouse.read(EVENTS), "n") == [
        (None,),
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_deduplicates_small_batch_against_table_too_large_to_broadcast(
    spark, warehouse
):
    warehouse.replace(
        EVENTS,
        spark.range(50_000).selectExpr(f"DATE '{MONDAY}' AS happened", "int(id) AS n"),
    )
    batch_df = _make_events_df(spark, (MONDAY, 7), (MONDAY, -7), (MONDAY, None))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    ), warehouse.draft() as draft:
        assert collect_sorted(append_new_rows(draft, EVENTS, batch_df), "n") == [
            (None,),
            (-7,),
        ]
        assert append_new_rows(draft, EVENTS, batch_df).isEmpty()


def test_retired_paths_exclude_retained_releases_and_open_drafts(spark, warehouse):
    for key in (1, 2, 3):
        warehouse.replace(OWNERS, _make_owners_df(spark, key))
    warehouse.draft().replace(OWNERS, _make_owners_df(spark, 4))
    paths = [warehouse.release(number).paths(OWNERS.name)[0] for number in (1, 2)]
    assert warehouse.retired_paths() == paths
    assert warehouse.retired_paths(keep_releases=2) == paths[:1]


def test_folder_removes_only_reserved_paths(spark, tmp_path):
    (tmp_path / "data").mkdir()
    with pytest.raises(KeyError):
        Folder(spark, str(tmp_path)).remove("data")
    assert (tmp_path / "data").exists()


def test_scratch_scope_cleans_up_own_tables_including_those_from_worker_threads(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_dfs = run_concurrently(
            spark,
            lambda: materialize(spark.range(3)),
            lambda: materialize(spark.range(3)),
        )
        files = [to_local_path(uri) for df in scratch_dfs for uri in df.inputFiles()]
        assert all(
            file.exists()
            and file.is_relative_to(to_local_path(get_checkpoint_dir(spark)))
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert outer_scope_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=spark_context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
