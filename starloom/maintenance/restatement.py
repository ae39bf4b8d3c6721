"""Restate the foreign keys of the point-in-time fact tables after late-arriving dimension changes.

The facts store the timestamps used for their version lookups, so no source tables are read. Only events at or
after the earliest change to their inventory item or staff member are looked up again, and only partitions
with a changed foreign key are rewritten.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import TOTAL_TYPE
from starloom.operators.frames import aggregate, union_all
from starloom.operators.skew import HotKeys, is_broadcast_sized, lookup_join
from starloom.operators.validity import find_earliest_differences, join_version_as_of
from starloom.plans.dimensions import DIMENSIONS, Dimension
from starloom.schema.core import FACT_PAYMENT_POINT_IN_TIME, FACT_RENTAL_POINT_IN_TIME
from starloom.schema.spec import Field, Table
from starloom.schema.staging import PAYMENT
from starloom.session import run_concurrently
from starloom.storage.incremental import update_rows
from starloom.storage.scratch import materialize, materialize_with_metric
from starloom.storage.warehouse import Draft, Release

RESTATEMENTS = Table(
    "core.fact_restatements",
    [
        Field("fact", "string"),
        Field("source_id", "bigint"),
        Field("date_fk", "int"),
        Field("inventory_id", "bigint", nullable=True),
        Field("staff_id", "bigint"),
        Field("amount", TOTAL_TYPE, nullable=True),
        Field("old_inventory_version", "int", nullable=True),
        Field("new_inventory_version", "int", nullable=True),
        Field("old_staff_version", "int", nullable=True),
        Field("new_staff_version", "int", nullable=True),
    ],
)
"""Audit log with one row for each restatement of a fact row."""

CHANGE_HASH_BUCKETS = 1 << 19
"""Number of hash buckets used when the changed keys are too large to broadcast; each holds its earliest change time."""


@dataclass(frozen=True)
class _FactSpec:
    """A fact table, its grain columns, and the timestamp column used for each dimension's as-of lookup."""

    name: str
    table: Table
    grain: Sequence[str]
    times: Mapping[str, str]

    @property
    def since_a_change(self) -> str:
        return " OR ".join(
            f"{time_column} >= {name}_changed"
            for name, time_column in self.times.items()
        )


_FACT_SPECS = (
    _FactSpec(
        "payment",
        FACT_PAYMENT_POINT_IN_TIME,
        PAYMENT.columns,
        {"inventory": "rental_date", "staff": "payment_date"},
    ),
    _FactSpec(
        "rental",
        FACT_RENTAL_POINT_IN_TIME,
        ["rental_id"],
        {"inventory": "rental_date", "staff": "rental_date"},
    ),
)


def _filter_candidate_rows(
    fact_rows: DataFrame, fact: _FactSpec, changed_keys: Sequence[DataFrame]
) -> DataFrame:
    """Prefilter to rows at or after an inventory or staff change without shuffling them; may include false positives."""
    candidates = fact_rows
    for dimension, keys in zip(DIMENSIONS, changed_keys, strict=True):
        bucket_expr = (
            f"pmod(xxhash64({dimension.history.natural_key}), {CHANGE_HASH_BUCKETS})"
        )
        earliest_changes = aggregate(
            keys,
            [f"{bucket_expr} AS _slot"],
            f"min(differs_from) AS {dimension.name}_changed",
        )
        candidates = candidates.join(
            F.broadcast(earliest_changes), F.expr(f"{bucket_expr} = _slot"), "left"
        ).drop("_slot")
    return candidates.filter(fact.since_a_change).select(fact_rows.columns)


def _find_stale_key_rows(
    release: Release, fact: _FactSpec, changed_keys: Sequence[DataFrame]
) -> DataFrame:
    """Return rows not referencing the version valid at event time, with the correct key and version in ``new_`` columns."""
    candidates = fact_rows = release.read(fact.table)
    HotKeys.expect(
        fact_rows, *(dimension.history.natural_key for dimension in DIMENSIONS)
    )
    if not all(map(is_broadcast_sized, changed_keys)):
        candidates = _filter_candidate_rows(fact_rows, fact, changed_keys)
    for dimension, keys in zip(DIMENSIONS, changed_keys, strict=True):
        change_times = keys.withColumnRenamed(
            "differs_from", f"{dimension.name}_changed"
        )
        candidates = lookup_join(
            candidates,
            change_times,
            dimension.history.natural_key,
            "left",
            keys_from=fact_rows,
        )
    candidates = candidates.filter(fact.since_a_change)

    for dimension in DIMENSIONS:
        name, history, versions = (
            dimension.name,
            dimension.history,
            release.read(dimension.table),
        )
        columns = [
            f"version_no AS new_{name}_version",
            f"{history.surrogate_key} AS new_{name}_fk",
        ]
        candidates = join_version_as_of(
            candidates,
            fact.times[name],
            versions,
            history.natural_key,
            columns,
            keys_from=fact_rows,
        )
    return candidates.filter(
        " OR ".join(f"NOT {name}_fk <=> new_{name}_fk" for name in fact.times)
    )


def _restate_fact(
    draft: Draft, fact: _FactSpec, changed_keys: Sequence[DataFrame]
) -> DataFrame:
    stale_rows, stale_count = materialize_with_metric(
        _find_stale_key_rows(draft, fact, changed_keys), "count(*)"
    )
    if stale_count:
        update_columns = [
            f"{name}_{suffix}" for name in fact.times for suffix in ("fk", "version")
        ]
        update_rows(
            draft,
            fact.table,
            stale_rows.withColumns(
                {name: stale_rows[f"new_{name}"] for name in update_columns}
            ),
            fact.grain,
        )
    return stale_rows.selectExpr(
        "*",
        f"'{fact.name}' AS fact",
        f"{fact.name}_id AS source_id",
        f"{fact.name}_date_fk AS date_fk",
        *(f"{name}_version AS old_{name}_version" for name in fact.times),
    ).select(RESTATEMENTS.columns)


def restate_facts(draft: Draft, baseline_release: Release) -> DataFrame:
    """Re-key both fact tables from the dimensions in ``baseline_release`` to those in the draft.

    Row counts and amounts are unchanged. Returns the rows appended to ``RESTATEMENTS``; rerunning appends none.
    """

    def find_changed_keys(dimension: Dimension) -> DataFrame:
        before = baseline_release.read(dimension.table)
        after = draft.read(dimension.table)
        history = dimension.history
        return materialize(
            find_earliest_differences(
                before, after, history.natural_key, history.surrogate_key
            )
        )

    changed_keys = run_concurrently(
        draft.spark,
        *(partial(find_changed_keys, dimension) for dimension in DIMENSIONS),
    )
    audit_rows = union_all(
        run_concurrently(
            draft.spark,
            *(
                partial(_restate_fact, draft, fact, changed_keys)
                for fact in _FACT_SPECS
            ),
        )
    )
    return (
        audit_rows if audit_rows.isEmpty() else draft.append(RESTATEMENTS, audit_rows)
    )
