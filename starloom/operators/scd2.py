"""Type 2 slowly changing dimensions (SCD2) with soft deletes.

A dimension has one row per version: surrogate key, natural key, ``version_no``, attributes,
``effective_date_from``, ``effective_date_to`` and ``is_active``.

A change record has the natural key, the attributes, ``last_update``, ``deleted``, ``run_no`` and
``lookup_found``, which is false if the attributes could not be resolved. Each change maps to one action:

==============  ============  ==========  ======  =====================  ==========================
action          has versions  deleted     lookup  active version         version added
==============  ============  ==========  ======  =====================  ==========================
insert          no            no          found                          open at both ends, active
insert_deleted  no            yes         found                          until ``deleted``
skip            no                        failed
update          one active    no          found   ends at last_update    from last_update, active
close           one active    no          failed  ends at last_update
delete          one active    yes                 ends at ``deleted``
restore         none active   no          found                          from last_update, active
ignore          none active   otherwise
==============  ============  ==========  ======  =====================  ==========================

Attributes are never compared and timestamps are not validated, so a validity range can be empty or inverted.

A *placeholder* (inferred member) represents a late-arriving key and does not count as a version. The key's first
real version replaces it and reuses its surrogate key, so facts that reference it stay valid and are not duplicated.

Merging the changes from multiple runs at once gives the same result as merging them run by run, including
surrogate keys. A key changes at most once per run, so the number of runs bounds the size of every window partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import (
    OPEN_END_LITERAL,
    OPEN_START_LITERAL,
    format_timestamp,
)
from starloom.operators.constraints import require_unique
from starloom.operators.frames import aggregate
from starloom.operators.keys import get_max_key, with_sequential_key
from starloom.session import run_concurrently

Resolver = Callable[[DataFrame], DataFrame]
"""A function that adds lookup attributes and ``lookup_found`` to the changes without dropping any rows."""

VALIDITY_COLUMNS = ("effective_date_from", "effective_date_to", "is_active")

_CHANGE_TIME = "coalesce(deleted, last_update)"
_IS_ACTIVE_AFTER_CHANGE = "(lookup_found AND deleted IS NULL)"
_ADDS_VERSION = "(lookup_found AND (versions_before = 0 OR deleted IS NULL))"
_ACTION_EXPR = """
    CASE
        WHEN versions_before = 0 AND NOT lookup_found THEN 'skip'
        WHEN versions_before = 0 THEN if(deleted IS NULL, 'insert', 'insert_deleted')
        WHEN deleted IS NOT NULL THEN if(was_active, 'delete', 'ignore')
        WHEN lookup_found THEN if(was_active, 'update', 'restore')
        ELSE if(was_active, 'close', 'ignore')
    END"""


@dataclass(frozen=True)
class Scd2Spec:
    """The key and attribute columns of a dimension, and the SQL condition that identifies its placeholder rows."""

    surrogate_key: str
    natural_key: str
    attributes: Sequence[str]
    placeholder: str = "false"


def _passthrough_resolver(changes: DataFrame) -> DataFrame:
    """Pass through changes that already have all their attributes, defaulting ``lookup_found`` to true."""
    return (
        changes
        if "lookup_found" in changes.columns
        else changes.selectExpr("*", "true AS lookup_found")
    )


def _with_prior_state(
    changes: DataFrame, key: str, stored_versions_expr: str, stored_active_expr: str
) -> DataFrame:
    """Add the key's state before each change, starting from its stored state, and the time of its next change."""
    window_spec = f"PARTITION BY {key} ORDER BY run_no"
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    # A soft-deleted row adds a version only if it is the first resolved change for a key with no versions.
    first_is_deleted = (
        f"first(if(lookup_found, deleted IS NOT NULL, NULL), true) {over_preceding}"
    )
    added_count_expr = f"count_if({_IS_ACTIVE_AFTER_CHANGE}) {over_preceding} + if({stored_versions_expr} = 0 AND {first_is_deleted}, 1, 0)"
    return changes.selectExpr(
        "*",
        f"CAST({stored_versions_expr} + {added_count_expr} AS INT) AS versions_before",
        f"coalesce(lag({_IS_ACTIVE_AFTER_CHANGE}) OVER ({window_spec}), {stored_active_expr}) AS was_active",
        f"lag(run_no) OVER ({window_spec}) IS NULL AS is_first_change",
        f"lead({_CHANGE_TIME}) OVER ({window_spec}) AS next_change_time",
    )


def classify_changes(
    dimension: DataFrame,
    changes: DataFrame,
    key: str,
    resolver: Resolver = _passthrough_resolver,
    placeholder_key_expr: str = "NULL",
) -> DataFrame:
    """Add each change's ``action`` and the key's prior state: ``versions_before`` and ``was_active``.

    ``placeholder_key_expr`` is SQL that gives the surrogate key for a placeholder and null for a real version.
    Its value is returned as ``reserved_key``.
    """
    # Filter to the changed keys first to avoid shuffling a large dimension when there are few changes.
    affected_rows = dimension.join(changes.select(key), key, "left_semi")
    real_version_filter = f"FILTER (WHERE {placeholder_key_expr} IS NULL)"
    state_exprs = (
        f"max(version_no) {real_version_filter} AS _versions",
        f"bool_or(is_active) {real_version_filter} AS _active",
    )
    stored_state = aggregate(
        affected_rows,
        [key],
        *state_exprs,
        f"max(CAST({placeholder_key_expr} AS BIGINT)) AS reserved_key",
    )
    # Both sides are shuffled by key anyway, and a sort-merge join preserves that partitioning for the windows.
    joined = resolver(changes).join(stored_state.hint("merge"), key, "left")
    changes_with_state = _with_prior_state(
        joined, key, "coalesce(_versions, 0)", "_active <=> true"
    )
    return changes_with_state.selectExpr(
        "* EXCEPT (_versions, _active)", f"{_ACTION_EXPR} AS action"
    )


def _build_new_versions(
    changes_with_state: DataFrame, spec: Scd2Spec, *leading_exprs: str
) -> DataFrame:
    return changes_with_state.filter(_ADDS_VERSION).selectExpr(
        *leading_exprs,
        spec.natural_key,
        "versions_before + 1 AS version_no",
        *spec.attributes,
        f"if(versions_before = 0, {OPEN_START_LITERAL}, last_update) AS effective_date_from",
        f"coalesce(deleted, next_change_time, {OPEN_END_LITERAL}) AS effective_date_to",
        "deleted IS NULL AND next_change_time IS NULL AS is_active",
    )


def build_versions(changes: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Build versions as if merging into an empty dimension, without surrogate keys. Lazy, with a single shuffle."""
    return _build_new_versions(
        _with_prior_state(changes, spec.natural_key, "0", "false"), spec
    )


def merge_changes(
    dimension: DataFrame,
    changes: DataFrame,
    spec: Scd2Spec,
    resolver: Resolver = _passthrough_resolver,
) -> DataFrame:
    """Return the dimension with the changes merged. Raises ``ConstraintViolation`` if a run has duplicate keys.

    Existing versions keep their surrogate keys. New versions continue the sequence without gaps, ordered by
    run, then with new natural keys before existing ones, then by ascending natural key.
    """
    key = spec.natural_key
    _, max_surrogate_key = run_concurrently(
        changes.sparkSession,
        lambda: require_unique(changes, [key, "run_no"], "change set"),
        lambda: get_max_key(dimension, spec.surrogate_key),
    )
    surrogate_key = spec.surrogate_key
    classified = classify_changes(
        dimension,
        changes,
        key,
        resolver,
        f"if({spec.placeholder}, {surrogate_key}, NULL)",
    )
    # Changes that need no new surrogate key sort last, so their unused sequence numbers leave no gaps.
    flagged = classified.selectExpr(
        "* EXCEPT (action)",
        "versions_before > 0 AS _known",
        f"{_ADDS_VERSION} AND NOT _known AND reserved_key IS NOT NULL AS _fills",
        f"_fills OR NOT {_ADDS_VERSION} AS _needs_no_key",
    )
    numbered = with_sequential_key(
        flagged,
        "_serial",
        ["_needs_no_key", "run_no", "_known", key],
        max_surrogate_key,
    )
    new_versions = _build_new_versions(
        numbered, spec, f"if(_fills, reserved_key, _serial) AS {surrogate_key}"
    )

    superseding_changes = numbered.filter("is_first_change AND was_active OR _fills")
    joined = dimension.join(
        superseding_changes.selectExpr(key, "_fills", f"{_CHANGE_TIME} AS _closed"),
        key,
        "left",
    )
    existing_versions = joined.filter("_fills IS NOT TRUE").withColumns(
        {
            "effective_date_to": F.expr(
                "coalesce(if(is_active, _closed, NULL), effective_date_to)"
            ),
            "is_active": F.expr("is_active AND _closed IS NULL"),
        }
    )
    return existing_versions.select(dimension.columns).unionByName(new_versions)


def format_validity_bounds(versions: DataFrame, exact: bool = False) -> DataFrame:
    """Format the validity bounds as strings, since many clients cannot represent timestamps in the year 9999.

    Fractional seconds are truncated unless ``exact`` is set.
    """
    format_exprs = {
        column: f"CAST({column} AS STRING)" if exact else format_timestamp(column)
        for column in VALIDITY_COLUMNS[:2]
    }
    return versions.withColumns(
        {column: F.expr(expr) for column, expr in format_exprs.items()}
    )
