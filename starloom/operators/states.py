"""Snapshot-based change data capture for sources with unreliable timestamps.

``snapshots_df`` holds the rows of every snapshot, numbered by ``run_no`` starting at 1. Each key appears
once per snapshot, so the number of snapshots bounds the size of every window in this module.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.operators.frames import aggregate


def diff_snapshots(
    snapshots_df: DataFrame, key: str, compare_columns: Sequence[str], last_run: int
) -> DataFrame:
    """Return one row per ``state_no`` and key that differs from the previous snapshot, using a single shuffle.

    ``change_type`` is ``added``, ``changed`` or ``removed``; for ``changed``, ``changed_columns`` lists
    the ``compare_columns`` that differ. The other columns come from the newer row, or from the removed row.
    """
    window = f"OVER (PARTITION BY {key} ORDER BY run_no)"
    diff_exprs = ", ".join(
        f"if({column} <=> lag({column}) {window}, NULL, '{column}')"
        for column in compare_columns
    )
    added_or_changed_expr = """CASE
        WHEN run_no > 1 AND NOT _was_there THEN 'added'
        WHEN _was_there AND _differing != '' THEN 'changed'
    END"""
    removed_expr = f"if(run_no < {last_run} AND NOT _stays, 'removed', NULL)"
    return (
        snapshots_df.selectExpr(
            "*",
            f"lag(run_no) {window} <=> run_no - 1 AS _was_there",
            f"lead(run_no) {window} <=> run_no + 1 AS _stays",
            f"concat_ws(',', {diff_exprs}) AS _differing",
        )
        .selectExpr(
            f"stack(2, run_no, {added_or_changed_expr}, if(_was_there, _differing, NULL), run_no + 1, {removed_expr}, NULL)"
            " AS (state_no, change_type, changed_columns)",
            *snapshots_df.drop("run_no").columns,
        )
        .filter("change_type IS NOT NULL")
    )


def find_unchanged_intervals(
    snapshots_df: DataFrame, key: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Return one row per maximal interval of consecutive snapshots in which a key's ``compare_columns`` are unchanged.

    Each row has ``first_run``, ``last_run`` and ``version_no``, which numbers a key's intervals from 1.
    """
    window = f"OVER (PARTITION BY {key} ORDER BY run_no)"
    values_struct = f"struct({', '.join(compare_columns)})"
    is_unchanged = f"lag(run_no) {window} = run_no - 1 AND lag({values_struct}) {window} = {values_struct}"
    versioned_df = snapshots_df.selectExpr(
        "*", f"if({is_unchanged}, 0, 1) AS _begins"
    ).selectExpr("*", f"CAST(sum(_begins) {window} AS INT) AS version_no")
    return aggregate(
        versioned_df,
        [key, "version_no", *compare_columns],
        "min(run_no) AS first_run",
        "max(run_no) AS last_run",
    )
