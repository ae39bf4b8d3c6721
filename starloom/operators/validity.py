"""As-of lookups, audits and compaction over the validity ranges of an SCD Type 2 dimension.

A version is valid from ``effective_date_from`` (inclusive) to ``effective_date_to`` (exclusive). Where
versions overlap, the highest ``version_no`` takes precedence. A key gains at most one version per load,
which bounds the size of the per-key arrays and windows in this module.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.operators.frames import aggregate, count_duplicates
from starloom.operators.skew import lookup_join


def _select_ranges(versions_df: DataFrame, key: str, *extra_exprs: str) -> DataFrame:
    return versions_df.selectExpr(
        key,
        "version_no",
        "effective_date_from AS starts",
        "effective_date_to AS ends",
        *extra_exprs,
    )


def build_timeline(
    versions_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Split each key's history into non-overlapping ranges, each with the columns of its highest valid version.

    Returns ``key``, ``valid_from``, ``valid_to`` and ``columns``, which are ``selectExpr``
    expressions. Periods without a valid version produce no range.
    """
    higher_window = f"OVER (PARTITION BY {key} ORDER BY version_no DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    ranges_df = _select_ranges(
        versions_df, key, f"struct({', '.join(columns)}) AS carried"
    ).filter("starts < ends")
    overlaps_df = ranges_df.selectExpr(
        "*",
        f"min(starts) {higher_window} < ends AS is_contested",
        f"collect_list(struct(starts, ends)) {higher_window} AS rivals",
    )
    # An overlapped version applies from its own start, and from each higher version's end, until a higher version starts.
    is_effective = "starts <= t AND t < ends AND NOT exists(rivals, r -> r.starts <= t AND t < r.ends)"
    segment_end = "least(ends, array_min(filter(rivals.starts, next -> next > t)))"
    segment_starts = (
        f"filter(array_union(array(starts), rivals.ends), t -> {is_effective})"
    )
    segments = (
        f"transform({segment_starts}, t -> struct(t AS starts, {segment_end} AS ends))"
    )
    valid_ranges_expr = f"inline(if(is_contested, {segments}, array(struct(starts, ends)))) AS (valid_from, valid_to)"
    return overlaps_df.selectExpr(key, valid_ranges_expr, "carried.*")


def join_version_as_of(
    events_df: DataFrame,
    time_column: str,
    versions_df: DataFrame,
    key: str,
    columns: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``columns`` from the version of ``key`` that was valid at each event's ``time_column``.

    Overlaps are resolved on the dimension side, so each event matches at most one range and the
    result needs no ranking. ``how`` and ``keys_from`` are passed to ``lookup_join``.
    """
    timeline_df = build_timeline(versions_df, key, columns)
    range_condition = f"valid_from <= {time_column} AND {time_column} < valid_to"
    joined_df = lookup_join(
        events_df, timeline_df, key, how, condition=range_condition, keys_from=keys_from
    )
    return joined_df.drop("valid_from", "valid_to")


def find_earliest_differences(
    before_df: DataFrame, after_df: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Return each ``key`` whose ranges differ between two snapshots; lookups before ``differs_from`` agree in both."""
    ranges_df = _select_ranges(
        before_df.unionByName(after_df), key, surrogate_key
    ).repartition(key)
    bounds_df = ranges_df.selectExpr(
        key, surrogate_key, "posexplode(array(starts, ends)) AS (side, bound)"
    )
    return aggregate(
        count_duplicates(bounds_df).filter("copies = 1"),
        [key],
        "min(bound) AS differs_from",
    )


def find_range_anomalies(versions_df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``, ``version_no`` and anomaly (``finding``) in that version's validity range.

    An ``inverted`` range ends before it starts, an ``empty`` one has equal bounds, a ``gap`` starts after
    the previous version ends, and an ``overlap`` intersects any lower version.
    """
    window_spec = f"PARTITION BY {key} ORDER BY version_no"
    lower_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    anomaly_checks = """map(
        'inverted', ends < starts,
        'empty', ends = starts,
        'gap', starts > try_element_at(lower, -1).ends,
        'overlap', exists(lower, v -> greatest(v.starts, starts) < least(v.ends, ends))
    )"""
    return (
        _select_ranges(versions_df, key)
        .selectExpr("*", f"collect_list(struct(starts, ends)) {lower_window} AS lower")
        .selectExpr(
            key, "version_no", f"explode({anomaly_checks}) AS (finding, applies)"
        )
        .filter("applies")
        .drop("applies")
    )


def with_chain_start(
    versions_df: DataFrame, key: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Add ``first_version``, the first version number in each chain of contiguous, unchanged versions.

    A version extends the chain if it starts where the previous one ends and has the same ``compare_columns`` values.
    """
    window = f"OVER (PARTITION BY {key} ORDER BY version_no)"
    values_struct = f"struct({', '.join(compare_columns)})"
    extends_chain = f"lag(effective_date_to) {window} = effective_date_from AND lag({values_struct}) {window} = {values_struct}"
    return versions_df.selectExpr(
        "*", f"if({extends_chain}, NULL, version_no) AS _break"
    ).selectExpr(*versions_df.columns, f"max(_break) {window} AS first_version")
