"""Skew-tolerant window calculations for groups that may be too large for one task.

A window function sorts each group in a single task. This module splits hot groups into range buckets by
sort order, applies the window to each bucket separately, and combines the result with the aggregate of
the preceding buckets. If there are no hot keys, a plain window is used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import aggregate
from starloom.operators.skew import HotKeys, lookup_join
from starloom.storage.scratch import materialize

SAMPLES_PER_BOUNDARY = 8
"""Sort keys sampled per bucket boundary. Oversampling makes the bucket sizes more even."""


class RunningAggregate(NamedTuple):
    """SQL templates that define a running aggregate over ordered rows.

    Attributes:
        in_window: the window function over ``{value}``.
        of_slice: the equivalent aggregate over a whole bucket, given its ``{order}`` columns.
        joined: the expression that merges ``_carried`` (preceding buckets) with ``_local`` (current bucket).
    """

    in_window: str
    of_slice: str
    joined: str


SUM = RunningAggregate(
    "sum({value})", "sum({value})", "coalesce(_carried + _local, _carried, _local)"
)
MAX = RunningAggregate("max({value})", "max({value})", "greatest(_carried, _local)")
LAST = RunningAggregate(
    "last({value})", "max_by({value}, struct({order}))", "coalesce(_local, _carried)"
)


def _preceding_window_expr(
    agg: RunningAggregate, value_expr: str, keys: Sequence[str], order: Sequence[str]
) -> str:
    return (
        f"{agg.in_window.format(value=value_expr)} OVER (PARTITION BY {', '.join(keys)}"
        f" ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )


def _with_range_bucket(
    df: DataFrame, hot_keys: HotKeys, order: Sequence[str]
) -> DataFrame:
    """Add the bucket index ``_slice``: the number of boundaries at or before a hot-key row, or 0 for other rows.

    Buckets are found by binary search over sampled sort keys, a few per shuffle partition regardless of data size.
    """
    sort_key = f"struct({', '.join([*hot_keys.keys, *order])})"
    stride = max(hot_keys.piece_rows // SAMPLES_PER_BOUNDARY, 1)
    sample_df = df.filter(
        f"{hot_keys.condition} AND pmod(xxhash64({sort_key}), {stride}) = 0"
    )
    boundaries = sample_df.selectExpr(
        f"filter(sort_array(collect_set({sort_key})), (cut, i) -> i % {SAMPLES_PER_BOUNDARY} = 0) AS cuts"
    )
    boundaries_json, boundary_count = boundaries.selectExpr(
        "to_json(cuts)", "size(cuts)"
    ).first()
    step_sizes = ", ".join(
        str(1 << bit) for bit in range(boundary_count.bit_length(), -1, -1)
    )
    search_expr = f"aggregate(array({step_sizes}), 0, (n, step) -> if(get(_cuts, n + step - 1) <= {sort_key}, n + step, n))"
    return (
        df.withColumn(
            "_cuts",
            F.sort_array(
                F.from_json(F.lit(boundaries_json), boundaries.schema["cuts"].dataType)
            ),
        )
        .selectExpr("*", f"if({hot_keys.condition}, {search_expr}, 0) AS _slice")
        .drop("_cuts")
    )


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg: RunningAggregate,
    value_expr: str,
    keys: Sequence[str],
    order: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``: the aggregate of ``value_expr`` over the group's preceding rows, null for its first row.

    Args:
        keys: columns to partition by.
        order: columns to sort each group by, ascending. These, ``keys`` and ``value_expr`` must not be null.
        keys_from: a DataFrame with the same key distribution that is cheaper to scan for hot keys.
    """
    hot_keys = HotKeys.find(df if keys_from is None else keys_from, keys)
    if not hot_keys:
        return df.selectExpr(
            "*",
            f"{_preceding_window_expr(agg, value_expr, keys, order)} AS {output_col}",
        )

    bucketed = _with_range_bucket(materialize(df), hot_keys, order)
    bucket_keys = [*keys, "_slice"]
    bucket_agg_expr = agg.of_slice.format(value=value_expr, order=", ".join(order))
    prefix_aggs = aggregate(
        bucketed.filter(hot_keys.condition),
        bucket_keys,
        f"{bucket_agg_expr} AS _summary",
    ).selectExpr(
        *bucket_keys,
        f"{_preceding_window_expr(agg, '_summary', keys, ['_slice'])} AS _carried",
    )
    # There is one row per bucket of a hot group, so the shuffle partition count bounds the broadcast size.
    return (
        bucketed.selectExpr(
            "*",
            f"{_preceding_window_expr(agg, value_expr, bucket_keys, order)} AS _local",
        )
        .join(F.broadcast(prefix_aggs), bucket_keys, "left")
        .selectExpr(*df.columns, f"{agg.joined} AS {output_col}")
    )


def with_rank(
    df: DataFrame, output_col: str, keys: Sequence[str], value_expr: str
) -> DataFrame:
    """Add ``output_col``: the 1-based rank within the group by ascending ``value_expr``. Ties share a rank.

    If there are hot keys, distinct values are ranked instead of rows, which also avoids skew from many ties.
    """
    materialized = materialize(df.selectExpr("*", f"{value_expr} AS _value"))
    if not HotKeys.find(materialized, keys):
        rank_expr = f"rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY _value)"
        return materialized.selectExpr(*df.columns, f"{rank_expr} AS {output_col}")

    value_counts = aggregate(materialized, [*keys, "_value"], "count(*) AS _ties")
    ranks = with_running_aggregate(
        value_counts, "_smaller", SUM, "_ties", keys, ["_value"], keys_from=materialized
    )
    ranked = lookup_join(materialized, ranks, [*keys, "_value"])
    return ranked.selectExpr(
        *df.columns, f"CAST(coalesce(_smaller, 0) + 1 AS INT) AS {output_col}"
    )
