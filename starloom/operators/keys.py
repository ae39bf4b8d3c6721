"""Surrogate key generation without shuffling all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from starloom.operators.frames import aggregate
from starloom.storage.scratch import materialize_with_metric

ROW_BITS = 33
"""Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition."""


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of an integer column, or 0 if the DataFrame is empty."""
    return df.selectExpr(f"coalesce(max({key}), 0)").first()[0]


def with_sequential_key(
    df: DataFrame, output_col: str, order: Sequence[str], after: int = 0
) -> DataFrame:
    """Add consecutive keys starting at ``after + 1``, in ascending order of the ``order`` columns.

    Rows are range-partitioned, sorted and materialized with their index in the partition, which is then
    offset by the sizes of the preceding partitions. If ``order`` is unique, the keys are deterministic
    regardless of input partitioning or task retries. The result is cheap to read more than once.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partition_id_expr = f"CAST(shiftright(_position, {ROW_BITS}) AS INT)"
    materialized, max_partition_id = materialize_with_metric(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _position"),
        f"coalesce(max({partition_id_expr}), 0)",
    )
    partition_sizes = (
        dict(aggregate(materialized, [partition_id_expr], "count(*)").collect())
        if max_partition_id
        else {}
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max_partition_id)
        ),
        initial=after + 1,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_expr}]"
    )
    return materialized.selectExpr(
        f"{offset_expr} + _position % {1 << ROW_BITS}L AS {output_col}", *df.columns
    )


def with_row_key(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique positive key to each row without a shuffle. The keys may have gaps.

    The keys depend on partitioning, so write the result immediately, and use it only for tables that are
    fully rebuilt and not referenced by foreign keys.
    """
    return df.selectExpr(f"monotonically_increasing_id() + 1 AS {output_col}", "*")


def assign_new_surrogate_keys(
    existing_keys: DataFrame, df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Assign consecutive surrogate keys, after the current maximum, to natural keys not yet in ``existing_keys``."""
    new_keys = (
        df.select(natural_key).distinct().join(existing_keys, natural_key, "left_anti")
    )
    return with_sequential_key(
        new_keys,
        surrogate_key,
        [natural_key],
        get_max_key(existing_keys, surrogate_key),
    )
