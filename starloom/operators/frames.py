"""Helpers for common DataFrame operations using SQL expression strings."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate(df: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, both given as SQL expressions as in ``selectExpr``."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with each row's occurrence count in ``copies``."""
    return aggregate(df, df.columns, "count(*) AS copies")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null if ``fill_missing`` is set."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)
