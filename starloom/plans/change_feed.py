"""Change feed of dimension differences between two releases, for applying to a replica."""

from pyspark.sql import DataFrame

from starloom.operators.constraints import conform_to_schema
from starloom.operators.frames import union_all
from starloom.plans.dimensions import DIMENSIONS, Dimension
from starloom.plans.summaries import diff_versions, get_version_columns
from starloom.storage.warehouse import Release


def build_change_feed(before: Release, after: Release) -> DataFrame:
    """Return the full row and ``change`` type of each changed version; the other dimension's attributes are null."""
    change_dfs = (
        diff_versions(before, after, dimension)
        .filter("change IS NOT NULL")
        .selectExpr(
            *get_version_columns(dimension), "change", *dimension.history.attributes
        )
        for dimension in DIMENSIONS
    )
    return union_all(change_dfs, fill_missing=True)


def apply_change_feed(
    replica_df: DataFrame, feed_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Idempotently upsert a change feed into a dimension replica. The feed's validity bounds may be strings."""
    key_renames = {
        "surrogate_key": dimension.history.surrogate_key,
        "natural_id": dimension.history.natural_key,
    }
    upserts_df = conform_to_schema(
        feed_df.filter(f"dimension = '{dimension.name}'").withColumnsRenamed(
            key_renames
        ),
        dimension.table,
    )
    return replica_df.join(
        upserts_df, dimension.history.surrogate_key, "left_anti"
    ).unionByName(upserts_df)
