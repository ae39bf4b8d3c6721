"""The two SCD Type 2 dimensions: inventory with film attributes, and staff with store location.

A version's attributes are looked up when it is inserted. Later changes to a film, store, address or city
do not create a version; they only appear the next time the inventory or staff row changes.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from starloom.operators.scd2 import Scd2Spec, merge_changes, build_versions
from starloom.operators.skew import lookup_join
from starloom.schema.core import DIM_INVENTORY, DIM_STAFF
from starloom.schema.spec import Table
from starloom.schema.staging import INVENTORY, STAFF
from starloom.session import run_concurrently
from starloom.sources.snapshots import SourceHistory
from starloom.sources.tables import Sources
from starloom.storage.warehouse import Draft

FILM_ATTRIBUTES = (
    "film_id",
    "title",
    "rental_duration",
    "rental_rate",
    "length",
    "rating",
)
LOCATION_ATTRIBUTES = ("address", "district", "city_name")


def build_store_locations(sources: Sources) -> DataFrame:
    """Left-join each store to its address and city; ``located`` is true if both exist."""
    cities_df = sources["city"].selectExpr(
        "city_id", "city AS city_name", "true AS _found"
    )
    addresses_df = lookup_join(sources["address"], cities_df, "city_id", "left")
    return lookup_join(sources["store"], addresses_df, "address_id", "left").selectExpr(
        "store_id",
        "address_id",
        "address",
        "district",
        "city_id",
        "city_name",
        "_found <=> true AS located",
    )


def _with_film(discs: DataFrame, sources: Sources) -> DataFrame:
    films_df = sources["film"].selectExpr(*FILM_ATTRIBUTES, "true AS _found")
    joined_df = lookup_join(discs, films_df, "film_id", "left")
    return joined_df.selectExpr(
        "* EXCEPT (_found)", "false AS is_inferred", "_found <=> true AS lookup_found"
    )


def _with_location(staff: DataFrame, sources: Sources) -> DataFrame:
    stores_df = build_store_locations(sources).select(
        "store_id", *LOCATION_ATTRIBUTES, "located"
    )
    joined_df = lookup_join(staff, stores_df, "store_id", "left")
    return joined_df.selectExpr(
        "* EXCEPT (located)", "located <=> true AS lookup_found"
    )


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension and its source.

    Attributes:
        resolve: adds the attributes and ``lookup_found`` to source rows, given the lookup tables.
    """

    table: Table
    staged: Table
    history: Scd2Spec
    resolve: Callable[[DataFrame, Sources], DataFrame]

    @property
    def name(self) -> str:
        """The name of the source table."""
        return self.staged.bare_name

    @property
    def identity(self) -> list[str]:
        """SQL expressions for ``dimension`` and ``natural_id``, used in results that span several dimensions."""
        return [
            f"'{self.name}' AS dimension",
            f"{self.history.natural_key} AS natural_id",
        ]

    def merge(self, draft: Draft, changes_df: DataFrame, lookups: Sources) -> None:
        """Merge changed source rows, each with its ``run_no``, into the stored dimension."""
        merged_df = merge_changes(
            draft.read(self.table),
            changes_df,
            self.history,
            lambda df: self.resolve(df, lookups),
        )
        draft.replace(self.table, merged_df)

    def versions(self, sources: Sources) -> DataFrame:
        """Compute the versions produced by loading each snapshot and then the current table, without storing them."""
        return build_versions(
            self.resolve(SourceHistory(sources, self.name).changes(), sources),
            self.history,
        )


INVENTORY_DIMENSION = Dimension(
    DIM_INVENTORY,
    INVENTORY,
    Scd2Spec(
        "inventory_pk",
        "inventory_id",
        (*FILM_ATTRIBUTES, "is_inferred"),
        placeholder="is_inferred",
    ),
    _with_film,
)

STAFF_DIMENSION = Dimension(
    DIM_STAFF,
    STAFF,
    Scd2Spec("staff_pk", "staff_id", ("first_name", "last_name", *LOCATION_ATTRIBUTES)),
    _with_location,
)

UNIQUE_STAFF_DIMENSION = replace(
    STAFF_DIMENSION, table=replace(DIM_STAFF, unique=["staff_id"])
)
"""The staff dimension for deployments that require a unique ``staff_id``; a second version fails the load."""

DIMENSIONS = (INVENTORY_DIMENSION, STAFF_DIMENSION)


def build_dimension_versions(sources: Sources) -> list[DataFrame]:
    """Build the ``versions`` of the inventory and staff dimensions concurrently."""
    spark = sources["inventory"].sparkSession
    return run_concurrently(
        spark,
        lambda: INVENTORY_DIMENSION.versions(sources),
        lambda: STAFF_DIMENSION.versions(sources),
    )
