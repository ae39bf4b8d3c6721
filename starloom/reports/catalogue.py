"""Catalogue reports: stock levels, market basket analysis, film PageRank and store transfer networks."""

from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.times import date_literal, to_date_expr, to_month_index
from starloom.operators.baskets import find_frequent_pairs
from starloom.operators.frames import aggregate, union_all
from starloom.operators.graphs import connected_components, page_rank
from starloom.operators.ordered import LAST, with_running_aggregate
from starloom.operators.skew import lookup_join
from starloom.operators.validity import build_timeline
from starloom.sources.rentals import join_rentals_with_discs


def count_stock_at_month_start(
    inventory_versions: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count the discs in stock per film as of the start of each month, using the inventory versions."""

    def ceil_month_offset(column: str) -> str:
        return f"{to_month_index(f'{column} - INTERVAL 1 MICROSECOND')} - {to_month_index(date_literal(first_month))} + 1"

    max_offset_expr = f"{to_month_index(date_literal(last_month))} - {to_month_index(date_literal(first_month))}"
    # Pre-aggregate discs with the same month range before exploding it into one row per month.
    stock_ranges = aggregate(
        build_timeline(inventory_versions, "inventory_id", ["film_id"]),
        [
            "film_id",
            f"greatest({ceil_month_offset('valid_from')}, 0) AS first_held",
            f"least({ceil_month_offset('valid_to')} - 1, {max_offset_expr}) AS last_held",
        ],
        "count(*) AS discs",
    )
    monthly_stock = stock_ranges.filter("first_held <= last_held").selectExpr(
        "*", "explode(sequence(first_held, last_held)) AS n"
    )
    month_expr = f"add_months({date_literal(first_month)}, n) AS month_start"
    return aggregate(monthly_stock, [month_expr, "film_id"], "sum(discs) AS discs")


def find_films_rented_together(
    rental: DataFrame, inventory: DataFrame, min_baskets: int
) -> DataFrame:
    """Return frequent film pairs with support and lift; a basket groups rentals by customer, staff member and day."""
    basket_items = rental.selectExpr(
        "customer_id",
        "staff_id",
        f"{to_date_expr('rental_date')} AS day",
        "inventory_id",
    )
    basket_films = lookup_join(
        basket_items, inventory.select("inventory_id", "film_id"), "inventory_id"
    )
    pairs = find_frequent_pairs(
        basket_films, ["customer_id", "staff_id", "day"], "film_id", min_baskets
    )
    return pairs.withColumnsRenamed({"item_a": "film_a", "item_b": "film_b"})


def compute_film_page_rank(
    rental: DataFrame, inventory: DataFrame, iterations: int
) -> DataFrame:
    """Compute each film's PageRank, where a customer's consecutive rentals of different films form an edge."""
    rentals = rental.select("rental_id", "rental_date", "customer_id", "inventory_id")
    film_rentals = join_rentals_with_discs(
        rentals, inventory.select("inventory_id", "film_id")
    ).drop("inventory_id")
    order_by = ["rental_date", "rental_id"]
    transitions = with_running_aggregate(
        film_rentals,
        "before",
        LAST,
        "film_id",
        ["customer_id"],
        order_by,
        keys_from=rental,
    )
    edges = aggregate(
        transitions,
        ["nullif(before, film_id) AS source", "film_id AS target"],
        "count(*) AS weight",
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "film_id")


def find_transfer_networks(inventory_history: DataFrame, store: DataFrame) -> DataFrame:
    """Group stores into connected components, linking any two that ever held the same disc.

    Each component is identified by its minimum store id. ``inventory_history`` has an ``inventory_id`` and
    ``store_id`` for each snapshot of each disc.
    """
    # Linking each of a disc's stores to the minimum store id gives the same components as linking all pairs.
    edges = inventory_history.selectExpr(
        "store_id", "min(store_id) OVER (PARTITION BY inventory_id) AS first_store"
    )
    components = connected_components(edges, "store_id", "first_store")
    component_sizes = aggregate(components, ["root"], "count(*) + 1 AS size")
    nodes = union_all(
        df.selectExpr("store_id AS node") for df in (inventory_history, store)
    ).distinct()
    node_roots = nodes.join(components, "node", "left").selectExpr(
        "node", "coalesce(root, node) AS root"
    )
    return lookup_join(
        node_roots, component_sizes, "root", "left", keys_from=components
    ).selectExpr(
        "node AS store_id", "root AS network_id", "coalesce(size, 1) AS network_size"
    )
