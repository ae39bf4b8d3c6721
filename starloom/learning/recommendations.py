"""Top-k film recommendations for each customer.

Customers mostly rent at one store, so a film's score for a customer is the number of customers who rented
it at that customer's home store, smoothed with its global popularity.

The exact top k is computed without a cross join of customers and films. If a customer has rented ``n``
films, their ``top_k`` best unseen films are within the first ``top_k + n`` positions of the store ranking
or the global ranking, so the cost scales with the number of rentals rather than customers times films.
"""

from pyspark.sql import DataFrame

from starloom.operators.frames import aggregate, union_all
from starloom.operators.keys import with_sequential_key
from starloom.operators.ordered import SUM, with_running_aggregate
from starloom.operators.skew import lookup_join
from starloom.session import run_concurrently
from starloom.storage.scratch import materialize, materialize_with_metric

GLOBAL_PRIOR_WEIGHT = 30
"""Weight of the global popularity prior, as an equivalent number of a store's own customers."""

_NEGATED_SCORE = "-score AS negated"
_RANKING_ORDER = ["negated", "film_id"]
_RANKING_COLUMNS = ["position", "film_id", "score"]


def _with_rank(
    df: DataFrame,
    partition_key: str,
    order: list[str],
    start: int,
    keys_from: DataFrame,
) -> DataFrame:
    counted_df = with_running_aggregate(
        df, "earlier", SUM, "1", [partition_key], order, keys_from
    )
    return counted_df.selectExpr(
        *df.columns, f"coalesce(earlier, 0) + {start} AS position"
    )


def _get_rented_films(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row per customer and rented film, with the store of the latest rental."""
    inventory_lookup = inventory.select("inventory_id", "film_id", "store_id")
    joined_df = lookup_join(
        rental.select("rental_id", "customer_id", "inventory_id"),
        inventory_lookup,
        "inventory_id",
    )
    return aggregate(
        joined_df, ["customer_id", "film_id"], "max_by(store_id, rental_id) AS store_id"
    )


def _get_home_stores(rented_films: DataFrame) -> DataFrame:
    """Return the store where each customer rented the most films."""
    film_counts = aggregate(
        rented_films, ["customer_id", "store_id"], "count(*) AS films"
    )
    return aggregate(
        film_counts,
        ["customer_id"],
        "max(struct(films, store_id)).store_id AS store_id",
    )


def _rank_films_globally(rented_films: DataFrame, num_customers: int) -> DataFrame:
    """Return each rented film's global popularity ``score`` and its rank as ``position``."""
    scored_df = aggregate(
        rented_films,
        ["film_id"],
        f"{GLOBAL_PRIOR_WEIGHT / max(num_customers, 1)}D * count(*) AS score",
    )
    return with_sequential_key(
        scored_df.selectExpr("*", _NEGATED_SCORE), "position", _RANKING_ORDER
    ).select(_RANKING_COLUMNS)


def _rank_films_by_store(
    rented_films: DataFrame, global_ranking: DataFrame
) -> DataFrame:
    """Return the films rented at each store with their smoothed ``score`` and per-store rank as ``position``."""
    renter_counts = aggregate(
        rented_films, ["store_id", "film_id"], "count(*) AS renters"
    )
    joined_df = lookup_join(
        renter_counts,
        global_ranking.drop("position"),
        "film_id",
        keys_from=rented_films,
    )
    scored_df = joined_df.selectExpr(
        "store_id", "film_id", "renters + score AS score"
    ).selectExpr("*", _NEGATED_SCORE)
    return _with_rank(scored_df, "store_id", _RANKING_ORDER, 1, rented_films).select(
        "store_id", *_RANKING_COLUMNS
    )


def _get_candidate_ranks(
    rented_films: DataFrame, home_stores: DataFrame, top_k: int
) -> DataFrame:
    """Return the first ``top_k`` positions, plus one per rented film, for each customer and their home store."""
    top_ranks = home_stores.selectExpr(
        "*", f"explode(sequence(1L, {top_k}L)) AS position"
    )
    extra_ranks = _with_rank(
        rented_films.drop("store_id"),
        "customer_id",
        ["film_id"],
        top_k + 1,
        rented_films,
    ).drop("film_id")
    return top_ranks.unionByName(
        lookup_join(extra_ranks, home_stores, "customer_id", keys_from=rented_films)
    )


def recommend_films(rental: DataFrame, inventory: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` unseen films for each customer with rentals, excluding films that nobody has rented."""
    rented_films = materialize(_get_rented_films(rental, inventory))
    home_stores, num_customers = materialize_with_metric(
        _get_home_stores(rented_films), "count(*)"
    )
    global_ranking, candidate_ranks = run_concurrently(
        rental.sparkSession,
        lambda: _rank_films_globally(rented_films, num_customers),
        lambda: materialize(_get_candidate_ranks(rented_films, home_stores, top_k)),
    )
    candidate_dfs = [
        lookup_join(
            candidate_ranks,
            _rank_films_by_store(rented_films, global_ranking),
            ["store_id", "position"],
        ),
        lookup_join(candidate_ranks, global_ranking, "position"),
        rented_films.selectExpr("*", "true AS is_seen"),
    ]
    merged_df = aggregate(
        union_all(candidate_dfs, fill_missing=True),
        ["customer_id", "film_id"],
        "max(score) AS score",
        "max(is_seen) AS seen",
    )
    rank_expr = "row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, film_id) AS film_rank"
    ranked_df = merged_df.filter("seen IS NULL").selectExpr(
        "customer_id", rank_expr, "film_id", "score"
    )
    return ranked_df.filter(f"film_rank <= {top_k}")
