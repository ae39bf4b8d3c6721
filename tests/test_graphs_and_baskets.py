"""Tests comparing graph algorithms and frequent pair mining with brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from starloom.operators.baskets import find_frequent_pairs, prune_by_min_support
from starloom.operators.graphs import connected_components, page_rank
from starloom.reports.jobs import film_next_rental_rank
from tests.support import make_df, query_duckdb_rows, collect_sorted


def _reference_page_rank(nodes, weights, iterations):
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_connected_components_with_long_chain_large_star_and_self_loop(
    spark, without_broadcasts
):
    chain_nodes = random.Random(3).sample(range(-150, 150), 300)
    star_edges = [(9_000, leaf) for leaf in range(5_000, 8_000)]
    edges_df = make_df(
        spark,
        "a bigint, b bigint",
        [*pairwise(chain_nodes), *star_edges, *star_edges[:5], (10**12, 10**12)],
    )
    expected = [(node, -150) for node in range(-149, 150)] + [
        (node, 5_000) for node in [*range(5_001, 8_000), 9_000]
    ]
    assert collect_sorted(connected_components(edges_df, "a", "b")) == expected


def test_page_rank_with_hub_dangling_and_isolated_nodes(spark, without_broadcasts):
    weights = {(0, leaf): leaf % 3 + 1 for leaf in range(1, 1500)} | {
        (n, n * 7 % 50): 2 for n in range(1, 900, 2)
    }
    rows = [(*edge, weight) for edge, weight in weights.items()] + [
        (None, 5_000, 4),
        (None, 1, 9),
    ]
    ranks_df = page_rank(
        make_df(spark, "source bigint, target bigint, weight bigint", rows),
        iterations=4,
    )
    assert dict(collect_sorted(ranks_df, "node", "score")) == pytest.approx(
        _reference_page_rank([*range(1500), 5_000], weights, 4)
    )


def test_film_rank_matches_page_rank_over_consecutive_customer_rentals(
    spark, source_dir
):
    rentals_sql = """
        SELECT customer_id, film_id FROM (SELECT DISTINCT * FROM rental) JOIN inventory USING (inventory_id)
        ORDER BY rental_date, rental_id"""
    films_by_customer = defaultdict(list)
    for customer, film in query_duckdb_rows(source_dir, rentals_sql):
        films_by_customer[customer].append(film)
    transitions = [
        (a, b)
        for films in films_by_customer.values()
        for a, b in pairwise(films)
        if a != b
    ]
    nodes = {film for films in films_by_customer.values() for film in films}

    ranks = collect_sorted(film_next_rental_rank(spark, source_dir))
    assert {film: score for film, _, score in ranks} == pytest.approx(
        _reference_page_rank(nodes, Counter(transitions), 20), rel=1e-9
    )
    assert Counter({film: weight for film, weight, _ in ranks}) == Counter(
        target for _, target in transitions
    )


def _count_pairs(spark, baskets, min_support, **options):
    basket_items_df = make_df(
        spark,
        "basket int, item int",
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
    )
    pairs_df = find_frequent_pairs(
        basket_items_df, ["basket"], "item", min_support, **options
    )
    return {
        (a, b): count
        for a, b, count in collect_sorted(pairs_df, "item_a", "item_b", "baskets")
    }


@pytest.mark.parametrize(
    ("min_support", "block_items"), [(1, 4), (2, 4), (3, 4), (3, 1000)]
)
def test_frequent_pairs_are_exact_regardless_of_block_size(
    spark, min_support, block_items
):
    rng = random.Random(min_support)
    baskets = [
        rng.sample(range(60), size)
        for size in [1, 2, 3, 4] * 25 + [5, 7, 9, 12] * 20 + [40, 45, 55]
    ]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = {pair: count for pair, count in counts.items() if count >= min_support}
    assert (
        _count_pairs(spark, baskets, min_support, block_items=block_items) == expected
    )


def test_large_baskets_are_pruned_when_items_are_below_min_support(spark):
    large_baskets = [range(start, start + 6_000) for start in range(0, 120_000, 3_000)]
    basket_items_df = make_df(
        spark,
        "number bigint, item int",
        [
            (basket_id, item)
            for basket_id, items in enumerate(large_baskets)
            for item in items
        ],
    )
    assert prune_by_min_support(basket_items_df, 3).isEmpty()
    assert _count_pairs(
        spark, [*large_baskets, (3_000, 3_001), (5_999, 6_000), (0, 1)], 3
    ) == {(3_000, 3_001): 3}


def test_two_baskets_with_all_items_do_not_cause_pair_explosion(spark):
    all_items = range(100_000)
    adjacent_pairs = [(item, item + 1) for item in range(0, 100_000, 2)]
    assert _count_pairs(
        spark, [all_items, all_items, *adjacent_pairs], 3
    ) == dict.fromkeys(adjacent_pairs, 3)
