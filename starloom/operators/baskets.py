"""Exact frequent item pair mining that scales to baskets of any size.

Small baskets are exploded into pairs. Large baskets get sequential IDs, and a pair's support in them is
computed by intersecting the items' bitmaps. Candidate pairs that occur in no small basket are found as follows:

- Both items must occur in at least ``min_support`` large baskets, so all other items are pruned from those baskets.
- The items must also co-occur outside each item's ``min_support - 1`` largest baskets (prefix filtering).
- The remaining items of a large basket are split into blocks, and block pairs are distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.operators.frames import aggregate
from starloom.operators.keys import with_sequential_key
from starloom.operators.skew import lookup_join
from starloom.session import get_shuffle_partitions
from starloom.storage.scratch import materialize, materialize_with_metric

ITEMS_PER_BLOCK = 64
"""Baskets with more items than this are treated as large and split into blocks of roughly this size."""


def _collect_item_lists(
    basket_items: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    return aggregate(
        basket_items, group_keys, "sort_array(collect_list(item)) AS items"
    )


def _generate_pairs_within_lists(item_lists: DataFrame) -> DataFrame:
    exploded = item_lists.selectExpr("posexplode(items) AS (position, item_a)", "items")
    return exploded.selectExpr(
        "item_a", "explode(slice(items, position + 2, size(items))) AS item_b"
    )


def _generate_pairs_across_blocks(
    blocks: DataFrame, basket_keys: Sequence[str]
) -> DataFrame:
    later_blocks = blocks.filter("block > 0").selectExpr(
        *basket_keys, "explode(sequence(0, block - 1)) AS block", "items AS others"
    )
    # A small input explodes into many pairs, so prevent size-based broadcasting and partition coalescing.
    return (
        blocks.join(later_blocks.hint("merge"), [*basket_keys, "block"])
        .repartition(
            get_shuffle_partitions(blocks.sparkSession), *basket_keys, "items", "others"
        )
        .selectExpr("explode(items) AS item", "others")
        .selectExpr("item", "explode(others) AS other")
        .selectExpr("least(item, other) AS item_a", "greatest(item, other) AS item_b")
    )


def _aggregate_pair_support(
    pairs: DataFrame, support_expr: str = "count(*)"
) -> DataFrame:
    return aggregate(pairs, ["item_a", "item_b"], f"{support_expr} AS baskets")


def prune_by_min_support(large_basket_items: DataFrame, min_support: int) -> DataFrame:
    """Keep each ``item``'s rows from its ``min_support``-th large basket onward, ordered by basket ``number``."""
    rank_expr = "row_number() OVER (PARTITION BY item ORDER BY number) AS rank"
    cutoffs = (
        large_basket_items.selectExpr("item", "number AS start", rank_expr)
        .filter(f"rank = {min_support}")
        .drop("rank")
    )
    return lookup_join(
        large_basket_items, cutoffs, "item", "left_semi", condition="number >= start"
    )


def _count_shared_large_baskets(
    pairs: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Count each pair's shared large ``baskets``, with one row per 64-bit bitmap word that both items occur in."""
    bitmap_expr = "bit_or(shiftleft(1L, CAST(number % 64 AS INT))) AS bits"
    bitmaps = materialize(
        aggregate(large_basket_items, ["item", "number DIV 64 AS word"], bitmap_expr)
    )
    with_bitmap_a = lookup_join(
        pairs, bitmaps.selectExpr("item AS item_a", "word", "bits AS bits_a"), "item_a"
    )
    with_both_bitmaps = lookup_join(
        with_bitmap_a, bitmaps.withColumnRenamed("item", "item_b"), ["item_b", "word"]
    )
    return with_both_bitmaps.selectExpr(
        "item_a", "item_b", "CAST(bit_count(bits_a & bits) AS BIGINT) AS baskets"
    )


def _count_support_with_large_baskets(
    basket_items: DataFrame,
    large_baskets: DataFrame,
    basket_keys: Sequence[str],
    min_support: int,
    block_items: int,
) -> DataFrame:
    basket_ids = with_sequential_key(
        large_baskets.selectExpr("*", "-size AS lack"), "number", ["lack", *basket_keys]
    ).drop("lack")
    items_with_ids = materialize(
        lookup_join(basket_items, basket_ids, basket_keys, "left")
    )
    large_basket_items = items_with_ids.filter("number IS NOT NULL").select(
        "item", "number", "size"
    )

    block_expr = (
        f"CAST(pmod(xxhash64(item), ceil(size / {block_items})) AS INT) AS block"
    )
    blocks = _collect_item_lists(
        prune_by_min_support(large_basket_items, min_support), ["number", block_expr]
    )
    large_basket_pairs = _generate_pairs_within_lists(blocks).union(
        _generate_pairs_across_blocks(blocks, ["number"])
    )
    small_basket_pairs = _generate_pairs_within_lists(
        _collect_item_lists(items_with_ids.filter("number IS NULL"), basket_keys)
    )
    candidates = small_basket_pairs.selectExpr("*", "1L AS baskets").union(
        large_basket_pairs.selectExpr("*", "0L")
    )
    candidates = materialize(_aggregate_pair_support(candidates, "sum(baskets)"))
    return _aggregate_pair_support(
        candidates.union(_count_shared_large_baskets(candidates, large_basket_items)),
        "sum(baskets)",
    )


def find_frequent_pairs(
    rows: DataFrame,
    basket_keys: Sequence[str],
    item_col: str,
    min_support: int,
    block_items: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_support`` baskets.

    ``baskets`` is the pair's support count, ``baskets_a`` and ``baskets_b`` are the support counts of each item,
    and ``lift`` is the ratio of observed co-occurrences to those expected if the items were independent.
    """
    basket_items = materialize(
        rows.selectExpr(*basket_keys, f"{item_col} AS item").distinct()
    )
    basket_sizes, (basket_count, max_basket_size) = materialize_with_metric(
        aggregate(basket_items, basket_keys, "count(*) AS size"),
        "struct(count(*), coalesce(max(size), 0))",
    )
    frequent_items = aggregate(basket_items, ["item"], "count(*) AS own").filter(
        f"own >= {min_support}"
    )
    candidate_items = lookup_join(
        basket_items, frequent_items.select("item"), "item", "left_semi"
    )

    if max_basket_size > block_items:
        large_baskets = basket_sizes.filter(f"size > {block_items}")
        pairs = _count_support_with_large_baskets(
            candidate_items, large_baskets, basket_keys, min_support, block_items
        )
    else:
        pairs = _aggregate_pair_support(
            _generate_pairs_within_lists(
                _collect_item_lists(candidate_items, basket_keys)
            )
        )

    pairs = pairs.filter(f"baskets >= {min_support}")
    for side in "ab":
        item_support = frequent_items.selectExpr(
            f"item AS item_{side}", f"own AS baskets_{side}"
        )
        pairs = lookup_join(
            pairs,
            item_support,
            f"item_{side}",
            keys_from=basket_items.selectExpr(f"item AS item_{side}"),
        )
    lift_expr = f"baskets * {basket_count}D / (CAST(baskets_a AS DOUBLE) * baskets_b)"
    return pairs.selectExpr(
        "item_a", "item_b", "baskets", "baskets_a", "baskets_b", f"{lift_expr} AS lift"
    )
