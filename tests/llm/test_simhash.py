"""Tests for SimHash fingerprints and connected components against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from starloom.llm.corpus import stored
from starloom.llm.jobs import simhash_near_dedup
from starloom.llm.simhash import (
    find_anchors_within,
    with_component_id,
    find_fingerprint_edges,
    find_simhash_components,
)
from tests.llm.brute_force import find_connected_components, simhash
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    read_sample_rows,
    texts_by_id,
)
from tests.support import make_df, get_physical_plan, collect_sorted, get_sample_dir


def _compute_expected_clusters(rows):
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts_by_id(rows).items()}
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in sorted(
            find_connected_components(fingerprints, 4).items()
        )
    ]


def _to_signed_int64(value):
    return value - (value >> 63 << 64)


def _flip_bits(value, positions):
    return value ^ sum(1 << position for position in positions)


def test_sample_clusters_match_brute_force(spark):
    assert collect_sorted(
        simhash_near_dedup(spark, get_sample_dir("sf0.001"))
    ) == _compute_expected_clusters(read_sample_rows("documents", "sf0.001"))


def test_handles_short_texts_texts_without_words_and_tied_bit_votes(spark):
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, "a b c", "a b c d", "a b c d e", "A\tB  C\nD e"]
    )
    assert collect_sorted(
        find_simhash_components(documents(spark, rows))
    ) == _compute_expected_clusters(rows)


def test_each_point_has_one_anchor_and_probes_all_neighbour_anchors():
    rng = random.Random(1)
    for point in [0, 2**31 - 1, *(rng.getrandbits(31) for _ in range(20))]:
        neighbours = np.array(
            [
                _flip_bits(point, positions)
                for n in range(3)
                for positions in combinations(range(31), n)
            ]
        )
        nearest_anchors, counts = find_anchors_within(neighbours, 1)
        assert set(counts) == {1}
        assert set(nearest_anchors) == set(find_anchors_within(np.array([point]), 3)[0])


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(4, 256), (4, 2), (3, 256), (0, 256)]
)
def test_components_match_brute_force_regardless_of_differing_bit_positions(
    spark, without_broadcasts, max_distance, tile_size
):
    rng, values = random.Random(max_distance), []
    for low_flips in range(6):
        for high_flips in range(6 - low_flips):
            for top_bit_case in range(6):
                positions = [31, *rng.sample(range(31), 5)][top_bit_case % 2 :][
                    :low_flips
                ]
                positions += [63, *rng.sample(range(32, 63), 5)][
                    top_bit_case % 3 > 0 :
                ][:high_flips]
                values += [value := rng.getrandbits(64), _flip_bits(value, positions)]
    for _ in range(60):
        values.append(_flip_bits(values[-1], rng.sample(range(32, 64), max_distance)))
    fingerprints = dict(zip(rng.sample(range(-999, 999), len(values)), values))

    fingerprints_df = make_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        [(i, _to_signed_int64(value)) for i, value in fingerprints.items()],
    )
    result_df = with_component_id(fingerprints_df, max_distance, tile_size)
    assert dict(
        collect_sorted(result_df, "doc_id", "component_id")
    ) == find_connected_components(fingerprints, max_distance)


def test_dense_cluster_edge_count_is_linear_in_cluster_size(spark):
    cluster = [
        (_flip_bits(12345, positions),) for positions in combinations(range(63), 2)
    ]
    edge_count = find_fingerprint_edges(
        make_df(spark, "fingerprint bigint", cluster), 4
    ).count()
    assert len(cluster) - 1 <= edge_count < 20 * len(cluster)


def test_anchor_probes_are_not_broadcast_even_for_few_fingerprints(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        "starloom.llm.simhash.stored",
        lambda df: plans.append(get_physical_plan(df)) or stored(df),
    )
    find_fingerprint_edges(
        stored(spark.range(500).selectExpr("xxhash64(id) AS fingerprint")), 4
    )
    assert re.findall(r"(\w+Join) \[anchor#\w+, [^]]*tile#", plans[-1]) == [
        "SortMergeJoin"
    ]
