"""Tests for Kneser-Ney perplexity against a recursive reference, and for the quality classifier on labelled data."""

import random

import numpy as np
import pytest

from starloom.llm.arrays import sort_hashes
from starloom.llm.corpus import stored
from starloom.llm.kneser_ney import (
    classify_quality,
    compute_perplexities,
    train_kneser_ney,
    with_quantiles,
)
from starloom.storage.scratch import new_scratch_path, scratch_scope
from tests.llm.brute_force import START, KneserNey
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import make_df, to_local_path, collect_sorted


def _rows(texts_by_language):
    pairs = [
        (text, language)
        for language, texts in texts_by_language.items()
        for text in texts
    ]
    return [
        (doc_id, text, language, None, None)
        for doc_id, (text, language) in enumerate(pairs)
    ]


def test_reference_model_probabilities_sum_to_one():
    model = KneserNey([generate_text(random.Random(1), 4000)], 3)
    vocabulary = [*model.followers[()], b"unknown"]
    for history in [
        (START, START),
        (b"the", b"and"),
        (b"unknown", b"the"),
        (b"unknown", b"unknown"),
    ]:
        assert sum(
            model.probability((*history, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_perplexities_match_reference_model(spark, without_broadcasts, order):
    rng = random.Random(order)
    train_texts = {
        language: [generate_text(rng, 200, language) for _ in range(40)]
        for language in ("en", "de")
    }
    train_texts[None] = EDGE_CASE_TEXTS
    eval_texts = {
        key: [
            *texts[:3],
            *EDGE_CASE_TEXTS,
            generate_text(rng, 500),
            generate_text(rng, 50, "de"),
        ]
        for key, texts in train_texts.items()
    }
    models = {
        language: KneserNey(texts, order) for language, texts in train_texts.items()
    }

    result_df = compute_perplexities(
        documents(spark, _rows(eval_texts)),
        train_kneser_ney(documents(spark, _rows(train_texts)), order),
    )
    expected = {
        doc_id: models[language].perplexity(text)
        for doc_id, text, language, *_ in _rows(eval_texts)
    }
    assert dict(collect_sorted(result_df, "doc_id", "perplexity")) == pytest.approx(
        expected, rel=1e-9
    )


def test_quantiles_are_per_language_and_equal_for_ties(spark):
    rows = [
        ("de", 5.0),
        ("de", 900.0),
        ("en", 1.0),
        ("en", 2.0),
        ("en", 2.0),
        ("en", 3.0),
        ("fr", None),
    ]
    ranked_rows = collect_sorted(
        with_quantiles(make_df(spark, "language string, perplexity double", rows))
    )
    assert [quantile for *_, quantile in ranked_rows] == [
        0,
        0.5,
        0,
        0.25,
        0.25,
        0.75,
        None,
    ]


def test_classifier_keeps_held_out_high_quality_documents_more_often_than_low_quality(
    spark, sample
):
    labels = {doc_id: quality for doc_id, quality, _ in read_sample_rows("labels")}
    trusted_ids = {
        doc_id for doc_id, quality in labels.items() if quality and doc_id % 2
    }
    docs_df = documents(
        spark,
        [*read_sample_rows("documents"), (-1, "no trusted text", "xx", None, None)],
    )
    predictions_df = classify_quality(
        docs_df, make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in trusted_ids])
    )
    keep_by_id = dict(collect_sorted(predictions_df, "doc_id", "keep"))

    high_quality_kept, low_quality_kept = (
        [keep_by_id[i] for i in labels.keys() - trusted_ids if labels[i] == quality]
        for quality in (1, 0)
    )
    assert np.mean(high_quality_kept) > 0.93 and np.mean(low_quality_kept) < 0.6
    assert np.mean(list(keep_by_id.values())) == pytest.approx(0.9, abs=0.01)
    assert collect_sorted(
        predictions_df.filter("perplexity IS NULL"), "doc_id", "keep"
    ) == [(-1, True)]


def test_training_uses_all_trusted_documents_of_a_high_volume_language(spark):
    rng = random.Random(5)
    texts = [f"{generate_text(rng, 6)} word{i}" for i in range(1600)]
    trusted_ids_df = spark.range(1500).toDF("doc_id")
    model = KneserNey(texts[:1500], 3)
    predictions_df = classify_quality(
        documents(spark, _rows({"en": texts})), trusted_ids_df
    )
    expected = dict(enumerate(map(model.perplexity, texts)))
    assert dict(
        collect_sorted(predictions_df, "doc_id", "perplexity")
    ) == pytest.approx(expected, rel=1e-9)


def test_model_uses_under_nine_bytes_of_disk_per_ngram_and_leaks_no_tables(spark):
    rng = random.Random(6)
    texts = [generate_text(rng, 500) for _ in range(100)]
    ngram_count = sum(map(len, KneserNey(texts, 3).followers.values()))
    tables_before = spark.catalog.listTables()
    with scratch_scope(spark):
        train_kneser_ney(documents(spark, _rows({"en": texts})))
        files = to_local_path(new_scratch_path(spark, "any")).parent.rglob("*.parquet")
        assert 0 < sum(file.stat().st_size for file in files) < 9 * ngram_count
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize(
    ("order", "keys_per_lookup"), [(1, 10**6), (2, 200), (3, 10**6), (4, 200)]
)
def test_perplexities_are_independent_of_batching_and_sharding(
    spark, monkeypatch, order, keys_per_lookup
):
    monkeypatch.setattr("starloom.llm.kneser_ney.WAVE_BYTES", 1000)
    monkeypatch.setattr("starloom.llm.kneser_ney.MAX_WAVES", 2)
    monkeypatch.setattr("starloom.llm.kneser_ney.TASK_BYTES", 12_000 * order)
    monkeypatch.setattr("starloom.llm.count_table.MAX_HOT_KEYS", 50 * (order - 1))
    monkeypatch.setattr("starloom.llm.count_table.KEYS_PER_LOOKUP", keys_per_lookup)
    rng = random.Random(order)
    train_texts = {
        language: [
            *EDGE_CASE_TEXTS,
            *(generate_text(rng, 100, language) for _ in range(30)),
        ]
        for language in ("en", "de")
    }
    eval_rows = _rows(
        {
            language: [*texts, generate_text(rng, 300), generate_text(rng, 50, "fr")]
            for language, texts in train_texts.items()
        }
    )
    models = {
        language: KneserNey(texts, order) for language, texts in train_texts.items()
    }

    result_df = compute_perplexities(
        documents(spark, eval_rows),
        train_kneser_ney(documents(spark, _rows(train_texts)), order),
    )
    expected = {
        doc_id: models[language].perplexity(text)
        for doc_id, text, language, *_ in eval_rows
    }
    assert dict(collect_sorted(result_df, "doc_id", "perplexity")) == pytest.approx(
        expected, rel=1e-9
    )


def test_scoring_shuffles_texts_once_and_does_not_shuffle_model(spark, monkeypatch):
    plans = []

    def capture_plan_and_store(df):
        df.collect()
        plans.append(
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )
        return stored(df)

    monkeypatch.setattr("starloom.llm.kneser_ney.TASK_BYTES", 10_000)
    docs_df = stored(documents(spark, _rows({"en": EDGE_CASE_TEXTS})))
    models = train_kneser_ney(docs_df)
    monkeypatch.setattr("starloom.llm.kneser_ney.stored", capture_plan_and_store)
    compute_perplexities(docs_df, models)
    (plan,) = plans
    assert (
        "Bucketed: true" in plan and plan.count("- Exchange") == 3
    ), "texts, requests and answers"


@pytest.mark.parametrize(
    "hashes",
    [[], [2**64 - 1, 2**40, 2**63, 2**40], [2**63 + 1, 3, 2**63, 2, 3, 2**63 + 1]],
)
def test_hashes_are_sorted_even_if_only_their_low_bits_differ(hashes):
    sorted_hashes, sort_indices = sort_hashes(np.array(hashes, np.uint64))
    assert (
        sorted_hashes.tolist()
        == [hashes[index] for index in sort_indices]
        == sorted(hashes)
    )
    assert sorted(sort_indices) == list(range(len(hashes)))
