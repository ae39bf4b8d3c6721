"""Tests for the log-frequency Bloom filter and its language model scores, compared with smoothed exact counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from starloom.llm import bloom_lm
from starloom.llm.bloom import BloomFilter, build_filter_shard, num_filter_words
from starloom.llm.bloom_lm import (
    SmoothingConfig,
    score_with_bloom_model,
    train_bloom_model,
    score_with_unigrams,
)
from tests.llm.brute_force import START, padded_ngrams
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    generate_text,
    texts_by_id,
)
from tests.support import collect_sorted


def _generate_phrase_texts(rng, phrases, count):
    return [" ".join(rng.choices(phrases, k=30)) for _ in range(count)]


@pytest.fixture(scope="module")
def corpus():
    """Build training and held-out texts from recurring phrases, so that word order matters."""
    rng = random.Random(1)
    phrases = [generate_text(rng, 4) for _ in range(60)]
    return _generate_phrase_texts(rng, phrases, 300), _generate_phrase_texts(
        rng, phrases, 20
    )


def _compute_exact_scores(train_texts, texts, smoothing):
    ngrams = [
        ngram for text in train_texts for ngram in padded_ngrams(text, smoothing.order)
    ]
    counts = Counter(
        ngram[-n:] for ngram in ngrams for n in range(1, smoothing.order + 1)
    )
    vocab_size = len({ngram[-1] for ngram in ngrams}) + 1
    total = len(ngrams) + 0.5 * vocab_size
    growth_exponent = math.log(vocab_size, len(ngrams) + 2)
    counts.update({(START,) * n: len(train_texts) for n in range(1, smoothing.order)})

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / total
        prior = (
            smoothing.prior_tokens
            + smoothing.follower_weight * counts[ngram[:-1]] ** growth_exponent
        )
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior
        )

    return {
        doc_id: sum(
            math.log10(probability(ngram))
            for ngram in padded_ngrams(text, smoothing.order)
        )
        for doc_id, text in texts.items()
    }


def test_filter_never_underestimates_and_rarely_overestimates_counts():
    rng = np.random.default_rng(1)
    smoothing = SmoothingConfig()
    keys, absent_keys = rng.integers(-(2**63), 2**63, (2, 50_000))
    levels = smoothing.quantise(rng.zipf(1.6, len(keys)))
    bloom = BloomFilter.of_shards(
        build_filter_shard(keys, levels, num_filter_words(levels.sum()))
    )
    estimates = bloom.levels(keys, levels.max())
    assert (estimates >= levels).all() and np.mean(estimates > levels) < 0.01
    assert np.mean(bloom.levels(absent_keys, levels.max()) > 0) < 0.01


@pytest.mark.parametrize("order", [1, 2, 3])
def test_broadcast_and_join_scores_match_and_approximate_exact_scores(
    spark, monkeypatch, corpus, order
):
    monkeypatch.setattr(bloom_lm, "TEXT_BYTES_PER_SHARD", 50_000)
    monkeypatch.setattr("starloom.llm.bloom.BROADCAST_PART_BYTES", 9_000)
    monkeypatch.setattr(bloom_lm, "BLOCK_BYTES", 4_000)
    monkeypatch.setattr("starloom.llm.bloom_requests.BLOCKS_PER_LANE", 1)
    (train_texts, held_out), smoothing = corpus, SmoothingConfig(order)
    model = train_bloom_model(
        documents(spark, make_document_rows(train_texts)), smoothing
    )
    docs_df = documents(
        spark, rows := make_document_rows([*held_out, *EDGE_CASE_TEXTS])
    )

    scores = dict(collect_sorted(score_with_bloom_model(docs_df, model)))
    token_counts = dict(
        collect_sorted(score_with_unigrams(docs_df, model), "doc_id", "n_tokens")
    )
    assert model.shards > 1
    assert dict(
        collect_sorted(score_with_bloom_model(docs_df, model, max_broadcast_bytes=0))
    ) == pytest.approx(scores)
    for doc_id, exact_score in _compute_exact_scores(
        train_texts, texts_by_id(rows[: len(held_out)]), smoothing
    ).items():
        assert abs(scores[doc_id] - exact_score) < 0.03 * token_counts[doc_id]


def test_held_out_texts_score_above_unigram_baseline_and_shuffled_texts_below(
    spark, corpus
):
    train_texts, held_out = corpus
    shuffled = [
        " ".join(random.Random(2).sample(text.split(), len(text.split())))
        for text in held_out
    ]
    model = train_bloom_model(documents(spark, make_document_rows(train_texts)))
    docs_df = documents(spark, make_document_rows([*held_out, *shuffled]))
    scores = np.array(
        [score for _, score in collect_sorted(score_with_bloom_model(docs_df, model))]
    ).reshape(2, -1)
    baselines = np.array(
        [row[-1] for row in collect_sorted(score_with_unigrams(docs_df, model))]
    ).reshape(2, -1)
    assert (scores[0] > baselines[0]).all() and (scores[1] < baselines[1]).all()


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_bloom_model(documents(spark, []))
    docs_df = documents(spark, [(1, "a b", None, None, None)])
    assert collect_sorted(score_with_bloom_model(docs_df, model)) == [(1, 0)]
    assert collect_sorted(score_with_unigrams(docs_df, model)) == [(1, 3, 0, 0)]


def test_join_scoring_handles_missing_shards_duplicate_rows_and_empty_input(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom_lm, "TEXT_BYTES_PER_SHARD", 10)
    model = train_bloom_model(documents(spark, make_document_rows(["a b " * 50])))
    docs_df = documents(spark, make_document_rows(["a b c d e f", None]) * 3)
    join_scores = collect_sorted(
        score_with_bloom_model(docs_df, model, max_broadcast_bytes=0)
    )
    assert model.table.count() < model.shards
    assert (
        join_scores == collect_sorted(score_with_bloom_model(docs_df, model))
        and len(join_scores) == 2
    )
    assert score_with_bloom_model(
        documents(spark, []), model, max_broadcast_bytes=0
    ).isEmpty()
