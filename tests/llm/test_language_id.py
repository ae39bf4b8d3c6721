"""Tests for language identification: held-out accuracy and the contribution of each signal."""

import random

import numpy as np
import pytest

from starloom.llm.jobs import language_id
from starloom.llm.language_id import (
    drop_other_languages,
    identify_languages,
    extract_page_signals,
)
from starloom.llm.text_likelihood import train_text_model
from tests.llm.samples import documents, generate_text, read_sample_rows
from tests.support import make_df, collect_sorted

# This word appears in every training text, so it carries no language signal. All URLs and hosts below are fictitious.
LANGUAGE_NEUTRAL_TEXT = "pizza"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = []
    for doc_id, tag in enumerate(["en", "DE-at", "fr"] * 40):
        fixed_length_text = (
            generate_text(rng, 200, tag[:2].lower())
            .encode()[:600]
            .decode(errors="ignore")
        )
        rows.append(
            (doc_id, f"{fixed_length_text} {LANGUAGE_NEUTRAL_TEXT}", tag, None, None)
        )
    return train_text_model(documents(spark, rows))


def _identify(spark, model, eval_docs, background_docs):
    rows = [(doc_id, *row) for doc_id, row in enumerate([*eval_docs, *background_docs])]
    signals_df = make_df(
        spark, "doc_id bigint, text string, declared string, host string", rows
    )
    return sorted(identify_languages(signals_df, model).collect())[: len(eval_docs)]


def _make_background_docs(*sites):
    rng = random.Random(2)
    return [
        (generate_text(rng, 40, language), declared, host)
        for language, declared, host in sites
        for _ in range(60)
    ]


def test_identifies_held_out_documents_from_text_alone(spark):
    rows = read_sample_rows("documents")
    text_model = train_text_model(documents(spark, rows[::2]), max_per_language=40)
    predictions = _identify(
        spark, text_model, [(text, None, None) for _, text, *_ in rows[1::2]], []
    )
    assert (
        np.mean(
            [
                prediction.keep and prediction.language == row[2]
                for prediction, row in zip(predictions, rows[1::2])
            ]
        )
        > 0.99
    )


def test_identifies_and_keeps_sample_documents_and_pages(spark, sample):
    expected = {
        (None, page_id): url.split("/")[3]
        for page_id, url, _ in read_sample_rows("pages")
    }
    expected |= {
        (doc_id, None): language
        for doc_id, _, language, *_ in read_sample_rows("documents")
    }
    predictions = language_id(spark, sample).collect()
    assert {
        (row.doc_id, row.page_id): row.language for row in predictions if row.keep
    } == expected
    assert (
        np.mean(
            [
                row.text_language == row.language
                for row in predictions
                if row.doc_id is None
            ]
        )
        > 0.97
    )


def test_ambiguous_text_is_resolved_by_host_domain_tld_or_language_tag(
    spark, model, without_broadcasts
):
    background_docs = _make_background_docs(
        ("de", "de", "shop.example.com"),
        ("en", "en", "news.example.com"),
        ("fr", "fr", "a.example.org"),
        ("en", "en", None),
    )
    eval_docs = [
        (LANGUAGE_NEUTRAL_TEXT, None, "shop.example.com"),
        (LANGUAGE_NEUTRAL_TEXT, None, "news.example.com"),
        (LANGUAGE_NEUTRAL_TEXT, None, "unseen.example.org"),
        (LANGUAGE_NEUTRAL_TEXT, None, "example.de"),
        (LANGUAGE_NEUTRAL_TEXT, "FR_ca", None),
        (LANGUAGE_NEUTRAL_TEXT, None, None),
    ]
    predictions = _identify(spark, model, eval_docs, background_docs)
    assert [row.language for row in predictions[:5]] == ["de", "en", "fr", "de", "fr"]
    assert [row.keep for row in predictions] == [True] * 5 + [False]


def test_unambiguous_text_overrides_metadata_and_unreliable_tags_are_downweighted(
    spark, model
):
    background_docs = _make_background_docs(
        ("de", "en", None),
        ("de", "en", None),
        ("en", "en", None),
        ("fr", "fr", "example.fr"),
    )
    eval_docs = [
        (generate_text(random.Random(3), 30, "en"), "fr", "example.fr"),
        (LANGUAGE_NEUTRAL_TEXT, "en", None),
    ]
    assert [
        row.language for row in _identify(spark, model, eval_docs, background_docs)
    ] == ["en", "de"]


def test_drops_unknown_languages_unwanted_languages_and_non_alphabetic_texts(
    spark, model
):
    rng = random.Random(4)
    texts = [
        generate_text(rng, 30, "en"),
        generate_text(rng, 30, "de"),
        generate_text(rng, 30, "ru"),
        "12 + 30 = 42",
        "",
        None,
    ]
    rows = [(doc_id, text, "en", "source", None) for doc_id, text in enumerate(texts)]
    assert (
        collect_sorted(drop_other_languages(documents(spark, rows), model)) == rows[:2]
    )
    assert (
        collect_sorted(
            drop_other_languages(documents(spark, rows), model, wanted=["de"])
        )
        == rows[1:2]
    )


def test_unlabelled_corpus_keeps_non_null_texts(spark):
    docs_df = documents(
        spark, rows := [(1, "any words", None, None, None), (2, None, None, None, None)]
    )
    assert (
        collect_sorted(drop_other_languages(docs_df, train_text_model(docs_df)))
        == rows[:1]
    )


def test_html_and_urls_are_parsed_leniently(spark):
    pages = [
        (
            1,
            "HTTPS://user@WWW.Example.org.:80/a?b",
            "<HTML xml:lang='pt-BR'><script>x('</p>')</script><p>a&amp;b</p>",
        ),
        (
            2,
            "//example.com#top",
            '<meta content="de, en" http-equiv="Content-Language"><nav>menu</nav>c <!-- open',
        ),
        (3, "no address", "<html data-lang=x>1 < 2 <style>never closed"),
        (4, None, None),
    ]
    signals = collect_sorted(
        extract_page_signals(
            make_df(spark, "page_id bigint, url string, html string", pages)
        )
    )
    assert [
        (text and text.split(), declared, host) for _, text, declared, host in signals
    ] == [
        (["a", "b"], "pt-BR", "www.example.org"),
        (["c"], "de", "example.com"),
        (["1", "<", "2"], None, ""),
        (None, None, None),
    ]
