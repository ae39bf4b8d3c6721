"""Language identification that combines text likelihoods with metadata using Bayes' rule.

    posterior(language) ∝ P(text | language) · P(declared tag | language) · P(language | host)

The last two terms are estimated from the corpus itself, using each text's normalized likelihoods as soft votes.
Priors are smoothed hierarchically: host towards domain, domain towards suffix (TLD), and suffix towards the
corpus-wide distribution, weighted towards the country's language for country-code suffixes. Estimates are
leave-one-out: a text's vote never counts towards its own prior.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    Columns,
    to_list_array,
    map_partitions,
    map_text_batches,
)
from starloom.llm.corpus import (
    UNDETERMINED,
    primary_language_subtag,
    stored,
    select_texts,
    exclude_documents,
)
from starloom.llm.text_likelihood import TextModel
from starloom.operators.frames import aggregate
from starloom.operators.skew import lookup_join

PRIOR_TEXTS = 10.0
"""Smoothing strength: the pseudo-count, in texts, that each hostname level inherits from its parent level."""

TAG_ACCURACY = 0.8
"""Prior probability that a declared language tag is correct, before updating on the corpus."""

COUNTRY_SHARE = 0.6
"""Prior weight of a country's language under its country-code suffix, before updating on the corpus."""

# Country-code suffixes, keyed by their dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "uk": ("ua",),
    "zh": ("cn", "tw"),
}

HOST_LEVELS = ("suffix", "domain", "host")

_MAX_HOSTNAME_LENGTH = 253
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN_PATTERN = (
    r"[^.]+(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[^.]{2}$))?\.[^.]+$|^[^.]+$"
)
_SUFFIX_PATTERN = r"\.([^.]+)$"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z-]+)"""
_META_LANG_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z-]+)"""
)
_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^<>]*+>|&#?[a-z0-9]{1,10};"
_GROUP_COLUMNS = ("declared", *HOST_LEVELS)
_PREDICTION_SCHEMA = "doc_id bigint, language string, confidence double, text_language string, declared string, host string"


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Convert pages (``page_id``, ``url``, ``html``) to ``identify_languages`` input, stripping markup and boilerplate."""
    html = F.col("html").cast("string")
    tags = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in (_HTML_LANG_PATTERN, _META_LANG_PATTERN)
    )
    return pages.select(
        F.col("page_id").alias("doc_id"),
        F.regexp_replace(html, _BOILERPLATE_PATTERN, " ").alias("text"),
        F.coalesce(*tags).alias("declared"),
        F.regexp_extract(F.lower(F.col("url").cast("string")), _HOST_PATTERN, 1).alias(
            "host"
        ),
    )


def extract_document_signals(docs: DataFrame) -> DataFrame:
    """Convert documents to ``identify_languages`` input, using ``lang`` as the declared tag and ``source`` as the host."""
    return docs.selectExpr("doc_id", "text", "lang AS declared", "source AS host")


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _score_texts(signals: DataFrame, model: TextModel) -> DataFrame:
    """Replace each text with its ``likelihoods`` and ``votes``. Texts without letters get all-zero votes."""
    broadcast_model = signals.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        log_likelihoods, letter_counts = broadcast_model.value.log_likelihoods(
            batch["text"]
        )
        votes = _softmax(log_likelihoods) * (letter_counts > 0)[:, None]
        passthrough = {name: batch[name] for name in ("doc_id", "declared", "host")}
        return passthrough | {
            "likelihoods": _matrix_to_lists(log_likelihoods),
            "votes": _matrix_to_lists(votes),
        }

    host_expr = "coalesce(lower(make_valid_utf8(CAST(host AS STRING))), '') AS host"
    schema = "doc_id bigint, declared string, host string, likelihoods array<double>, votes array<double>"
    scored = map_text_batches(
        select_texts(
            signals, f"{primary_language_subtag('declared')} AS declared", host_expr
        ),
        score_batch,
        schema,
    )
    hostname = F.right("host", F.lit(_MAX_HOSTNAME_LENGTH))
    level_columns = {
        "domain": F.regexp_extract(hostname, _DOMAIN_PATTERN, 0),
        "suffix": F.regexp_extract(hostname, _SUFFIX_PATTERN, 1),
    }
    return scored.withColumns(level_columns)


def _smooth_votes(votes: np.ndarray, parent_prior: np.ndarray) -> np.ndarray:
    return (votes + PRIOR_TEXTS * parent_prior) / (
        votes.sum(axis=1, keepdims=True) + PRIOR_TEXTS
    )


def _combine_signals(
    batch: pa.RecordBatch, languages: np.ndarray, corpus_votes: np.ndarray
) -> Columns:
    log_likelihoods = _lists_to_matrix(batch["likelihoods"])
    own_votes = _lists_to_matrix(batch["votes"])
    group_keys = {
        group: batch[group].to_numpy(zero_copy_only=False)[:, None]
        for group in _GROUP_COLUMNS
    }
    other_votes = {
        group: np.maximum(_lists_to_matrix(batch[f"{group}_votes"]) - own_votes, 0)
        for group in _GROUP_COLUMNS
    }
    corpus_votes = np.maximum(corpus_votes - own_votes, 0)

    prior = _smooth_votes(corpus_votes, 1 / len(languages))
    is_country_language = np.column_stack(
        [
            np.isin(group_keys["suffix"], COUNTRY_SUFFIXES.get(language, ()))
            for language in languages
        ]
    )
    prior = np.where(
        is_country_language.any(axis=1, keepdims=True),
        COUNTRY_SHARE * is_country_language + (1 - COUNTRY_SHARE) * prior,
        prior,
    )
    for level, child_level in zip(HOST_LEVELS, [*HOST_LEVELS[1:], None]):
        # Count each vote only once, at the most specific level that it shares with the text.
        votes = np.maximum(other_votes[level] - other_votes.get(child_level, 0), 0)
        prior = np.where(group_keys[level] != "", _smooth_votes(votes, prior), prior)

    tag_prior = np.where(
        group_keys["declared"] == languages,
        TAG_ACCURACY,
        (1 - TAG_ACCURACY) / len(languages),
    )
    tag_likelihood = (other_votes["declared"] + PRIOR_TEXTS * tag_prior) / (
        corpus_votes + PRIOR_TEXTS
    )
    posterior = _softmax(
        log_likelihoods
        + np.log(
            prior * np.where(group_keys["declared"] != UNDETERMINED, tag_likelihood, 1)
        )
    )
    has_letters = own_votes.any(axis=1)
    return {
        "doc_id": batch["doc_id"],
        "language": np.where(
            has_letters, languages[posterior.argmax(axis=1)], UNDETERMINED
        ),
        "confidence": posterior.max(axis=1) * has_letters,
        "text_language": np.where(
            has_letters, languages[log_likelihoods.argmax(axis=1)], UNDETERMINED
        ),
        "declared": batch["declared"],
        "host": batch["host"],
    }


def identify_languages(
    signals: DataFrame,
    model: TextModel,
    min_confidence: float = 0.6,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Predict the language and a keep flag for each row of ``doc_id``, ``text``, ``declared`` tag and ``host``.

    Returns ``doc_id``, the most likely ``language``, its posterior as ``confidence``, the ``text_language``
    predicted from the text alone, ``declared``, ``host`` and ``keep``. A text is kept if its language is in
    ``wanted`` (by default, all of the model's languages) and its confidence is at least ``min_confidence``.

    A text that is null, has no letters, or matches no known language is labeled ``und`` and not kept, except
    that a model with no languages keeps every text with letters. Null or unparseable tags and hosts are ignored.
    Ties are broken alphabetically by language. Duplicate rows each contribute a vote and get the same
    prediction. See ``starloom.llm.corpus`` for other input conventions.
    """
    scored = stored(_score_texts(signals, model))
    languages = np.array(model.languages, object)
    vote_sums_expr = f"array({', '.join(f'coalesce(sum(votes[{i}]), 0)' for i in range(len(languages)))})"
    vote_totals = stored(
        aggregate(scored, _GROUP_COLUMNS, f"{vote_sums_expr} AS votes")
    )
    corpus_votes = np.array(vote_totals.selectExpr(vote_sums_expr).first()[0])
    enriched = scored
    for group in _GROUP_COLUMNS:
        group_votes = stored(
            aggregate(vote_totals, [group], f"{vote_sums_expr} AS {group}_votes")
        )
        enriched = lookup_join(enriched, group_votes, group, keys_from=scored)
    predictions = map_partitions(
        enriched,
        lambda batches: (
            _combine_signals(batch, languages, corpus_votes) for batch in batches
        ),
        _PREDICTION_SCHEMA,
    )
    is_wanted = F.col("language").isin(
        list(wanted or model.languages[:-1] or model.languages)
    )
    return predictions.withColumn(
        "keep", is_wanted & (F.col("confidence") >= min_confidence)
    )


def drop_other_languages(
    docs: DataFrame,
    model: TextModel,
    min_confidence: float = 0.6,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that ``identify_languages`` keeps. Duplicate rows are kept or dropped together."""
    predictions = identify_languages(
        extract_document_signals(docs), model, min_confidence, wanted
    )
    return exclude_documents(docs, predictions.filter("NOT keep"))
