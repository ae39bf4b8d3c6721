"""Per-language text likelihoods from a naive Bayes model over the byte trigrams of a text's letters."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    Batches,
    Columns,
    get_binary_buffers,
    map_partitions,
    rebatch_by_text_size,
)
from starloom.llm.corpus import (
    UNDETERMINED,
    primary_language_subtag,
    filter_documents,
    sample_per_language,
    select_texts,
)
from starloom.llm.words import SPACE
from starloom.operators.frames import aggregate

FEATURE_BITS = 16
MAX_LANGUAGES = 512
"""Limits the size of the broadcast model, which takes 256 KiB per language."""

NOISE_SHARE = 0.01
"""Fraction of each language's trigrams assumed to be noise, such as names, code and quotations."""

_NUM_FEATURES = 1 << FEATURE_BITS
_LETTERS_ONLY_TABLE = re.sub(rb"[^a-z\x80-\xFF]", b" ", bytes(range(256)).lower())
_TRIGRAMS_PER_BYTE = 3


def extract_trigram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram centred on each letter of the binary texts as a flat array, and per-text offsets."""
    raw, offsets = get_binary_buffers(texts)
    data = np.frombuffer(
        np.insert(raw, offsets, SPACE).tobytes().translate(_LETTERS_ONLY_TABLE)
        + b"   ",
        np.uint8,
    )
    trigram_starts = np.flatnonzero(data[1:] != SPACE)
    trigrams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))[trigram_starts] << 8
    features = (trigrams ^ trigrams >> 15) * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
    return features.astype(np.int64), np.searchsorted(
        trigram_starts, offsets + np.arange(len(offsets))
    )


@dataclass(frozen=True)
class TextModel:
    """``log_ratios[feature, i]`` is a trigram's log-likelihood ratio for ``languages[i]`` versus random bytes.

    The last language is ``UNDETERMINED``. It models random bytes and scores highest when no other language fits.
    """

    languages: list[str]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihood per language, up to a constant, and its number of letter bytes."""
        features, offsets = extract_trigram_features(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        non_empty = np.flatnonzero(np.diff(offsets))
        for language, ratios in enumerate(self.log_ratios.T[:-1]):
            scores[non_empty, language] = np.add.reduceat(
                ratios[features], offsets[non_empty], dtype=np.float64
            )
        # Trigrams overlap, so rescale to avoid counting each byte three times.
        return scores / _TRIGRAMS_PER_BYTE, np.diff(offsets)


def train_text_model(labelled: DataFrame, max_per_language: int = 1000) -> TextModel:
    """Fit a model on a hash-based sample of up to ``max_per_language`` documents per ``lang``, skipping unlabelled."""
    texts = select_texts(
        labelled, f"{primary_language_subtag('lang')} AS language"
    ).filter(f"language != '{UNDETERMINED}'")
    languages = sorted(
        row.language
        for row in texts.select("language").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    def count_trigrams(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros((len(languages), _NUM_FEATURES), np.int64)
        for batch in rebatch_by_text_size(batches):
            features, offsets = extract_trigram_features(batch["text"])
            for language, (start, end) in zip(
                batch["language"].to_pylist(), pairwise(offsets)
            ):
                np.add.at(counts[language], features[start:end], 1)
        cells = np.flatnonzero(counts)
        yield {"cell": cells, "count": counts.ravel()[cells]}

    sample = filter_documents(texts, sample_per_language(texts, max_per_language))
    indexed = sample.withColumn(
        "language",
        F.array_position(F.lit([*languages, UNDETERMINED]), F.col("language")) - 1,
    )
    partial_counts = map_partitions(indexed, count_trigrams, "cell int, count bigint")
    cell_counts = aggregate(partial_counts, ["cell"], "sum(count) AS count").toArrow()
    counts = np.zeros((len(languages), _NUM_FEATURES))
    counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    # Witten-Bell smoothing: each language reserves mass for unseen trigrams based on its number of distinct ones.
    totals = counts.sum(axis=1, keepdims=True)
    num_distinct = np.count_nonzero(counts, axis=1, keepdims=True) + 1
    unseen_mass = np.maximum(num_distinct / (totals + num_distinct), NOISE_SHARE)
    ratios = (1 - unseen_mass) * counts / np.maximum(
        totals, 1
    ) * _NUM_FEATURES + unseen_mass
    return TextModel(
        [*languages, UNDETERMINED],
        np.log(np.vstack([ratios, np.ones(_NUM_FEATURES)]), dtype=np.float32).T,
    )
