"""Brute-force Python reference implementations of the corpus operators, for small in-memory inputs."""

import math
import os
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

START, END = b" start", b" end"


def tokens(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def words(text: str | None) -> list[re.Match]:
    """Lowercase ASCII letters and return a match for each run of letters, digits and non-ASCII bytes."""
    return list(
        re.finditer(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def runs(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the start and exclusive end of each maximal run of true flags."""
    true_runs = (
        list(indices)
        for flag, indices in groupby(range(len(flags)), flags.__getitem__)
        if flag
    )
    return [(indices[0], indices[-1] + 1) for indices in true_runs]


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def encode_text(text: str | None, eos_id: int) -> list[int]:
    """Encode the full text with the ``tokenizers`` library and append ``eos_id``."""
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, eos_id]


def remove_duplicate_spans(texts: dict[int, str], window: int) -> list[tuple]:
    """Return each document's id, byte length, removed spans and remaining bytes."""
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        windows, removed = [
            data[i : i + window] for i in range(len(data) - window + 1)
        ], [False] * len(data)
        for start, substring in enumerate(windows):
            if substring in seen:
                removed[start : start + window] = [True] * window
        seen.update(windows)
        rows.append(
            (
                doc_id,
                len(data),
                runs(removed),
                bytes(
                    byte for byte, is_removed in zip(data, removed) if not is_removed
                ),
            )
        )
    return rows


def simhash(text: str | None, shingle_size: int = 4) -> int:
    """Return the unsigned 64-bit SimHash fingerprint of a text."""
    doc_tokens = tokens(text)
    shingles = (
        [
            doc_tokens[i : i + shingle_size]
            for i in range(max(len(doc_tokens) - shingle_size + 1, 1))
        ]
        if doc_tokens
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each id to the smallest id in its component, linking pairs within Hamming distance ``max_distance``."""
    labels = {}
    for root in sorted(fingerprints):
        frontier = [] if root in labels else [root]
        labels.setdefault(root, root)
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbors = [
                i
                for i, other in fingerprints.items()
                if (current ^ other).bit_count() <= max_distance
            ]
            frontier += [i for i in neighbors if i not in labels]
            labels |= dict.fromkeys(neighbors, root)
    return labels


def find_benchmark_hits(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple[int, list[tuple], list[str]]:
    """Return the word count, the matched spans as word and byte offsets, and the matching benchmark item ids."""
    matches = words(text)
    doc_words = [match[0] for match in matches]
    hit_mask = [False] * len(matches)
    matched_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in words(item_text)]
        length = min(len(item_words), ngram_size)
        ngrams = (
            {
                tuple(item_words[i : i + length])
                for i in range(len(item_words) - length + 1)
            }
            if item_words
            else ()
        )
        for start in range(len(doc_words) - length + 1):
            if tuple(doc_words[start : start + length]) in ngrams:
                hit_mask[start : start + length] = [True] * length
                matched_ids.add(item_id)
    spans = [
        (first, end, matches[first].start(), matches[end - 1].end())
        for first, end in runs(hit_mask)
    ]
    return len(doc_words), spans, sorted(map(str, matched_ids - {None}))


def edit_distance(source: bytes, target: bytes) -> int:
    row = list(range(len(target) + 1))
    for i, source_byte in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_byte in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_byte != target_byte),
                )
            )
    return row[-1]


def padded_ngrams(text: str | None, order: int) -> list[tuple]:
    """Return the n-grams ending at each token and at the END marker, left-padded with START."""
    padded = [*[START] * (order - 1), *tokens(text), END]
    return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]


class KneserNey:
    """Interpolated modified Kneser-Ney language model, using the textbook recursive definition."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in padded_ngrams(text, order)
        )
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, self.discounts[length] = Counter(counts.values()), [0, 0.5, 1, 1.5]
            if n[1] and n[2] and n[3]:
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                if all(0 < estimate < k for k, estimate in enumerate(estimates, 1)):
                    self.discounts[length] = [0, *estimates]
            counts = Counter(ngram[1:] for ngram in counts)
        self.weights = {
            history: (
                sum(next_counts.values()),
                sum(
                    self.discounts[len(history) + 1][min(c, 3)]
                    for c in next_counts.values()
                ),
            )
            for history, next_counts in self.followers.items()
        }

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        history = ngram[:-1]
        if history not in self.weights:
            return lower_order_prob
        (total, discount_mass), count = self.weights[history], self.followers[
            history
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def perplexity(self, text: str | None) -> float:
        log_probs = [
            math.log(self.probability(ngram))
            for ngram in padded_ngrams(text, self.order)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))
