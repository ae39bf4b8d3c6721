"""Fuzzy matching of short licence notices in text.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so any occurrence contains at least one seed
exactly. An Aho-Corasick automaton finds all seeds, and the ``regex`` library runs bounded fuzzy matching only
around those hits. Texts and notices are compared as lowercase words, ignoring case, punctuation and line breaks.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starloom.llm.batches import Columns, map_text_batches
from starloom.llm.corpus import select_texts
from starloom.llm.words import PUNCTUATION_SPLIT_TABLE, WordBatch

MATCH_TYPE = "struct<label string, phrase string, word bigint, start bigint, end bigint, edits int, score double>"


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a licence, and the maximum byte-level edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int

    @property
    def folded(self) -> str:
        """The phrase normalized for matching, with one character per byte."""
        return b" ".join(
            self.phrase.encode().translate(PUNCTUATION_SPLIT_TABLE).split()
        ).decode("latin-1")


# Standard phrases for common licences and rights reservations.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 3),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("bsd", "bsd license", 0),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "cc by", 0),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc0", "cc0 1.0", 0),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license", 0),
    LicenseNotice("mit", "under the mit license", 1),
    LicenseNotice("mit", "permission is hereby granted, free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("reserved", "all rights reserved", 2),
)


class NoticeMatcher:
    """Finds notices in normalized text, where each word is followed by a single space."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        seeds = defaultdict(list)
        self._patterns = {}
        for notice in notices:
            phrase, num_seeds = notice.folded, notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seeds[phrase[start:end]].append((notice, end))
            self._patterns[notice] = [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(num_seeds)
            ]
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seeds.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def candidates(self, text: str) -> dict[LicenseNotice, set[int]]:
        """Return candidate start positions for each notice, assuming no edits before the matched seed."""
        positions = defaultdict(set)
        for end_index, entries in self._seeds.iter(text):
            for notice, seed_end in entries:
                positions[notice].add(end_index + 1 - seed_end)
        return positions

    def edits(self, notice: LicenseNotice, span: str) -> int | None:
        """Return the edit distance between the notice and the span, or None if it exceeds ``max_edits``."""
        patterns = self._patterns[notice]
        if not patterns[-1].fullmatch(span):
            return None
        return next(
            edits for edits, pattern in enumerate(patterns) if pattern.fullmatch(span)
        )

    def find(
        self, words: WordBatch
    ) -> Iterator[tuple[int, int, int, int, LicenseNotice]]:
        """Yield ``(row, first word, last word, edits, notice)`` for each match.

        Overlapping matches of a notice are resolved by fewest edits, then earliest position. Exact matches
        are always kept.
        """
        joined, starts = words.joined()
        text = joined.decode("latin-1")
        for notice, positions in self.candidates(text).items():
            max_edits, phrase_len, verified = notice.max_edits, len(notice.folded), []
            word_ranges = (
                range(*starts.searchsorted([pos - max_edits, pos + max_edits + 1]))
                for pos in positions
            )
            for first in set().union(*word_ranges) - {len(starts) - 1}:
                row = words.offsets.searchsorted(first, "right") - 1
                expected_end = starts[first] + phrase_len + 1
                low, high = starts.searchsorted(
                    [expected_end - max_edits, expected_end + max_edits + 1]
                )
                for end in range(low, min(high, words.offsets[row + 1] + 1)):
                    if (
                        edits := self.edits(
                            notice, text[starts[first] : starts[end] - 1]
                        )
                    ) is not None:
                        verified.append((edits, first, end, row))
            matched_words = set()
            for edits, first, end, row in sorted(verified):
                if edits == 0 or matched_words.isdisjoint(range(first, end)):
                    matched_words.update(range(first, end))
                    yield row, first, end - 1, edits, notice


@lru_cache(maxsize=1)
def _get_matcher(notices: tuple[LicenseNotice, ...]) -> NoticeMatcher:
    return NoticeMatcher(notices)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all notice ``matches``, ordered by position, for each input row.

    A match spans whole words. It contains the notice's ``label`` and ``phrase``, the index of its first
    ``word``, its ``start`` and ``end`` as UTF-8 byte offsets, the number of ``edits``, and a similarity
    ``score`` of ``1 - edits / normalized phrase length``. Null or empty texts have no words and no matches,
    and duplicate rows each get the same result. See ``starloom.llm.corpus`` for other input conventions.
    """
    notices = tuple(notices)
    if not notices or any(
        not 0 <= notice.max_edits < len(notice.folded) for notice in notices
    ):
        raise ValueError(
            "there must be a notice, and each must be longer than the edits that it tolerates"
        )

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = WordBatch.split(batch["text"], PUNCTUATION_SPLIT_TABLE)
        hits = sorted(
            _get_matcher(notices).find(words),
            key=lambda match: (*match[:4], notices.index(match[4])),
        )
        matches = [[] for _ in range(batch.num_rows)]
        for row, first, last, edits, notice in hits:
            text_start = words.origins[row]
            score = 1 - edits / len(notice.folded)
            span = (
                first - words.offsets[row],
                words.starts[first] - text_start,
                words.ends[last] - text_start,
            )
            matches[row].append((notice.label, notice.phrase, *span, edits, score))
        return {"doc_id": batch["doc_id"], "n_words": words.counts, "matches": matches}

    return map_text_batches(
        select_texts(docs),
        scan_batch,
        f"doc_id bigint, n_words bigint, matches array<{MATCH_TYPE}>",
    )
