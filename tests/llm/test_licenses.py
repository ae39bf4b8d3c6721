"""Tests for fuzzy license notice matching against brute-force edit distance over all word spans."""

import random

import pytest

from starloom.llm.licenses import LICENSE_NOTICES, LicenseNotice, scan_licenses
from tests.llm.brute_force import edit_distance, words
from tests.llm.samples import make_document_rows, documents, generate_text
from tests.support import collect_sorted


def _add_typos(rng, phrase, num_edits):
    """Return the phrase with synthetic typos from random character edits."""
    for _ in range(num_edits):
        position = rng.randrange(len(phrase))
        phrase = (
            phrase[:position]
            + rng.choice(["", "x", " ", "q" + phrase[position]])
            + phrase[position + 1 :]
        )
    return phrase


def _find_occurrences(text, notice):
    word_matches = words(text)
    phrase = notice.folded.encode("latin-1")
    candidates = []
    for start in range(len(word_matches)):
        for end in range(start + 1, len(word_matches) + 1):
            span = b" ".join(word[0] for word in word_matches[start:end])
            if abs(len(span) - len(phrase)) <= notice.max_edits:
                candidates.append((edit_distance(span, phrase), start, end))
    matched_indices = set()
    for edits, start, end in sorted(candidates):
        if (
            edits == 0
            or edits <= notice.max_edits
            and matched_indices.isdisjoint(range(start, end))
        ):
            matched_indices.update(range(start, end))
            yield notice.label, notice.phrase, start, word_matches[
                start
            ].start(), word_matches[end - 1].end(), edits


def _scan(spark, texts, *notices):
    docs_df = (
        documents(spark, make_document_rows(texts))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    return [
        matches for _, _, matches in collect_sorted(scan_licenses(docs_df, *notices))
    ]


def test_finds_exactly_the_notices_within_max_edit_distance(spark):
    rng, texts = random.Random(1), []
    for notice in LICENSE_NOTICES * 12:
        variants = [
            _add_typos(rng, notice.phrase, rng.randint(0, notice.max_edits + 1))
            for _ in range(2)
        ]
        prefix = generate_text(rng, rng.randrange(3), "fr")
        suffix = generate_text(rng, rng.randrange(2))
        texts.append(f"{prefix} {variants[0].title()};\n{variants[1]} {suffix}")
    expected = [
        sorted(
            match
            for notice in LICENSE_NOTICES
            for match in _find_occurrences(text, notice)
        )
        for text in texts
    ]
    assert [
        sorted(match[:-1] for match in matches) for matches in _scan(spark, texts)
    ] == expected
    assert {match[-1] for matches in expected for match in matches} == {0, 1, 2, 3, 4}


def test_match_reports_original_byte_offsets_and_score(spark):
    # The misspelling is intentional.
    text = "© Ünï 2024 -- ALL  Rigts\nreserved."
    ((match,),) = _scan(spark, [text])
    assert text.encode()[match.start : match.end] == b"ALL  Rigts\nreserved"
    assert (match.label, match.word, match.edits, match.score) == (
        "reserved",
        3,
        1,
        pytest.approx(18 / 19),
    )


def test_matches_respect_word_and_document_boundaries(spark):
    assert (
        _scan(spark, ["acc by", "cc bytes", "all rights", "reserved", "cc", "by", None])
        == [[]] * 7
    )


def test_supports_overlapping_exact_matches_and_non_ascii_phrases(spark):
    notices = [
        LicenseNotice("a", "Ha, ha", 1),
        LicenseNotice("b", "droits réservés", 2),
    ]
    matches_per_doc = _scan(spark, ["ha ha ha", "Tous droits reservés"], notices)
    assert [
        [(match.word, match.edits) for match in matches] for matches in matches_per_doc
    ] == [[(0, 0), (1, 0)], [(1, 2)]]


def test_rejects_notice_too_short_for_its_max_edits(spark):
    with pytest.raises(ValueError, match="longer than the edits"):
        scan_licenses(documents(spark, []), [LicenseNotice("any", "cc", 2)])
