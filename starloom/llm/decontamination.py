"""Detect benchmark contamination in a corpus using one FM-index per shard of documents.

Words are runs of letters and digits, with A-Z lowercased. A *window* is any ``window_words`` consecutive
words of a benchmark item, or all words of a shorter item. Each task indexes its documents shard by shard,
runs a backward search for every window, locates the occurrences, and merges them into spans.
Document text is never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from starloom.llm.arrays import (
    merge_spans,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from starloom.llm.batches import Columns, to_list_array, map_text_batches
from starloom.llm.corpus import stored, select_texts, exclude_documents
from starloom.llm.fm_index import FmIndex
from starloom.llm.words import PUNCTUATION_SPLIT_TABLE, WordBatch
from starloom.operators.frames import aggregate, union_all

SHARD_BYTES = 4 << 20

QUERY_BLOCK_BYTES = 16 << 20
"""Target bytes of benchmark text per broadcast. Larger benchmarks are searched block by block."""

SPAN_TYPE = "struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>"

_HIT_SCHEMA = (
    f"doc_id bigint, n_words bigint, spans array<{SPAN_TYPE}>, item_ids array<string>"
)
_SHARD_END, _DOCUMENT_END, _FIRST_WORD = 0, 1, 2

_MERGED_SPANS_EXPR = f"""aggregate(
    array_sort(flatten(collect_set(spans))),
    CAST(array() AS array<{SPAN_TYPE}>),
    (done, next) -> CASE
        WHEN size(done) = 0 OR next.first_word > element_at(done, -1).end_word THEN array_append(done, next)
        WHEN next.end_word <= element_at(done, -1).end_word THEN done
        ELSE array_append(slice(done, 1, size(done) - 1), named_struct(
            'first_word', element_at(done, -1).first_word, 'end_word', next.end_word,
            'start', element_at(done, -1).start, 'end', next.end))
    END)"""


@dataclass(frozen=True)
class BenchmarkWindows:
    """Sliding windows over benchmark items. Each is ``words[end - length:end]``, as indices into ``vocabulary``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> BenchmarkWindows:
        """Build the windows from a table with ``item_id`` and binary ``text`` columns."""
        words = WordBatch.split(items["text"].combine_chunks(), PUNCTUATION_SPLIT_TABLE)
        lengths = np.minimum(words.counts, window_words)
        window_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_indices = offsets_to_segment_ids(sizes_to_offsets(window_counts))
        encoded = words.spelled().dictionary_encode()
        ends = concat_ranges(words.offsets[:-1] + lengths, window_counts)
        item_ids = items["item_id"].combine_chunks()
        return cls(
            item_ids,
            encoded.dictionary,
            encoded.indices.to_numpy(),
            ends,
            lengths[item_indices],
            item_indices,
        )


def _search_shard(batch: pa.RecordBatch, block: Broadcast) -> Columns:
    windows = block.value
    words = WordBatch.split(batch["text"], PUNCTUATION_SPLIT_TABLE)
    encoded = words.spelled().dictionary_encode()
    text = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.offsets[1:], _DOCUMENT_END
    )
    index = FmIndex(np.append(text, np.int32(_SHARD_END)))
    symbols = (
        pc.add(pc.index_in(windows.vocabulary, encoded.dictionary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    first_rows, counts = index.search(
        symbols[windows.words], windows.ends, windows.lengths
    )

    # Deduplicate identical windows into phrases so that each is located only once.
    matched = np.flatnonzero(counts)
    phrases, window_phrase_ids = np.unique(
        np.c_[first_rows, counts, windows.lengths][matched], axis=0, return_inverse=True
    )
    first_rows, counts, lengths = phrases.T
    positions = index.locate(concat_ranges(first_rows, counts))
    hit_phrase_ids = offsets_to_segment_ids(sizes_to_offsets(counts))
    doc_rows = (
        np.searchsorted(
            words.offsets + np.arange(batch.num_rows + 1), positions, "right"
        )
        - 1
    )

    starts, ends = merge_spans(
        positions - doc_rows, positions - doc_rows + lengths[hit_phrase_ids], doc_rows
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "spans": _build_span_lists(words, starts, ends),
        "item_ids": _build_item_lists(
            pa.table({"phrase": hit_phrase_ids, "row": doc_rows}),
            pa.table(
                {
                    "phrase": window_phrase_ids,
                    "item_id": windows.item_ids.take(windows.items[matched]),
                }
            ),
            batch.num_rows,
        ),
    }


def _build_span_lists(
    words: WordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Group a shard's sorted word spans into one list per document, with offsets relative to that document."""
    doc_rows = np.searchsorted(words.offsets, starts, "right") - 1
    word_offsets = words.offsets[doc_rows]
    byte_offsets = words.origins[doc_rows]
    spans = pa.StructArray.from_arrays(
        [
            starts - word_offsets,
            ends - word_offsets,
            words.starts[starts] - byte_offsets,
            words.ends[ends - 1] - byte_offsets,
        ],
        ["first_word", "end_word", "start", "end"],
    )
    return to_list_array(spans, np.searchsorted(starts, words.offsets))


def _build_item_lists(
    occurrences: pa.Table, sources: pa.Table, row_count: int
) -> pa.Array:
    """For each row, list the distinct ids of the benchmark items whose phrases occur in it."""

    def drop_duplicates(table: pa.Table) -> pa.Table:
        return table.group_by(table.column_names, use_threads=False).aggregate([])

    pairs = drop_duplicates(occurrences).join(
        drop_duplicates(sources), "phrase", join_type="inner", use_threads=False
    )
    pairs = drop_duplicates(pairs.drop_columns("phrase")).sort_by("row")
    return to_list_array(
        pairs["item_id"].combine_chunks(),
        np.searchsorted(pairs["row"], np.arange(row_count + 1)),
    )


def _split_query_blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.selectExpr(
        "CAST(item_id AS STRING) AS item_id",
        "CAST(CAST(text AS STRING) AS BINARY) AS text",
    )
    items = items.filter("text IS NOT NULL").distinct()
    total_bytes = (
        items.selectExpr("sum(length(text) + coalesce(length(item_id), 0))").first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    return [
        items.filter(f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}")
        for block in range(num_blocks)
    ]


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
    query_block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` and ``spans`` for each document.

    A word is a hit if it lies within any occurrence of a window. A document is contaminated if it has hits and
    they make up at least ``min_percent`` percent of its words. ``spans`` holds the maximal runs of hits, as word
    ranges ``[first_word, end_word)`` and byte ranges ``[start, end)``. ``item_ids`` lists the items with a
    matching window, sorted as strings.

    Null texts have no words, in both the corpus and the benchmark. Items with a null id produce hits but are not
    listed, and duplicate item ids are listed once. Duplicate documents get the same result, collapsed into one
    row if the benchmark spans multiple blocks. See ``starloom.llm.corpus`` for the other input conventions.
    """

    def search_block(items: DataFrame) -> DataFrame:
        block = docs.sparkSession.sparkContext.broadcast(
            BenchmarkWindows.of(items.toArrow(), window_words)
        )
        return map_text_batches(
            select_texts(docs),
            partial(_search_shard, block=block),
            _HIT_SCHEMA,
            shard_bytes,
        )

    blocks = _split_query_blocks(benchmark, query_block_bytes)
    if len(blocks) == 1:
        hits = search_block(blocks[0])
    else:
        hits = aggregate(
            union_all(stored(search_block(items)) for items in blocks),
            ["doc_id", "n_words"],
            f"{_MERGED_SPANS_EXPR} AS spans",
            "flatten(collect_set(item_ids)) AS item_ids",
        )
    return hits.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (sum, span) -> sum + span.end_word - span.first_word) AS n_hit",
        f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words AS contaminated",
        "array_sort(array_distinct(array_compact(item_ids))) AS item_ids",
        "spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop documents flagged by ``compute_benchmark_overlap``. Rows that share an id are kept or dropped together."""
    return exclude_documents(
        docs,
        compute_benchmark_overlap(docs, benchmark, window_words, min_percent).filter(
            "contaminated"
        ),
    )
