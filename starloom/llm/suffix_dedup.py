"""Exact substring deduplication: use suffix sorting to remove passages that also occur in an earlier document.

The corpus is partitioned so that equal windows land in the same shard (``passages``). Each shard's suffixes
are sorted with external-memory induced sorting (``induced_sort``). A run of suffixes with a common prefix of
at least the window length lists all occurrences of one window, and every occurrence outside the run's first
document is removed.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom.llm.arrays import merge_spans, mix64
from starloom.llm.batches import (
    Batches,
    Columns,
    get_binary_buffers,
    map_groups,
    map_text_batches,
)
from starloom.llm.corpus import select_texts
from starloom.llm.induced_sort import MAX_LCP, iter_suffixes_descending
from starloom.llm.passages import COMMON_ANCHOR_MIN_DOCS, shard_passages
from starloom.llm.spill import SpillBuffer, SpillWorkspace
from starloom.operators.frames import aggregate
from starloom.storage.scratch import new_scratch_path

SPILL_DIR_CONF = "spark.starloom.spillDir"

_NO_DOC_ID = np.iinfo(np.int64).max
_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"

# Bytes that never occur in UTF-8. One, chosen by hash, follows each passage so that no run extends past a passage.
_SEPARATORS = np.arange(0xF5, 0x100).astype(np.uint8)


def get_shared_workspace(spark: SparkSession) -> SpillWorkspace:
    """Return a workspace in ``SPILL_DIR_CONF``, falling back to the shared scratch directory if it is mounted."""
    if spill_dir := spark.conf.get(SPILL_DIR_CONF, None):
        return SpillWorkspace(spill_dir)
    scratch_url = urlparse(new_scratch_path(spark, "spill").rpartition("/")[0])
    if scratch_url.scheme != "file":
        raise RuntimeError(
            f"suffix sorting maps its files to memory; set {SPILL_DIR_CONF} to a mounted folder"
        )
    return SpillWorkspace(unquote(scratch_url.path))


def _mark_duplicate_windows(
    text: np.ndarray,
    passage_index: np.ndarray,
    doc_ids: np.ndarray,
    window: int,
    workspace: SpillWorkspace,
) -> np.ndarray:
    """Return a mask of the positions whose window also occurs in a document with a smaller id.

    ``passage_index`` maps each position that starts a full window to its passage, and is -1 elsewhere.
    For the run still open at the end of a block, only the positions in its first document are carried over.
    """
    is_duplicate = workspace.zeros(len(text), np.bool_)
    pending = []
    pending_doc_id = _NO_DOC_ID
    for positions, lcps in iter_suffixes_descending(text, workspace, window):
        run_ids = np.cumsum(lcps < window)
        passage_ids = passage_index[positions]
        open_run = run_ids[-1]
        valid = np.flatnonzero(passage_ids >= 0)
        positions = positions[valid]
        run_ids = run_ids[valid]
        suffix_doc_ids = doc_ids[passage_ids[valid]]
        first_doc_ids = np.append(pending_doc_id, np.full(open_run, _NO_DOC_ID))
        np.minimum.at(first_doc_ids, run_ids, suffix_doc_ids)
        in_later_doc = suffix_doc_ids > first_doc_ids[run_ids]
        is_duplicate[positions.compress(in_later_doc)] = True
        while pending and first_doc_ids[0] < pending_doc_id:
            is_duplicate[pending.pop()] = True
        pending = [
            *([] if open_run else pending),
            positions.compress(~in_later_doc & (run_ids == open_run)),
        ]
        pending_doc_id = first_doc_ids[open_run]
    return is_duplicate


def _find_duplicate_spans(
    shard: int, batches: Batches, window: int, workspace: SpillWorkspace
) -> Iterator[Columns]:
    """Yield the duplicate spans found in one shard's passages. Spans may overlap."""
    buffers = [
        SpillBuffer(workspace, dtype)
        for dtype in (np.uint8, np.int32, np.int64, np.int64)
    ]
    num_passages = num_bytes = 0
    for batch in batches:
        known_duplicates = batch.filter(batch["passage"].is_null())
        yield {name: known_duplicates[name] for name in ("doc_id", "start", "end")}
        batch = batch.drop_null()
        data, offsets = get_binary_buffers(batch["passage"])
        indices = num_passages + np.arange(batch.num_rows)
        lengths = np.diff(offsets)
        repeat_counts = np.c_[
            lengths - window + 1, np.full(len(lengths), window)
        ].ravel()
        chunks = (
            np.insert(
                data,
                offsets[1:],
                _SEPARATORS[mix64(indices.view(np.uint64)) % len(_SEPARATORS)],
            ),
            np.repeat(
                np.c_[indices, np.full(len(indices), -1)].astype(np.int32).ravel(),
                repeat_counts,
            ),
            batch["doc_id"].to_numpy(),
            batch["start"].to_numpy() - (num_bytes + offsets[:-1] + indices),
        )
        for buffer, values in zip(buffers, chunks):
            buffer.append(values)
        num_passages = num_passages + batch.num_rows
        num_bytes = num_bytes + len(data)

    text, passage_index, doc_ids, shifts = (buffer.finish() for buffer in buffers)
    is_duplicate = _mark_duplicate_windows(
        text, passage_index, doc_ids, window, workspace
    )
    for lo, hi in workspace.blocks(len(text)):
        starts, ends = (
            lo
            + np.flatnonzero(np.diff(is_duplicate[lo:hi], prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        passage_ids = passage_index[starts]
        shift = shifts[passage_ids]
        yield {
            "doc_id": doc_ids[passage_ids],
            "start": starts + shift,
            "end": ends + shift + window - 1,
        }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].to_pylist()
    raw_spans = batch["spans"]
    starts, ends = (
        raw_spans.values.field(name).to_numpy() for name in ("start", "end")
    )
    offsets = raw_spans.offsets.to_pylist()
    spans = []
    deduped_texts = []
    for text, lo, hi in zip(texts, offsets, offsets[1:]):
        merged_spans = zip(*merge_spans(starts[lo:hi], ends[lo:hi])) if lo < hi else ()
        spans.append(
            [
                (start, min(end, len(text)))
                for start, end in merged_spans
                if start < len(text)
            ]
        )
        bounds = [0, *(bound for span in spans[-1] for bound in span), len(text)]
        deduped_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": list(map(len, texts)),
        "spans": spans,
        "kept": deduped_texts,
    }


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 4 << 20,
    workspace: SpillWorkspace | None = None,
    common_min_docs: int = COMMON_ANCHOR_MIN_DOCS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` and remaining bytes (``kept``).

    A byte of a text's UTF-8 encoding is removed if it lies in a substring of ``min_bytes`` that also occurs in
    a document with a smaller id. Substrings are matched against the original input and never cross documents,
    and a span may end mid-character. Repeats within a single document are kept. A null text is treated as
    empty. Duplicate rows are not deduplicated against each other and get the same result. See
    ``starloom.llm.corpus`` for the other input conventions.

    Args:
        shard_bytes: target shard size. Memory use is bounded by ``workspace`` regardless of shard size.
        common_min_docs: document frequency at which a passage is hash-partitioned and emitted only once per task.
    """
    if not 8 <= min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must be from 8 to {MAX_LCP}")
    texts = select_texts(docs)
    find = partial(
        _find_duplicate_spans,
        window=min_bytes,
        workspace=workspace or get_shared_workspace(docs.sparkSession),
    )
    duplicates = map_groups(
        shard_passages(texts, min_bytes, shard_bytes, common_min_docs),
        "shard",
        find,
        _SPAN_SCHEMA,
    )
    spans = aggregate(
        duplicates, ["doc_id"], "collect_set(struct(start, end)) AS spans"
    )
    return map_text_batches(
        texts.join(spans, "doc_id", "left"), _remove_spans, _RESULT_SCHEMA
    )
