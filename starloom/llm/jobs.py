"""Jobs that run the corpus operators with production parameters on the tables in a folder."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.batches import Batches, Columns, map_partitions
from starloom.llm.bloom_lm import (
    score_with_bloom_model,
    train_bloom_model,
    score_with_unigrams,
)
from starloom.llm.decontamination import compute_benchmark_overlap
from starloom.llm.exact_dedup import find_exact_duplicates
from starloom.llm.kneser_ney import classify_quality
from starloom.llm.language_id import (
    extract_document_signals,
    identify_languages,
    extract_page_signals,
)
from starloom.llm.licenses import scan_licenses
from starloom.llm.packing import pack_by_retrieval
from starloom.llm.simhash import find_simhash_components
from starloom.llm.suffix_dedup import remove_repeated_passages
from starloom.llm.text_likelihood import train_text_model
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.storage.scratch import new_scratch_path

SEQUENCE_TOKENS = 2048
PACKED_END_ID, STORED_END_ID = 1, 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4

HOLDOUT_CONDITION = "crc32(CAST(doc_id AS STRING)) % 5 = 1"
"""Selects the 20% of documents that are held out from language model training but still scored."""

BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
"""Phrases whose exact matches are counted separately in the license report."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_chunk_manifest(docs: DataFrame) -> DataFrame:
    """Pack the documents and return one row per chunk, with a checksum in place of its token IDs."""
    return pack_by_retrieval(docs, PACKED_END_ID, SEQUENCE_TOKENS).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "score",
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of at least 50 bytes, and return per-document removal counts and a hash of the rest."""
    return remove_repeated_passages(
        read_table(spark, folder, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def kneser_ney_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and keep flag under a model trained on high-quality, non-toxic documents."""
    trusted_ids = read_table(spark, folder, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return classify_quality(read_table(spark, folder, "documents"), trusted_ids)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document and web page from its text, declared language and host.

    Each row has either a ``doc_id`` or a ``page_id``. The text model is trained on the documents' language labels.
    """
    docs, pages = (read_table(spark, folder, name) for name in ("documents", "pages"))
    model = train_text_model(docs)
    doc_predictions, page_predictions = (
        identify_languages(signals, model)
        for signals in (extract_document_signals(docs), extract_page_signals(pages))
    )
    predictions = doc_predictions.unionByName(
        page_predictions.withColumnRenamed("doc_id", "page_id"),
        allowMissingColumns=True,
    )
    return predictions.select("doc_id", "page_id", *doc_predictions.columns[1:])


def retrieval_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack related documents into training sequences and return the position of each chunk."""
    return build_chunk_manifest(read_table(spark, folder, "documents"))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_simhash_components(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, a summary of matched items, and a contamination flag."""
    overlap = compute_benchmark_overlap(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's license notices: exact base phrase matches, all labels, and the highest score."""
    phrases = ", ".join(f"'{phrase}'" for phrase in BASE_PHRASES)
    scanned = scan_licenses(read_table(spark, folder, "documents")).selectExpr(
        "*",
        f"filter(matches, match -> match.edits = 0 AND match.phrase IN ({phrases})) AS base",
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS BIGINT) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
        "to_json(matches) AS spans",
    )


def bloom_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a Bloom filter n-gram model and an exact unigram baseline."""
    docs = read_table(spark, folder, "documents")
    model = train_bloom_model(docs.filter(f"NOT {HOLDOUT_CONDITION}"))
    scores = score_with_unigrams(docs, model).join(
        score_with_bloom_model(docs, model), "doc_id"
    )
    return scores.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.totals.tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def _checksum_ids(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        token_ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
        checksums = [
            zlib.crc32(token_ids[start:end])
            for start, end in pairwise(batch["ids"].offsets.to_pylist())
        ]
        yield {name: batch[name] for name in ("doc_id", "start", "n_tokens")} | {
            "ids_crc32": checksums
        }


def token_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), path, STORED_END_ID)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_partitions(read_token_files(spark, path), _checksum_ids, schema)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy that is kept among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))
