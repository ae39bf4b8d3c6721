"""Tests for the corpus jobs against reference SQL and on edge-case, dirty and empty inputs."""

import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.llm import jobs, sql
from starloom.llm.__main__ import main
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    texts_by_id,
    write_corpus,
)
from tests.support import (
    assert_matches_sql,
    query_duckdb_rows,
    collect_sorted,
    get_sample_dir,
)

DUPLICATE_PRESERVING_JOBS = [
    jobs.suffix_array_dedup,
    jobs.language_id,
    jobs.simhash_near_dedup,
    jobs.benchmark_decontamination,
    jobs.license_scan,
    jobs.token_parquet,
    jobs.exact_dedup,
    jobs.retrieval_packing,
]
ONE_ROW_PER_ID_JOBS = [jobs.kneser_ney_quality, jobs.bloom_lm_scores]
parametrize_all_jobs = pytest.mark.parametrize(
    "job", DUPLICATE_PRESERVING_JOBS + ONE_ROW_PER_ID_JOBS, ids=lambda job: job.__name__
)

BENCHMARK = [(1, "two words"), (10, "ab " * 20), (2, "ab"), (3, None), (4, "")]


@pytest.fixture(scope="module", params=["sample", "odd"])
def corpus_dir(request, tmp_path_factory):
    if request.param == "sample":
        return get_sample_dir("sf0.001")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "CC-BY cc by; All rights, reserved",
        "general\npublic license",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), make_document_rows(texts), BENCHMARK
    )


@pytest.fixture(scope="module")
def cluttered(tmp_path_factory):
    """Write a corpus with nulls in every column, duplicate rows, a very long text and conflicting extra columns."""
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 450_000)], None
    )
    rows += [
        *rows[:6],
        (None, "no id", "en", "source", 5),
        (None,) * 5,
        (2**63 - 1, "last", "en", "", -1),
    ]
    input_dir = write_corpus(tmp_path_factory.mktemp("cluttered"), rows, BENCHMARK)
    for name in ("documents", "pages", "benchmark", "labels"):
        table = pq.read_table(f"{input_dir}/{name}.parquet")
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.array(["clutter"] * len(table)))
        pq.write_table(table, f"{input_dir}/{name}.parquet")
    return input_dir, rows


def test_exact_duplicates_match_sql(spark, corpus_dir):
    assert_matches_sql(
        jobs.exact_dedup(spark, corpus_dir), sql.EXACT_DUPLICATES_SQL, corpus_dir
    )


def test_benchmark_overlap_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        jobs.benchmark_decontamination(spark, corpus_dir),
        sql.BENCHMARK_OVERLAP_SQL,
        corpus_dir,
    )


def test_literal_notices_match_sql_and_are_included_in_labels(spark, corpus_dir):
    result_df = jobs.license_scan(spark, corpus_dir)
    assert_matches_sql(
        result_df.drop("labels", "score", "spans"), sql.LITERAL_NOTICES_SQL, corpus_dir
    )
    for base_labels, labels, score in collect_sorted(
        result_df, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(",")) and (
            0 < score <= 1 if labels else score == 0
        )


def test_unigram_scores_match_sql(spark, corpus_dir):
    doc_ids = [
        doc_id
        for (doc_id,) in query_duckdb_rows(corpus_dir, "SELECT doc_id FROM documents")
    ]
    held_out = pa.table(
        {
            "doc_id": [
                doc_id
                for doc_id in doc_ids
                if zlib.crc32(str(doc_id).encode()) % 5 == 1
            ]
        }
    )
    scores_df = jobs.bloom_lm_scores(spark, corpus_dir)
    assert_matches_sql(
        scores_df.drop("score"),
        sql.UNIGRAM_SCORES_SQL,
        corpus_dir,
        held_out_ids=held_out,
    )
    assert all(-1e9 < score < 0 for (score,) in collect_sorted(scores_df, "score"))


@parametrize_all_jobs
def test_returns_result_for_every_document_in_dirty_input(spark, cluttered, job):
    input_dir, rows = cluttered
    row_filters = {
        jobs.retrieval_packing: "start = 0",
        jobs.language_id: "page_id IS NULL",
    }
    results = collect_sorted(job(spark, input_dir).filter(row_filters.get(job, "true")))
    expected_ids = (
        list(texts_by_id(rows))
        if job in ONE_ROW_PER_ID_JOBS
        else [row[0] for row in rows if row[0] is not None]
    )
    assert Counter(row[0] for row in results) == Counter(expected_ids)
    assert not any("clutter" in row for row in results)
    if job not in (jobs.token_parquet, jobs.retrieval_packing):
        assert len(set(results)) == len(
            set(expected_ids)
        ), "repeated rows get the same answer"


@parametrize_all_jobs
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [])).collect() == []


def test_cli_runs_job(spark, tmp_path):
    main(
        [
            "license_scan",
            get_sample_dir("sf0.001"),
            "--output",
            str(tmp_path / "notices"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "notices")).count() == 200
