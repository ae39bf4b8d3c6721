"""Shared helpers for corpus operators: document table conventions, materialization and row selection.

A document table has an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

* a null text is treated as empty, and rows with a null id are dropped;
* other columns are ignored regardless of their names, and filters pass them through unchanged;
* rows with the same id are treated as duplicates of one document;
* texts are never truncated, and an empty input produces an empty result.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.frames import aggregate
from starloom.operators.skew import lookup_join
from starloom.storage.scratch import (
    PartitionedScratchTable,
    materialize,
    materialize_with_metric,
)

UNDETERMINED = "und"
"""Language tag for text in an unknown language."""

MAX_BROADCAST_IDS = 1_000_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes and any extra SQL expressions from rows with a non-null id."""
    return docs.filter("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "CAST(coalesce(CAST(text AS STRING), '') AS BINARY) AS text",
        *extra_exprs,
    )


def primary_language_subtag(column: str) -> str:
    """Return SQL for the lowercase primary language subtag (``de`` for ``de-AT``), defaulting to ``UNDETERMINED``."""
    subtag_expr = f"regexp_extract(lower(CAST({column} AS STRING)), '^ *([a-z]{{2,3}})(?![a-z])', 1)"
    return f"coalesce(nullif({subtag_expr}, ''), '{UNDETERMINED}')"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up each action's shuffle files as soon as the action finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared scratch directory and let Spark clean up the upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` with shuffle cleanup and return it with its row count."""
    with freeing_shuffles(df.sparkSession):
        return materialize_with_metric(df, "count(*)")


def materialize_by_part(df: DataFrame) -> PartitionedScratchTable:
    """Materialize ``df`` with shuffle cleanup, partitioned by its ``part`` column."""
    with freeing_shuffles(df.sparkSession):
        return PartitionedScratchTable(df)


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, broadcasting small id sets to avoid shuffling the texts; larger sets use a shuffle join."""
    ids, id_count = materialize_with_count(ids.select("doc_id"))
    ids = F.broadcast(ids) if id_count <= MAX_BROADCAST_IDS else ids
    return docs.filter("doc_id IS NOT NULL").join(
        ids, docs["doc_id"] == ids["doc_id"], how
    )


def filter_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``."""
    return _join_ids(docs, ids, "left_semi")


def exclude_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``."""
    return _join_ids(docs, ids, "left_anti")


def sample_per_language(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``sample_size`` ``doc_id`` values per ``language``."""
    hashed = labelled_docs.selectExpr(
        "doc_id", "language", "xxhash64(doc_id) / pow(2, 64) + 0.5 AS lot"
    )
    # Rank only the rows with a realistic chance of being sampled, so a large language does not overload one task.
    thresholds = stored(
        aggregate(hashed, ["language"], f"{2 * sample_size + 100} / count(*) AS odds")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY language ORDER BY lot, doc_id) AS place"
    )
    ranked = (
        lookup_join(hashed, thresholds, "language")
        .filter("lot <= odds")
        .selectExpr("doc_id", rank_expr)
    )
    return ranked.filter(f"place <= {sample_size}").select("doc_id")
