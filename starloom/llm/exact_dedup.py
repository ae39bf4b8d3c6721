"""Exact deduplication that splits off the heavy hitters, in built-in functions only.

Texts are equal when they are identical without ASCII white space. Of equal texts the one with the most
code points stays, and of those the one with the smallest id. Null, empty and blank texts are all equal.

A Misra-Gries summary names the digests that may be frequent. Their true sizes and winners are broadcast,
so their rows are settled where they are read. Only the other digests are shuffled, and none of those holds
more than ``1 / (counters + 1)`` of the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import stored, materialize_with_count
from starloom.operators.frames import aggregate
from starloom.session import get_shuffle_partitions

MIN_COUNTERS = 512
MAX_COUNTERS = 200_000
"""Bound on the rows that are broadcast."""

BLOCK_ROWS = 1 << 20
MERGE_FAN_IN = 64

_TEXT_EXPR = "coalesce(CAST(text AS STRING), '')"
_WHITE_SPACE = (0x20, *range(0x09, 0x0E))
_KEEP_DOC_EXPR = "min(struct(-n_chars, doc_id))"


def _compute_digests(docs: DataFrame, *more: str) -> DataFrame:
    normalised = _TEXT_EXPR
    for code in _WHITE_SPACE:
        normalised = f"replace({normalised}, chr({code}))"
    return docs.filter("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        f"char_length({_TEXT_EXPR}) AS n_chars",
        f"unhex(sha2({normalised}, 256)) AS digest",
        *more,
    )


def _summarise_blocks(weighted: DataFrame, counters: int) -> DataFrame:
    """Per block, add up each value's weight and take the ``counters + 1``-th largest sum off them all."""
    sums = aggregate(
        weighted.repartition("block"), ["block", "value"], "sum(weight) AS weight"
    )
    whole_block = "PARTITION BY block ORDER BY weight DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    decrement = f"coalesce(nth_value(weight, {counters + 1}) OVER ({whole_block}), 0)"
    return sums.selectExpr("block", "value", f"weight - {decrement} AS weight").filter(
        "weight > 0"
    )


def misra_gries(
    rows: DataFrame,
    column: str,
    counters: int,
    row_count: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """At most ``counters`` values of a column, among them all that over ``1 / (counters + 1)`` of the rows hold.

    Blocks of consecutive rows are summarised, and the summaries merged in a tree as in Agarwal et al.,
    "Mergeable Summaries" (2012). Each ``weight`` falls short of the true count by that share at most.
    """
    block = f"xxhash64(monotonically_increasing_id() div {block_rows}) AS block"
    summaries = _summarise_blocks(
        rows.selectExpr(block, f"{column} AS value", "1L AS weight"), counters
    )
    blocks = max(row_count // block_rows, 2)
    while blocks > 1:
        blocks = -(-blocks // MERGE_FAN_IN)
        summaries = _summarise_blocks(
            summaries.withColumn("block", F.pmod("block", F.lit(blocks))), counters
        )
    return summaries.selectExpr(f"value AS {column}", "weight")


def _find_heavy_hitters(
    digests: DataFrame, row_count: int, counters: int | None
) -> DataFrame:
    """The verified heavy hitters: ``digest``, ``keep_id`` and ``group_size``, ready to be broadcast."""
    counters = min(
        counters or max(MIN_COUNTERS, 4 * get_shuffle_partitions(digests.sparkSession)),
        MAX_COUNTERS,
    )
    candidates = F.broadcast(misra_gries(digests, "digest", counters, row_count))
    groups = aggregate(
        digests.join(candidates, "digest", "left_semi"),
        ["digest"],
        f"{_KEEP_DOC_EXPR}.doc_id AS keep_id",
        "count(*) AS group_size",
    )
    return F.broadcast(
        stored(groups.filter(f"group_size > {max(row_count // (counters + 1), 1)}"))
    )


def find_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """For each row: ``doc_id``, the ``keep_id`` that stays for it, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are read once and never shuffled. Repeated rows each count and each get the same answer; for
    nulls, further columns and empty tables see ``starloom.llm.corpus``.

    Args:
        counters: size of the summary, by default four per shuffle partition. It never changes the result.
    """
    digests, row_count = materialize_with_count(_compute_digests(docs))
    heavy = _find_heavy_hitters(digests, row_count, counters)
    light = digests.join(heavy, "digest", "left_anti").selectExpr(
        "*",
        f"({_KEEP_DOC_EXPR} OVER (PARTITION BY digest)).doc_id AS keep_id",
        "count(*) OVER (PARTITION BY digest) AS group_size",
    )
    settled = digests.join(heavy, "digest").unionByName(light)
    return settled.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """One row of ``docs``, with all its columns, for each group of equal texts; repeated rows become one."""
    heavy = _find_heavy_hitters(
        *materialize_with_count(_compute_digests(docs)), counters
    )
    contenders = _compute_digests(docs, "struct(*) AS row").join(
        heavy, "digest", "left"
    )
    placed = contenders.filter("keep_id IS NULL OR keep_id = doc_id").selectExpr(
        "row",
        "row_number() OVER (PARTITION BY digest ORDER BY n_chars DESC, doc_id) AS place",
    )
    return placed.filter("place = 1").select("row.*")
