"""Store token ids as Parquet list columns, laid out so that readers fetch only the documents and columns they need.

``<path>/tokens`` has one file per *shard* (a ``doc_id`` range) and one row per document, in ascending order.
Row group and page sizes are configured, and the page index lets a ``doc_id`` filter skip non-matching token
pages. ``<path>/shards`` is written last and records each shard's start offset in the global token stream.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from starloom.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_partitions,
    rebatch_by_text_size,
)
from starloom.llm.tokenizer import broadcast_tokenizer, to_valid_utf8_texts, encoder_for
from starloom.operators.frames import aggregate
from starloom.session import get_shuffle_partitions

TOKEN_SCHEMA = (
    "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, ids array<int>"
)
SHARD_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, shard_tokens bigint, shard_start bigint"


@dataclass(frozen=True)
class TokenLayout:
    """Parquet encoding, row group and page settings for token files.

    Attributes:
        encoding: ``dictionary`` bit-packs each id to the width needed for its row group's distinct ids;
            ``delta`` bit-packs the differences between ids. Document ids and offsets are always delta-encoded.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")

    @property
    def options(self) -> dict[str, str | int | bool]:
        """Spark Parquet writer options for this layout."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.column.statistics.enabled#ids.list.element": False,
            "parquet.size.statistics.enabled": False,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    layout: TokenLayout = TokenLayout(),
    shards: int | None = None,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new directory, sorted by ``doc_id``.

    A null or empty text produces only ``end_id``, and duplicate rows are all written, consecutively. See
    ``starloom.llm.corpus`` for the other input conventions.

    Args:
        shards: number of output files. Defaults to the session's shuffle partition count.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)

    def encode_shard(batches: Batches) -> Iterator[Columns]:
        tokens_written = 0
        for batch in rebatch_by_text_size(batches):
            ids, offsets = encoder_for(tokenizer_bc.value).encode(batch["text"], end_id)
            yield {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(ids.astype(np.int32), offsets),
            }
            tokens_written += len(ids)

    partitioned = to_valid_utf8_texts(docs).repartitionByRange(
        shards or get_shuffle_partitions(spark), "doc_id"
    )
    ordered = partitioned.sortWithinPartitions("doc_id", "text").selectExpr(
        "*", "spark_partition_id() AS shard"
    )
    map_partitions(ordered, encode_shard, TOKEN_SCHEMA).write.options(
        **layout.options
    ).parquet(f"{path}/tokens")

    shard_stats = aggregate(
        _read_tokens(spark, path),
        ["shard"],
        "min(doc_id) AS first_doc_id",
        "max(doc_id) AS last_doc_id",
        "sum(n_tokens) AS shard_tokens",
    )
    # An unpartitioned window is safe here because there is only one row per file.
    shard_start_expr = (
        "sum(shard_tokens) OVER (ORDER BY shard) - shard_tokens AS shard_start"
    )
    shard_stats.selectExpr("*", shard_start_expr).write.parquet(f"{path}/shards")


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKEN_SCHEMA).parquet(f"{path}/tokens")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the global token stream, ``n_tokens`` and ``ids``.

    No token data is read unless ``ids`` is selected, and a ``doc_id`` filter reads only the matching pages.
    """
    joined = _read_tokens(spark, path).join(_read_shards(spark, path), "shard")
    return joined.selectExpr(
        "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
    )


def _build_doc_id_filter(df: DataFrame, min_col: str, max_col: str) -> str:
    min_id, max_id = df.selectExpr(f"min({min_col})", f"max({max_col})").first()
    return "false" if min_id is None else f"doc_id BETWEEN {min_id} AND {max_id}"


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read tokens ``[start, end)`` of the global stream, returning ``doc_id``, ``start`` and ``ids`` per document."""
    shards = _read_shards(spark, path).filter(
        f"shard_start < {end} AND shard_start + shard_tokens > {start}"
    )
    docs = read_token_files(spark, path).filter(
        f"start < {end} AND start + n_tokens > {start}"
    )
    # Push down doc_id ranges: prune files using the shard table, then pages using those files' metadata columns.
    docs = docs.filter(_build_doc_id_filter(shards, "first_doc_id", "last_doc_id"))
    docs = docs.filter(_build_doc_id_filter(docs, "doc_id", "doc_id"))
    lower = f"greatest(start, {start})"
    upper = f"least(start + n_tokens, {end})"
    return docs.selectExpr(
        "doc_id",
        f"{lower} AS start",
        f"slice(ids, {lower} - start + 1, {upper} - {lower}) AS ids",
    )
