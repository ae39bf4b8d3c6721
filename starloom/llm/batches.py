"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.arrays import sizes_to_offsets, stable_argsort
from starloom.session import get_shuffle_partitions

BATCH_BYTES = 2 << 20
"""Target text bytes per batch. Intermediate arrays are tens of times larger; longer texts are never split."""

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = dict[str, np.ndarray | pa.Array | list]
Batches = Iterator[pa.RecordBatch]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def _ship_package(sc: SparkContext) -> None:
    """Distribute this package to the Python workers so that it need not be installed on them."""
    package_dir = Path(__file__).parents[1]
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    archive_path = Path(sc._temp_dir) / f"{package_dir.name}-workers.zip"
    with ZipFile(archive_path, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    sc.addPyFile(str(archive_path))
    _contexts_with_package.add(sc)


def _make_batch_converter(
    df: DataFrame, ddl: str
) -> Callable[[Iterable[Columns]], Batches]:
    spark = df.sparkSession
    _ship_package(spark.sparkContext)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        # Lower Spark's 64 MiB default, because each batch is copied off-heap several times on its way to a worker.
        spark.conf.set(ARROW_BATCH_SETTING, 4 * BATCH_BYTES)
    return partial(_to_record_batches, schema=to_arrow_schema(StructType.fromDDL(ddl)))


def _to_record_batches(results: Iterable[Columns], schema: pa.Schema) -> Batches:
    for columns in results:
        yield pa.RecordBatch.from_pydict(columns, schema)
    release_memory()


def release_memory() -> None:
    """Return unused memory to the OS, so that it does not add to the peak usage of later work in this process."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to an iterator over each partition's non-empty Arrow batches."""
    to_batches = _make_batch_converter(df, schema)

    def process_partition(batches: Batches) -> Batches:
        return to_batches(func(batch for batch in batches if batch.num_rows))

    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches that each hold about ``batch_bytes`` of the binary column ``text``."""
    return map_partitions(
        df,
        lambda batches: map(func, rebatch_by_text_size(batches, batch_bytes)),
        schema,
    )


def repartition_round_robin(df: DataFrame, key: str) -> DataFrame:
    """Assign the shard ids in ``key`` to partitions round-robin, since hash partitioning would spread them unevenly."""
    return df.withColumn(key, df[key].cast("int")).repartitionById(
        get_shuffle_partitions(df.sparkSession), key
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[int, Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by the shard id in ``key`` and apply ``func`` to each id and a stream of its batches."""
    to_batches = _make_batch_converter(df, schema)

    def process_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from to_batches(func(group_key[0].as_py(), batches))

    return (
        repartition_round_robin(df, key)
        .groupBy(key)
        .applyInArrow(process_group, schema)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[int, pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup by the integer ``key`` and apply ``func`` to each group. Both sides are loaded fully into memory."""
    to_batches = _make_batch_converter(left, schema)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(
        group_key: tuple[pa.Scalar, ...], left_table: pa.Table, right_table: pa.Table
    ) -> pa.Table:
        return pa.Table.from_batches(
            to_batches(func(group_key[0].as_py(), left_table, right_table)),
            arrow_schema,
        )

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_group, schema)
    )


def _coalesce_batches(batches: Batches, min_bytes: int) -> Batches:
    for batch in batches:
        buffered, buffered_bytes = [batch], batch.nbytes
        while buffered_bytes < min_bytes and (batch := next(batches, None)):
            buffered.append(batch)
            buffered_bytes += batch.nbytes
        yield pa.concat_batches(buffered) if buffered[1:] else buffered[0]


def rebatch_by_text_size(batches: Batches, batch_bytes: int = BATCH_BYTES) -> Batches:
    """Regroup rows into evenly sized batches, each with at most ``batch_bytes`` of ``text`` plus one more row."""
    for batch in _coalesce_batches(batches, batch_bytes):
        _, offsets = get_binary_buffers(batch["text"])
        target_bytes = offsets[-1] // (offsets[-1] // batch_bytes + 1) + 1
        split_points = np.flatnonzero(np.diff(offsets[:-1] // target_bytes)) + 1
        for start, end in pairwise([0, *split_points, batch.num_rows]):
            yield batch.slice(start, end - start)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's data buffer, and the offsets that delimit its values."""
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, offset_dtype, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of each slice ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the slices ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> Columns:
    """Pack each column into one binary value per ``shard``, which is far cheaper to shuffle than a row per entry."""
    order = stable_argsort(shards)
    shard_ids, sizes = np.unique(shards[order], return_counts=True)
    offsets = sizes_to_offsets(sizes)
    return {"shard": shard_ids} | {
        name: to_binary_array(values[order], offsets)
        for name, values in columns.items()
    }


def unpack_columns(
    batches: Iterable[pa.RecordBatch], **dtypes: type
) -> list[np.ndarray]:
    """Unpack batches of ``pack_by_shard`` rows into one array per named column, with the given dtype."""
    columns = zip(
        *([get_binary_buffers(batch[name])[0] for name in dtypes] for batch in batches)
    )
    return [
        np.concatenate(chunks).view(dtype)
        for chunks, dtype in zip(columns, dtypes.values())
    ]
