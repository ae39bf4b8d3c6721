"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.storage.files import Folder

_application_dirs: dict[tuple[str, str], str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_dir()


@cache
def _create_local_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="starloom-")).as_uri()


def _get_application_dir(spark: SparkSession) -> str:
    key = (spark.sparkContext.applicationId, get_checkpoint_dir(spark))
    if key not in _application_dirs:
        checkpoint_dir = Folder(spark, key[1])
        _application_dirs[key] = (
            f"{checkpoint_dir.path}/{checkpoint_dir.reserve('starloom-', until_exit=True)}"
        )
    return _application_dirs[key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in a long-running application."""
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    name = checkpoint_dir.reserve("starloom-")
    token = _scope_dir.set(f"{checkpoint_dir.path}/{name}")
    try:
        yield
    finally:
        _scope_dir.reset(token)
        checkpoint_dir.remove(name)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up when the enclosing ``scratch_scope`` (or, without one, the application) ends."""
    return (
        f"{_scope_dir.get() or _get_application_dir(spark)}/{label}-{uuid4().hex[:16]}"
    )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by writing them to a scratch table.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics for join planning.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric_expr: str) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute the SQL aggregate ``metric_expr`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.expr(f"{metric_expr} AS value"))
    )
    return materialized, observation.get["value"]


class PartitionedScratchTable:
    """A write-once scratch table partitioned by the integer column ``part``, so partitions can be deleted after use."""

    def __init__(self, rows: DataFrame):
        self._folder = Folder(
            rows.sparkSession, new_scratch_path(rows.sparkSession, "parts")
        )
        self._name = self._folder.reserve("rows-")
        path = f"{self._folder.path}/{self._name}"
        rows.write.partitionBy("part").parquet(path)
        self._rows = rows.sparkSession.read.schema(rows.schema).parquet(path)

    def read(self, partition: int) -> DataFrame:
        """Read one partition."""
        return self._rows.filter(f"part = {partition}").drop("part")

    def remove(self, partition: int) -> None:
        """Delete the files of a partition that will not be read again."""
        self._folder.remove(f"{self._name}/part={partition:d}")
