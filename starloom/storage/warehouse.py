"""Parquet tables with atomic multi-table commits.

Spark writes every change to a new directory. A *release* is a small JSON manifest that lists each
table's directories. Readers use the latest release, so creating that one file publishes any number
of tables atomically::

    <location>/_releases/0000000007.json
    <location>/core.dim_staff/write_id=7-<random>/part-*.parquet
    <location>/_violations/draft=8-<random>/part-*.parquet

A table's unique constraints and partitioning are stored in the manifest and enforced on later writes.
Published directories are immutable, and only ``Warehouse.purge`` deletes them. A single writer is
assumed; a second writer that started from the same release fails when it tries to publish.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import asdict, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.constraints import (
    ConstraintViolation,
    checked_rows,
    enforce_keys,
)
from starloom.schema.spec import Partition, Table
from starloom.storage.files import Folder
from starloom.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

VIOLATIONS_NAME = "_violations"
"""Directory where each rejected draft records the keys that violated a constraint."""

SMALL_PARTITION_COUNT = 3
"""Writes that target at most this many partitions skip the rebalance shuffle."""

CODEC = "zstd"
"""Compression codec, unless the session sets one. Snappy, Spark's default, compresses integer keys poorly."""


class _CommitLog:
    """An append-only log of immutable JSON documents, versioned consecutively from 1."""

    def __init__(self, root: Folder, name: str):
        self._root, self._name = root, name

    def _file(self, version: int) -> str:
        return f"{self._name}/{version:010d}.json"

    def last_number(self) -> int:
        """Return the latest version, or 0 if empty. Uses binary search, as streams create too many files to list."""
        low, high = 0, 1
        while self._root.exists(self._file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._root.exists(self._file(mid)) else (low, mid)
            )
        return low

    def read(self, version: int) -> dict:
        return json.loads(self._root.read_text(self._file(version))) if version else {}

    def write(self, version: int, document: dict) -> None:
        self._root.create_text(
            self._file(version), json.dumps(document, indent=1, sort_keys=True)
        )


def to_view_name(table_name: str) -> str:
    """Return the temp view name used to query a release's table in SQL."""
    return table_name.replace(".", "_")


def _get_write_dir(folder: str) -> str:
    """Return the ``<table>/write_id=...`` prefix of ``folder``."""
    return "/".join(folder.split("/")[:2])


def _parse_partition_value(folder: str) -> str:
    """Extract the top-level partition value from ``<table>/write_id=.../<name>=<value>[/...]``."""
    return folder.split("/")[2].partition("=")[2]


def write_validated(
    rows: DataFrame, table: Table, path: str, gather: bool = True
) -> None:
    """Write ``rows`` to a new directory with the table's schema and layout, raising if a row constraint is violated.

    ``gather`` rebalances the rows to produce few files per partition, splitting partitions too large for one task.
    """
    partition_exprs = {
        level.name: F.expr(level.expression) for level in table.partitions
    }
    if partition_exprs and gather:
        rows = rows.withColumns(partition_exprs).hint("rebalance", *partition_exprs)
    with checked_rows(rows, table) as typed_rows:
        output = typed_rows.withColumns(partition_exprs)
        if table.sorted_by:
            output = output.sortWithinPartitions(*partition_exprs, *table.sorted_by)
        codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", CODEC)
        output.write.partitionBy(*partition_exprs).parquet(path, compression=codec)


def _build_manifest_entry(table: Table, folders: list[str]) -> dict:
    partitions = [asdict(level) for level in table.partitions]
    return {
        "schema": table.ddl,
        "unique": list(table.unique),
        "partitions": partitions,
        "folders": folders,
    }


class Release:
    """A consistent snapshot of all tables.

    Attributes:
        number: the release version, starting at 1; 0 is the empty warehouse.
        marks: the high-water mark of each rerunnable job, used to detect replays.
        views: SQL view definitions, keyed by the name that ``create_views`` registers them under.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        number: int,
        tables: dict,
        marks: dict,
        views: dict,
    ):
        self.spark = spark
        self.number = number
        self.marks = marks
        self.views = views
        self._root, self._tables = root, tables

    @property
    def table_names(self) -> list[str]:
        """The sorted names of all existing tables."""
        return sorted(self._tables)

    def _folders(self, name: str) -> list[str]:
        return self._tables[name]["folders"] if name in self._tables else []

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet directories, for use by external readers."""
        return [f"{self._root.path}/{folder}" for folder in self._folders(name)]

    def declared(self, table: Table) -> Table:
        """Return ``table`` with its stored unique constraints added, and its stored partitioning if it declares none."""
        entry = self._tables.get(table.name, {})
        unique = sorted({*table.unique, *entry.get("unique", ())})
        return replace(
            table,
            unique=unique,
            partitions=table.partitions or self._stored_partitions(table),
        )

    def _stored_partitions(self, table: Table) -> list[Partition]:
        return [
            Partition(**level)
            for level in self._tables.get(table.name, {}).get("partitions", ())
        ]

    def _require_layout(self, table: Table) -> None:
        if self._folders(table.name) and list(
            table.partitions
        ) != self._stored_partitions(table):
            raise ValueError(
                f"{table.name} is stored in other partitions; only replacing it whole changes them"
            )

    def writes_per_partition(self, table: Table) -> Counter[str]:
        """Count the separate writes that make up each partition of a table."""
        writes = {
            (_get_write_dir(folder), _parse_partition_value(folder))
            for folder in self._folders(table.name)
        }
        return Counter(partition for _, partition in writes)

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to ``partitions``. A table that was never written reads as empty."""
        folders = self._folders(table.name)
        if partitions is not None:
            self._require_layout(table)
            partition_values = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        return self._scan(table.name, table.ddl, folders)

    def read_named(self, name: str) -> DataFrame:
        """Read an existing table by name, using its stored schema."""
        return self._scan(name, self._tables[name]["schema"], self._folders(name))

    def create_views(self) -> None:
        """Register every table and view as a temp view; ``core.dim_date`` becomes ``core_dim_date``."""
        for name in self._tables:
            self.read_named(name).createOrReplaceTempView(to_view_name(name))
        for name, statement in self.views.items():
            self.spark.sql(statement).createOrReplaceTempView(to_view_name(name))

    def _scan(self, name: str, ddl: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        if not folders:
            nulls = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in schema
            ]
            return self.spark.sql(f"SELECT {', '.join(nulls)} WHERE false")
        reader = self.spark.read.schema(ddl).option(
            "basePath", f"{self._root.path}/{name}"
        )
        return reader.parquet(
            *(f"{self._root.path}/{folder}" for folder in folders)
        ).selectExpr(*schema.names)


class Draft(Release):
    """An uncommitted release, visible only to its writer. As a context manager, it publishes on success.

    Every write casts its rows to the declared schema and validates all constraints. A violation raises
    ``ConstraintViolation`` and leaves the table unchanged. Different tables may be written from
    different threads.
    """

    def __init__(
        self, base: Release, release_log: _CommitLog, progress_log: _CommitLog | None
    ):
        self._changes = (
            progress_log.read(progress_log.last_number()) if progress_log else {}
        )
        tables = base._tables | self._changes
        super().__init__(
            base.spark,
            base._root,
            base.number + 1,
            tables,
            dict(base.marks),
            dict(base.views),
        )
        self.base = base
        self._releases = release_log
        self._progress = progress_log
        self._own_folders: list[str] = []
        self._lock = Lock()

    def has_written(self, table: Table) -> bool:
        """Return whether this draft modified the table, including before a restart."""
        return table.name in self._changes

    def advance(self, job: str, position: int | str) -> bool:
        """Advance the job's high-water mark to ``position``. Return False if it was already reached (a replay)."""
        if job in self.marks and self.marks[job] >= position:
            return False
        self.marks[job] = position
        return True

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(table.name, _build_manifest_entry(table, []))

    def truncate(self, table: Table) -> None:
        """Remove all rows from the table. This is a metadata-only operation."""
        self._record(self.declared(table), [])

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        table = self.declared(table)
        self._accept(table, self._write(table, rows))

    def redeclare(self, table: Table) -> None:
        """Give a table just these unique columns and partitions from now on; other partitions mean a rewrite."""
        folders = self._folders(table.name)
        if folders and list(table.partitions) != self._stored_partitions(table):
            folders = self._write(table, self.read_named(table.name))
        self._accept(table, folders)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[object] | None = None,
    ) -> DataFrame:
        """Append ``rows`` and return them as stored. ``partitions`` lists the target partitions, if known."""
        self._require_layout(table := self.declared(table))
        new_folders = self._write(table, rows, partitions)
        self._accept(table, self._folders(table.name) + new_folders)
        return self._scan(table.name, table.ddl, new_folders)

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Iterable[object],
        gather: bool = True,
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving the files of other partitions untouched.

        Pass ``gather=False`` to skip the shuffle when the rows are already clustered by partition.
        """
        self._require_layout(table := self.declared(table))
        replaced = set(map(str, partitions))
        new_folders = self._write(table, rows, replaced, gather)
        if (
            unexpected_partitions := set(map(_parse_partition_value, new_folders))
            - replaced
        ):
            raise ValueError(
                f"{table.name}: rows fall outside the replaced partitions: {sorted(unexpected_partitions)}"
            )
        retained = [
            folder
            for folder in self._folders(table.name)
            if _parse_partition_value(folder) not in replaced
        ]
        self._accept(table, retained + new_folders)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[object] | None = None,
        gather: bool = True,
    ) -> list[str]:
        folder = self._root.reserve(f"{table.name}/write_id={self.number}-")
        self._own_folders.append(folder)
        needs_rebalance = partitions is None or len(partitions) > SMALL_PARTITION_COUNT
        write_validated(
            rows,
            table,
            f"{self._root.path}/{folder}",
            gather=gather and needs_rebalance,
        )
        return self._root.find(folder + "/*=*" * len(table.partitions))

    def _accept(self, table: Table, folders: list[str]) -> None:
        if table.primary_key or table.unique or table.foreign_keys:
            enforce_keys(self._scan(table.name, table.ddl, folders), table, self.read)
        self._record(table, folders)

    def _record(self, table: Table, folders: list[str]) -> None:
        with self._lock:
            self._tables[table.name] = self._changes[table.name] = (
                _build_manifest_entry(table, folders)
            )
            self._save_progress(self._changes)

    def _save_progress(self, changes: dict) -> None:
        if self._progress:
            self._progress.write(self._progress.last_number() + 1, changes)

    def publish(self) -> None:
        """Commit all changes atomically. Does nothing if the draft has no changes."""
        if (self._tables, self.marks, self.views) != (
            self.base._tables,
            self.base.marks,
            self.base.views,
        ):
            self._releases.write(
                self.number,
                {"tables": self._tables, "marks": self.marks, "views": self.views},
            )
            log.info(
                "published release %d: %s",
                self.number,
                ", ".join(sorted(self._changes)),
            )

    def discard(self) -> None:
        """Clear any saved progress and delete the directories written by this instance."""
        self._save_progress({})
        while self._own_folders:
            self._root.remove(self._own_folders.pop())

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if isinstance(error, ConstraintViolation) and error.offenders is not None:
            error.write_report(
                f"{self._root.path}/{self._root.reserve(f'{VIOLATIONS_NAME}/draft={self.number}-')}"
            )
        if error is None:
            self.publish()
        elif self._progress is None or isinstance(error, ConstraintViolation):
            # Invalid data must be re-read once it is fixed; after any other failure, saved progress is still valid.
            self.discard()


class Warehouse:
    """The tables stored under one location. Defaults to a new warehouse in scratch space."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self._root = Folder(spark, location or new_scratch_path(spark, "warehouse"))
        self._releases = _CommitLog(self._root, "_releases")
        self.location = self._root.path

    @classmethod
    def new(cls, spark: SparkSession, location: str | None = None) -> Warehouse:
        """Create an empty warehouse, raising ``FileExistsError`` if one already exists at ``location``."""
        warehouse = cls(spark, location)
        if warehouse._releases.last_number():
            raise FileExistsError(f"there is a warehouse at {location} already")
        return warehouse

    def release(self, version: int | None = None) -> Release:
        """Return the release with the given version, or the latest by default."""
        version = self._releases.last_number() if version is None else version
        manifest = self._releases.read(version)
        sections = (
            manifest.get(section, {}) for section in ("tables", "marks", "views")
        )
        return Release(self.spark, self._root, version, *sections)

    def violations(self) -> DataFrame:
        """Return the constraint violations of all rejected drafts. ``draft`` starts with the intended release version."""
        ddl = "table_name string, constraint string, key array<string>, row_count bigint, draft string"
        return self.release(0)._scan(
            VIOLATIONS_NAME, ddl, self._root.find(f"{VIOLATIONS_NAME}/draft=*")
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest release."""
        return self.release().read(table)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table with ``rows``, publish it, and return the rows as stored."""
        with self.draft() as draft:
            draft.replace(table, rows)
        return self.read(table)

    def draft(self, resume_as: str | None = None) -> Draft:
        """Start a draft of the next release.

        With ``resume_as``, the draft saves its progress after each table. A later draft with the same name
        resumes from there, provided that nothing was published in between.
        """
        base = self.release()
        progress_log = (
            _CommitLog(self._root, f"_drafts/{base.number + 1}-{resume_as}")
            if resume_as
            else None
        )
        return Draft(base, self._releases, progress_log)

    def _retired(self, tables: str, keep_releases: int) -> Iterator[str]:
        """Yield unreferenced write directories and replaced partition directories for tables matching a glob."""
        latest = self._releases.last_number()
        retained = [
            self.release(version)
            for version in range(max(latest - keep_releases, 0) + 1, latest + 1)
        ]
        referenced = {
            folder
            for release in retained
            for name in release.table_names
            for folder in release._folders(name)
        }
        depths = {
            _get_write_dir(folder): folder.count("/") - 1 for folder in referenced
        }
        for write_dir in self._root.find(f"{tables}/write_id=*"):
            if write_dir in depths:
                yield from (
                    path
                    for path in self._root.find(write_dir + "/*=*" * depths[write_dir])
                    if path not in referenced
                )
            elif int(write_dir.partition("=")[2].partition("-")[0]) <= latest:
                yield write_dir

    def retired_paths(self, keep_releases: int = 1) -> list[str]:
        """Return directories that no retained release or active draft needs, for a retention job to expire."""
        if keep_releases < 1:
            raise ValueError("the newest release has to be kept")
        return [
            f"{self.location}/{folder}" for folder in self._retired("*", keep_releases)
        ]

    def purge(self, tables: Iterable[Table]) -> list[str]:
        """Delete the tables' unreferenced directories written by this instance, and return those that remain.

        Earlier releases of these tables can no longer be read afterwards.
        """
        unreferenced = [
            folder
            for table in tables
            for folder in self._retired(table.name, keep_releases=1)
        ]
        for folder in filter(self._root.is_own, unreferenced):
            self._root.remove(folder)
        return [
            f"{self.location}/{folder}"
            for folder in unreferenced
            if self._root.exists(folder)
        ]
