"""Incremental updates whose cost scales with the batch size, using appends and reads pruned to the batch's keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import aggregate
from starloom.operators.skew import is_broadcast_sized
from starloom.schema.spec import Table
from starloom.storage.scratch import materialize
from starloom.storage.warehouse import Draft, Release, to_view_name

MAX_WRITES_PER_PARTITION = 100

MAX_KEY_RANGES = 32
"""Maximum number of key ranges in a scan predicate. Beyond this, the closest ranges are merged."""

FILTER_WORDS = 1 << 19
"""Maximum number of 64-bit words in the broadcast Bloom filter. Larger upserts only raise its false positive rate."""


def get_partition_values(rows: DataFrame, table: Table) -> list:
    """Return the distinct values of the table's top-level partition expression in ``rows``."""
    return [
        row[0]
        for row in rows.selectExpr(table.partitions[0].expression).distinct().collect()
    ]


def _build_range_predicate(key: str, ranges: Iterable[tuple[int, int]]) -> str:
    """Build a SQL predicate that covers all the inclusive ranges and excludes the widest gaps between them."""
    lows, highs = zip(*sorted(ranges))
    gaps = [
        (high, low)
        for high, low in zip(accumulate(highs, max), lows[1:])
        if low > high + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_KEY_RANGES - 1]
    bounds = [
        lows[0],
        *sorted(bound for gap in widest_gaps for bound in gap),
        max(highs),
    ]
    return f"({' OR '.join(f'{key} BETWEEN {low} AND {high}' for low, high in zip(bounds[::2], bounds[1::2]))})"


@dataclass(frozen=True)
class PruningFilter:
    """Partition values (``partitions``) and a predicate (``keys``) that limit a scan to rows a batch could match."""

    partitions: list
    keys: str

    @classmethod
    def of(cls, rows: DataFrame, table: Table) -> PruningFilter:
        """Build a filter from rows that contain the table's partition source columns and any of its sort columns."""
        keys = [key for key in table.sorted_by if key in rows.columns]
        range_exprs = (
            f"struct(coalesce(min({key}), 0), coalesce(max({key}), 0)) AS {key}"
            for key in keys
        )
        partition_stats = aggregate(
            rows, [table.partitions[0].expression], "count(*)", *range_exprs
        ).collect()
        conditions = [
            _build_range_predicate(key, (row[key] for row in partition_stats))
            for key in keys
            if partition_stats
        ]
        return cls(
            [row[0] for row in partition_stats], " AND ".join(conditions) or "true"
        )

    def read(self, release: Release, table: Table) -> DataFrame:
        """Read the rows that match this filter, using partition pruning and row group skipping."""
        return (
            release.read(table, self.partitions).filter(self.keys).select(table.columns)
        )


def read_near(release: Release, table: Table, rows: DataFrame) -> DataFrame:
    """Read the table through a ``PruningFilter`` for ``rows`` and semi join it to them on the first sort column."""
    table, key = release.declared(table), table.sorted_by[0]
    return (
        PruningFilter.of(rows, table)
        .read(release, table)
        .join(rows.select(key).distinct(), key, "left_semi")
    )


def compact(
    draft: Draft, table: Table, most_writes: int = MAX_WRITES_PER_PARTITION
) -> None:
    """Compact partitions made up of more than ``most_writes`` writes. The data is unchanged."""
    write_counts = draft.writes_per_partition(table)
    if fragmented := [
        partition for partition in write_counts if write_counts[partition] > most_writes
    ]:
        draft.replace_partitions(table, draft.read(table, fragmented), fragmented)


def _split_by_candidate_keys(
    existing: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` into possible matches for ``rows`` and definite non-matches, using a Bloom filter on ``keys``."""
    types = dict(existing.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({column} AS {types[column]})' for column in keys)})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, CAST(shiftright({key_hash}, {shift}) & 63 AS INT))"
        for shift in (32, 40, 48)
    )
    bloom_filter = aggregate(
        rows, [f"{word_index} AS _word"], f"bit_or({bitmask}) AS _bits"
    )
    probed = existing.join(
        F.broadcast(bloom_filter), F.expr(f"{word_index} = _word"), "left"
    )
    may_match = f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0"
    return probed.filter(may_match).select(existing.columns), probed.filter(
        f"NOT {may_match}"
    ).select(existing.columns)


def update_rows(
    draft: Draft, table: Table, rows: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert ``rows`` on ``keys``, rewriting only the affected partitions.

    Key columns must be non-null, and an update must not move a row to another partition. Existing rows ruled out
    by a Bloom filter are copied without a shuffle, so shuffle size scales with the update rather than the table.
    """
    table, rows = draft.declared(table), rows.select(table.columns)
    partitions = get_partition_values(rows, table) if table.partitions else None
    existing = draft.read(table, partitions).select(table.columns)
    candidates, unaffected = _split_by_candidate_keys(existing, rows, keys)
    merged = (
        candidates.join(rows, list(keys), "left_anti").select(table.columns).union(rows)
    )
    if partitions is None:
        draft.replace(table, unaffected.union(merged))
    elif len(existing.inputFiles()) > MAX_WRITES_PER_PARTITION * len(partitions):
        # Each upsert adds a file to its partitions, so compact them periodically.
        draft.replace_partitions(table, unaffected.union(merged), partitions)
    else:
        partition_exprs = {
            level.name: F.expr(level.expression) for level in table.partitions
        }
        rebalanced = (
            merged.withColumns(partition_exprs)
            .hint("rebalance", *partition_exprs)
            .select(table.columns)
        )
        draft.replace_partitions(
            table, unaffected.union(rebalanced), partitions, gather=False
        )


def append_new_rows(draft: Draft, table: Table, rows: DataFrame) -> DataFrame:
    """Deduplicate ``rows``, append those not already in the table, and return the appended rows as stored."""
    compact(draft, table)
    pruning_filter = PruningFilter.of(rows, table)
    join_condition = " AND ".join(
        f"new.{f.name} {'<=>' if f.nullable else '='} old.{f.name}"
        for f in table.fields
    )
    new = rows.select(table.columns).distinct().alias("new")
    old = pruning_filter.read(draft, table).alias("old")
    if is_broadcast_sized(new) and not is_broadcast_sized(old):
        # An anti join cannot broadcast its left side, so semi join first to avoid shuffling the existing rows.
        old = materialize(old.join(new, F.expr(join_condition), "left_semi")).alias(
            "old"
        )
    return draft.append(
        table,
        new.join(old, F.expr(join_condition), "left_anti"),
        pruning_filter.partitions,
    )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends each batch to a change log and periodically compacts the log into a base table.

    Readers merge pending changes with the base rows for the same keys, through ``read`` or the view named
    after the table. Adding a batch therefore reads no existing data and writes only its own rows.

    Attributes:
        table: the schema exposed to readers and the partitioning of the base table.
        keys: comma-separated merge key columns; must be non-null.
        combine: SQL that aggregates ``{rows}`` to the table's columns; must be commutative and associative.
        reach: SQL over ``{rows}`` that returns rows in every partition that compacting these changes can affect.
        fold_after: the number of pending batches that triggers compaction.
    """

    table: Table
    keys: str
    combine: str
    reach: str = "SELECT * FROM {rows}"
    fold_after: int = 100

    @property
    def folded(self) -> Table:
        """The base table that stores the compacted rows."""
        return replace(self.table, name=f"{self.table.name}_folded")

    @property
    def changes(self) -> Table:
        """The change log table that stores batches pending compaction."""
        return replace(self.table, name=f"{self.table.name}_changes", partitions=())

    def _current(self, base: str, changes: str) -> str:
        select = f"SELECT {', '.join(self.table.columns)} FROM"
        affected = f"({select} {base} LEFT SEMI JOIN {changes} USING ({self.keys}) UNION ALL {select} {changes})"
        unaffected = f"{select} {base} LEFT ANTI JOIN {changes} USING ({self.keys})"
        casts = ", ".join(
            f"CAST({field.name} AS {field.type})" for field in self.table.fields
        )
        return f"{unaffected} UNION ALL SELECT {casts} FROM ({self.combine.format(rows=affected)})"

    def read(self, release: Release, partitions: list | None = None) -> DataFrame:
        """Return the base rows merged with pending changes. ``partitions`` filters only the base table."""
        base = release.read(self.folded, partitions)
        changes = release.read(self.changes)
        return release.spark.sql(
            self._current("{folded}", "{changes}"), folded=base, changes=changes
        )

    def add(self, draft: Draft, changes: DataFrame) -> None:
        """Append a batch with the table's columns to the change log, compacting once ``fold_after`` are pending."""
        draft.create(self.folded)
        draft.views[self.table.name] = self._current(
            to_view_name(self.folded.name), to_view_name(self.changes.name)
        )
        draft.append(self.changes, changes.sparkSession.sql(self.combine, rows=changes))
        if len(draft.paths(self.changes.name)) >= self.fold_after:
            self.fold(draft)

    def fold(self, draft: Draft) -> None:
        """Compact pending changes into the affected base table partitions. Query results are unchanged."""
        partitions = get_partition_values(
            draft.spark.sql(self.reach, rows=draft.read(self.changes)), self.folded
        )
        draft.replace_partitions(self.folded, self.read(draft, partitions), partitions)
        draft.truncate(self.changes)
