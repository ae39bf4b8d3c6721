"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import aggregate
from starloom.session import get_shuffle_partitions

SALT_COLUMN = "_salt"

FEWEST_COUNTERS, MOST_COUNTERS = 10_000, 1_000_000
COUNTERS_PER_SHARE = 10
"""A sketch for values with row share ``s`` uses ``COUNTERS_PER_SHARE / s`` counters, with an error of about ``s / 5``."""

MIN_HOT_SHARE = COUNTERS_PER_SHARE / MOST_COUNTERS

SKETCH_MERGE_TASKS = 256
"""Number of tasks that merge the partial sketches; only their short top-k lists are combined in a single task."""

MIN_HOT_ROWS = 1_000

ROWS_PER_TASK = 500_000
"""Target row count for a task that holds its rows in several hash tables and sort buffers at once."""


@dataclass
class _KeyProfile:
    """Cached key statistics for one DataFrame, plus the keys registered for its next scan."""

    found: dict[tuple[str, ...], HotKeys] = field(default_factory=dict)
    expected: set[tuple[str, ...]] = field(default_factory=set)
    row_count: int | None = None
    lock: Lock = field(default_factory=Lock)


_profile_cache: WeakKeyDictionary[DataFrame, _KeyProfile] = WeakKeyDictionary()


def frequent_values(
    rows: DataFrame, named_exprs: Mapping[str, str], min_share: float
) -> DataFrame:
    """Return the values of each named expression that occur in at least about ``min_share`` of the rows.

    Runs in one pass using fixed-size frequent-items sketches; all expressions must have the same type.
    Returns ``name``, ``value``, ``estimated_rows`` and the exact ``total_rows``. Each merge task reports
    values down to a fifth of ``min_share``, so a count is underestimated by at most that share.
    """
    if min_share < MIN_HOT_SHARE:
        raise ValueError(f"shares below {MIN_HOT_SHARE} are beyond the sketch")
    top_k = round(5 / min_share)
    num_counters = max(round(COUNTERS_PER_SHARE / min_share), FEWEST_COUNTERS)
    frequency_filter = f"top -> top.count * {top_k} >= count(*)"
    top_k_exprs = ", ".join(
        f"struct('{name}', filter(approx_top_k({expr}, {top_k}, {num_counters}), {frequency_filter}))"
        for name, expr in named_exprs.items()
    )
    merged_df = aggregate(
        rows.selectExpr("*", f"spark_partition_id() % {SKETCH_MERGE_TASKS} AS _merger"),
        ["_merger"],
        "count(*) AS merged_rows",
        f"array({top_k_exprs}) AS tops",
    )
    estimates_df = (
        merged_df.selectExpr(
            "sum(merged_rows) AS total_rows", "flatten(collect_list(tops)) AS tops"
        )
        .selectExpr("inline(tops) AS (name, top)", "total_rows")
        .selectExpr("name", "inline(top) AS (value, estimate)", "total_rows")
    )
    totals_df = aggregate(
        estimates_df,
        ["name", "value"],
        "sum(estimate) AS estimated_rows",
        "max(total_rows) AS total_rows",
    )
    return totals_df.filter(f"estimated_rows >= {min_share}D * total_rows")


def get_hot_key_threshold(partitions: int) -> float:
    """Return the row share at which a key is hot: half an average partition, or up to two at high partition counts."""
    return max(
        min(
            max(0.5 / partitions, COUNTERS_PER_SHARE / FEWEST_COUNTERS), 2 / partitions
        ),
        MIN_HOT_SHARE,
    )


@dataclass(frozen=True)
class HotKeys:
    """The key values that would overload a task, and the number of salt buckets for each.

    Attributes:
        key_hash: SQL expression that hashes a row's key, cast to the types it was profiled with.
        pieces: salt bucket count (a power of two) by key hash; at most ``1 / get_hot_key_threshold(...)`` entries.
        piece_rows: target rows per salt bucket, a quarter of an average shuffle partition.
    """

    keys: Sequence[str]
    key_hash: str
    pieces: Mapping[int, int]
    piece_rows: int

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Find the key values whose row share reaches ``get_hot_key_threshold``. Results are cached per DataFrame."""
        profile = _profile_cache.setdefault(rows, _KeyProfile())
        with profile.lock:
            if tuple(keys) not in profile.found:
                profile.found |= cls._scan(
                    rows,
                    sorted((profile.expected | {tuple(keys)}) - profile.found.keys()),
                )
            return profile.found[tuple(keys)]

    @staticmethod
    def expect(rows: DataFrame, *columns: str) -> None:
        """Register key columns for later ``find`` calls, so that a single scan profiles all of them."""
        _profile_cache.setdefault(rows, _KeyProfile()).expected.update(
            [(column,) for column in columns]
        )

    @classmethod
    def _scan(
        cls, rows: DataFrame, key_sets: list[tuple[str, ...]]
    ) -> dict[tuple[str, ...], HotKeys]:
        partitions = get_shuffle_partitions(rows.sparkSession)
        dtypes = dict(rows.dtypes)
        hash_exprs = {
            ",".join(
                keys
            ): f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"
            for keys in key_sets
        }
        frequent_df = frequent_values(
            rows, hash_exprs, get_hot_key_threshold(partitions)
        )
        hot_values = frequent_df.filter(f"estimated_rows >= {MIN_HOT_ROWS}").collect()
        rows_per_bucket = (
            math.ceil(hot_values[0].total_rows / (4 * partitions)) if hot_values else 0
        )
        bucket_counts = {name: {} for name in hash_exprs}
        for row in hot_values:
            bucket_counts[row.name][row.value] = (
                1 << (math.ceil(row.estimated_rows / rows_per_bucket) - 1).bit_length()
            )
        return {
            keys: cls(keys, hash_exprs[name], bucket_counts[name], rows_per_bucket)
            for keys, name in zip(key_sets, hash_exprs)
        }

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def condition(self) -> str:
        """SQL predicate that is true for rows with a hot key."""
        hash_literals = ", ".join(f"{hash_value}L" for hash_value in self.pieces)
        return f"{self.key_hash} IN ({hash_literals})" if self else "false"

    @property
    def join_keys(self) -> list[str]:
        """The columns for joining salted rows to the replicated lookup."""
        return [*self.keys, SALT_COLUMN] if self else list(self.keys)

    @property
    def _piece_count(self) -> str:
        """SQL expression for a row's salt bucket count.

        Uses ``IN`` sets, which unlike a map literal have constant-time lookups; there are few distinct counts.
        """
        hashes_by_count = defaultdict(list)
        for hash_value, count in self.pieces.items():
            hashes_by_count[count].append(f"{hash_value}L")
        cases = (
            f"WHEN {self.key_hash} IN ({', '.join(hashes)}) THEN {count}"
            for count, hashes in hashes_by_count.items()
        )
        return f"CASE WHEN NOT {self.condition} THEN 1 {' '.join(cases)} END"

    def salt(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its buckets.

        The salt is derived from the row's content and partition ID, which also spreads exact duplicates.
        It does not depend on randomness or row order, so a retried task assigns the same salts.
        """
        salt_expr = (
            f"pmod(shiftright(hash(*), 1) + spark_partition_id(), {self._piece_count})"
        )
        return rows.selectExpr("*", f"{salt_expr} AS {SALT_COLUMN}") if self else rows

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate the lookup rows of each hot key once per salt bucket."""
        salt_expr = f"explode(sequence(0, {self._piece_count} - 1))"
        return (
            lookup_df.selectExpr("*", f"{salt_expr} AS {SALT_COLUMN}")
            if self
            else lookup_df
        )


def is_broadcast_sized(rows: DataFrame) -> bool:
    """Whether Spark's size estimate of the rows is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _get_cached_row_count(rows: DataFrame) -> int:
    profile = _profile_cache.setdefault(rows, _KeyProfile())
    with profile.lock:
        if profile.row_count is None:
            profile.row_count = rows.count()
        return profile.row_count


def estimate_task_count(*tables: DataFrame) -> int | None:
    """Return one task per ``ROWS_PER_TASK`` rows and at least one per core, or ``None`` for small inputs.

    Spark sizes tasks by compressed shuffle bytes, but narrow rows take ten times as much space once grouped.
    """
    row_count = sum(
        _get_cached_row_count(table)
        for table in tables
        if not is_broadcast_sized(table)
    )
    if row_count <= ROWS_PER_TASK:
        return None
    return max(
        math.ceil(row_count / ROWS_PER_TASK),
        tables[0].sparkSession.sparkContext.defaultParallelism,
    )


def cluster_by_key(
    rows: DataFrame,
    key: str,
    keys_from: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Repartition so a ``distinct`` or finer grouping shares one shuffle with a later join or grouping on ``key``.

    This gives up map-side aggregation, so it is only done when the key has no hot values.
    Both sides of a join should use the same number of ``tasks``, or one side is shuffled again.
    """
    profiled_df = rows if keys_from is None else keys_from
    if is_broadcast_sized(profiled_df) or HotKeys.find(profiled_df, [key]):
        return rows
    return rows.repartition(tasks, key) if tasks else rows.repartition(key)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    condition: str | None = None,
    keys_from: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table that has few rows per key.

    If either side is small enough for Spark to broadcast, skew is harmless and this is a plain join.
    Otherwise, any hot keys are detected and salted.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        condition: an additional SQL join condition.
        keys_from: a DataFrame with the same key distribution that is cheaper to scan, such as the
            stored table that ``rows`` is derived from.
        tasks: number of partitions to use if the rows have to be shuffled; see ``estimate_task_count``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [keys] if isinstance(keys, str) else list(keys)
    profiled_df = rows if keys_from is None else keys_from
    if not (is_broadcast_sized(profiled_df) or is_broadcast_sized(lookup_df)):
        if hot_keys := HotKeys.find(profiled_df, keys):
            rows, lookup_df, keys = (
                hot_keys.salt(rows),
                hot_keys.replicate(lookup_df),
                hot_keys.join_keys,
            )
        if tasks:
            rows = rows.repartition(tasks, *keys)
    if condition is None:
        return rows.join(lookup_df, keys, how).drop(SALT_COLUMN)

    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_expr = " AND ".join(
        [*(f"{key} = {alias}" for key, alias in key_aliases.items()), f"({condition})"]
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_expr), how
    ).drop(SALT_COLUMN, *key_aliases.values())
