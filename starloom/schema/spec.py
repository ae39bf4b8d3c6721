"""Table specifications: column types and the constraints that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from starloom.functions.times import to_date_expr, month_start


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        type: Spark SQL type, in lower case.
        width: maximum string length, in code points.
        nullable: whether nulls are allowed, or a SQL predicate for the rows that allow them.
        default: SQL value used when the column is missing from the input.
    """

    name: str
    type: str
    width: int | None = None
    nullable: bool | str = False
    default: str | None = None


@dataclass(frozen=True)
class Partition:
    """A partition column of a stored table, derived from each row by ``expression``."""

    name: str
    type: str
    expression: str


def partition_by_month(time_column: str) -> Partition:
    """Partition by the month of ``time_column``."""
    return Partition("month_start", "date", month_start(time_column))


def partition_by_date_key_month(date_key_column: str) -> Partition:
    """Partition by the month (yyyymm) of a yyyymmdd date key column."""
    return Partition("month", "int", f"CAST({date_key_column} DIV 100 AS INT)")


def partition_by_day(time_column: str) -> Partition:
    """Partition by the date of ``time_column``, for tables whose monthly partitions are too large to rewrite."""
    return Partition("day", "date", to_date_expr(time_column))


def partition_by_id_range(
    key_column: str, range_size: int, max_partitions: int = 1024
) -> Partition:
    """Assign ranges of ``range_size`` IDs round-robin to at most ``max_partitions`` partitions.

    When IDs increase over time, a batch of recent changes touches only a few partitions.
    """
    return Partition(
        "id_range",
        "int",
        f"CAST(pmod({key_column} DIV {range_size}L, {max_partitions}) AS INT)",
    )


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        primary_key: integer column that identifies a row and is referenced by foreign keys.
        unique: additional columns that each have a unique constraint.
        foreign_keys: mapping from each foreign key column to the table it references.
        partitions: partition columns, outermost first; exposed to readers as extra columns.
        sorted_by: integer columns to sort each file by, enabling data skipping for selective lookups.
    """

    name: str
    fields: Sequence[Field]
    primary_key: str | None = None
    unique: Sequence[str] = ()
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)
    partitions: Sequence[Partition] = ()
    sorted_by: Sequence[str] = ()

    @property
    def bare_name(self) -> str:
        """Table name without its layer prefix."""
        return self.name.rpartition(".")[2]

    @property
    def columns(self) -> list[str]:
        """Names of the declared columns, in order."""
        return [column.name for column in self.fields]

    @property
    def ddl(self) -> str:
        """DDL schema string of the stored table, including partition columns."""
        return ", ".join(
            f"{column.name} {column.type}"
            for column in (*self.fields, *self.partitions)
        )
