"""Current-state tables that are maintained by upsert instead of being rebuilt."""

from pyspark.sql import DataFrame

from starloom.functions.money import TOTAL_TYPE
from starloom.operators.constraints import require_unique
from starloom.operators.frames import union_all
from starloom.schema.spec import Field, Table, partition_by_id_range
from starloom.schema.staging import STAFF
from starloom.storage.incremental import MergeOnReadTable
from starloom.storage.warehouse import Draft, Release

CURRENT_STAFF = Table(
    "core.staff_current",
    [
        *(field for field in STAFF.fields if field.name != "deleted"),
        Field("inserted_run", "int"),
        Field("updated_run", "int"),
    ],
)

_LEDGER_MERGE_SQL = """
    SELECT rental_id, max(rental_date) AS rental_date, max(return_date) AS return_date, sum(payments) AS payments,
        sum(amount) AS amount, min(inserted_batch) AS inserted_batch, max(updated_batch) AS updated_batch
    FROM {rows} GROUP BY rental_id"""

IDS_PER_PARTITION = 1 << 16


def build_rental_ledger(ids_per_folder: int = IDS_PER_PARTITION) -> MergeOnReadTable:
    """Define the ledger table, with one row per rental id seen in any event. ``rental_date`` is null until the start arrives.

    Compaction rewrites every partition that contains a changed id, so a partition should span about a day of new ids.
    """
    fields = [
        Field("rental_id", "bigint"),
        Field("rental_date", "timestamp_ntz", nullable=True),
        Field("return_date", "timestamp_ntz", nullable=True),
        Field("payments", "bigint"),
        Field("amount", TOTAL_TYPE, nullable=True),
        Field("inserted_batch", "int", nullable="rental_date IS NULL"),
        Field("updated_batch", "int"),
    ]
    table = Table(
        "core.rental_ledger",
        fields,
        partitions=[partition_by_id_range("rental_id", ids_per_folder)],
    )
    return MergeOnReadTable(table, "rental_id", _LEDGER_MERGE_SQL)


RENTAL_LEDGER = build_rental_ledger()


def apply_staff_changes(draft: Draft, changes: DataFrame, run_no: int) -> None:
    """Upsert changed staff rows and delete those with ``deleted`` set. Idempotent per ``run_no``."""
    if not draft.advance(CURRENT_STAFF.name, run_no):
        return
    require_unique(changes, ["staff_id"], "change set")
    existing_rows = draft.read(CURRENT_STAFF)
    upserts = (
        changes.filter("deleted IS NULL")
        .join(existing_rows.select("staff_id", "inserted_run"), "staff_id", "left")
        .selectExpr("*", f"{run_no} AS updated_run")
        .fillna({"inserted_run": run_no})
    )
    unchanged_rows = existing_rows.join(changes, "staff_id", "left_anti")
    draft.replace(
        CURRENT_STAFF, unchanged_rows.unionByName(upserts.select(CURRENT_STAFF.columns))
    )


def apply_rental_events(
    draft: Draft,
    batch_no: int,
    starts: DataFrame,
    returns: DataFrame,
    payments: DataFrame,
    ledger: MergeOnReadTable = RENTAL_LEDGER,
) -> None:
    """Merge a batch into the ledger, counting exact duplicates within it once. Idempotent per ``batch_no``.

    ``starts`` and ``returns`` are rental rows, from which only the start or return event, respectively, is used.
    """
    if not draft.advance(ledger.table.name, batch_no):
        return
    events = [
        starts.selectExpr(
            "rental_id",
            "rental_date",
            "0L AS payments",
            f"{batch_no} AS inserted_batch",
        ),
        returns.selectExpr("rental_id", "return_date", "0L AS payments"),
        payments.distinct().selectExpr("rental_id", "1L AS payments", "amount"),
    ]
    ledger.add(
        draft,
        union_all(events, fill_missing=True).selectExpr(
            "*", f"{batch_no} AS updated_batch"
        ),
    )


def read_rental_balances(
    release: Release, ledger: MergeOnReadTable = RENTAL_LEDGER
) -> DataFrame:
    """Read the ledger rows whose rental start event has arrived."""
    return ledger.read(release).filter("rental_date IS NOT NULL")
