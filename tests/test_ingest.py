"""Tests for text ingestion. The input lines are synthetic, and many are intentionally invalid."""

from decimal import Decimal

from starloom.ingest import gate
from starloom.ingest.files import ingest_files, get_line_statuses, get_quarantine_table
from starloom.ingest.lines import parse_valid_rows
from starloom.schema.staging import ADDRESS, FILM, PAYMENT
from tests.support import at, collect_sorted, make_sources

VALID_LINE = "1\t2\t3\t4\t-0.005\t2025-03-09 02:30:00.25"


def _is_valid_timestamp(text):
    try:
        return bool(at(text))
    except ValueError:
        return False


def test_ingest_files_parses_valid_lines_and_quarantines_invalid_lines_with_raw_text(
    warehouse, tmp_path
):
    expected_quarantine = {
        "2": "malformed",
        f"3\t{VALID_LINE}\t": "malformed",
        f"no id\t{VALID_LINE}": "malformed",
        "4\t\\N\t2\t3\tfour\t1.00\t2025-01-01 00:00:00": "missing",
        f"5\t {VALID_LINE}": "invalid",
        f"6\t{VALID_LINE}\r": "invalid",
    }
    (tmp_path / "payments.txt").write_bytes(
        "\n".join([f"1\t{VALID_LINE}", *expected_quarantine]).encode()
    )
    with warehouse.draft() as draft:
        ingest_files(draft, str(tmp_path / "payments.txt"), PAYMENT)

    parsed_df = get_line_statuses(warehouse.release(), PAYMENT).filter(
        "payment_id IS NOT NULL"
    )
    assert collect_sorted(parsed_df) == [
        (1, "ok", 1, 2, 3, 4, Decimal("-0.01"), at("2025-03-09 02:30:00.25"))
    ]
    assert (
        dict(
            collect_sorted(
                warehouse.read(get_quarantine_table(PAYMENT)), "text", "status"
            )
        )
        == expected_quarantine
    )


def test_only_valid_calendar_dates_are_accepted(spark):
    days = [
        f"{year}-{month:02}-{day:02}"
        for year in (1900, 2024, 2025)
        for month in range(14)
        for day in range(33)
    ]
    lines = [
        (line_id, 1, "payment", f"1\t2\t3\t4\t5\t{day} 00:00:00")
        for line_id, day in enumerate(days)
    ]
    valid_df = parse_valid_rows(
        make_sources(spark, export_lines=lines)["export_lines"], PAYMENT
    )
    assert collect_sorted(valid_df, "payment_date") == [
        (at(day),) for day in days if _is_valid_timestamp(day)
    ]


def test_batch_is_loaded_or_quarantined_atomically_and_only_once(spark, warehouse):
    initial_lines = [
        (1, 1, "address", "1\tHigh Street\t" + "North".ljust(30) + "\t7"),
        (
            2,
            1,
            "film",
            "1\tT\t\\N\t\\N\t1\t3\t2.999\t\\N\t9\t\t2025-01-01 00:00:00\t{a,b}\t",
        ),
        (3, 2, "payment", VALID_LINE),
        (4, 2, "address", "x\t\\N\t\t7"),
    ]
    for lines in (initial_lines, [*initial_lines, (5, 3, "payment", VALID_LINE)]):
        with warehouse.draft() as draft:
            gate.validate_and_load_batches(
                draft, make_sources(spark, export_lines=lines)["export_lines"]
            )

    release = warehouse.release()
    assert collect_sorted(
        gate.get_batch_statuses(release), "batch_id", "loaded_rows"
    ) == [(1, 2), (2, 0), (3, 1)]
    assert collect_sorted(
        release.read(gate.get_accepted_table(ADDRESS)), "district"
    ) == [("North".ljust(20),)]
    films = collect_sorted(
        release.read(gate.get_accepted_table(FILM)),
        "description",
        "rental_rate",
        "rating",
        "special_features",
    )
    assert films == [(None, 3, "", "{a,b}")]
    rejected = collect_sorted(
        release.read(gate.REJECTED_LINES),
        "line_id",
        "faults.column_name",
        "faults.problem",
    )
    assert rejected == [
        (3, [], []),
        (4, ["address_id", "address"], ["unreadable", "missing"]),
    ]
