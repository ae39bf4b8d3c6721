"""Synthetic source tables covering edge cases, including deliberately malformed export lines.

Rentals are skewed: a third share a customer, a third a disc and a third an employee. Timestamps are drawn from a
small pool, so they tie with each other and with load times, and some fall in a daylight-saving gap.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from starloom.sources.tables import SOURCE_SCHEMAS
from tests.support import make_arrow_table, at

SNAPSHOT_TIMES = [
    at("2024-03-10 02:30:00.000001"),
    at("2025-01-01"),
    at("2025-07-01 02:00:04.25"),
]
EDGE_TIMES = [
    *SNAPSHOT_TIMES,
    *(time + timedelta(microseconds=1) for time in SNAPSHOT_TIMES),
    *map(
        at,
        [
            "2000-01-01 00:10",
            "2006-12-31 23:59:59.999999",
            "2007-01-01",
            "2024-02-29 12:00",
        ],
    ),
    *map(
        at,
        [
            "2024-12-31 23:45",
            "2025-03-09 02:30",
            "2025-10-01",
            "2025-11-02 01:30",
            "2025-12-31 23:59:59.5",
        ],
    ),
    *map(
        at,
        [
            "2026-01-01",
            "2026-01-01 23:59:59.999999",
            "2026-01-02",
            "2026-01-15",
            "2027-05-01",
        ],
    ),
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "Ab",
    "ab",
    " ab ",
    "unknown",
    "*",
    "NULL",
    "Ünï",
    "名前",
    "😀" * 10,
    "it's",
    "a\\b",
]
MALFORMED_FIELDS = [
    *[
        "\\N",
        "\\N ",
        "",
        "NULL",
        " 1",
        "+1",
        "-0",
        "1.",
        ".5",
        "1e2",
        "١٢",
        "1\n",
        "1\r",
        "007",
        "32767",
        "32768",
    ],
    *[
        "-32768",
        "99.994",
        "99.995",
        "999.994999",
        "-999.995",
        "9223372036854775807",
        "9223372036854775808",
    ],
    *[
        "0" * 60 + "1",
        "7" * 60,
        "1." + "4" * 60,
        "x" * 45 + "  ",
        "x" * 46,
        " " * 46 + "x",
        "😀" * 20 + " ",
    ],
    *[
        "2024-02-29 00:00:00",
        "2025-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
    ],
    *[
        "1582-10-10 12:00:00",
        "2025-03-09 02:30:00.5",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
    ],
    *[
        "2025-01-01T10:00:00",
        "2025-1-1 10:00:00",
        "2025-01-01 10:00:00.1234567",
        "2025-01-01 10:00:00\n",
    ],
]


def _make_ids(count: int) -> list[int]:
    return [*range(1, count - 3), 0, -7, 2**40, 2**63 - 1]


class _RandomDataGenerator(random.Random):
    def hot(self, ids: list[int]) -> int:
        """Return a skewed key: the first id about a third of the time, and occasionally a nonexistent id."""
        return self.choices([ids[0], self.choice(ids), 999_999], [35, 62, 3])[0]

    def time(self) -> datetime:
        if self.random() < 0.2:
            return self.choice(EDGE_TIMES)
        return at("2024-01-01 09:00") + timedelta(
            days=7 * self.randrange(106), minutes=30 * self.randrange(5)
        )

    def near(self, time: datetime) -> datetime:
        seconds = self.choice(
            [-5, 0, 0.000001, 1800, 3600, 3600.000001, 86400.7, 400_000, 900_000, 2e7]
        )
        return time + timedelta(seconds=seconds)

    def maybe(self, value, probability: float = 0.8):
        return value if self.random() < probability else None

    def money(self, *amounts: str) -> Decimal:
        return Decimal(self.choice(amounts))

    def history(
        self, ids: list[int], make_attributes, times: list[datetime]
    ) -> tuple[list[tuple], list[tuple]]:
        """Return snapshots and current rows after random inserts, updates, soft deletes, restores and hard deletes."""
        state, snapshots = {}, []
        for time in [*times, None]:
            for key in ids:
                if self.random() < (0.55 if key in state else 0.7):
                    values = (
                        state[key][0]
                        if key in state and self.random() < 0.5
                        else make_attributes()
                    )
                    state[key] = (values, self.time(), self.maybe(self.time(), 0.2))
                elif self.random() < 0.1:
                    state.pop(key, None)
            rows = [
                (key, *values, updated_at, deleted_at)
                for key, (values, updated_at, deleted_at) in state.items()
            ]
            snapshots += [(*row, time) for row in rows if time]
        return snapshots, rows

    def line(self, row: tuple, corruption_rate: float) -> str | None:
        fields = ["\\N" if value is None else str(value) for value in row]
        fields = [
            self.choice(MALFORMED_FIELDS) if self.random() < corruption_rate else field
            for field in fields
        ]
        if self.random() < corruption_rate:
            return self.choice(
                [None, "", "\t".join(fields[1:]), "\t".join([*fields, ""])]
            )
        return "\t".join(fields)


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    film_ids = _make_ids(40)
    inventory_ids = _make_ids(150)
    staff_ids = _make_ids(40)
    store_ids = _make_ids(200)
    customer_ids = _make_ids(120)
    tables = {
        "city": [(city_id, rng.choice(EDGE_CASE_STRINGS)) for city_id in _make_ids(8)],
        "address": [
            (
                address_id,
                rng.choice(EDGE_CASE_STRINGS),
                rng.choice(EDGE_CASE_STRINGS),
                rng.hot(_make_ids(8)),
            )
            for address_id in _make_ids(20)
        ],
        "store": [(store_id, rng.hot(_make_ids(20))) for store_id in store_ids],
        "film": [
            (
                *(
                    film_id,
                    rng.choice(EDGE_CASE_STRINGS),
                    rng.maybe(rng.choice(EDGE_CASE_STRINGS)),
                    rng.maybe(1999),
                    1,
                ),
                *(
                    rng.randint(0, 7),
                    rng.money("0.00", "99.99"),
                    rng.maybe(90),
                    rng.money("9.99", "999.99"),
                ),
                *(
                    rng.maybe(rng.choice(EDGE_CASE_STRINGS)),
                    rng.time(),
                    rng.choice([None, [], ["a", None, "a"]]),
                    "",
                ),
            )
            for film_id in film_ids
        ],
        "load_log": [
            ("staging.inventory", SNAPSHOT_TIMES[2]),
            ("staging.inventory", SNAPSHOT_TIMES[2]),
            ("staging.inventory", SNAPSHOT_TIMES[0]),
            ("staging.staff ", at("2025-10-01")),
            ("STAGING.STAFF", at("2025-10-01")),
            ("staging.film", at("2030-01-01")),
        ],
    }
    tables["inventory_snapshots"], tables["inventory"] = rng.history(
        inventory_ids, lambda: (rng.hot(film_ids), rng.hot(store_ids)), SNAPSHOT_TIMES
    )
    snapshots, current_rows = rng.history(
        staff_ids,
        lambda: (
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice(EDGE_CASE_STRINGS),
            rng.hot(store_ids),
        ),
        SNAPSHOT_TIMES[::2],
    )
    # The staff schema has ``deleted`` before ``last_update``.
    tables["staff_snapshots"] = [
        (*row[:4], row[5], row[4], row[6]) for row in snapshots
    ]
    tables["staff"] = [(*row[:4], row[5], row[4]) for row in current_rows]

    rentals, payments = [], []
    for rental_id in _make_ids(4000):
        rental_date = rng.time()
        customer_id = rng.hot(customer_ids)
        row = (
            rental_id,
            rental_date,
            rng.hot(inventory_ids),
            customer_id,
            rng.maybe(rng.near(rental_date), 0.95),
            rng.hot(staff_ids),
        )
        rentals += [row] * rng.choices([1, 2, 3], [90, 8, 2])[0]
    for payment_id in _make_ids(4500):
        rental = rentals[0] if rng.random() < 0.33 else rng.choice(rentals)
        for _ in range(rng.choices([1, 2], [92, 8])[0]):
            amount = rng.money(
                "0.00", "0.99", "2.99", "4.99", "-4.99", "999.99", "-999.99"
            )
            row = (
                payment_id,
                rng.hot(customer_ids),
                rng.hot(staff_ids),
                rental[0],
                amount,
                rng.near(rental[1]),
            )
            payments += [row] * rng.choices([1, 2], [92, 8])[0]
    tables["rental"], tables["payment"] = rentals, payments

    tables["export_lines"] = []
    for line_id in _make_ids(4000):
        batch_id = rng.hot(_make_ids(300))
        name = rng.choice(
            ["film", "inventory", "staff", "rental", "payment", "payment", "address"]
        )
        text = rng.line(rng.choice(tables[name]), 0.12 if batch_id % 2 else 0)
        label = (
            rng.choice([name.upper(), f"{name} ", "store"])
            if batch_id % 2 and rng.random() < 0.02
            else name
        )
        tables["export_lines"].append((line_id, batch_id, label, text))
    return tables


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every source table to ``output_dir`` as Parquet; those missing from ``tables`` are written empty."""
    for name, ddl in SOURCE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
