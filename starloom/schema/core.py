"""The star schema: a date dimension, two SCD Type 2 dimensions and the fact tables."""

from dataclasses import replace

from starloom.functions.money import TOTAL_TYPE
from starloom.functions.times import OPEN_END_LITERAL, OPEN_START_LITERAL
from starloom.schema.spec import Field, Table, partition_by_date_key_month
from starloom.schema.staging import PAYMENT

VALIDITY_FIELDS = (
    Field("effective_date_from", "timestamp_ntz", default=OPEN_START_LITERAL),
    Field("effective_date_to", "timestamp_ntz", default=OPEN_END_LITERAL),
    Field("is_active", "boolean", default="true"),
)
"""A version is valid from ``effective_date_from`` (inclusive) to ``effective_date_to`` (exclusive)."""

DIM_DATE = Table(
    "core.dim_date",
    [
        Field("date_dim_pk", "int"),
        Field("date_actual", "date"),
        Field("epoch", "bigint"),
        Field("day_suffix", "string", width=4),
        Field("day_name", "string", width=9),
        Field("day_of_week", "int"),
        Field("day_of_month", "int"),
        Field("day_of_quarter", "int"),
        Field("day_of_year", "int"),
        Field("week_of_month", "int"),
        Field("week_of_year", "int"),
        Field("week_of_year_iso", "string", width=10),
        Field("month_actual", "int"),
        Field("month_name", "string", width=9),
        Field("month_name_abbreviated", "string", width=3),
        Field("quarter_actual", "int"),
        Field("quarter_name", "string", width=9),
        Field("year_actual", "int"),
        Field("first_day_of_week", "date"),
        Field("last_day_of_week", "date"),
        Field("first_day_of_month", "date"),
        Field("last_day_of_month", "date"),
        Field("first_day_of_quarter", "date"),
        Field("last_day_of_quarter", "date"),
        Field("first_day_of_year", "date"),
        Field("last_day_of_year", "date"),
        Field("mmyyyy", "string", width=6),
        Field("mmddyyyy", "string", width=10),
        Field("weekend_indr", "boolean"),
    ],
    primary_key="date_dim_pk",
)

DIM_INVENTORY = Table(
    "core.dim_inventory",
    [
        Field("inventory_pk", "bigint"),
        Field("inventory_id", "bigint"),
        Field("version_no", "int"),
        Field("film_id", "bigint", nullable="is_inferred"),
        Field("title", "string", width=255, nullable="is_inferred"),
        Field("rental_duration", "smallint", nullable="is_inferred"),
        Field("rental_rate", "decimal(4,2)", nullable="is_inferred"),
        Field("length", "smallint", nullable=True),
        Field("rating", "string", width=10, nullable=True),
        *VALIDITY_FIELDS,
        Field("is_inferred", "boolean", default="false"),
    ],
    primary_key="inventory_pk",
)

DIM_STAFF = Table(
    "core.dim_staff",
    [
        Field("staff_pk", "bigint"),
        Field("staff_id", "bigint"),
        Field("version_no", "int"),
        Field("first_name", "string", width=45),
        Field("last_name", "string", width=45),
        Field("address", "string", width=50),
        Field("district", "string", width=20),
        Field("city_name", "string", width=50),
        *VALIDITY_FIELDS,
    ],
    primary_key="staff_pk",
)

FACT_PAYMENT = Table(
    "core.fact_payment",
    [
        Field("payment_pk", "bigint"),
        Field("payment_id", "bigint"),
        Field("amount", "decimal(7,2)"),
        Field("payment_date_fk", "int"),
        Field("inventory_fk", "bigint"),
        Field("staff_fk", "bigint"),
    ],
    primary_key="payment_pk",
    foreign_keys={
        "payment_date_fk": DIM_DATE,
        "inventory_fk": DIM_INVENTORY,
        "staff_fk": DIM_STAFF,
    },
)

FACT_RENTAL = Table(
    "core.fact_rental",
    [
        Field("rental_pk", "bigint"),
        Field("rental_id", "bigint"),
        Field("inventory_fk", "bigint"),
        Field("staff_fk", "bigint"),
        Field("rental_date_fk", "int"),
        Field("return_date_fk", "int", nullable=True),
        Field("cnt", "smallint"),
        Field("amount", "decimal(7,2)", nullable=True),
    ],
    primary_key="rental_pk",
    foreign_keys={
        "inventory_fk": DIM_INVENTORY,
        "staff_fk": DIM_STAFF,
        "rental_date_fk": DIM_DATE,
        "return_date_fk": DIM_DATE,
    },
)

FACTS = (FACT_PAYMENT, FACT_RENTAL)
CORE_TABLES = (DIM_DATE, DIM_INVENTORY, DIM_STAFF, *FACTS)

MONTHLY_FACTS = (
    replace(FACT_PAYMENT, partitions=[partition_by_date_key_month("payment_date_fk")]),
    replace(FACT_RENTAL, partitions=[partition_by_date_key_month("rental_date_fk")]),
)
"""The fact tables partitioned by ``month``, which adds a shuffle on load but enables partition pruning on read."""

_POINT_IN_TIME_KEYS = (
    Field("inventory_fk", "bigint", nullable=True),
    Field("staff_fk", "bigint", nullable=True),
)

FACT_PAYMENT_POINT_IN_TIME = Table(
    "core.fact_payment_point_in_time",
    [
        *PAYMENT.fields,
        Field("payment_date_fk", "int"),
        Field("inventory_id", "bigint", nullable=True),
        Field("inventory_version", "int", nullable=True),
        Field("staff_version", "int", nullable=True),
        Field("rental_date", "timestamp_ntz", nullable=True),
        *_POINT_IN_TIME_KEYS,
    ],
    foreign_keys=FACT_PAYMENT.foreign_keys,
)

FACT_RENTAL_POINT_IN_TIME = Table(
    "core.fact_rental_point_in_time",
    [
        Field("rental_id", "bigint"),
        Field("inventory_id", "bigint"),
        Field("inventory_version", "int", nullable=True),
        Field("staff_id", "bigint"),
        Field("staff_version", "int", nullable=True),
        Field("rental_date_fk", "int"),
        Field("return_date_fk", "int", nullable=True),
        Field("payments", "bigint"),
        Field("amount", TOTAL_TYPE, nullable=True),
        Field("rental_date", "timestamp_ntz"),
        *_POINT_IN_TIME_KEYS,
    ],
    foreign_keys=FACT_RENTAL.foreign_keys,
)

MONTHLY_POINT_IN_TIME_FACTS = (
    replace(
        FACT_PAYMENT_POINT_IN_TIME,
        partitions=[partition_by_date_key_month("payment_date_fk")],
    ),
    replace(
        FACT_RENTAL_POINT_IN_TIME,
        partitions=[partition_by_date_key_month("rental_date_fk")],
    ),
)
