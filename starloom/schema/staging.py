"""The staging layer: one table mirroring each source's schema, plus the watermark log."""

from starloom.schema.spec import Field, Table

FILM = Table(
    "staging.film",
    [
        Field("film_id", "bigint"),
        Field("title", "string", width=255),
        Field("description", "string", nullable=True),
        Field("release_year", "smallint", nullable=True),
        Field("language_id", "bigint"),
        Field("rental_duration", "smallint"),
        Field("rental_rate", "decimal(4,2)"),
        Field("length", "smallint", nullable=True),
        Field("replacement_cost", "decimal(5,2)"),
        Field("rating", "string", width=10, nullable=True),
        Field("last_update", "timestamp_ntz"),
        Field("special_features", "array<string>", nullable=True),
        Field("fulltext", "string"),
    ],
)

INVENTORY = Table(
    "staging.inventory",
    [
        Field("inventory_id", "bigint"),
        Field("film_id", "bigint"),
        Field("store_id", "bigint"),
        Field("last_update", "timestamp_ntz"),
        Field("deleted", "timestamp_ntz", nullable=True),
    ],
)

STAFF = Table(
    "staging.staff",
    [
        Field("staff_id", "bigint"),
        Field("first_name", "string", width=45),
        Field("last_name", "string", width=45),
        Field("store_id", "bigint"),
        Field("deleted", "timestamp_ntz", nullable=True),
        Field("last_update", "timestamp_ntz"),
    ],
)

RENTAL = Table(
    "staging.rental",
    [
        Field("rental_id", "bigint"),
        Field("rental_date", "timestamp_ntz"),
        Field("inventory_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("return_date", "timestamp_ntz", nullable=True),
        Field("staff_id", "bigint"),
    ],
)

PAYMENT = Table(
    "staging.payment",
    [
        Field("payment_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("staff_id", "bigint"),
        Field("rental_id", "bigint"),
        Field("amount", "decimal(5,2)"),
        Field("payment_date", "timestamp_ntz"),
    ],
)

STORE = Table(
    "staging.store", [Field("store_id", "bigint"), Field("address_id", "bigint")]
)

ADDRESS = Table(
    "staging.address",
    [
        Field("address_id", "bigint"),
        Field("address", "string", width=50),
        Field("district", "string", width=20),
        Field("city_id", "bigint"),
    ],
)

CITY = Table(
    "staging.city", [Field("city_id", "bigint"), Field("city", "string", width=50)]
)

WATERMARK_LOG = Table(
    "staging.last_update",
    [Field("table_name", "string", width=100), Field("update_dt", "timestamp_ntz")],
)

CHANGE_EXTRACTS = (INVENTORY, STAFF)
"""Tables staged incrementally from their watermark; all other sources are loaded in full."""

DIMENSION_SOURCES = (*CHANGE_EXTRACTS, FILM, STORE, ADDRESS, CITY)
FACT_SOURCES = (PAYMENT, RENTAL)
SOURCE_TABLES = DIMENSION_SOURCES + FACT_SOURCES
STAGING_TABLES = (*SOURCE_TABLES, WATERMARK_LOG)
