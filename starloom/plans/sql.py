"""DuckDB reference queries over the source tables, used by the tests to verify the load jobs' output.

The facts' primary keys are only guaranteed to be unique, so these queries omit them.
"""

LOAD_TIME = "TIMESTAMP '2026-01-15'"
CALENDAR_RANGE_FILTER = "BETWEEN DATE '2007-01-01' AND DATE '2026-01-01'"

CALENDAR_DAYS_SQL = (
    "SELECT DATE '2007-01-01' + range::INT AS date_actual FROM range(6941)"
)

FORMATTED_BOUNDS_SQL = """
    strftime(effective_date_from, '%Y-%m-%d %H:%M:%S') AS effective_date_from,
    strftime(effective_date_to, '%Y-%m-%d %H:%M:%S') AS effective_date_to"""


def date_key_expr(time_col: str) -> str:
    """Return an expression that converts ``time_col`` to an integer yyyymmdd date key."""
    return f"strftime({time_col}, '%Y%m%d')::INT"


def logged_watermark_sql(table: str) -> str:
    """Return a scalar subquery for a source table's watermark in ``load_log``."""
    return f"(SELECT coalesce(max(update_dt), '1900-01-01') FROM load_log WHERE table_name = 'staging.{table}')"


def changed_rows_sql(table: str) -> str:
    """Return a query for the source rows that changed since the table's logged watermark."""
    return f"SELECT * FROM {table} WHERE greatest(last_update, deleted) > {logged_watermark_sql(table)}"


STAGED_FILMS_SQL = """
    SELECT * REPLACE (left(title, 255) AS title, left(rating, 10) AS rating) FROM film"""
STAGED_RENTALS_SQL = "SELECT * FROM rental"
STAGED_PAYMENTS_SQL = "SELECT * FROM payment"
CHANGED_INVENTORY_SQL = changed_rows_sql("inventory")
CHANGED_STAFF_SQL = f"""
    SELECT * REPLACE (left(first_name, 45) AS first_name, left(last_name, 45) AS last_name)
    FROM ({changed_rows_sql("staff")})"""

STORE_LOCATIONS_SQL = """
    SELECT store_id, address_id, left(address, 50) AS address, left(district, 20) AS district, a.city_id,
           left(c.city, 50) AS city_name, c.city_id IS NOT NULL AS located
    FROM store LEFT JOIN address a USING (address_id) LEFT JOIN city c ON c.city_id = a.city_id"""

INVENTORY_LOOKBACK_SQL = f"""
    SELECT *, greatest(last_update, deleted) <= {logged_watermark_sql("inventory")} AS is_late
    FROM (
        SELECT * FROM inventory
        EXCEPT
        SELECT * EXCLUDE (snapshot_ts) FROM inventory_snapshots
        WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM inventory_snapshots))
    WHERE greatest(last_update, deleted) > {logged_watermark_sql("inventory")} - INTERVAL 7 DAY"""

WATERMARK_CHANGES_SQL = f"""
    SELECT table_name, coalesce(max(update_dt) FILTER (is_old), '1900-01-01') AS watermark_before,
           max(update_dt) AS watermark_after, count(*) AS entries
    FROM (
        SELECT *, true AS is_old FROM load_log
        UNION ALL
        SELECT unnest(['staging.inventory', 'staging.staff', 'staging.film']), {LOAD_TIME}, false)
    GROUP BY table_name"""

STAGING_SUMMARY_SQL = " UNION ALL ".join(
    [
        """SELECT 'staging.last_update' AS table_name, count(*) AS row_count, count(DISTINCT name) AS key_count,
                  NULL::TIMESTAMP AS watermark_used, NULL::TIMESTAMP AS watermark_next
           FROM (SELECT table_name AS name FROM load_log
                 UNION ALL SELECT unnest(['staging.inventory', 'staging.staff']))""",
        *(
            f"SELECT 'staging.{table}', count(*), count(DISTINCT {table}_id), NULL, NULL FROM {table}"
            for table in ("payment", "rental", "film", "store", "address", "city")
        ),
        *(
            f"""SELECT 'staging.{table}', count(*), count(DISTINCT {table}_id), {logged_watermark_sql(table)},
                       greatest({logged_watermark_sql(table)}, {LOAD_TIME})
                FROM ({changed_rows_sql(table)})"""
            for table in ("inventory", "staff")
        ),
    ]
)

EVENT_DAYS_SQL = """
    SELECT rental_date::DATE AS d FROM rental
    UNION ALL SELECT return_date::DATE FROM rental WHERE return_date IS NOT NULL
    UNION ALL SELECT payment_date::DATE FROM payment"""

EVENT_CALENDAR_SQL = f"""
    SELECT {date_key_expr("d")} AS date_dim_pk, d AS date_actual, epoch(d)::BIGINT AS epoch,
           day(d) || if(day(d) // 10 = 1, 'th', coalesce(['st', 'nd', 'rd'][day(d) % 10], 'th')) AS day_suffix,
           dayname(d) AS day_name, isodow(d)::INT AS day_of_week, day(d)::INT AS day_of_month,
           date_diff('day', date_trunc('quarter', d), d + 1)::INT AS day_of_quarter,
           dayofyear(d)::INT AS day_of_year, ceil(day(d) / 7)::INT AS week_of_month,
           week(d)::INT AS week_of_year, strftime(d, '%G-W%V-%u') AS week_of_year_iso,
           month(d)::INT AS month_actual, monthname(d) AS month_name, strftime(d, '%b') AS month_name_abbreviated,
           quarter(d)::INT AS quarter_actual, ['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS quarter_name,
           year(d)::INT AS year_actual,
           date_trunc('week', d)::DATE AS first_day_of_week, first_day_of_week + 6 AS last_day_of_week,
           date_trunc('month', d)::DATE AS first_day_of_month, last_day(d) AS last_day_of_month,
           make_date(year(d), quarter(d) * 3 - 2, 1) AS first_day_of_quarter,
           last_day(make_date(year(d), quarter(d) * 3, 1)) AS last_day_of_quarter,
           make_date(year(d), 1, 1) AS first_day_of_year, make_date(year(d), 12, 31) AS last_day_of_year,
           strftime(d, '%m%Y') AS mmyyyy, strftime(d, '%m%d%Y  ') AS mmddyyyy, isodow(d) > 5 AS weekend_indr
    FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM ({EVENT_DAYS_SQL}))"""

ADDED_DAYS_SQL = f"""
    WITH events AS (SELECT d, count(*) AS n FROM ({EVENT_DAYS_SQL}) GROUP BY d),
    bounds AS (SELECT least(min(d), '2007-01-01') AS lo, greatest(max(d), '2026-01-01') AS hi FROM events),
    needed AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM bounds)
    SELECT {date_key_expr("d")} AS date_dim_pk, d AS date_actual, strftime(d, '%G-W%V-%u') AS week_of_year_iso,
           isodow(d) > 5 AS weekend_indr, coalesce(n, 0) AS event_count
    FROM needed LEFT JOIN events USING (d) WHERE d NOT {CALENDAR_RANGE_FILTER}"""


def load_runs_sql(*tables: str) -> str:
    """Return a query for the load runs and their watermarks: one per snapshot time, then one for the current state."""
    snapshot_times_sql = " UNION ".join(
        f"SELECT snapshot_ts FROM {table}_snapshots" for table in tables
    )
    return f"""
        SELECT (row_number() OVER w)::INT AS run_no, snapshot_ts, snapshot_ts IS NULL AS is_current,
               coalesce(lag(snapshot_ts) OVER w, '1900-01-01') AS watermark
        FROM ({snapshot_times_sql} UNION SELECT NULL) WINDOW w AS (ORDER BY snapshot_ts NULLS LAST)"""


def source_snapshots_sql(table: str, runs_sql: str | None = None) -> str:
    """Return a query for each run's snapshot of a source table, joined to the run metadata."""
    return f"""
        SELECT s.*, r.run_no, r.is_current, r.watermark
        FROM (SELECT * FROM {table}_snapshots UNION ALL SELECT *, NULL FROM {table}) s
        JOIN ({runs_sql or load_runs_sql(table)}) r ON r.snapshot_ts IS NOT DISTINCT FROM s.snapshot_ts"""


def extracted_rows_sql(table: str, runs_sql: str | None = None) -> str:
    """Return a query for each run's incremental extract: the rows changed after its watermark."""
    return f"SELECT * FROM ({source_snapshots_sql(table, runs_sql)}) WHERE greatest(last_update, deleted) > watermark"


def resolved_rows_sql(table: str, extract_sql: str) -> str:
    """Return a query that enriches the extracted rows with lookup attributes and a ``found`` flag."""
    if table == "inventory":
        return f"""
            SELECT t.*, title, rental_duration, rental_rate, length, rating, f.film_id IS NOT NULL AS found
            FROM ({extract_sql}) t LEFT JOIN film f ON f.film_id = t.film_id"""
    return f"""
        SELECT t.*, address, district, city_name, coalesce(located, false) AS found
        FROM ({extract_sql}) t LEFT JOIN ({STORE_LOCATIONS_SQL}) s ON s.store_id = t.store_id"""


def scd2_versions_sql(table: str, extract_sql: str) -> str:
    """Return a query for the extracted rows' SCD2 versions, each with its opening ``run_no`` and ``closing_run``."""
    return f"""
        WITH since_known AS (
            SELECT * FROM ({resolved_rows_sql(table, extract_sql)})
            QUALIFY run_no >= min(run_no) FILTER (found) OVER (PARTITION BY {table}_id)),
        opening AS (
            SELECT *, row_number() OVER w = 1 AS is_first, lead(coalesce(deleted, last_update)) OVER w AS ended,
                   lead(run_no) OVER w AS closing_run, lead(is_current) OVER w AS closed_by_current
            FROM since_known WINDOW w AS (PARTITION BY {table}_id ORDER BY run_no)
            QUALIFY is_first OR (found AND deleted IS NULL))
        SELECT *, row_number() OVER (ORDER BY run_no, is_first DESC, {table}_id) AS {table}_pk,
               (row_number() OVER (PARTITION BY {table}_id ORDER BY run_no))::INT AS version_no,
               if(is_first, TIMESTAMP '1900-01-01', last_update) AS effective_date_from,
               coalesce(deleted, ended, TIMESTAMP '9999-01-01') AS effective_date_to,
               deleted IS NULL AND ended IS NULL AS is_active
        FROM opening"""


INVENTORY_VERSIONS_SQL = scd2_versions_sql("inventory", extracted_rows_sql("inventory"))
STAFF_VERSIONS_SQL = scd2_versions_sql("staff", extracted_rows_sql("staff"))
WITH_VERSIONS = f"WITH disc_versions AS ({INVENTORY_VERSIONS_SQL}), staff_versions AS ({STAFF_VERSIONS_SQL})"

INVENTORY_HISTORY_SQL = f"""
    SELECT inventory_pk, inventory_id, version_no, film_id, title, rental_duration, rental_rate, length, rating,
           {FORMATTED_BOUNDS_SQL}, is_active
    FROM ({INVENTORY_VERSIONS_SQL})"""

STAFF_HISTORY_SQL = f"""
    SELECT staff_pk, staff_id, version_no, first_name, last_name, address, district, city_name,
           {FORMATTED_BOUNDS_SQL}, is_active
    FROM ({STAFF_VERSIONS_SQL})"""

DIMENSIONS_UNION_SQL = """(
    SELECT 'inventory' AS dimension, inventory_id AS natural_id, inventory_pk AS surrogate_key, * FROM disc_versions
    UNION ALL BY NAME
    SELECT 'staff' AS dimension, staff_id AS natural_id, staff_pk AS surrogate_key, * FROM staff_versions)"""

VERSION_CHANGES_SQL = f"""{WITH_VERSIONS}
    SELECT dimension, natural_id, version_no, surrogate_key, effective_date_from::VARCHAR AS effective_date_from,
           effective_date_to::VARCHAR AS effective_date_to, is_active,
           CASE WHEN NOT is_current THEN 'closed' WHEN is_first THEN 'inserted' ELSE 'opened' END AS change,
           film_id, title, rental_duration, rental_rate, length, rating,
           if(dimension = 'inventory', false, NULL) AS is_inferred, first_name, last_name, address, district, city_name
    FROM {DIMENSIONS_UNION_SQL} WHERE is_current OR (closed_by_current AND deleted IS NULL)"""


def payment_fact_sql(
    rental: str = "rental", payment: str = "payment", condition: str = "true"
) -> str:
    """Return the payment fact query, joined to ``disc_versions`` (d) and ``staff_versions`` (s)."""
    return f"""
        SELECT p.payment_id, sum(p.amount)::DECIMAL(7,2) AS amount, {date_key_expr("p.payment_date")} AS payment_date_fk,
               d.inventory_pk AS inventory_fk, s.staff_pk AS staff_fk, d.inventory_id,
               d.version_no AS inventory_version, s.staff_id, s.version_no AS staff_version
        FROM {payment} p, {rental} r, disc_versions d, staff_versions s
        WHERE r.rental_id = p.rental_id AND d.inventory_id = r.inventory_id AND s.staff_id = p.staff_id
          AND p.payment_date::DATE {CALENDAR_RANGE_FILTER} AND {condition}
        GROUP BY ALL"""


def rental_fact_sql(
    rental: str = "rental", payment: str = "payment", condition: str = "true"
) -> str:
    """Return the rental fact query, joined to ``disc_versions`` (d) and ``staff_versions`` (s)."""
    return f"""
        SELECT r.rental_id, d.inventory_pk AS inventory_fk, s.staff_pk AS staff_fk,
               {date_key_expr("r.rental_date")} AS rental_date_fk,
               if(r.return_date::DATE {CALENDAR_RANGE_FILTER}, {date_key_expr("r.return_date")}, NULL) AS return_date_fk,
               count(*)::SMALLINT AS cnt, sum(r.amount)::DECIMAL(7,2) AS amount, d.inventory_id,
               d.version_no AS inventory_version, s.staff_id, s.version_no AS staff_version
        FROM (SELECT x.*, p.amount FROM {rental} x LEFT JOIN {payment} p ON p.rental_id = x.rental_id) r,
             disc_versions d, staff_versions s
        WHERE d.inventory_id = r.inventory_id AND s.staff_id = r.staff_id
          AND r.rental_date::DATE {CALENDAR_RANGE_FILTER} AND {condition}
        GROUP BY ALL"""


FACT_CTES = (
    f"payment_facts AS ({payment_fact_sql()}), rental_facts AS ({rental_fact_sql()})"
)

PAYMENT_FACTS_SQL = f"{WITH_VERSIONS} {payment_fact_sql()}"
RENTAL_FACTS_SQL = f"{WITH_VERSIONS} {rental_fact_sql()}"


def version_as_of_sql(
    versions_table: str, key: str, event_alias: str, time_col: str
) -> str:
    """Return a point-in-time lookup of the highest ``version_no`` valid for the event's key at ``time_col``."""
    return f"""(
        SELECT max(version_no) FROM {versions_table} v WHERE v.{key} = {event_alias}.{key}
        AND v.effective_date_from <= {event_alias}.{time_col} AND {event_alias}.{time_col} < v.effective_date_to)"""


WITH_POINT_IN_TIME_FACTS = f"""{WITH_VERSIONS},
    rentals AS (SELECT DISTINCT * FROM rental),
    payments AS (SELECT DISTINCT * FROM payment),
    timely_payments AS (
        SELECT p.*, {date_key_expr("payment_date")} AS payment_date_fk, r.inventory_id,
               {version_as_of_sql("disc_versions", "inventory_id", "r", "rental_date")} AS inventory_version,
               {version_as_of_sql("staff_versions", "staff_id", "p", "payment_date")} AS staff_version
        FROM payments p LEFT JOIN rentals r ON r.rental_id = p.rental_id
        WHERE payment_date::DATE {CALENDAR_RANGE_FILTER}),
    described_payments AS (
        SELECT p.*, film_id, title, rating, first_name, last_name, district, city_name
        FROM timely_payments p
        LEFT JOIN disc_versions d ON d.inventory_id = p.inventory_id AND d.version_no = inventory_version
        LEFT JOIN staff_versions s ON s.staff_id = p.staff_id AND s.version_no = staff_version),
    timely_rentals AS (
        SELECT rental_id, inventory_id,
               {version_as_of_sql("disc_versions", "inventory_id", "r", "rental_date")} AS inventory_version, staff_id,
               {version_as_of_sql("staff_versions", "staff_id", "r", "rental_date")} AS staff_version,
               {date_key_expr("rental_date")} AS rental_date_fk,
               if(return_date::DATE {CALENDAR_RANGE_FILTER}, {date_key_expr("return_date")}, NULL) AS return_date_fk,
               (SELECT count(*) FROM payments p WHERE p.rental_id = r.rental_id) AS payments,
               (SELECT sum(amount) FROM payments p WHERE p.rental_id = r.rental_id)::DECIMAL(18,2) AS amount
        FROM rentals r WHERE rental_date::DATE {CALENDAR_RANGE_FILTER})"""

POINT_IN_TIME_PAYMENTS_SQL = f"{WITH_POINT_IN_TIME_FACTS} SELECT * FROM timely_payments"
POINT_IN_TIME_RENTALS_SQL = f"{WITH_POINT_IN_TIME_FACTS} SELECT * FROM timely_rentals"


def _version_ctes_sql(inventory_runs_sql: str, staff_runs_sql: str) -> str:
    return f"""
        WITH disc_versions AS ({scd2_versions_sql("inventory", extracted_rows_sql("inventory", inventory_runs_sql))}),
        staff_versions AS ({scd2_versions_sql("staff", extracted_rows_sql("staff", staff_runs_sql))})"""


_SINGLE_RUN_SQL = """
    SELECT 1 AS run_no, NULL::TIMESTAMP AS snapshot_ts, true AS is_current, TIMESTAMP '1900-01-01' AS watermark"""

FIRST_LOAD_PAYMENTS_SQL = f"""{_version_ctes_sql(_SINGLE_RUN_SQL, _SINGLE_RUN_SQL)}, {FACT_CTES}
    SELECT payment_id, payment_date_fk, f.inventory_id, f.staff_id, amount, title, city_name,
           d.is_active AS disc_active, s.is_active AS staff_active
    FROM payment_facts f JOIN disc_versions d ON inventory_pk = inventory_fk
    JOIN staff_versions s ON staff_pk = staff_fk"""

RESET_COUNTS_SQL = f"""{_version_ctes_sql(_SINGLE_RUN_SQL, _SINGLE_RUN_SQL)}, {FACT_CTES}
    SELECT 'core.dim_date' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM ({CALENDAR_DAYS_SQL})
    UNION ALL SELECT 'core.dim_inventory', count(*), count(*) FROM disc_versions
    UNION ALL SELECT 'core.dim_staff', count(*), count(*) FROM staff_versions
    UNION ALL SELECT 'core.fact_payment', count(*), 0 FROM payment_facts
    UNION ALL SELECT 'core.fact_rental', count(*), 0 FROM rental_facts"""


def _runs_with_logged_watermark_sql(table: str) -> str:
    return f"""
        SELECT * REPLACE (if(is_current, {logged_watermark_sql(table)}, watermark) AS watermark) FROM ({load_runs_sql(table)})"""


_VERSION_COUNT_EXPRS = """
    count(*) AS row_count, count(*) FILTER (is_current) AS added_rows,
    count(*) FILTER (closed_by_current AND deleted IS NULL) AS closed_rows,
    count(*) FILTER (is_active) AS active_rows, NULL::DECIMAL(18,2) AS amount_total"""
_TOTAL_AMOUNT_EXPR = "coalesce(sum(amount), 0)::DECIMAL(18,2)"

CORE_SUMMARY_SQL = f"""
    {_version_ctes_sql(_runs_with_logged_watermark_sql("inventory"), _runs_with_logged_watermark_sql("staff"))}, {FACT_CTES}
    SELECT 'core.dim_inventory' AS table_name, {_VERSION_COUNT_EXPRS} FROM disc_versions
    UNION ALL SELECT 'core.dim_staff', {_VERSION_COUNT_EXPRS} FROM staff_versions
    UNION ALL SELECT 'core.fact_payment', count(*), count(*), NULL, NULL, {_TOTAL_AMOUNT_EXPR} FROM payment_facts
    UNION ALL SELECT 'core.fact_rental', count(*), count(*), NULL, NULL, {_TOTAL_AMOUNT_EXPR} FROM rental_facts"""

VERSION_USAGE_SQL = f"""{WITH_VERSIONS}, {FACT_CTES},
    uses AS (
        SELECT dimension, surrogate_key, count(payment_id) AS payments, count(rental_id) AS rentals
        FROM (
            SELECT unnest(['inventory', 'staff']) AS dimension, unnest([inventory_fk, staff_fk]) AS surrogate_key, *
            FROM (SELECT * FROM payment_facts UNION ALL BY NAME SELECT * FROM rental_facts))
        GROUP BY ALL)
    SELECT dimension, natural_id, version_no, surrogate_key, {FORMATTED_BOUNDS_SQL}, is_active,
           coalesce(payments, 0) AS payment_rows, coalesce(rentals, 0) AS rental_rows
    FROM {DIMENSIONS_UNION_SQL} LEFT JOIN uses USING (dimension, surrogate_key)"""

_SHARED_RUNS_SQL = load_runs_sql("inventory", "staff")
_RENTALS_AS_OF_RUN_SQL = (
    "(SELECT * FROM rental WHERE run.is_current OR rental_date <= run.snapshot_ts)"
)
_PAYMENTS_AS_OF_RUN_SQL = (
    "(SELECT * FROM payment WHERE run.is_current OR payment_date <= run.snapshot_ts)"
)
_AS_OF_RUN_ARGS = (
    _RENTALS_AS_OF_RUN_SQL,
    _PAYMENTS_AS_OF_RUN_SQL,
    "d.run_no <= run.run_no AND s.run_no <= run.run_no",
)
_ACTIVE_COUNT_AS_OF_RUN_EXPR = (
    "count(*) FILTER (deleted IS NULL AND coalesce(closing_run > run.run_no, true))"
)

RUN_TOTALS_SQL = f"""{_version_ctes_sql(_SHARED_RUNS_SQL, _SHARED_RUNS_SQL)},
    taken_discs AS ({extracted_rows_sql("inventory", _SHARED_RUNS_SQL)}), taken_staff AS ({extracted_rows_sql("staff", _SHARED_RUNS_SQL)})
    SELECT run.run_no, totals.* FROM ({_SHARED_RUNS_SQL}) run, LATERAL (
        SELECT 'staging.payment' AS table_name, count(*) AS row_count, NULL::BIGINT AS active_rows,
               {_TOTAL_AMOUNT_EXPR} AS amount_total
        FROM {_PAYMENTS_AS_OF_RUN_SQL}
        UNION ALL SELECT 'staging.rental', count(*), NULL, NULL FROM {_RENTALS_AS_OF_RUN_SQL}
        UNION ALL SELECT 'staging.film', count(*), NULL, NULL FROM film
        UNION ALL SELECT 'staging.store', count(*), NULL, NULL FROM store
        UNION ALL SELECT 'staging.address', count(*), NULL, NULL FROM address
        UNION ALL SELECT 'staging.city', count(*), NULL, NULL FROM city
        UNION ALL SELECT 'staging.inventory', count(*), NULL, NULL FROM taken_discs t WHERE t.run_no = run.run_no
        UNION ALL SELECT 'staging.staff', count(*), NULL, NULL FROM taken_staff t WHERE t.run_no = run.run_no
        UNION ALL SELECT 'staging.last_update', 2 * run.run_no, NULL, NULL
        UNION ALL SELECT 'core.dim_date', count(*), NULL, NULL FROM ({CALENDAR_DAYS_SQL})
        UNION ALL SELECT 'core.dim_inventory', count(*), {_ACTIVE_COUNT_AS_OF_RUN_EXPR}, NULL
                  FROM disc_versions v WHERE v.run_no <= run.run_no
        UNION ALL SELECT 'core.dim_staff', count(*), {_ACTIVE_COUNT_AS_OF_RUN_EXPR}, NULL
                  FROM staff_versions v WHERE v.run_no <= run.run_no
        UNION ALL SELECT 'core.fact_payment', count(*), NULL, {_TOTAL_AMOUNT_EXPR} FROM ({payment_fact_sql(*_AS_OF_RUN_ARGS)})
        UNION ALL SELECT 'core.fact_rental', count(*), NULL, {_TOTAL_AMOUNT_EXPR} FROM ({rental_fact_sql(*_AS_OF_RUN_ARGS)})
    ) totals"""

_FIRST_AND_CURRENT_RUNS_SQL = f"""
    SELECT * FROM ({_SHARED_RUNS_SQL}) WHERE run_no = 1
    UNION ALL SELECT 2, NULL, true, coalesce(snapshot_ts, {LOAD_TIME}) FROM ({_SHARED_RUNS_SQL}) WHERE run_no = 1"""

DECLARED_STEPS_SQL = f"""{_version_ctes_sql(_FIRST_AND_CURRENT_RUNS_SQL, _FIRST_AND_CURRENT_RUNS_SQL)},
    taken_staff AS ({extracted_rows_sql("staff", _FIRST_AND_CURRENT_RUNS_SQL)}),
    totals AS (
        SELECT run.run_no, greatest(run.watermark, coalesce(run.snapshot_ts, {LOAD_TIME})) AS logged,
               (SELECT count(*) FROM taken_staff t WHERE t.run_no = run.run_no) AS staged,
               (SELECT count(*) FROM disc_versions v WHERE v.run_no <= run.run_no) AS discs,
               (SELECT count(*) FROM staff_versions v WHERE v.run_no <= run.run_no) AS employees,
               (SELECT count(*) FROM ({payment_fact_sql(*_AS_OF_RUN_ARGS)})) AS payments,
               (SELECT count(*) FROM ({rental_fact_sql(*_AS_OF_RUN_ARGS)})) AS rentals,
               (SELECT count(DISTINCT payment_date_fk // 100) FROM ({payment_fact_sql(*_AS_OF_RUN_ARGS)})) AS paid_months
        FROM ({_FIRST_AND_CURRENT_RUNS_SQL}) run),
    steps AS (
        SELECT warehouse, step_no,
               if(warehouse = 'strict' AND step_no = 3, (SELECT count(*) FROM staff_versions WHERE version_no = 2), 0)
                   AS violations
        FROM (SELECT *, unnest([1, 2, 3]) AS step_no FROM (VALUES ('strict'), ('history')) names(warehouse)))
    SELECT warehouse, step_no, violations = 0 AS published, violations, staging.staged AS staged_staff_rows,
           core.discs AS dim_inventory_rows, core.employees AS dim_staff_rows, core.payments AS fact_payment_rows,
           core.rentals AS fact_rental_rows, core.paid_months AS payment_months, staging.logged AS watermark
    FROM steps JOIN totals staging ON staging.run_no = least(step_no, 2)
    JOIN totals core ON core.run_no = if(step_no = 3 AND violations = 0, 2, 1)"""
