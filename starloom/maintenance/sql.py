"""DuckDB reference queries over the source tables, which the tests compare with the maintenance jobs' output."""

from starloom.ingest.sql import VALIDATION_CTE
from starloom.plans.sql import (
    DIMENSIONS_UNION_SQL,
    FORMATTED_BOUNDS_SQL,
    CALENDAR_RANGE_FILTER,
    LOAD_TIME,
    WITH_POINT_IN_TIME_FACTS,
    WITH_VERSIONS,
    load_runs_sql,
    source_snapshots_sql,
    extracted_rows_sql,
    version_as_of_sql,
    scd2_versions_sql,
)

HISTORY_FROM_SNAPSHOTS_SQL = f"""
    WITH times AS (SELECT run_no, coalesce(snapshot_ts, {LOAD_TIME}) AS state_time FROM ({load_runs_sql("inventory")})),
    stretches AS (
        SELECT inventory_id, film_id, store_id, min(run_no) AS first_run, max(run_no) AS last_run,
               (row_number() OVER (PARTITION BY inventory_id ORDER BY min(run_no)))::INT AS version_no
        FROM (
            SELECT *, run_no - rank() OVER (PARTITION BY inventory_id, film_id, store_id ORDER BY run_no) AS island
            FROM ({source_snapshots_sql("inventory")}) WHERE deleted IS NULL)
        GROUP BY inventory_id, film_id, store_id, island)
    SELECT inventory_id, version_no, film_id, store_id, {FORMATTED_BOUNDS_SQL}, is_active
    FROM (
        SELECT s.*, if(version_no = 1, TIMESTAMP '1900-01-01', a.state_time) AS effective_date_from,
               coalesce(b.state_time, '9999-01-01') AS effective_date_to, b.run_no IS NULL AS is_active
        FROM stretches s JOIN times a ON a.run_no = first_run LEFT JOIN times b ON b.run_no = last_run + 1)"""

COMPACT_HISTORY_SQL = f"""{WITH_VERSIONS},
    heads AS (
        SELECT * FROM disc_versions v WHERE NOT EXISTS (
            SELECT 1 FROM disc_versions p
            WHERE p.inventory_id = v.inventory_id AND p.version_no = v.version_no - 1
              AND p.film_id = v.film_id AND p.effective_date_to = v.effective_date_from))
    SELECT inventory_id, first_version, last_version, film_id, {FORMATTED_BOUNDS_SQL}, is_active
    FROM (
        SELECT h.inventory_id, h.version_no AS first_version, max(v.version_no) AS last_version, h.film_id,
               h.effective_date_from, arg_max(v.effective_date_to, v.version_no) AS effective_date_to,
               arg_max(v.is_active, v.version_no) AS is_active
        FROM disc_versions v ASOF JOIN heads h ON h.inventory_id = v.inventory_id AND v.version_no >= h.version_no
        GROUP BY ALL)"""

INFERRED_INVENTORY_SQL = f"""{WITH_VERSIONS}
    SELECT (SELECT count(*) FROM disc_versions) + row_number() OVER (ORDER BY inventory_id) AS inventory_pk,
           inventory_id, film_id, count(DISTINCT rental_id) AS rentals, min(rental_date) AS first_rental
    FROM rental LEFT JOIN inventory USING (inventory_id)
    WHERE inventory_id NOT IN (SELECT inventory_id FROM disc_versions)
    GROUP BY inventory_id, film_id"""

REPAIRED_FACTS_SQL = f"""{WITH_VERSIONS},
    events AS (
        SELECT 'core.fact_payment' AS table_name, payment_id AS id, payment_date::DATE AS day, inventory_id,
               p.staff_id, amount
        FROM payment p JOIN rental USING (rental_id)
        UNION ALL
        SELECT 'core.fact_rental', rental_id, rental_date::DATE, inventory_id, r.staff_id, amount
        FROM rental r LEFT JOIN payment USING (rental_id))
    SELECT table_name,
           if(inventory_pk IS NULL, 'inferred_disc', if(day {CALENDAR_RANGE_FILTER}, 'none', 'added_day')) AS repair,
           count(DISTINCT (id, day, inventory_id, inventory_pk, staff_pk)) AS row_count,
           coalesce(sum(amount), 0)::DECIMAL(18,2) AS amount
    FROM events JOIN staff_versions USING (staff_id) LEFT JOIN disc_versions USING (inventory_id)
    GROUP BY 1, 2"""

CURRENT_STAFF_SQL = f"""
    WITH since_last_removal AS (
        SELECT * FROM ({extracted_rows_sql("staff")})
        QUALIFY run_no > coalesce(max(run_no) FILTER (deleted IS NOT NULL) OVER (PARTITION BY staff_id), 0))
    SELECT staff_id, first_name, last_name, store_id, last_update,
           min(run_no) OVER (PARTITION BY staff_id) AS inserted_run, run_no AS updated_run
    FROM since_last_removal QUALIFY run_no = max(run_no) OVER (PARTITION BY staff_id)"""


def _batch_no_expr(time_expr: str) -> str:
    return f"1 + ({time_expr} >= '2024-07-01')::INT + ({time_expr} >= '2025-01-01')::INT + ({time_expr} >= '2025-07-01')::INT"


RENTAL_BALANCES_SQL = f"""
    SELECT rental_id, rental_date, return_date, count(amount) AS payments, sum(amount)::DECIMAL(18,2) AS amount,
           {_batch_no_expr("rental_date")} AS inserted_batch,
           {_batch_no_expr("greatest(rental_date, return_date, max(payment_date))")} AS updated_batch
    FROM (SELECT DISTINCT * FROM rental) LEFT JOIN (SELECT DISTINCT * FROM payment) USING (rental_id)
    GROUP BY rental_id, rental_date, return_date"""

PAYMENT_KEYS_SQL = """
    SELECT payment_id, row_number() OVER (ORDER BY load_no, payment_id) AS payment_pk, load_no
    FROM (SELECT payment_id, if(min(payment_date) < '2025-07-01', 1, 2) AS load_no FROM payment GROUP BY ALL)"""

LATEST_PAYMENTS_SQL = """
    SELECT * EXCLUDE (copies), (sum(copies) OVER ids)::BIGINT AS source_rows, count(*) OVER ids AS variants
    FROM (SELECT *, count(*) AS copies FROM payment GROUP BY ALL)
    WINDOW ids AS (PARTITION BY payment_id)
    QUALIFY row_number() OVER (ids ORDER BY payment_date DESC, amount, rental_id, staff_id, customer_id) = 1"""

RELOADED_MONTHS_SQL = """
    SELECT month_start, reloaded, sum(copies)::BIGINT AS rows_before, sum(kept)::BIGINT AS row_count,
           sum(amount * kept)::DECIMAL(18,2) AS amount
    FROM (
        SELECT *, date_trunc('month', payment_date)::DATE AS month_start,
               month_start BETWEEN '2025-10-01' AND '2025-12-01' AS reloaded, if(reloaded, 1, copies) AS kept
        FROM (SELECT *, count(*) AS copies FROM payment GROUP BY ALL))
    GROUP BY ALL"""

WIDE_PAYMENTS_SQL = f"""{WITH_POINT_IN_TIME_FACTS}
    SELECT payment_id, payment_date, amount, year(payment_date)::INT AS year_actual,
           month(payment_date)::INT AS month_actual, isodow(payment_date) > 5 AS weekend_indr,
           film_id, title, rating, first_name, last_name, district, city_name
    FROM described_payments"""

DISJOINT_RANGES_SQL = f"""{WITH_VERSIONS},
    versions AS (
        SELECT dimension, natural_id, version_no, effective_date_from AS starts, effective_date_to AS ends
        FROM {DIMENSIONS_UNION_SQL}),
    slices AS (
        SELECT *, lead(t) OVER w AS next_t, row_number() OVER w AS slice_no
        FROM (SELECT DISTINCT dimension, natural_id, unnest([starts, ends]) AS t FROM versions)
        WINDOW w AS (PARTITION BY dimension, natural_id ORDER BY t)),
    won AS (
        SELECT * FROM slices JOIN versions USING (dimension, natural_id) WHERE starts <= t AND t < ends
        QUALIFY version_no = max(version_no) OVER (PARTITION BY dimension, natural_id, t))
    SELECT dimension, natural_id, (rank() OVER (PARTITION BY dimension, natural_id ORDER BY min(t)))::INT AS range_no,
           version_no, strftime(min(t), '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
           strftime(max(next_t), '%Y-%m-%d %H:%M:%S.%f') AS valid_to, min(t) > starts OR max(next_t) < ends AS trimmed
    FROM (SELECT *, slice_no - rank() OVER (PARTITION BY dimension, natural_id, version_no ORDER BY t) AS run FROM won)
    GROUP BY dimension, natural_id, version_no, starts, ends, run"""

REFRESHED_ATTRIBUTES_SQL = rf"""{WITH_VERSIONS},
    delivered AS (
        {VALIDATION_CTE}
        SELECT table_name, try_cast(f[1] AS BIGINT) AS id, arg_max(f, line_id) AS f
        FROM shaped ANTI JOIN faults USING (line_id) GROUP BY 1, 2),
    offers AS (
        SELECT 'inventory' AS dimension, inventory_id AS natural_id, version_no, effective_date_from,
               unnest(['title', 'rental_duration', 'rental_rate', 'length', 'rating']) AS column_name,
               unnest([title, rental_duration::TEXT, rental_rate::TEXT, length::TEXT, rating]) AS old_value,
               unnest([left(f[2], 255), try_cast(f[6] AS INT)::TEXT, try_cast(f[7] AS DECIMAL(4,2))::TEXT,
                       try_cast(f[8] AS INT)::TEXT, left(nullif(f[10], '\N'), 10)]) AS new_value
        FROM disc_versions JOIN delivered ON table_name = 'film' AND id = film_id WHERE is_active
        UNION ALL
        SELECT 'staff', v.staff_id, version_no, effective_date_from, unnest(['address', 'district', 'city_name']),
               unnest([v.address, district, city_name]), unnest([left(f[2], 50), left(f[3], 20), left(c.city, 50)])
        FROM staff_versions v JOIN staff e ON e.staff_id = v.staff_id JOIN store s ON s.store_id = e.store_id
        JOIN delivered ON table_name = 'address' AND id = s.address_id
        JOIN city c ON c.city_id = try_cast(f[4] AS BIGINT) WHERE is_active)
    SELECT dimension, natural_id, version_no + 1 AS version_no, column_name, old_value, new_value,
           greatest(effective_date_from, {LOAD_TIME} + INTERVAL 1 DAY) AS changed_at
    FROM offers WHERE old_value IS DISTINCT FROM new_value"""


def _previous_versions_sql(table: str) -> str:
    return scd2_versions_sql(table, f"{extracted_rows_sql(table)} AND NOT is_current")


RESTATED_FACTS_SQL = f"""{WITH_POINT_IN_TIME_FACTS},
    earlier_discs AS ({_previous_versions_sql("inventory")}), earlier_staff AS ({_previous_versions_sql("staff")}),
    events AS (
        SELECT 'payment' AS fact, payment_id AS source_id, payment_date_fk AS date_fk, p.inventory_id, p.staff_id,
               amount::DECIMAL(18,2) AS amount, inventory_version, staff_version, rental_date, payment_date AS served
        FROM timely_payments p LEFT JOIN rentals USING (rental_id)
        UNION ALL
        SELECT 'rental', rental_id, rental_date_fk, r.inventory_id, r.staff_id, amount, inventory_version,
               staff_version, rental_date, rental_date
        FROM timely_rentals r JOIN rentals USING (rental_id))
    SELECT * FROM (
        SELECT fact, source_id, date_fk, inventory_id, staff_id, amount,
               {version_as_of_sql("earlier_discs", "inventory_id", "e", "rental_date")} AS old_inventory_version,
               inventory_version AS new_inventory_version,
               {version_as_of_sql("earlier_staff", "staff_id", "e", "served")} AS old_staff_version,
               staff_version AS new_staff_version
        FROM events e)
    WHERE old_inventory_version IS DISTINCT FROM new_inventory_version
       OR old_staff_version IS DISTINCT FROM new_staff_version"""

TOTALS_AFTER_ERASURE_SQL = """
    WITH events AS (
        SELECT 'rental' AS table_name, customer_id, rental_date AS t, NULL AS amount,
               rental_date < '2025-01-15' AND coalesce(return_date < '2025-01-15', false) AS is_old
        FROM rental
        UNION ALL SELECT 'payment', customer_id, payment_date, amount, payment_date < '2025-01-15' FROM payment)
    SELECT table_name, if(is_due, -1, customer_id) AS customer_id, count(*) AS row_count, max(t) AS last_event,
           sum(amount)::DECIMAL(18,2) AS amount
    FROM (SELECT *, bool_and(is_old) OVER (PARTITION BY customer_id) AS is_due FROM events) GROUP BY 1, 2"""
