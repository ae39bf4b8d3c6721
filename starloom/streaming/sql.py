"""DuckDB reference queries over the source tables, used by the tests to verify each stream's final output."""

from starloom.plans.sql import (
    FORMATTED_BOUNDS_SQL,
    CALENDAR_RANGE_FILTER,
    date_key_expr,
    extracted_rows_sql,
    scd2_versions_sql,
)

_DISTINCT_RENTALS = "(SELECT DISTINCT * FROM rental)"

DISTINCT_PAYMENTS_SQL = "SELECT DISTINCT * FROM payment"

DAILY_STAFF_REVENUE_SQL = """
    SELECT payment_date::DATE AS payment_day, staff_id, count(*) AS payments, count(*) FILTER (amount < 0) AS refunds,
           sum(amount)::DECIMAL(18,2) AS revenue, max(payment_date) AS last_payment
    FROM payment GROUP BY ALL"""

ENRICHED_PAYMENTS_SQL = f"""
    SELECT payment_id, amount,
           if(payment_date::DATE {CALENDAR_RANGE_FILTER}, {date_key_expr("payment_date")}, NULL) AS payment_date_fk,
           r.inventory_id, film_id, s.store_id,
           CASE WHEN r.rental_id IS NULL THEN 'no_rental' WHEN i.inventory_id IS NULL THEN 'no_disc'
                WHEN s.staff_id IS NULL THEN 'no_staff' WHEN payment_date_fk IS NULL THEN 'no_date'
                ELSE 'ok' END AS status
    FROM payment p LEFT JOIN {_DISTINCT_RENTALS} r ON r.rental_id = p.rental_id
    LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN staff s ON s.staff_id = p.staff_id"""

DISC_STATUS_SQL = """
    SELECT inventory_id, rental_id, customer_id, rental_date, return_date, return_date IS NULL AS on_loan
    FROM rental QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) = 1"""

CUSTOMER_VISITS_SQL = f"""
    SELECT customer_id, visit_start, max(rental_date) AS visit_end, count(*) AS rentals
    FROM (
        SELECT *, max(opening) OVER (PARTITION BY customer_id ORDER BY rental_date) AS visit_start
        FROM (
            SELECT *, if(rental_date <= lag(rental_date) OVER w + INTERVAL 30 MINUTE, NULL, rental_date) AS opening
            FROM {_DISTINCT_RENTALS} WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date)))
    GROUP BY ALL"""

CHECKOUTS_SQL = f"""
    SELECT r.rental_id, rental_date, count(p.amount) AS payments, coalesce(sum(p.amount), 0)::DECIMAL(18,2) AS amount,
           payments = 0 AS unpaid
    FROM {_DISTINCT_RENTALS} r LEFT JOIN ({DISTINCT_PAYMENTS_SQL}) p
      ON p.rental_id = r.rental_id AND payment_date BETWEEN rental_date AND rental_date + INTERVAL 1 HOUR
    GROUP BY r.rental_id, rental_date"""

SNAPSHOT_HISTORY_SQL = f"""
    SELECT inventory_pk, inventory_id, version_no, film_id, title, {FORMATTED_BOUNDS_SQL}, is_active
    FROM ({scd2_versions_sql("inventory", f"{extracted_rows_sql('inventory')} AND NOT is_current")})"""
