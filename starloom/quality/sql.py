"""DuckDB reference queries over the source tables; the tests compare the checks and audits against them."""

from starloom.plans.sql import (
    FACT_CTES,
    DIMENSIONS_UNION_SQL,
    CALENDAR_RANGE_FILTER,
    WITH_VERSIONS,
    date_key_expr,
    resolved_rows_sql,
    load_runs_sql,
    source_snapshots_sql,
    extracted_rows_sql,
)
from starloom.schema.staging import INVENTORY, PAYMENT, RENTAL, STAFF

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table.bare_name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               coalesce(max(holders), 0) AS top_count
        FROM (SELECT {column}, count({column}) OVER (PARTITION BY {column}) AS holders FROM {table.bare_name})"""
    for table in (PAYMENT, RENTAL, INVENTORY, STAFF)
    for column in table.columns
)

DUPLICATE_KEYS_SQL = f"""{WITH_VERSIONS}
    SELECT * FROM (
        SELECT 'rental' AS table_name, rental_id AS key_value, count(*) AS row_count,
               count(DISTINCT r) AS distinct_rows
        FROM rental r GROUP BY rental_id
        UNION ALL SELECT 'payment', payment_id, count(*), count(DISTINCT p) FROM payment p GROUP BY payment_id
        UNION ALL SELECT 'dim_staff', staff_id, count(*), count(*) FROM staff_versions GROUP BY staff_id)
    WHERE row_count > 1"""


def _foreign_key_check_sql(child: str, column: str) -> str:
    if column.endswith("_id"):
        value_expr = column
        condition = (
            f"{column} NOT IN (SELECT {column} FROM {column.removesuffix('_id')})"
        )
    else:
        value_expr = date_key_expr(column)
        condition = f"{column}::DATE NOT {CALENDAR_RANGE_FILTER}"
    return f"""
        SELECT '{child}' AS child_table, '{column}' AS child_column, {value_expr}::BIGINT AS missing_value,
               count(*) AS row_count
        FROM {child} WHERE {condition} GROUP BY ALL"""


FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    _foreign_key_check_sql(*foreign_key.split(".")) for foreign_key in """
        inventory.film_id inventory.store_id staff.store_id store.address_id address.city_id
        rental.inventory_id rental.staff_id payment.rental_id payment.staff_id
        rental.rental_date rental.return_date payment.payment_date""".split()
)

INVENTORY_SNAPSHOT_DIFF_SQL = f"""
    WITH states AS ({source_snapshots_sql("inventory")}),
    pairs AS (
        SELECT coalesce(b.run_no, a.run_no + 1) AS state_no, coalesce(b.inventory_id, a.inventory_id) AS id,
               CASE WHEN a.run_no IS NULL THEN 'added' WHEN b.run_no IS NULL THEN 'removed' ELSE 'changed'
               END AS change_type,
               concat_ws(',', if(a.film_id != b.film_id, 'film_id', NULL),
                         if(a.store_id != b.store_id, 'store_id', NULL),
                         if(a.last_update != b.last_update, 'last_update', NULL),
                         if(a.deleted IS DISTINCT FROM b.deleted, 'deleted', NULL)) AS differing,
               coalesce(greatest(b.last_update, b.deleted) <= b.watermark, true) AS missed
        FROM states a FULL JOIN states b ON b.inventory_id = a.inventory_id AND b.run_no = a.run_no + 1)
    SELECT state_no, id AS inventory_id, change_type,
           if(change_type = 'changed', differing, NULL) AS changed_columns, missed
    FROM pairs
    WHERE state_no BETWEEN 2 AND (SELECT count(*) FROM ({load_runs_sql("inventory")}))
      AND (change_type != 'changed' OR differing != '')"""


def _missed_rows_sql(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, watermark - greatest(last_update, deleted) AS lateness
        FROM (
            SELECT * EXCLUDE (snapshot_ts, is_current, watermark) FROM ({source_snapshots_sql(table)}) WHERE run_no > 1
            EXCEPT
            SELECT * EXCLUDE (snapshot_ts, is_current, watermark, run_no), run_no + 1 FROM ({source_snapshots_sql(table)}))
        JOIN ({load_runs_sql(table)}) USING (run_no) WHERE greatest(last_update, deleted) <= watermark
        UNION ALL
        SELECT '{table}', NULL FROM (
            SELECT {table}_id, run_no + 1 FROM ({source_snapshots_sql(table)}) WHERE NOT is_current
            EXCEPT SELECT {table}_id, run_no FROM ({source_snapshots_sql(table)}))"""


LOOKBACK_COVERAGE_SQL = f"""
    SELECT DISTINCT table_name, (day(lateness) + 1)::INT AS lookback_days,
           count(*) OVER (PARTITION BY table_name, lookback_days) AS changes,
           if(lateness IS NULL, NULL, cume_dist() OVER (PARTITION BY table_name ORDER BY lookback_days NULLS LAST))
               AS share_caught
    FROM ({_missed_rows_sql("inventory")} UNION ALL {_missed_rows_sql("staff")})"""


def _last_run_changes_sql(table: str, versions_cte: str) -> str:
    prior_versions_clause = (
        f"FROM {versions_cte} v WHERE v.{table}_id = c.{table}_id AND NOT v.is_current"
    )
    return f"""
        SELECT '{table}' AS dimension, {table}_id AS natural_id, (SELECT count(*) {prior_versions_clause})::INT AS versions_before,
               EXISTS (SELECT 1 {prior_versions_clause} AND closed_by_current AND v.deleted IS NULL) AS was_active,
               found AS lookup_found, deleted
        FROM ({resolved_rows_sql(table, extracted_rows_sql(table))}) c WHERE is_current"""


MERGE_ACTIONS_SQL = f"""{WITH_VERSIONS}
    SELECT * EXCLUDE (deleted), CASE
        WHEN versions_before = 0 THEN if(lookup_found, if(deleted IS NULL, 'insert', 'insert_deleted'), 'skip')
        WHEN was_active THEN if(deleted IS NULL, if(lookup_found, 'update', 'close'), 'delete')
        ELSE if(deleted IS NULL AND lookup_found, 'restore', 'ignore') END AS action
    FROM ({_last_run_changes_sql("inventory", "disc_versions")} UNION ALL {_last_run_changes_sql("staff", "staff_versions")})"""

RANGE_ANOMALIES_SQL = f"""{WITH_VERSIONS},
    ranges AS (
        SELECT dimension, natural_id, version_no, effective_date_from AS lo, effective_date_to AS hi
        FROM {DIMENSIONS_UNION_SQL})
    SELECT dimension, natural_id, version_no, if(hi < lo, 'inverted', 'empty') AS finding FROM ranges WHERE hi <= lo
    UNION
    SELECT dimension, natural_id, v.version_no, 'gap' FROM ranges v JOIN ranges p USING (dimension, natural_id)
    WHERE p.version_no = v.version_no - 1 AND v.lo > p.hi
    UNION
    SELECT dimension, natural_id, v.version_no, 'overlap' FROM ranges v JOIN ranges p USING (dimension, natural_id)
    WHERE p.version_no < v.version_no AND p.lo < p.hi AND v.lo < v.hi AND p.lo < v.hi AND v.lo < p.hi"""

INVENTORY_DRIFT_SQL = f"""{WITH_VERSIONS}, active AS (SELECT * FROM disc_versions WHERE is_active)
    SELECT a.inventory_id,
           CASE WHEN i.inventory_id IS NULL THEN 'hard_deleted' WHEN i.deleted IS NULL THEN 'stale_film'
                ELSE 'missed_delete' END AS drift,
           a.film_id AS dimension_film_id, i.film_id AS source_film_id
    FROM active a LEFT JOIN inventory i ON i.inventory_id = a.inventory_id
    WHERE i.inventory_id IS NULL OR i.deleted IS NOT NULL OR i.film_id != a.film_id
    UNION ALL
    SELECT inventory_id, if(film_id IN (SELECT film_id FROM film), 'not_loaded', 'unknown_film'), NULL, film_id
    FROM inventory WHERE deleted IS NULL AND inventory_id NOT IN (SELECT inventory_id FROM active)"""

_STALE_COLUMNS = ", ".join(
    f"if(a.{column} IS DISTINCT FROM s.{column}, '{column}', NULL)"
    for column in ("first_name", "last_name", "address", "district", "city_name")
)

STAFF_DRIFT_SQL = f"""{WITH_VERSIONS}, active AS (SELECT * FROM staff_versions WHERE is_active),
    located AS ({resolved_rows_sql("staff", "SELECT * FROM staff")})
    SELECT staff_id, 'hard_deleted' AS drift, NULL::VARCHAR AS stale_columns
    FROM active ANTI JOIN staff USING (staff_id)
    UNION ALL
    SELECT staff_id, 'missed_delete', NULL FROM staff SEMI JOIN active USING (staff_id) WHERE deleted IS NOT NULL
    UNION ALL
    SELECT staff_id, 'stale', concat_ws(',', {_STALE_COLUMNS}) AS stale
    FROM active a JOIN located s USING (staff_id) WHERE s.deleted IS NULL AND stale != ''
    UNION ALL
    SELECT staff_id, if(found, 'not_loaded', 'unknown_location'), NULL
    FROM located ANTI JOIN active USING (staff_id) WHERE deleted IS NULL"""

FACT_REJECTS_SQL = f"""{WITH_VERSIONS},
    events AS (
        SELECT 'payment' AS source_table, payment_id AS source_id, inventory_id, p.staff_id,
               payment_date::DATE AS day, amount
        FROM payment p LEFT JOIN (SELECT DISTINCT * FROM rental) USING (rental_id)
        UNION ALL SELECT 'rental', rental_id, inventory_id, staff_id, rental_date::DATE, NULL FROM rental)
    SELECT source_table, source_id, reason, count(*) AS row_count, sum(amount)::DECIMAL(18,2) AS amount
    FROM (
        SELECT *, CASE
            WHEN inventory_id IS NULL THEN 'no_rental'
            WHEN inventory_id NOT IN (SELECT inventory_id FROM disc_versions) THEN 'no_disc'
            WHEN staff_id NOT IN (SELECT staff_id FROM staff_versions) THEN 'no_staff'
            WHEN day NOT {CALENDAR_RANGE_FILTER} THEN 'no_date' END AS reason
        FROM events)
    WHERE reason IS NOT NULL GROUP BY ALL"""

PAYMENT_FANOUT_SQL = f"""{WITH_VERSIONS}, {FACT_CTES},
    facts AS (
        SELECT make_date(payment_date_fk // 10000, payment_date_fk // 100 % 100, 1) AS month_start,
               count(*) AS fact_rows, sum(amount)::DECIMAL(18,2) AS fact_amount
        FROM payment_facts GROUP BY ALL),
    matched AS (
        SELECT p.row_no, p.amount, date_trunc('month', payment_date)::DATE AS month_start, count(*) AS matches
        FROM (SELECT *, row_number() OVER () AS row_no FROM payment) p JOIN rental r USING (rental_id)
        JOIN disc_versions USING (inventory_id) JOIN staff_versions s ON s.staff_id = p.staff_id
        WHERE payment_date::DATE {CALENDAR_RANGE_FILTER} GROUP BY ALL)
    SELECT month_start, fact_rows, fact_amount, count(*) AS source_rows,
           sum(amount)::DECIMAL(18,2) AS source_amount, count(*) FILTER (matches > 1) AS multiplied_rows,
           max(matches) AS max_matches, (fact_amount - sum(amount))::DECIMAL(18,2) AS overstated_amount
    FROM facts JOIN matched USING (month_start) GROUP BY month_start, fact_rows, fact_amount"""

FACT_RECONCILIATION_SQL = f"""{WITH_VERSIONS}, {FACT_CTES},
    p AS (SELECT inventory_id, inventory_version, count(*) AS n, sum(amount) AS total FROM payment_facts GROUP BY ALL),
    r AS (SELECT inventory_id, inventory_version, count(*) AS n, sum(amount) AS total FROM rental_facts GROUP BY ALL)
    SELECT inventory_id, inventory_version, coalesce(p.n, 0) AS payment_rows, coalesce(r.n, 0) AS rental_rows,
           coalesce(p.total, 0)::DECIMAL(18,2) AS payment_amount, coalesce(r.total, 0)::DECIMAL(18,2) AS rental_amount,
           (payment_amount - rental_amount)::DECIMAL(18,2) AS difference
    FROM p FULL JOIN r USING (inventory_id, inventory_version) WHERE difference != 0"""
