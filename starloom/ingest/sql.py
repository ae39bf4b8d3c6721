"""DuckDB reference queries over ``export_lines``, which the tests compare with the output of the ingest jobs."""

# Each source table's columns in order, as name:kind. A numeric kind is a maximum string length; ? means nullable.
_TABLE_SCHEMAS = {
    "film": """film_id:id title:255 description:text? release_year:short? language_id:id rental_duration:short
        rental_rate:rate length:short? replacement_cost:money rating:10? last_update:time special_features:text?
        fulltext:text""",
    "inventory": "inventory_id:id film_id:id store_id:id last_update:time deleted:time?",
    "staff": "staff_id:id first_name:45 last_name:45 store_id:id deleted:time? last_update:time",
    "rental": "rental_id:id rental_date:time inventory_id:id customer_id:id return_date:time? staff_id:id",
    "payment": "payment_id:id customer_id:id staff_id:id rental_id:id amount:money payment_date:time",
    "address": "address_id:id address:50 district:20 city_id:id",
}
_SCHEMA_ROWS = ", ".join(
    f"('{table}', {columns.split()})" for table, columns in _TABLE_SCHEMAS.items()
)
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?"

VALIDATION_CTE = rf"""
    WITH shaped AS (
        SELECT *, string_split(raw_line, chr(9)) AS f
        FROM export_lines JOIN (VALUES {_SCHEMA_ROWS}) layouts(table_name, layout) USING (table_name)
        WHERE len(f) = len(layout)),
    cells AS (
        SELECT *, split_part(spec, ':', 1) AS column_name, rtrim(split_part(spec, ':', 2), '?') AS kind,
               try_cast(kind AS INT) AS max_length, length(rtrim(v, ' '))::INT AS actual_length,
               try_cast('0' || ltrim(split_part(v, '.', 1), '-0') || rpad(split_part(v, '.', 2), 3, '0') AS HUGEINT)
                   * if(v LIKE '-%', -1, 1) AS thousandths
        FROM (SELECT line_id, batch_id, table_name, unnest(layout) AS spec, unnest(f) AS v FROM shaped)),
    faults AS (
        SELECT *, CASE
            WHEN v = '\N' THEN if(spec LIKE '%?', NULL, 'missing')
            WHEN actual_length > max_length THEN 'too_long'
            WHEN kind IN ('id', 'short') AND NOT regexp_full_match(v, '-?\d+') THEN 'unreadable'
            WHEN kind IN ('rate', 'money') AND NOT regexp_full_match(v, '-?\d+(\.\d+)?') THEN 'unreadable'
            WHEN kind = 'id' AND try_cast(thousandths // 1000 AS BIGINT) IS NULL THEN 'out_of_range'
            WHEN kind = 'short' AND try_cast(thousandths // 1000 AS SMALLINT) IS NULL THEN 'out_of_range'
            WHEN kind = 'rate' AND coalesce(abs(thousandths) > 99994, true) THEN 'out_of_range'
            WHEN kind = 'money' AND coalesce(abs(thousandths) > 999994, true) THEN 'out_of_range'
            WHEN kind = 'time' AND (NOT regexp_full_match(v, '{_TIMESTAMP_PATTERN}') OR v LIKE '0000%'
                OR left(try_cast(v AS TIMESTAMP)::VARCHAR, 19) IS DISTINCT FROM left(v, 19)) THEN 'bad_time'
            END AS problem
        FROM cells WHERE problem IS NOT NULL)"""

MISSING_VALUES_SQL = f"""{VALIDATION_CTE}
    SELECT line_id, column_name, batch_id, table_name FROM faults WHERE problem = 'missing'"""

OVERLONG_TEXTS_SQL = f"""{VALIDATION_CTE}
    SELECT line_id, column_name, table_name, max_length, actual_length FROM faults WHERE problem = 'too_long'"""

INVALID_NUMBERS_SQL = f"""{VALIDATION_CTE}
    SELECT line_id, column_name, table_name, v AS raw_value, problem
    FROM faults WHERE problem IN ('unreadable', 'out_of_range')"""

CONFORMED_STAFF_SQL = f"""{VALIDATION_CTE}
    SELECT line_id, try_cast(f[1] AS BIGINT) AS staff_id, left(f[2], 45) AS first_name, left(f[3], 45) AS last_name,
           try_cast(f[4] AS BIGINT) AS store_id, try_cast(f[5] AS TIMESTAMP) AS deleted,
           try_cast(f[6] AS TIMESTAMP) AS last_update, '1900-01-01 00:00:00' AS effective_date_from,
           '9999-01-01 00:00:00' AS effective_date_to, true AS is_active
    FROM shaped ANTI JOIN faults USING (line_id) WHERE table_name = 'staff'"""

BATCH_STATUSES_SQL = f"""{VALIDATION_CTE}, sound AS (SELECT line_id FROM shaped ANTI JOIN faults USING (line_id))
    SELECT batch_id, count(*) AS line_count, count(bad_line) AS bad_lines, min(bad_line) AS first_bad_line,
           bad_lines = 0 AS accepted, if(accepted, line_count, 0) AS loaded_rows
    FROM (SELECT batch_id, if(line_id IN (FROM sound), NULL, line_id) AS bad_line FROM export_lines)
    GROUP BY batch_id"""
