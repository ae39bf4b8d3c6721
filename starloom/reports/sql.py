"""Reference DuckDB queries over the source tables, which the tests compare with the output of the exact reports."""

from starloom.plans.sql import (
    CALENDAR_DAYS_SQL,
    CALENDAR_RANGE_FILTER,
    WITH_POINT_IN_TIME_FACTS,
    WITH_VERSIONS,
)

_DISTINCT_RENTALS = "(SELECT DISTINCT * FROM rental)"
_CALENDAR_PAYMENTS = (
    f"(SELECT DISTINCT * FROM payment WHERE payment_date::DATE {CALENDAR_RANGE_FILTER})"
)


def _money_sql(expr: str) -> str:
    return f"coalesce({expr}, 0)::DECIMAL(18,2)"


CALENDAR_ROLLUP_SQL = f"""
    SELECT period, grain, count(*) AS payments, {_money_sql("sum(amount)")} AS revenue,
           {_money_sql("sum(amount) FILTER (amount < 0)")} AS refunds,
           {_money_sql("sum(amount) FILTER (isodow(t) > 5)")} AS weekend_revenue,
           count(DISTINCT customer_id) AS customers
    FROM (
        SELECT *, payment_date AS t, unnest(['month', 'quarter', 'year', 'all']) AS grain,
               unnest([strftime(t, '%Y-%m'), year(t) || '-Q' || quarter(t), year(t)::VARCHAR, 'all']) AS period
        FROM {_CALENDAR_PAYMENTS})
    GROUP BY period, grain"""

DAILY_TREND_SQL = f"""
    SELECT date_actual, revenue, {_money_sql("sum(revenue) OVER (ORDER BY date_actual ROWS 6 PRECEDING)")} AS revenue_7d,
           {_money_sql("sum(revenue) OVER (PARTITION BY year(date_actual) ORDER BY date_actual)")} AS revenue_ytd,
           lag(revenue, 364) OVER (ORDER BY date_actual) AS revenue_prior_year
    FROM (
        SELECT date_actual, {_money_sql("sum(amount)")} AS revenue
        FROM ({CALENDAR_DAYS_SQL}) LEFT JOIN {_CALENDAR_PAYMENTS} ON payment_date::DATE = date_actual
        GROUP BY date_actual)"""

CITY_RATING_CUBE_SQL = f"""{WITH_POINT_IN_TIME_FACTS}
    SELECT grain, if(grain LIKE 'city%', coalesce(p.city_name, 'unknown'), '*') AS city_name,
           if(grain LIKE '%rating', coalesce(p.rating, 'unknown'), '*') AS rating,
           count(*) AS payments, {_money_sql("sum(amount)")} AS revenue
    FROM (SELECT *, unnest(['city_rating', 'city', 'rating', 'all']) AS grain FROM described_payments) p
    GROUP BY 1, 2, 3"""

TOP_FILMS_SQL = f"""{WITH_POINT_IN_TIME_FACTS}
    SELECT month_start,
           (row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC, film_id))::INT AS film_rank,
           film_id, title, revenue, rentals
    FROM (
        SELECT date_trunc('month', payment_date)::DATE AS month_start, film_id, title,
               {_money_sql("sum(amount)")} AS revenue, count(DISTINCT rental_id) AS rentals
        FROM described_payments WHERE inventory_version IS NOT NULL GROUP BY 1, 2, 3)
    QUALIFY film_rank <= 10"""

STAFF_SCORECARD_SQL = f"""{WITH_POINT_IN_TIME_FACTS},
    events AS (
        SELECT staff_id, staff_version AS version_no, payment_date_fk AS day, amount FROM timely_payments
        UNION ALL SELECT staff_id, staff_version, rental_date_fk, NULL FROM timely_rentals)
    SELECT *, (rank() OVER (PARTITION BY month_start, city_name ORDER BY revenue DESC))::INT AS city_rank
    FROM (
        SELECT make_date(day // 10000, day // 100 % 100, 1) AS month_start, staff_id, city_name,
               count(*) - count(amount) AS rentals, count(amount) AS payments, {_money_sql("sum(amount)")} AS revenue
        FROM events JOIN staff_versions USING (staff_id, version_no) GROUP BY 1, 2, 3)"""

OVERLAPPING_RENTALS_SQL = f"""
    SELECT r.rental_id, inventory_id, r.rental_date, count(*) AS still_out
    FROM {_DISTINCT_RENTALS} r JOIN {_DISTINCT_RENTALS} e USING (inventory_id)
    WHERE (e.rental_date, e.rental_id) < (r.rental_date, r.rental_id)
      AND (e.return_date IS NULL OR e.return_date > r.rental_date)
    GROUP BY ALL"""

UTILIZATION_SQL = f"""
    WITH loans AS (
        SELECT inventory_id, greatest(rental_date, '2025-01-01') AS lo, least(return_date, '2026-01-01') AS hi
        FROM {_DISTINCT_RENTALS} WHERE lo < hi),
    stretches AS (
        SELECT inventory_id, sum(sum(step)) OVER w AS out, epoch_us(lead(t) OVER w) - epoch_us(t) AS micros,
               count(*) FILTER (step = 1) AS starts
        FROM (SELECT inventory_id, unnest([lo, hi]) AS t, unnest([1, -1]) AS step FROM loans)
        GROUP BY inventory_id, t WINDOW w AS (PARTITION BY inventory_id ORDER BY t))
    SELECT inventory_id, store_id, coalesce(sum(starts), 0)::BIGINT AS rentals,
           (coalesce(sum(micros) FILTER (out > 0), 0) // 1000000)::BIGINT AS seconds_on_loan,
           seconds_on_loan / 31536000 AS utilization
    FROM inventory LEFT JOIN stretches USING (inventory_id) WHERE deleted IS NULL GROUP BY inventory_id, store_id"""

ON_LOAN_DAILY_SQL = f"""
    WITH loans AS (
        SELECT rental_date::DATE AS lo, return_date::DATE AS hi, count(*) AS n
        FROM {_DISTINCT_RENTALS} WHERE return_date IS NULL OR return_date >= rental_date GROUP BY ALL)
    SELECT date_actual, (SELECT coalesce(sum(n), 0) FROM loans WHERE lo = date_actual)::BIGINT AS started,
           (SELECT coalesce(sum(n), 0) FROM loans WHERE hi = date_actual)::BIGINT AS returned,
           (SELECT coalesce(sum(n), 0) FROM loans
            WHERE lo <= date_actual AND coalesce(hi, 'infinity') > date_actual)::BIGINT AS on_loan
    FROM ({CALENDAR_DAYS_SQL})"""

LATE_RETURNS_SQL = f"""{WITH_POINT_IN_TIME_FACTS}
    SELECT film_id, count(*) AS returned, count(*) FILTER (days > rental_duration) AS late_returns,
           sum(greatest(days - rental_duration, 0))::BIGINT AS late_days, avg(days) AS mean_days,
           late_returns / returned AS late_share
    FROM (
        SELECT film_id, rental_duration, return_date::DATE - rental_date::DATE AS days
        FROM timely_rentals t JOIN rentals USING (rental_id)
        JOIN disc_versions d ON d.inventory_id = t.inventory_id AND version_no = inventory_version
        WHERE return_date_fk IS NOT NULL AND return_date >= rental_date)
    GROUP BY film_id"""

OPEN_RENTALS_SQL = f"""
    SELECT rental_id, customer_id, film_id, replacement_cost, rental_date::DATE + rental_duration AS due_date,
           if(due_date > '2026-01-01', 0, DATE '2026-01-01' - due_date)::INT AS days_overdue,
           (SELECT {_money_sql("sum(amount)")} FROM (SELECT DISTINCT * FROM payment) p
            WHERE p.rental_id = r.rental_id AND payment_date < '2026-01-01') AS paid
    FROM {_DISTINCT_RENTALS} r LEFT JOIN (inventory JOIN film USING (film_id)) USING (inventory_id)
    WHERE rental_date < '2026-01-01' AND coalesce(return_date >= '2026-01-01', true)"""

COHORT_RETENTION_SQL = f"""
    WITH counted AS (SELECT * FROM {_DISTINCT_RENTALS} WHERE rental_date::DATE {CALENDAR_RANGE_FILTER}),
    cohorts AS (
        SELECT customer_id, date_trunc('month', min(rental_date))::DATE AS cohort_month,
               count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM counted GROUP BY customer_id)
    SELECT cohort_month, date_diff('month', cohort_month, rental_date)::INT AS months_since, count(*) AS rentals,
           count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
    FROM counted JOIN cohorts USING (customer_id) GROUP BY cohort_month, months_since, cohort_size"""

MONTH_START_STOCK_SQL = f"""{WITH_VERSIONS}
    SELECT month_start, film_id, count(*) AS discs
    FROM (
        SELECT t::DATE AS month_start, inventory_id, arg_max(film_id, version_no) AS film_id
        FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) months(t)
        JOIN disc_versions ON effective_date_from <= t AND t < effective_date_to GROUP BY ALL)
    GROUP BY ALL"""

FILM_PAIRS_SQL = """
    WITH members AS (
        SELECT DISTINCT concat_ws('/', customer_id, staff_id, rental_date::DATE) AS basket, film_id
        FROM rental JOIN inventory USING (inventory_id)),
    counted AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS own FROM members)
    SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS baskets, a.own AS baskets_a, b.own AS baskets_b,
           count(*) * (SELECT count(DISTINCT basket) FROM members) / (a.own * b.own) AS lift
    FROM counted a JOIN counted b USING (basket) WHERE a.film_id < b.film_id
    GROUP BY a.film_id, b.film_id, a.own, b.own HAVING count(*) >= 3"""

TRANSFER_NETWORKS_SQL = """
    WITH RECURSIVE held AS (
        SELECT inventory_id, store_id FROM inventory_snapshots UNION SELECT inventory_id, store_id FROM inventory),
    links AS (SELECT DISTINCT a.store_id AS near, b.store_id AS far FROM held a JOIN held b USING (inventory_id)),
    reached(store_id, other) AS (
        SELECT store_id, store_id FROM (SELECT store_id FROM held UNION SELECT store_id FROM store)
        UNION
        SELECT store_id, far FROM reached JOIN links ON near = other)
    SELECT store_id, min(other) AS network_id, count(*) AS network_size FROM reached GROUP BY store_id"""

FEATURE_REVENUE_SQL = f"""{WITH_POINT_IN_TIME_FACTS},
    listed AS (SELECT DISTINCT film_id, unnest(special_features) AS feature FROM film),
    bridge AS (
        SELECT film_id, coalesce(feature, '(none)') AS feature, count(*) OVER (PARTITION BY film_id) AS features
        FROM film LEFT JOIN (FROM listed WHERE feature IS NOT NULL) USING (film_id))
    SELECT date_trunc('month', payment_date)::DATE AS month_start, feature, count(DISTINCT film_id) AS films,
           count(*) AS payments, {_money_sql("sum(amount)")} AS full_revenue,
           fsum(amount::DOUBLE / features) AS allocated_revenue
    FROM described_payments JOIN bridge USING (film_id) GROUP BY ALL"""

STOCKOUTS_SQL = """
    WITH stock AS (
        SELECT *, count(*) OVER (PARTITION BY store_id, film_id) AS copies FROM inventory WHERE deleted IS NULL),
    loans AS (
        SELECT DISTINCT store_id, film_id, copies, inventory_id, greatest(rental_date, '2025-01-01') AS begins,
               least(return_date, '2026-01-01') AS ends
        FROM rental JOIN stock USING (inventory_id) WHERE begins < ends),
    instants AS (SELECT DISTINCT store_id, film_id, copies, unnest([begins, ends]) AS t FROM loans),
    states AS (
        SELECT i.*, count(DISTINCT inventory_id) = i.copies AS ran_out
        FROM instants i
        LEFT JOIN loans l ON l.store_id = i.store_id AND l.film_id = i.film_id AND begins <= t AND t < ends
        GROUP BY i.store_id, i.film_id, i.copies, t),
    stretches AS (
        SELECT store_id, film_id, copies, min(t) AS began, epoch_us(max(next_t)) - epoch_us(min(t)) AS micros
        FROM (
            SELECT *, lead(t) OVER w AS next_t, count(*) FILTER (NOT ran_out) OVER w AS breaks
            FROM states WINDOW w AS (PARTITION BY store_id, film_id ORDER BY t))
        WHERE ran_out GROUP BY store_id, film_id, copies, breaks)
    SELECT store_id, film_id, copies, count(*) AS stockouts, (sum(micros) // 1000000)::BIGINT AS seconds_out,
           max(micros) // 1000000 AS longest_seconds, min(began) AS first_stockout
    FROM stretches GROUP BY ALL"""
