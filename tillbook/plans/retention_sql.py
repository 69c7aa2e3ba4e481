"""Equivalent DuckDB queries for the reports in ``retention``, using their default parameters."""

INDIVIDUAL_ORDERS = """
SELECT *, order_ts::DATE AS order_date
FROM sales_orders SEMI JOIN individuals USING (customer_id)
WHERE order_ts IS NOT NULL
"""

MONTHLY_ACTIVE_BASE = f"""
WITH used AS ({INDIVIDUAL_ORDERS}),
calendar AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(order_ts)), max(order_ts), INTERVAL 1 MONTH)))
               AS month_end
    FROM used
), states AS (
    SELECT month_end, customer_id, month_end - max(order_date) < 365 AS active
    FROM calendar JOIN used ON order_date <= month_end
    GROUP BY month_end, customer_id
)
SELECT month_end,
       count(*) FILTER (active) AS active_customers,
       count(*) FILTER (NOT active) AS inactive_customers,
       count(*) FILTER (was_active IS NULL) AS new_customers,
       count(*) FILTER (was_active AND NOT active) AS newly_lapsed,
       count(*) FILTER (active AND NOT was_active) AS won_back
FROM (SELECT *, lag(active) OVER (PARTITION BY customer_id ORDER BY month_end) AS was_active FROM states)
GROUP BY month_end
"""

CUSTOMER_ACTIVITY_SPELLS = f"""
WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS gap
    FROM ({INDIVIDUAL_ORDERS})
), numbered AS (
    SELECT *,
           count(*) FILTER (gap IS NULL OR gap >= 365) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id)
               AS spell_no
    FROM gaps
)
SELECT customer_id, spell_no, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
       count(*) AS number_of_orders, sum(total_due) AS total_amount,
       min(order_date) - lag(max(order_date)) OVER (PARTITION BY customer_id ORDER BY spell_no) AS days_away
FROM numbered
GROUP BY customer_id, spell_no
"""

COHORT_RETENTION = f"""
WITH used AS (
    SELECT *, date_trunc('month', min(order_ts) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM ({INDIVIDUAL_ORDERS})
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM used GROUP BY ALL
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, date_trunc('month', order_date)) AS months_since,
           count(DISTINCT customer_id) AS buyers, coalesce(sum(total_due), 0) AS total_amount
    FROM used
    GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, buyers, buyers / cohort_size AS retention, total_amount,
       sum(total_amount) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_amount
FROM cells JOIN sizes USING (cohort_month)
"""

REORDER_INTERVALS = """
WITH gaps AS (
    SELECT year(order_date) AS order_year, customer_id IN (SELECT customer_id FROM individuals) AS is_individual,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_ts::DATE AS order_date FROM sales_orders)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT order_year, is_individual, count(*) AS number_of_gaps, avg(gap) AS mean_days,
       list(gap ORDER BY gap)[(50 * count(*) + 99) // 100] AS median_days,
       list(gap ORDER BY gap)[(90 * count(*) + 99) // 100] AS p90_days,
       list(gap ORDER BY gap)[(99 * count(*) + 99) // 100] AS p99_days,
       count(*) FILTER (gap >= 365) / count(*) AS lapse_share
FROM gaps
WHERE gap IS NOT NULL
GROUP BY order_year, is_individual
"""
