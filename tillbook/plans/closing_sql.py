"""DuckDB reference queries for the jobs in ``closing``, computed by comparing or rebuilding full snapshots."""

from tillbook.plans.corrections_sql import ORDER_CHANGES_MERGE, ORDER_EVENTS
from tillbook.plans.loading_sql import ORDER_EXPORT_LOAD

ORDER_AMOUNT_COLUMNS = "order_id, date_trunc('month', order_ts)::DATE AS order_month, coalesce(total_due, 0) AS amount"

ORDER_BOOK_CLOSE = f"""
WITH sides AS (
    SELECT {ORDER_AMOUNT_COLUMNS}, false AS closes, false AS is_branch FROM sales_orders
    UNION ALL SELECT {ORDER_AMOUNT_COLUMNS}, true, false FROM ({ORDER_CHANGES_MERGE})
    UNION ALL SELECT {ORDER_AMOUNT_COLUMNS}, true, true FROM ({ORDER_EXPORT_LOAD}) ANTI JOIN ({ORDER_EVENTS}) USING (order_id)
), compared AS (
    SELECT own.*, other.amount AS other_amount,
           other.order_id IS NOT NULL AND own.order_month IS DISTINCT FROM other.order_month AS has_moved
    FROM sides own LEFT JOIN sides other ON own.order_id = other.order_id AND own.closes <> other.closes
)
SELECT order_month,
       count(*) FILTER (NOT closes) AS opening_orders,
       sum(if(NOT closes, amount, 0)) AS opening_amount,
       sum(if(is_branch, amount, 0)) AS branch_amount,
       sum(if(closes AND NOT is_branch AND other_amount IS NULL, amount, 0)) AS added_amount,
       sum(if(NOT closes AND other_amount IS NULL, amount, 0)) AS deleted_amount,
       sum(if(closes AND other_amount IS NOT NULL, amount - other_amount, 0)) AS corrected_amount,
       sum(if(closes AND has_moved, other_amount, 0)) AS moved_in_amount,
       sum(if(NOT closes AND has_moved, amount, 0)) AS moved_out_amount,
       count(*) FILTER (closes) AS closing_orders,
       sum(if(closes, amount, 0)) AS closing_amount
FROM compared
GROUP BY order_month
"""

SALES_REPORT_HISTORY = f"""
WITH states AS (
    SELECT day, lead(day) OVER days AS next_day, row_number() OVER days AS state
    FROM (SELECT received_ts::DATE AS day FROM order_changes UNION SELECT NULL)
    WINDOW days AS (ORDER BY day NULLS FIRST)
), known AS (
    SELECT * FROM states, ({ORDER_EVENTS})
    WHERE received_ts IS NULL OR received_ts::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY state, order_id ORDER BY change_id DESC NULLS LAST) = 1
        AND change_type <> 'D'
), reports AS (
    SELECT state, day, next_day, date_trunc('month', order_ts)::DATE AS order_month, country_code,
           territory_name AS region, count(*) AS number_of_orders, count(DISTINCT customer_id) AS number_of_customers,
           count(DISTINCT salesperson_id) AS number_of_salespeople,
           round(sum(total_due), 2)::DECIMAL(38, 2) AS total_with_tax
    FROM known JOIN territories USING (territory_id)
    GROUP BY ALL
), runs AS (
    SELECT *, state - row_number() OVER (
        PARTITION BY order_month, country_code, region,
            number_of_orders, number_of_customers, number_of_salespeople, total_with_tax
        ORDER BY state
    ) AS run
    FROM reports
)
SELECT * EXCLUDE (run) FROM (
    SELECT order_month, country_code, region, first(day ORDER BY state) AS known_from,
           last(next_day ORDER BY state) AS known_until,
           number_of_orders, number_of_customers, number_of_salespeople, total_with_tax, run
    FROM runs
    GROUP BY ALL
)
"""
