"""DuckDB SQL equivalents of the tables in ``order_context``, using their default parameters."""

from tillbook.plans.customer_details_sql import INDIVIDUAL_BUYERS

ORDERS_WITH_CUSTOMER_TOTALS = f"""
SELECT order_id, customer_id, order_ts, total_due, number_of_orders, total_amount, last_order_ts, as_of_ts,
       total_due / nullif(total_amount, 0) AS share_of_customer
FROM sales_orders JOIN ({INDIVIDUAL_BUYERS}) USING (customer_id)
"""

ORDER_RUNNING_TOTAL = """
SELECT order_id, customer_id, territory_id, order_ts, total_due,
       if(customer_id IS NULL, NULL, sum(total_due) OVER (PARTITION BY customer_id ORDER BY order_ts NULLS FIRST))
           AS customer_running_total,
       if(territory_id IS NULL, NULL, sum(total_due) OVER (PARTITION BY territory_id ORDER BY order_ts NULLS FIRST))
           AS territory_running_total
FROM sales_orders
"""

ORDER_TRAILING_YEAR_TOTALS = """
SELECT *,
       CASE WHEN days_since_previous IS NULL THEN 'NEW' WHEN days_since_previous >= 365 THEN 'INACTIVE' ELSE 'ACTIVE'
       END AS buyer_status
FROM (
    SELECT order_id, customer_id, order_date,
           count(*) OVER past_year AS prior_orders,
           coalesce(sum(total_due) OVER past_year, 0) AS prior_amount,
           day_no - max(day_no) OVER past AS days_since_previous
    FROM (SELECT *, order_ts::DATE AS order_date, order_date - DATE '1970-01-01' AS day_no FROM sales_orders)
    WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
    WINDOW past_year AS (PARTITION BY customer_id ORDER BY day_no RANGE BETWEEN 364 PRECEDING AND 1 PRECEDING),
           past AS (PARTITION BY customer_id ORDER BY day_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
"""
