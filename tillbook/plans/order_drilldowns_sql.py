"""Equivalent DuckDB queries for the tables in ``order_drilldowns``."""

from tillbook.plans.customer_details_sql import LIFETIME_METRICS
from tillbook.plans.sales_reports_sql import ORDERS_WITH_TERRITORY, MONTHLY_SALES

CATALOG_ORDERS = "SELECT * FROM sales_orders"

ORDER_DATES = (
    "SELECT order_id, order_ts, order_ts::DATE AS order_date FROM sales_orders"
)

ORDERS_WITH_MONTH = (
    "SELECT *, date_trunc('month', order_ts)::DATE AS order_month FROM sales_orders"
)

ORDER_MONTHS = f"SELECT order_id, order_ts, order_month FROM ({ORDERS_WITH_MONTH})"

ORDER_REGIONS = f"SELECT order_id, territory_id, country_code, region FROM ({ORDERS_WITH_TERRITORY})"

INDIVIDUAL_ORDERS = "SELECT * FROM sales_orders WHERE customer_id IN (SELECT customer_id FROM individuals)"

ORDERS_WITH_BUYER_FIGURES = """
SELECT order_id, customer_id, count(*) OVER buyer AS number_of_orders, sum(total_due) OVER buyer AS total_amount,
       max(order_ts) OVER buyer AS last_order_ts
FROM sales_orders
WHERE customer_id IS NOT NULL
WINDOW buyer AS (PARTITION BY customer_id)
"""

ORDERS_WITH_AS_OF_TIME = (
    "SELECT order_id, order_ts, max(order_ts) OVER () AS as_of_ts FROM sales_orders"
)

ORDER_AGES = f"SELECT order_id, as_of_ts::DATE - order_ts::DATE AS age_days FROM ({ORDERS_WITH_AS_OF_TIME})"

BUYER_ORDER_COUNTS = """
SELECT customer_id, count(*) AS number_of_orders, count(order_ts) AS dated_orders, count(total_due) AS priced_orders
FROM sales_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

BUYER_EXTREMES = """
SELECT customer_id, max(order_id) AS last_order_id, max(order_ts) AS last_order_ts, max(total_due) AS largest_total
FROM sales_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

BUYER_RATIOS = f"""
SELECT customer_id, number_of_orders - 1 AS repeat_orders, total_amount / number_of_orders AS spend_per_order
FROM ({LIFETIME_METRICS})
"""

TERRITORY_REACH = """
SELECT territory_id, count(DISTINCT customer_id) AS number_of_customers,
       count(DISTINCT salesperson_id) AS number_of_salespeople
FROM sales_orders
GROUP BY territory_id
"""

# Spark rounds the mean of these decimal amounts to eight places; DuckDB needs integer arithmetic to round the same way.
MEAN_AMOUNT = """
(sign(sum(amount)) * (((abs(sum(amount)) * 200000000)::HUGEINT + count(amount)) // (2 * count(amount)))) / 1e8
"""

TERRITORY_ORDER_VALUES = f"""
SELECT territory_id, {MEAN_AMOUNT} AS mean_total
FROM (SELECT territory_id, total_due AS amount FROM sales_orders)
GROUP BY territory_id
"""

TERRITORY_PEAK_ORDERS = f"""
SELECT territory_id, {MEAN_AMOUNT} AS mean_largest_total
FROM (
    SELECT territory_id, max(total_due) AS amount FROM sales_orders
    WHERE customer_id IS NOT NULL
    GROUP BY territory_id, customer_id
)
GROUP BY territory_id
"""

MONTHLY_ORDER_COUNTS = (
    f"SELECT order_month, country_code, region, number_of_orders FROM ({MONTHLY_SALES})"
)

UNROUNDED_MONTH_STANDINGS = f"""
SELECT *, sum(revenue) OVER (PARTITION BY region ORDER BY order_month NULLS FIRST) AS cumulative_sum,
       rank() OVER (PARTITION BY country_code ORDER BY revenue DESC NULLS LAST) AS sales_rank
FROM (SELECT order_month, country_code, region, sum(total_due) AS revenue FROM ({ORDERS_WITH_TERRITORY}) GROUP BY ALL)
"""

UNROUNDED_RUNNING_REVENUE = (
    f"SELECT * EXCLUDE (sales_rank) FROM ({UNROUNDED_MONTH_STANDINGS})"
)

UNROUNDED_MONTH_RANKS = (
    f"SELECT * EXCLUDE (cumulative_sum) FROM ({UNROUNDED_MONTH_STANDINGS})"
)
