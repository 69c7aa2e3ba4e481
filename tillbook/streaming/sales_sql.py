"""DuckDB reference queries for the expected output of the ``sales`` jobs after all rows are processed."""

from tillbook.plans.corrections_sql import ORDER_CHANGES_MERGE
from tillbook.plans.sales_reports_sql import ORDERS_WITH_TERRITORY, MONTHLY_SALES

STREAM_MONTHLY_SALES = MONTHLY_SALES

STREAM_ROLLING_WEEK_SALES = f"""
SELECT window_start, window_start + 6 AS window_end, country_code,
       count(*) AS number_of_orders, round(sum(total_due), 2) AS total_with_tax
FROM (SELECT *, order_ts::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM ({ORDERS_WITH_TERRITORY}))
WHERE order_ts IS NOT NULL
GROUP BY ALL
"""

STREAM_CORRECTED_REVENUE = f"""
SELECT order_ts::DATE AS order_date, country_code, count(*) AS number_of_orders, sum(total_due) AS total_amount
FROM ({ORDER_CHANGES_MERGE}) JOIN territories USING (territory_id)
GROUP BY ALL
"""
