"""DuckDB SQL equivalents of the reports in ``sales_trends``, using their default parameters."""

from tillbook.plans.customer_details_sql import LATEST_ADDRESS_LINKS
from tillbook.plans.sales_reports_sql import (
    ORDERS_WITH_TERRITORY,
    PROVINCE_TAX_RATES,
    SALES_METRICS,
)

SALES_ROLLUP = f"""
SELECT CASE grouping(order_month, country_code, region)
           WHEN 0 THEN 'month_region' WHEN 1 THEN 'month_country' WHEN 3 THEN 'month'
           WHEN 4 THEN 'region' WHEN 5 THEN 'country' ELSE 'total'
       END AS grain,
       order_month, country_code, region, {SALES_METRICS}
FROM ({ORDERS_WITH_TERRITORY})
GROUP BY ROLLUP (order_month), ROLLUP (country_code, region)
"""

MONTHLY_SALES_GROWTH = f"""
WITH dated AS (
    SELECT *, max(order_month) OVER () AS final_month FROM ({ORDERS_WITH_TERRITORY}) WHERE order_ts IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(order_month), max(final_month), INTERVAL 1 MONTH))::DATE AS order_month,
           country_code, region
    FROM dated
    GROUP BY country_code, region
), series AS (
    SELECT order_month, country_code, region, round(coalesce(sum(total_due), 0), 2) AS total_with_tax
    FROM (FROM calendar UNION ALL BY NAME FROM dated)
    GROUP BY ALL
)
SELECT *,
       (total_with_tax - lag(total_with_tax) OVER w) / nullif(abs(lag(total_with_tax) OVER w), 0) AS month_growth,
       (total_with_tax - lag(total_with_tax, 12) OVER w) / nullif(abs(lag(total_with_tax, 12) OVER w), 0)
           AS year_growth,
       sum(total_with_tax) OVER (PARTITION BY country_code, region, year(order_month) ORDER BY order_month)
           AS year_to_date
FROM series
WINDOW w AS (PARTITION BY country_code, region ORDER BY order_month)
"""

MONTHLY_NEW_AND_RETURNING = f"""
SELECT order_month, country_code, region,
       count(DISTINCT customer_id) FILTER (order_month = first_month) AS new_customers,
       count(DISTINCT customer_id) FILTER (order_month > first_month) AS returning_customers,
       coalesce(sum(total_due) FILTER (order_month = first_month), 0) AS new_amount,
       coalesce(sum(total_due) FILTER (order_month > first_month), 0) AS returning_amount
FROM ({ORDERS_WITH_TERRITORY})
JOIN (
    SELECT customer_id, date_trunc('month', min(order_ts))::DATE AS first_month FROM sales_orders GROUP BY customer_id
) USING (customer_id)
WHERE order_ts IS NOT NULL
GROUP BY ALL
"""

TRAILING_YEAR_CUSTOMERS = f"""
WITH visits AS (
    SELECT DISTINCT order_month, country_code, region, customer_id
    FROM ({ORDERS_WITH_TERRITORY})
    WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
)
SELECT m.order_month, m.country_code, m.region,
       count(DISTINCT customer_id) FILTER (v.order_month = m.order_month) AS month_customers,
       count(DISTINCT customer_id) FILTER (date_diff('month', v.order_month, m.order_month) < 12) AS trailing_customers,
       count(DISTINCT customer_id) AS customers_to_date
FROM (SELECT DISTINCT order_month, country_code, region FROM visits) m
JOIN visits v
  ON v.country_code IS NOT DISTINCT FROM m.country_code
 AND v.region IS NOT DISTINCT FROM m.region
 AND v.order_month <= m.order_month
GROUP BY ALL
"""

SALESPERSON_MONTHLY_RANK = f"""
SELECT *,
       rank() OVER (PARTITION BY order_month, country_code ORDER BY total_with_tax DESC NULLS LAST) AS sales_rank,
       sum(total_with_tax) OVER (PARTITION BY salesperson_id, country_code ORDER BY order_month) AS cumulative_sum
FROM (
    SELECT order_month, country_code, salesperson_id, count(*) AS number_of_orders,
           count(DISTINCT customer_id) AS number_of_customers, round(sum(total_due), 2) AS total_with_tax
    FROM ({ORDERS_WITH_TERRITORY})
    WHERE salesperson_id IS NOT NULL AND order_ts IS NOT NULL
    GROUP BY ALL
)
"""

YEARLY_SALES_BY_QUARTER = f"""
SELECT *, year_total / nullif(sum(year_total) OVER (PARTITION BY order_year, country_code), 0) AS share_of_country
FROM (
    SELECT order_year, country_code, region,
           round(sum(total_due) FILTER (quarter(order_ts) = 1), 2) AS q1_total,
           round(sum(total_due) FILTER (quarter(order_ts) = 2), 2) AS q2_total,
           round(sum(total_due) FILTER (quarter(order_ts) = 3), 2) AS q3_total,
           round(sum(total_due) FILTER (quarter(order_ts) = 4), 2) AS q4_total,
           round(sum(total_due), 2) AS year_total
    FROM ({ORDERS_WITH_TERRITORY})
    WHERE order_ts IS NOT NULL
    GROUP BY ALL
)
"""

PROVINCE_TAX_ESTIMATE = f"""
SELECT *, total_amount::DOUBLE * tax_rate / nullif(100 + tax_rate, 0) AS estimated_tax
FROM (
    SELECT province_id, year(order_ts) AS order_year, province_name AS state, country_code, tax_rate,
           count(*) AS number_of_orders, sum(total_due) AS total_amount
    FROM sales_orders
    JOIN ({LATEST_ADDRESS_LINKS}) USING (customer_id)
    JOIN addresses USING (address_id)
    JOIN ({PROVINCE_TAX_RATES}) USING (province_id)
    GROUP BY ALL
)
"""
