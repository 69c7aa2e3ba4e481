"""DuckDB SQL equivalents of the reports in ``sales_reports``, using their default parameters."""

ORDERS_WITH_TERRITORY = """
SELECT sales_orders.*, date_trunc('month', order_ts)::DATE AS order_month, year(order_ts) AS order_year,
       country_code, territory_name AS region
FROM sales_orders JOIN territories USING (territory_id)
"""

SALES_METRICS = """
count(*) AS number_of_orders,
count(DISTINCT customer_id) AS number_of_customers,
count(DISTINCT salesperson_id) AS number_of_salespeople,
round(sum(total_due), 2) AS total_with_tax
"""

RANK_IN_COUNTRY = (
    "rank() OVER (PARTITION BY country_code ORDER BY total_with_tax DESC NULLS LAST)"
)

CUMULATIVE_SUM_BY_REGION_NAME = (
    "sum(total_with_tax) OVER (PARTITION BY region ORDER BY order_month NULLS FIRST)"
)

MONTHLY_SALES = f"SELECT order_month, country_code, region, {SALES_METRICS} FROM ({ORDERS_WITH_TERRITORY}) GROUP BY ALL"

MONTHLY_SALES_CUMULATIVE = f"SELECT *, {CUMULATIVE_SUM_BY_REGION_NAME} AS cumulative_sum FROM ({MONTHLY_SALES})"

MONTHLY_SALES_RANKED = f"""
SELECT *, {RANK_IN_COUNTRY} AS sales_rank, {CUMULATIVE_SUM_BY_REGION_NAME} AS cumulative_sum
FROM ({MONTHLY_SALES})
ORDER BY sales_rank, country_code NULLS FIRST, region NULLS FIRST, order_month NULLS FIRST
"""

MONTHLY_SALES_RANKED_PER_REGION = f"""
SELECT *,
       rank() OVER (PARTITION BY country_code, region ORDER BY total_with_tax DESC NULLS LAST) AS sales_rank,
       sum(total_with_tax) OVER (PARTITION BY country_code, region ORDER BY order_month NULLS FIRST) AS cumulative_sum
FROM ({MONTHLY_SALES})
"""

PROVINCE_TAX_RATES = """
SELECT *, (SELECT max(tax_rate) FROM tax_rates WHERE tax_rates.province_id = provinces.province_id) AS tax_rate
FROM provinces
"""

# DuckDB divides decimals as doubles, so both quotients are rounded using integer arithmetic.
COUNTRY_TAX_PROFILE = f"""
SELECT country_code, size AS province_count, taxed AS taxed_provinces,
       (sign(units) * ((abs(units) + 500 * taxed) // nullif(1000 * taxed, 0)) * 0.1)::DECIMAL(10, 1) AS mean_tax_rate,
       ((200 * taxed + size) // (2 * size) * 0.01)::DECIMAL(3, 2) AS tax_coverage
FROM (
    SELECT country_code, count(*) AS size, count(tax_rate) AS taxed, (sum(tax_rate) * 10000)::BIGINT AS units
    FROM ({PROVINCE_TAX_RATES})
    GROUP BY country_code
)
"""

MONTHLY_SALES_WITH_TAX = f"""
SELECT months.*, {RANK_IN_COUNTRY} AS country_sales_rank, {CUMULATIVE_SUM_BY_REGION_NAME} AS cumulative_sum,
       mean_tax_rate, tax_coverage
FROM ({MONTHLY_SALES}) months JOIN ({COUNTRY_TAX_PROFILE}) USING (country_code)
"""

COUNTRY_SALES_REPORT = f"{MONTHLY_SALES_WITH_TAX} WHERE country_code = 'US'"

SALES_BY_PERIOD = f"""
SELECT date_trunc('quarter', order_ts)::DATE AS quarter_start, country_code, region, {SALES_METRICS}
FROM ({ORDERS_WITH_TERRITORY})
GROUP BY ALL
"""

WEEKLY_SALES_BY_CUSTOMER_TYPE = f"""
SELECT date_trunc('week', order_ts)::DATE AS week_start, country_code, customer_type, {SALES_METRICS}
FROM ({ORDERS_WITH_TERRITORY}) LEFT JOIN customers USING (customer_id)
GROUP BY ALL
"""

DAILY_REVENUE_TO_DATE = f"""
SELECT *, sum(revenue) OVER (PARTITION BY country_code, region ORDER BY order_date NULLS FIRST) AS cumulative_sum
FROM (
    SELECT order_ts::DATE AS order_date, country_code, region, sum(total_due) AS revenue
    FROM ({ORDERS_WITH_TERRITORY})
    GROUP BY ALL
)
"""

YEARLY_REGION_RANKING = f"""
SELECT *, rank() OVER (PARTITION BY order_year ORDER BY revenue DESC NULLS LAST) AS sales_rank
FROM (SELECT order_year, country_code, region, sum(total_due) AS revenue FROM ({ORDERS_WITH_TERRITORY}) GROUP BY ALL)
"""
