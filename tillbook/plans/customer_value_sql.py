"""DuckDB SQL equivalents of the reports in ``customer_value``, using their default parameters."""

from tillbook.plans.customer_details_sql import (
    INDIVIDUAL_BUYERS,
    HOME_ADDRESSES,
    IS_HIGH_VALUE,
    LIFETIME_METRICS,
)
from tillbook.plans.sales_reports_sql import ORDERS_WITH_TERRITORY

CUSTOMER_SPEND_RANK = f"""
SELECT customer_id, territory_id, total_amount,
       rank() OVER (ORDER BY total_amount DESC NULLS LAST) AS overall_rank,
       rank() OVER (PARTITION BY territory_id ORDER BY total_amount DESC NULLS LAST) AS territory_rank
FROM ({INDIVIDUAL_BUYERS}) JOIN ({HOME_ADDRESSES}) USING (customer_id)
"""

RFM_SCORES = f"""
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY days_since_order DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY number_of_orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS monetary_score
FROM (
    SELECT customer_id, days_since_order, number_of_orders, coalesce(total_amount, 0) AS total_amount
    FROM ({INDIVIDUAL_BUYERS})
    WHERE last_order_ts IS NOT NULL
)
"""

REVENUE_CONCENTRATION = f"""
SELECT customer_id, total_amount,
       row_number() OVER best_first AS spend_position,
       sum(total_amount) OVER best_first AS cumulative_amount,
       sum(total_amount) OVER best_first / sum(total_amount) OVER () AS cumulative_share,
       5 * (sum(total_amount) OVER best_first - total_amount) < 4 * sum(total_amount) OVER () AS is_core
FROM ({LIFETIME_METRICS})
WHERE total_amount > 0
WINDOW best_first AS (ORDER BY total_amount DESC, customer_id)
"""

TOP_CUSTOMERS_PER_REGION_YEAR = f"""
SELECT *, rank() OVER (PARTITION BY order_year, country_code, region ORDER BY total_amount DESC) AS sales_rank
FROM (
    SELECT order_year, country_code, region, customer_id, account_number, customer_type,
           count(*) AS number_of_orders, sum(total_due) AS total_amount
    FROM ({ORDERS_WITH_TERRITORY}) LEFT JOIN customers USING (customer_id)
    WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL AND total_due IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
"""

ACTIVITY_BY_GEOGRAPHY = f"""
SELECT province_id, state, territory_name AS country,
       count(*) AS number_of_customers,
       count(*) FILTER (days_since_order < 365 OR days_since_order IS NULL) AS active_customers,
       count(*) FILTER (days_since_order >= 365) AS inactive_customers,
       count(*) FILTER ({IS_HIGH_VALUE}) AS high_value_customers,
       coalesce(sum(buyers.total_amount), 0) AS total_amount,
       coalesce(sum(buyers.total_amount) FILTER (days_since_order >= 365), 0) AS inactive_amount
FROM ({INDIVIDUAL_BUYERS}) buyers JOIN ({HOME_ADDRESSES}) USING (customer_id)
GROUP BY ALL
"""
