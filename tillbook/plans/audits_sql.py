"""DuckDB reference queries for the reports in ``audits``, using their default parameters."""

from tillbook.plans.audits import LINKS
from tillbook.plans.customer_details_sql import (
    HOME_ADDRESSES,
    LATEST_ADDRESS_LINKS,
    LIFETIME_METRICS,
)
from tillbook.sources.schemas import SNAPSHOT_TABLES

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           if(typeof(min({column})) = 'VARCHAR', count(*) FILTER (trim({column}::VARCHAR, ' ') = ''), NULL)
               AS blank_count,
           if(typeof(min({column})) = 'VARCHAR', max(length({column}::VARCHAR)), NULL) AS max_length
    FROM {table}
    """ for table, spec in SNAPSHOT_TABLES.items() for column in spec.columns)

REFERENCE_AUDIT = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, count(*) AS row_count,
           count(*) - count(child.{column}) AS null_rows,
           count(child.{column}) - count(parent.{column}) AS orphan_rows,
           count(parent.{column}) AS matched_rows,
           count(DISTINCT child.{column}) - count(DISTINCT parent.{column}) AS orphan_ids
    FROM {child} child LEFT JOIN {parent} parent ON child.{column} = parent.{column}
    """ for child, column, parent in LINKS)

EXCLUDED_INDIVIDUALS = f"""
SELECT customer_id,
       CASE WHEN latest.address_id IS NULL THEN 'no_link'
            WHEN addresses.address_id IS NULL THEN 'no_address'
            WHEN provinces.province_id IS NULL THEN 'no_province'
            WHEN territories.territory_id IS NULL THEN 'no_territory'
            ELSE 'no_orders'
       END AS reason,
       latest.address_id AS latest_address_id, coalesce(spend.number_of_orders, 0) AS number_of_orders, total_amount
FROM individuals
LEFT JOIN ({LIFETIME_METRICS}) spend USING (customer_id)
LEFT JOIN ({LATEST_ADDRESS_LINKS}) latest USING (customer_id)
LEFT JOIN addresses USING (address_id)
LEFT JOIN provinces USING (province_id)
LEFT JOIN territories USING (territory_id)
WHERE territories.territory_id IS NULL OR spend.number_of_orders IS NULL
"""

REVENUE_RECONCILIATION = f"""
SELECT order_month, buyer_class, in_monthly_sales, count(*) AS number_of_orders, sum(total_due) AS total_amount
FROM (
    SELECT date_trunc('month', order_ts)::DATE AS order_month, total_due,
           CASE WHEN customer_id IS NULL THEN 'no_customer'
                WHEN customer_id NOT IN (SELECT customer_id FROM individuals) THEN 'not_individual'
                WHEN customer_id IN (SELECT customer_id FROM ({HOME_ADDRESSES})) THEN 'reported_individual'
                ELSE 'unresolved_individual'
           END AS buyer_class,
           coalesce(territory_id IN (SELECT territory_id FROM territories), false) AS in_monthly_sales
    FROM sales_orders
)
GROUP BY ALL
"""

TERRITORY_ROUTE_MATRIX = f"""
SELECT *, number_of_orders / sum(number_of_orders) OVER (PARTITION BY booked_territory_id) AS share_of_booked
FROM (
    SELECT territories.territory_id AS booked_territory_id, home.territory_id AS home_territory_id,
           count(*) AS number_of_orders, count(DISTINCT customer_id) AS number_of_customers,
           sum(total_due) AS total_amount
    FROM sales_orders LEFT JOIN territories USING (territory_id) LEFT JOIN ({HOME_ADDRESSES}) home USING (customer_id)
    GROUP BY ALL
)
"""

DOUBLE_ENTERED_ORDERS = """
SELECT order_id, previous_order_id, customer_id, order_ts, total_due, gap // 1000000 AS gap_seconds
FROM (
    SELECT *, lag(order_id) OVER alike AS previous_order_id,
           epoch_us(order_ts) - epoch_us(lag(order_ts) OVER alike) AS gap
    FROM sales_orders
    WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL AND total_due IS NOT NULL
    WINDOW alike AS (PARTITION BY customer_id, total_due ORDER BY order_ts, order_id)
)
WHERE gap <= 600 * 1000000
"""

UNUSUAL_ORDERS = """
SELECT order_id, customer_id, territory_id, order_ts, total_due, p95_amount, group_orders
FROM sales_orders
JOIN (
    SELECT territory_id, count(*) AS group_orders,
           list_sort(list(abs(total_due)))[(95 * count(*) + 99) // 100] AS p95_amount
    FROM sales_orders
    WHERE total_due IS NOT NULL
    GROUP BY territory_id
) USING (territory_id)
WHERE abs(total_due) > 10 * p95_amount
"""
