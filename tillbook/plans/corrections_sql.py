"""DuckDB reference queries for the jobs in ``corrections``, each written as a full rebuild."""

from tillbook.plans.customer_details_sql import (
    INDIVIDUAL_BUYERS,
    LIFETIME_METRICS,
    ACTIVITY_STATUS,
)
from tillbook.plans.sales_reports_sql import MONTHLY_SALES

ORDER_EVENTS = "SELECT DISTINCT * FROM order_changes UNION ALL BY NAME SELECT *, 'S' AS change_type FROM sales_orders"

ORDER_CHANGES_MERGE = f"""
SELECT order_id, customer_id, salesperson_id, territory_id, order_ts, total_due
FROM ({ORDER_EVENTS})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC NULLS LAST) = 1 AND change_type <> 'D'
"""


def on_corrected_orders(query: str) -> str:
    """Wrap ``query`` so that ``sales_orders`` refers to the orders with all changes applied."""
    return f"WITH corrected AS ({ORDER_CHANGES_MERGE}) FROM (WITH sales_orders AS (FROM corrected) FROM ({query}))"


ORDER_VERSION_HISTORY = f"""
SELECT order_id, count(*) FILTER (change_type <> 'D') OVER story AS version_no, change_id,
       customer_id, salesperson_id, territory_id, order_ts, total_due,
       changed_ts AS valid_from, lead(changed_ts) OVER story AS valid_to,
       lead(change_id) OVER story IS NULL AS is_current
FROM ({ORDER_EVENTS})
WINDOW story AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
QUALIFY change_type <> 'D'
"""

MONTHLY_SALES_REFRESH = f"""
SELECT restated.*, original.total_with_tax AS previous_total_with_tax
FROM ({on_corrected_orders(MONTHLY_SALES)}) restated
LEFT JOIN ({MONTHLY_SALES}) original
  ON restated.order_month IS NOT DISTINCT FROM original.order_month
 AND restated.country_code IS NOT DISTINCT FROM original.country_code
 AND restated.region IS NOT DISTINCT FROM original.region
"""

LIFETIME_METRICS_REFRESH = on_corrected_orders(LIFETIME_METRICS)

BUYER_STATES = f"SELECT customer_id, last_order_ts, {ACTIVITY_STATUS} AS status FROM ({INDIVIDUAL_BUYERS})"

ACTIVITY_STATUS_CHANGES = f"""
SELECT customer_id,
       coalesce(original.status, 'NO_ORDERS') AS status_before, coalesce(restated.status, 'NO_ORDERS') AS status_after,
       original.last_order_ts AS last_order_ts_before, restated.last_order_ts AS last_order_ts_after
FROM ({BUYER_STATES}) original FULL JOIN ({on_corrected_orders(BUYER_STATES)}) restated USING (customer_id)
WHERE status_before <> status_after
"""

CHANGE_FEED_DELAY_AUDIT = """
SELECT received_ts::DATE AS received_date, count(*) AS deliveries, count(DISTINCT change_id) AS number_of_changes,
       count(DISTINCT change_id) FILTER (received_ts > changed_ts + INTERVAL 24 HOUR) AS late_changes,
       count(DISTINCT change_id) FILTER (overtaken) AS overtaken_changes,
       floor(max(epoch_us(received_ts) - epoch_us(changed_ts)) * 0.000001)::BIGINT AS max_delay_seconds
FROM (
    SELECT *, EXISTS (
        FROM order_changes later
        WHERE later.order_id = own.order_id AND later.change_id > own.change_id AND later.received_ts < own.received_ts
    ) AS overtaken
    FROM order_changes own
)
GROUP BY ALL
"""
