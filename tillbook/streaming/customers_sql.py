"""DuckDB reference queries for the expected output of the ``customers`` jobs after all orders are processed."""

from tillbook.plans.customer_details_sql import INDIVIDUAL_BUYERS, ACTIVITY_STATUS
from tillbook.plans.retention_sql import INDIVIDUAL_ORDERS

STREAM_CUSTOMER_ACTIVITY = (
    f"SELECT *, {ACTIVITY_STATUS} AS activity_status FROM ({INDIVIDUAL_BUYERS})"
)

STREAM_LAPSE_ALERTS = f"""
SELECT customer_id, order_date AS last_order_date, order_date + 365 AS lapse_date,
       (sum(count(*)) OVER timeline)::BIGINT AS orders_so_far,
       coalesce(sum(sum(total_due)) OVER timeline, 0) AS amount_so_far,
       lead(order_date) OVER timeline AS returned_date
FROM ({INDIVIDUAL_ORDERS})
GROUP BY customer_id, order_date
WINDOW timeline AS (PARTITION BY customer_id ORDER BY order_date)
QUALIFY lapse_date <= coalesce(returned_date, max(order_date) OVER ())
"""

STREAM_VALUE_THRESHOLD_ALERTS = f"""
SELECT *, CASE WHEN order_no <= 5 THEN 'amount' WHEN running_amount < 2500 THEN 'orders' ELSE 'both' END AS reason
FROM (
    SELECT customer_id, order_id, order_ts, row_number() OVER timeline AS order_no,
           sum(coalesce(total_due, 0)) OVER timeline AS running_amount
    FROM ({INDIVIDUAL_ORDERS})
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY order_ts, order_id)
)
WHERE running_amount >= 2500 OR order_no > 5
QUALIFY order_no = min(order_no) OVER (PARTITION BY customer_id)
"""
