"""DuckDB SQL equivalent of the sales mart's totals per dimension member."""

SALES_MART_BUILD = """
WITH held AS (
    SELECT unnest(['customer', 'territory', 'salesperson', 'date']) AS dimension, total_due,
        unnest([customer_id, territory_id, salesperson_id, strftime(order_ts, '%Y%m%d')::BIGINT]) AS source_id
    FROM sales_orders
), days AS (
    SELECT unnest(generate_series(min(order_ts)::DATE, max(order_ts)::DATE, INTERVAL 1 DAY)) AS day FROM sales_orders
), mentions AS (
    SELECT dimension, source_id, false AS is_listed, NULL::VARCHAR AS label, 1 AS orders, total_due FROM held
    UNION ALL SELECT 'customer', customer_id, true, account_number, 0, NULL FROM customers
    UNION ALL SELECT 'customer', customer_id, true, NULL, 0, NULL FROM individuals
    UNION ALL SELECT 'territory', territory_id, true, territory_name, 0, NULL FROM territories
    UNION ALL SELECT 'date', strftime(day, '%Y%m%d')::BIGINT, true, NULL, 0, NULL FROM days
    UNION ALL SELECT unnest(['customer', 'territory', 'salesperson', 'date']), NULL, false, NULL, 0, NULL
)
SELECT dimension, source_id, coalesce(source_id, -9000000000000000001) AS member_key,
    CASE WHEN source_id IS NULL THEN 'missing' WHEN bool_or(is_listed) THEN 'listed' ELSE 'inferred' END AS origin,
    max(label) AS label, sum(orders)::BIGINT AS number_of_orders, sum(total_due)::DECIMAL(38, 4) AS total_amount
FROM mentions
GROUP BY dimension, source_id
"""
