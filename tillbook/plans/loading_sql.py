"""DuckDB SQL equivalents of the results returned by the jobs in ``loading``."""

from tillbook.sources.schemas import SNAPSHOT_TABLES

VALIDATED_LINES = r"""
SELECT *,
       CASE WHEN len(f) <> 6 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '\d{1,18}') THEN 'order_id'
            WHEN NOT regexp_full_match(f[2], '\d{0,18}') THEN 'customer_id'
            WHEN NOT regexp_full_match(f[3], '\d{0,18}') THEN 'salesperson_id'
            WHEN NOT regexp_full_match(f[4], '\d{0,18}') THEN 'territory_id'
            WHEN f[5] <> coalesce(strftime(try_cast(f[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), '')
              OR f[5] LIKE '0000%' OR len(f[5]) NOT IN (0, 19) THEN 'order_ts'
            WHEN NOT regexp_full_match(f[6], '(-?\d{1,15}(\.\d{1,4})?)?') THEN 'total_due'
       END AS reason
FROM (SELECT *, [trim(field, ' ') FOR field IN string_split(raw_line, ',')] AS f FROM order_export)
WHERE trim(raw_line, ' ') <> '' AND raw_line <> 'order_id,customer_id,salesperson_id,territory_id,order_ts,total_due'
"""

ORDER_EXPORT_REJECTS = f"SELECT line_id, file_name, raw_line, reason FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL"

ORDER_EXPORT_LOAD = f"""
SELECT try_cast(f[1] AS BIGINT) AS order_id, try_cast(f[2] AS BIGINT) AS customer_id,
       try_cast(f[3] AS BIGINT) AS salesperson_id, try_cast(f[4] AS BIGINT) AS territory_id,
       try_cast(f[5] AS TIMESTAMP) AS order_ts, try_cast(f[6] AS DECIMAL(19, 4)) AS total_due
FROM ({VALIDATED_LINES})
WHERE reason IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id)
"""

ORDERS_BY_MONTH_WRITE = """
SELECT date_trunc('month', order_ts)::DATE AS order_month, count(*) AS number_of_orders,
       min(order_id) AS first_order_id, max(order_id) AS last_order_id, sum(total_due) AS total_amount
FROM sales_orders
GROUP BY ALL
"""

CATALOG_DATASET_LOAD = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
           count(DISTINCT {spec.columns[0]}) AS distinct_keys, count(*) - count({spec.columns[0]}) AS null_keys
    FROM {table}
    """ for table, spec in SNAPSHOT_TABLES.items())
