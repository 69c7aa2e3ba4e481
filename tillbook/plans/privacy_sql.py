"""Equivalent DuckDB query for the result of the job in ``privacy``."""

PERSONAL_DATA_PURGE = """
WITH expired AS (
    SELECT customer_id, true AS is_expired FROM sales_orders JOIN individuals USING (customer_id)
    GROUP BY customer_id
    QUALIFY max(max(order_ts::DATE)) OVER () - max(order_ts::DATE) >= 1095
), uses AS (
    SELECT 'contacts' AS table_name, contact_id AS record_id, customer_id FROM individuals
    UNION ALL SELECT 'addresses', address_id, customer_id FROM customer_addresses
), records AS (
    SELECT 'contacts' AS table_name, contact_id AS record_id,
           list_count([title, first_name, last_name, email_address, phone]) AS fields
    FROM contacts
    UNION ALL SELECT 'addresses', address_id, list_count([address_line1, address_line2, city]) FROM addresses
)
SELECT table_name, record_id, count(is_expired) > 0 AND count(is_expired) = count(customer_id) AS erased,
       if(erased, 0, fields) AS filled_fields
FROM records LEFT JOIN uses USING (table_name, record_id) LEFT JOIN expired USING (customer_id)
GROUP BY table_name, record_id, fields
"""
