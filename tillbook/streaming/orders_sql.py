"""DuckDB reference queries for the expected output of the ``orders`` jobs after all rows are processed."""

from tillbook.plans.customer_details_sql import LATEST_ADDRESS_LINKS

STREAM_ORDER_ENRICHMENT = f"""
SELECT order_id, customer_id, order_ts, total_due, customer_type, individuals.customer_id IS NOT NULL AS is_individual,
       territories.country_code, territory_name AS region, city AS home_city, province_name AS home_state
FROM sales_orders
LEFT JOIN territories USING (territory_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN individuals USING (customer_id)
LEFT JOIN ({LATEST_ADDRESS_LINKS}) USING (customer_id)
LEFT JOIN addresses USING (address_id)
LEFT JOIN provinces USING (province_id)
"""

STREAM_CHANGE_DEDUP = "SELECT DISTINCT ON (change_id) * FROM order_changes"
