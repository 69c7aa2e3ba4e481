"""DuckDB reference queries for the tables in ``customer_details``, and subqueries shared with other queries."""

LIFETIME_METRICS = """
SELECT customer_id, count(*) AS number_of_orders, sum(total_due) AS total_amount, max(order_ts) AS last_order_ts
FROM sales_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

INDIVIDUAL_BUYERS = f"""
SELECT *, date_diff('day', last_order_ts::DATE, as_of_ts::DATE) AS days_since_order
FROM (
    SELECT *, max(last_order_ts) OVER () AS as_of_ts
    FROM ({LIFETIME_METRICS}) SEMI JOIN individuals USING (customer_id)
)
"""

ACTIVITY_STATUS = "CASE WHEN days_since_order >= 365 THEN 'INACTIVE' ELSE 'ACTIVE' END"

IS_HIGH_VALUE = (
    "days_since_order < 365 AND (total_amount >= 2500 OR number_of_orders >= 6)"
)

LATEST_ADDRESS_LINKS = "SELECT customer_id, max(address_id) AS address_id FROM customer_addresses GROUP BY customer_id"

RESOLVED_ADDRESSES = """
SELECT address_id, address_line1, address_line2, city, province_name AS state, territory_id, territory_name,
       provinces.country_code AS province_country_code, territories.country_code AS territory_country_code, province_id
FROM addresses JOIN provinces USING (province_id) JOIN territories USING (territory_id)
"""

HOME_ADDRESSES = f"SELECT * FROM ({LATEST_ADDRESS_LINKS}) JOIN ({RESOLVED_ADDRESSES}) USING (address_id) WHERE customer_id IS NOT NULL"

DISPLAY_NAMES = """
first_name || ' ' || last_name AS full_name,
if(title IS NULL, 'Dear ', title || '. ') || last_name AS addressing_title
"""

STREET_PARTS = """
if(contains(address_line1, ' '), split_part(address_line1, ' ', 1), NULL) AS street_number,
regexp_replace(address_line1, '^[^ ]* ', '') AS street_name
"""

CUSTOMER_IDENTITY = f"""
SELECT customer_id, first_name, last_name, {DISPLAY_NAMES}, email_address, phone, account_number, customer_type
FROM individuals LEFT JOIN customers USING (customer_id) LEFT JOIN contacts USING (contact_id)
"""

CONTACT_DISPLAY_NAMES = f"SELECT contact_id, {DISPLAY_NAMES} FROM contacts"

LATEST_ADDRESS = """
SELECT customer_id, max(address_id) AS latest_address_id, count(DISTINCT address_id) AS address_count
FROM individuals LEFT JOIN customer_addresses USING (customer_id)
GROUP BY customer_id
"""

ACCOUNT_ADDRESSES = (
    f"SELECT * FROM customers LEFT JOIN ({LATEST_ADDRESS_LINKS}) USING (customer_id)"
)

ADDRESS_GEOGRAPHY = f"SELECT * EXCLUDE (province_id) FROM ({RESOLVED_ADDRESSES})"

CUSTOMER_HOMES = f"SELECT customer_id, address_id, city, state, territory_name FROM ({HOME_ADDRESSES})"

SPLIT_STREET_ADDRESS = (
    f"SELECT address_id, address_line1, {STREET_PARTS} FROM addresses"
)

CUSTOMER_RECENCY = f"SELECT customer_id, last_order_ts, as_of_ts, days_since_order FROM ({INDIVIDUAL_BUYERS})"

BUYER_ACTIVITY = f"""
SELECT *, date_diff('day', last_order_ts::DATE, as_of_ts::DATE) AS days_since_order, {ACTIVITY_STATUS} AS activity_status
FROM (SELECT *, max(last_order_ts) OVER () AS as_of_ts FROM ({LIFETIME_METRICS}))
"""

HIGH_VALUE_INDIVIDUALS = f"""
SELECT customer_id, territory_name, number_of_orders, total_amount, last_order_ts, days_since_order
FROM ({INDIVIDUAL_BUYERS}) JOIN ({HOME_ADDRESSES}) USING (customer_id)
WHERE starts_with(territory_name, 'North') AND {IS_HIGH_VALUE}
"""
