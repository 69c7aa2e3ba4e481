"""DuckDB SQL equivalents of the reports in ``customer_reports``, using their default parameters."""

from tillbook.plans.customer_details_sql import (
    INDIVIDUAL_BUYERS,
    CUSTOMER_IDENTITY,
    HOME_ADDRESSES,
    IS_HIGH_VALUE,
    LATEST_ADDRESS_LINKS,
    LIFETIME_METRICS,
    ACTIVITY_STATUS,
    STREET_PARTS,
)

PROFILES = f"""
SELECT who.*, city, address_line1, address_line2, state, territory_name AS country,
       number_of_orders, total_amount, last_order_ts, as_of_ts, days_since_order
FROM ({CUSTOMER_IDENTITY}) who JOIN ({HOME_ADDRESSES}) USING (customer_id) JOIN ({INDIVIDUAL_BUYERS}) USING (customer_id)
"""

CUSTOMER_PROFILE = f"SELECT * EXCLUDE (as_of_ts, days_since_order) FROM ({PROFILES})"

CUSTOMER_OVERVIEW = f"""
SELECT * REPLACE (round(total_amount, 3) AS total_amount)
FROM ({CUSTOMER_PROFILE}) profile
ORDER BY round(profile.total_amount, 3) DESC NULLS LAST, customer_id
LIMIT 200
"""

LAPSED_CUSTOMERS = f"""
SELECT * REPLACE (round(total_amount, 3) AS total_amount)
FROM ({PROFILES}) profile
WHERE days_since_order >= 365
ORDER BY -profile.total_amount NULLS LAST, customer_id
LIMIT 200
"""

ALL_CUSTOMER_ACTIVITY = f"""
SELECT * REPLACE (round(total_amount, 3) AS total_amount), {ACTIVITY_STATUS} AS activity_status FROM ({PROFILES})
"""

CUSTOMER_ACTIVITY = f"{ALL_CUSTOMER_ACTIVITY} ORDER BY customer_id DESC LIMIT 500"

ACTIVE_REGIONAL_CUSTOMERS = f"""
SELECT customer_id, first_name, last_name, full_name, addressing_title, email_address, phone, account_number,
       customer_type, city, address_line1, {STREET_PARTS}, address_line2, state, country, number_of_orders,
       round(total_amount, 2) AS total_amount, last_order_ts, as_of_ts, days_since_order, 'ACTIVE' AS activity_status
FROM (SELECT * FROM ({PROFILES}) WHERE starts_with(country, 'North') AND {IS_HIGH_VALUE})
ORDER BY country, state NULLS FIRST, last_order_ts, customer_id
"""

ALL_INDIVIDUALS_OVERVIEW = f"""
SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       coalesce(nullif(rtrim(trim(title, ' '), '.'), '') || '.', 'Dear') || ' ' || last_name AS addressing_title,
       email_address, phone, account_number, customer_type, city, address_line1, address_line2,
       province_name AS state, territories.country_code AS country,
       coalesce(number_of_orders, 0) AS number_of_orders, round(total_amount, 3) AS total_amount, last_order_ts
FROM (SELECT customer_id FROM individuals UNION SELECT customer_id FROM customers WHERE customer_type = 'I')
LEFT JOIN individuals USING (customer_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN contacts USING (contact_id)
LEFT JOIN ({LIFETIME_METRICS}) USING (customer_id)
LEFT JOIN ({LATEST_ADDRESS_LINKS}) USING (customer_id)
LEFT JOIN addresses USING (address_id)
LEFT JOIN provinces USING (province_id)
LEFT JOIN territories USING (territory_id)
"""

NORTH_AMERICA_ACTIVE_CUSTOMERS = f"""
SELECT customer_id, first_name, last_name, email_address, phone, city, state, territory_country_code AS country_code,
       number_of_orders, round(spend.total_amount, 2) AS total_amount, last_order_ts, as_of_ts,
       date_diff('day', last_order_ts::DATE, as_of_ts::DATE) AS days_since_order
FROM (SELECT *, (SELECT max(order_ts) FROM sales_orders) AS as_of_ts FROM ({LIFETIME_METRICS})) spend
JOIN individuals USING (customer_id)
JOIN ({HOME_ADDRESSES}) USING (customer_id)
LEFT JOIN contacts USING (contact_id)
WHERE territory_country_code IN ('US', 'CA', 'MX')
  AND days_since_order < 365
  AND (spend.total_amount >= 2500 OR number_of_orders >= 5)
"""
