"""DuckDB SQL equivalents of the tables in ``customer_drilldowns``, using their default parameters."""

from tillbook.plans.customer_details_sql import (
    INDIVIDUAL_BUYERS,
    DISPLAY_NAMES,
    HOME_ADDRESSES,
    IS_HIGH_VALUE,
    LATEST_ADDRESS_LINKS,
    LIFETIME_METRICS,
    RESOLVED_ADDRESSES,
    SPLIT_STREET_ADDRESS,
)
from tillbook.plans.sales_reports_sql import PROVINCE_TAX_RATES

NAMED_CONTACTS = f"SELECT *, {DISPLAY_NAMES} FROM contacts"

CONTACT_DIRECTORY = f"SELECT contact_id, full_name AS name, email_address AS email, phone FROM ({NAMED_CONTACTS})"

CONTACT_FULL_NAMES = (
    f"SELECT contact_id, first_name, last_name, full_name FROM ({NAMED_CONTACTS})"
)

CONTACT_SALUTATIONS = f"""
SELECT contact_id, addressing_title, if(title IS NULL, 'fallback', 'title') AS made_from FROM ({NAMED_CONTACTS})
"""

UNTITLED_CONTACTS = (
    "SELECT contact_id, first_name, last_name FROM contacts WHERE title IS NULL"
)

INDIVIDUAL_CONTACTS = """
SELECT customer_id, contact_id, email_address, phone FROM individuals LEFT JOIN contacts USING (contact_id)
"""

ADDRESS_LINKS = "SELECT DISTINCT customer_id, address_id FROM customer_addresses"

INDIVIDUAL_ADDRESS_IDS = f"""
SELECT customer_id, address_id FROM individuals LEFT JOIN ({LATEST_ADDRESS_LINKS}) USING (customer_id)
"""

ADDRESS_SPLIT_POINTS = "SELECT address_id, address_line1, position(' ' IN address_line1) AS first_space FROM addresses"

HOUSE_NUMBERS = f"SELECT address_id, street_number FROM ({SPLIT_STREET_ADDRESS})"

STREET_NAMES = f"SELECT address_id, street_name FROM ({SPLIT_STREET_ADDRESS})"

AREA_ADDRESSES = f"""
SELECT address_id, city, territory_name, territory_country_code
FROM ({RESOLVED_ADDRESSES})
WHERE starts_with(territory_name, 'North')
"""

ADDRESS_TAX_RATES = """
SELECT address_id, province_id, max(tax_rate) AS tax_rate
FROM addresses LEFT JOIN tax_rates USING (province_id)
GROUP BY address_id, province_id
"""

ADDRESS_TAX_COVERAGE = f"""
SELECT country_code, avg((tax_rate IS NOT NULL)::INT) AS coverage
FROM addresses JOIN ({PROVINCE_TAX_RATES}) USING (province_id)
GROUP BY country_code
"""

CUSTOMER_SPEND = f"SELECT customer_id, total_amount FROM ({LIFETIME_METRICS})"

SPEND_AS_REPORTED = f"""
SELECT *, round(total_amount, 3) AS three_places, round(total_amount, 2) AS two_places FROM ({CUSTOMER_SPEND})
"""

TOP_SPENDERS = (
    f"{CUSTOMER_SPEND} ORDER BY total_amount DESC NULLS LAST, customer_id LIMIT 200"
)

LAPSED_INDIVIDUALS = f"SELECT * EXCLUDE (as_of_ts) FROM ({INDIVIDUAL_BUYERS}) WHERE days_since_order >= 365"

HIGH_VALUE_BUYERS = f"""
SELECT customer_id, number_of_orders, total_amount, last_order_ts FROM ({INDIVIDUAL_BUYERS}) WHERE {IS_HIGH_VALUE}
"""

PROFILE_KEYS = f"""
SELECT customer_id, contact_id, address_id, number_of_orders
FROM individuals JOIN ({LIFETIME_METRICS}) USING (customer_id) LEFT JOIN ({LATEST_ADDRESS_LINKS}) USING (customer_id)
"""

PROFILE_JOIN_PATH = f"""
SELECT customer_id, account_number, contact_id, email_address, address_id, province_id, territory_id, number_of_orders
FROM individuals
JOIN ({LIFETIME_METRICS}) USING (customer_id)
JOIN ({HOME_ADDRESSES}) USING (customer_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN contacts USING (contact_id)
"""

CUSTOMERS_BY_PLACE = f"""
SELECT territory_name, state, last_order_ts, customer_id
FROM ({INDIVIDUAL_BUYERS}) JOIN ({HOME_ADDRESSES}) USING (customer_id)
ORDER BY ALL NULLS FIRST
"""
