"""DuckDB reference query for the account merge."""

REVIEWED_ACCOUNT_MERGE = """
WITH RECURSIVE verdicts AS (
    SELECT unnest([customer_id_a, customer_id_b]) AS a, unnest([customer_id_b, customer_id_a]) AS b, same_person
    FROM match_reviews
    WHERE customer_id_a <> customer_id_b
        AND customer_id_a IN (SELECT customer_id FROM individuals)
        AND customer_id_b IN (SELECT customer_id FROM individuals)
), reached AS (
    SELECT a, b FROM verdicts WHERE same_person
    UNION SELECT reached.a, verdicts.b FROM reached JOIN verdicts ON reached.b = verdicts.a AND same_person
), members AS (
    SELECT a AS customer_id, min(b) AS group_id FROM reached GROUP BY a
), disputed AS (
    SELECT DISTINCT group_id, true AS is_disputed
    FROM verdicts JOIN reached USING (a, b) JOIN members ON a = customer_id
    WHERE NOT same_person
), people AS (
    SELECT customer_id,
        CASE
            WHEN group_id IS NULL THEN 'unchanged'
            WHEN is_disputed THEN 'conflict'
            WHEN group_id = customer_id THEN 'survivor'
            ELSE 'absorbed'
        END AS outcome,
        if(outcome = 'absorbed', group_id, customer_id) AS surviving_id
    FROM individuals LEFT JOIN members USING (customer_id) LEFT JOIN disputed USING (group_id)
), sales AS (
    SELECT surviving_id AS customer_id, count(*) AS orders, sum(total_due)::DECIMAL(38, 4) AS total_amount
    FROM sales_orders JOIN people USING (customer_id)
    GROUP BY surviving_id
), links AS (
    SELECT surviving_id AS customer_id, max(address_id) AS latest_address_id
    FROM customer_addresses JOIN people USING (customer_id)
    GROUP BY surviving_id
)
SELECT customer_id, outcome, surviving_id, coalesce(orders, 0) AS number_of_orders, total_amount, latest_address_id
FROM people LEFT JOIN sales USING (customer_id) LEFT JOIN links USING (customer_id)
"""
