"""Synthetic dataset of nine customers and nineteen orders, small enough to verify results by hand.

Edge cases by customer ID:

1. Has two addresses, last ordered 364 days before the as-of date and spent exactly 2500.
2. Last ordered 365 calendar days before the as-of date, but less than 365 full days.
3. Has exactly five orders and a title that ends in a full stop.
4. Lives in a ``North`` territory outside America and has an address line with no spaces.
5. Has no contact record and a total that reaches 2500 only after rounding.
6. Has no address and placed the latest order among individuals, which sets the as-of date.
7. Has no orders.
8. Is a store and placed the latest order overall.
9. Has a single order with a null timestamp and territory.
"""


def build_example_tables() -> dict[str, list[tuple]]:
    contact_names = {
        1: ("Mr", "Ari", "Stone"),
        2: (None, "Bo", "Reed"),
        3: ("Ms.", "Cy", "Lake"),
        4: (None, None, "Moss"),
        6: (None, "Di", "Ford"),
        7: (None, "Em", "Hale"),
        9: (None, "Jo", "Vale"),
    }
    addresses = [
        (100, 1, "9 Old Road", 11),
        (101, 1, "12 Pine Hill Road", 10),
        (102, 2, "5 Oak Lane", 11),
        (103, 3, "77 Bay Street", 10),
        (104, 4, "Homestead", 14),
        (105, 5, "3 Mill Way", 10),
        (107, 7, "8 Dock Row", 13),
        (109, 9, "1 Fen Walk", 10),
    ]
    orders = [
        (1, None, 1, "2022-07-01", "2500"),
        (2, None, 2, "2022-06-30 23:59", "100.0005"),
        *[(3, None, 1, "2023-06-01", "10")] * 5,
        *[(4, None, 5, "2023-06-02", "10")] * 6,
        (5, None, 2, "2023-05-10", "2499.9960"),
        (6, None, 3, "2023-06-30", "30"),
        (8, 7, 4, "2023-06-15", "40"),
        (8, 7, 4, "2023-07-31", "5"),
        (8, 7, 6, "2023-04-20", "200"),
        (9, None, None, None, "3000"),
    ]
    return {
        "customers": [(n, f"A{n}", "S" if n == 8 else "I") for n in range(1, 10)],
        "individuals": [(n, n) for n in range(1, 10) if n != 8],
        "contacts": [
            (n, *name, f"c{n}@example.test", f"555-010{n}")
            for n, name in contact_names.items()
        ],
        "addresses": [
            (address_id, line, None, "Fenby", province_id)
            for address_id, _, line, province_id in addresses
        ],
        "customer_addresses": [
            (customer_id, address_id) for address_id, customer_id, _, _ in addresses
        ],
        "territories": [
            (1, "Northwest", "US"),
            (2, "Southwest", "US"),
            (3, "Central", "US"),
            (4, "Central", "CA"),
            (5, "Northern", "AU"),
            (6, "Central", "FR"),
        ],
        "provinces": [
            (10, "Alder", "US", 1),
            (11, "Birch", "US", 2),
            (12, "Cedar", "US", 3),
            (13, "Dogwood", "CA", 4),
            (14, "Elm", "AU", 5),
        ],
        "tax_rates": [
            (10, "6"),
            (10, "8.8"),
            (11, "7.3"),
            (13, "7"),
            (13, "14.25"),
            (99, "50"),
        ],
        "sales_orders": [
            (order_id, *order) for order_id, order in enumerate(orders, 1)
        ],
    }
