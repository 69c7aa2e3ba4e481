"""A small synthetic test dataset with a high density of edge cases.

The data is skewed: a single customer, territory, address, contact, order time and changed order each account for about
a third of their table. Timestamps and amounts include ties and boundary values, and nulls and orphaned foreign keys
appear wherever they are allowed.
"""

import random
from datetime import datetime, timedelta

GUEST_CUSTOMER_ID = 1
PERSON_IDS = range(1, 121)

NAMES = [
    "Ari",
    "ari ",
    "Arí",
    "Aro",
    "Bo",
    "Boo",
    "B",
    "",
    " ",
    None,
    "Zoë",
    "霧子",
    "𝒜ri",
    "x" * 1100,
    "x" * 1101,
]
TITLES = [None, None, "Mr", "Ms.", "", " ", " Dr.. ", "."]
ADDRESS_LINES = [
    "12 Pine Road",
    "Homestead",
    " 4 Gap  Lane ",
    "7 Fen\tWalk",
    '"Old Mill", 3\\4 Way\\',
    "1 First\nSecond\r\nThird\rFourth",
    "",
    "NULL",
    None,
]
AMOUNTS = [
    "0",
    "10",
    "10",
    "10",
    "0.0005",
    "1.0050",
    "-1.0050",
    "499.9992",
    "2499.9960",
    "2500",
    "-2500",
    None,
]

# Synthetic export lines: deliberately malformed records mixed with unusual but valid ones.
EXPORT_LINES = [
    "order_id,customer_id,salesperson_id,territory_id,order_ts,total_due",
    " order_id,customer_id,salesperson_id,territory_id,order_ts,total_due",
    "1,2,3,4,2025-07-01 10:00:00,10.5",
    " 001 , 2 ,, 4 , 2025-07-01 10:00:00 , -0.0001 ",
    "1,2,3,4,2025-02-30 10:00:00,99",
    "2,,,,,",
    ",2,3,4,2025-07-01 10:00:00,1",
    "3,2,3,4,2025-07-01 10:00:00,1,50",
    "3,2,3,4,2025-07-01 10:00:00",
    "4,1234567890123456789,3,4,2025-07-01 10:00:00,1",
    "4,2,٣,4,2025-07-01 10:00:00,1",
    "4,2,3,-4,2025-07-01 10:00:00,$1",
    "4,2,3,4\t,2025-07-01 10:00:00,1",
    "5,2,3,4,2025-07-01 24:00:00,1",
    "5,2,3,4,2025-07-01 23:59:60,1",
    "5,2,3,4,2025-07-01T10:00:00,1",
    "5,2,3,4,2025-7-1 10:00:00,1",
    "5,2,3,4,0000-01-01 00:00:00,1",
    "6,2,3,4,2025-03-09 02:30:00,999999999999999.9999",
    "7,2,3,4,2024-02-29 00:00:00,1.",
    "7,2,3,4,2024-02-29 00:00:00,1.00001",
    "7,2,3,4,2024-02-29 00:00:00,1e3",
    "7,2,3,4,2024-02-29 00:00:00,1\n",
    "999999999999999999,2,3,4,2024-02-29 00:00:00,000.1",
    "",
    "   ",
    "\t",
    None,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def choose_skewed(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def generate_order_ts():
        days = rng.choice([0, 17, 18, 292]) + rng.choice([0, 364, 365, 730, 1096])
        day = datetime(2021, 3, 14) + timedelta(days=days)
        time_of_day = timedelta(
            seconds=rng.choice([0, 0, 600, 600.000001, 1199.5, 9000, 86399.999999])
        )
        return (
            None
            if rng.random() < 0.05
            else choose_skewed(datetime(2022, 3, 13, 2, 30), [day + time_of_day])
        )

    def generate_order_fields():
        amount = (
            rng.choice(AMOUNTS)
            if rng.random() < 0.6
            else f"{rng.uniform(-20, 900):.4f}"
        )
        return (
            choose_skewed(
                GUEST_CUSTOMER_ID,
                [*PERSON_IDS[:100], *range(200, 210), 999, None, None],
            ),
            rng.choice([None, None, 7, 8, 9]),
            choose_skewed(1, [*range(2, 10), 99, None]),
            "-400000" if rng.random() < 0.01 else amount,
        )

    def generate_order():
        customer_id, salesperson_id, territory_id, amount = generate_order_fields()
        return customer_id, salesperson_id, territory_id, generate_order_ts(), amount

    def generate_change(change_id):
        operation = rng.choice("IUUDd")
        changed_at = datetime(2025, 3, 8) + timedelta(
            minutes=20 * change_id + rng.choice([0, -300])
        )
        received_at = changed_at + timedelta(
            seconds=rng.choice([-0.5, -7200, 1.5, 86400, 86400.000001, 40 * 86400])
        )
        fields = (None,) * 5 if operation == "D" else generate_order()
        return (
            change_id,
            operation,
            changed_at,
            received_at,
            choose_skewed(500, range(300, 760)),
            *fields,
        )

    def generate_contact(contact_id):
        email = choose_skewed(
            " Shared@Example.test",
            [f"p{rng.randrange(150)}@example.test", "n/a", "", None],
        )
        phone = rng.choice(
            [f"(555) 010-{rng.randrange(150):04d}", "000-000-0000", "555-12", None]
        )
        first_name, last_name = choose_skewed(
            ("Ari", "Stone"),
            [(rng.choice(NAMES), rng.choice(["Stone", "STONE", "Ston", "", None]))],
        )
        return contact_id, rng.choice(TITLES), first_name, last_name, email, phone

    def generate_address(address_id):
        city = rng.choice(["Fenby", "FENBY ", "Fenby", "Åsted", "", None])
        return (
            address_id,
            rng.choice(ADDRESS_LINES),
            rng.choice(ADDRESS_LINES),
            city,
            choose_skewed(10, [*range(10, 20), 99, None]),
        )

    def generate_review():
        left_id = rng.choice([*PERSON_IDS, 200, None])
        right_id = rng.choice(
            [
                left_id,
                GUEST_CUSTOMER_ID,
                None,
                *[(left_id or 0) + offset for offset in (-2, -1, 1, 1, 2)],
            ]
        )
        return left_id, right_id, rng.choice([True, True, True, False, None])

    changes = [generate_change(change_id) for change_id in range(1, 300)]
    address_links = [
        (rng.choice([*PERSON_IDS, 200, 201, None]), rng.choice([*range(1, 160), None]))
        for _ in range(170)
    ]
    tax_rates = [
        (10, 6),
        (10, "8.8"),
        (10, "8.8"),
        (11, "7.3"),
        (12, None),
        (13, 0),
        (14, -100),
        (15, 5),
        (None, 9),
    ]
    return {
        "territories": [
            (1, "Northmoor", "US"),
            (2, "Midland", "US"),
            (3, "Midland", "US"),
            (4, "Midland", "CA"),
            (5, "Midland", "FR"),
            (6, None, "CA"),
            (7, "North Reef", None),
            (8, " North", "AU"),
            (9, "northern", "us"),
            (10, "Idle", "MX"),
        ],
        "provinces": [
            (10, "Alder", "US", 1),
            (11, None, "US", 1),
            (12, "Alder", "US", 2),
            (13, "Émile", "CA", 1),
            (14, "Cedar", "CA", 4),
            (15, "Dune", None, 7),
            (16, "Elm", "AU", 8),
            (17, "Fir", "US", None),
            (18, "Gum", "CA", 99),
            (19, "Haw", "CA", 6),
        ],
        "tax_rates": tax_rates,
        "individuals": [
            (person_id, choose_skewed(1001, [1000 + person_id] * 8 + [None, 5]))
            for person_id in PERSON_IDS
        ],
        "customers": [
            (
                customer_id,
                rng.choice([f"A{customer_id % 50}", None]),
                rng.choice(["I", "I", "i", "I ", "S", None]),
            )
            for customer_id in [*PERSON_IDS[3:], *range(200, 215)]
        ],
        "contacts": [generate_contact(1000 + person_id) for person_id in PERSON_IDS],
        "addresses": [generate_address(address_id) for address_id in range(1, 150)]
        + [(500, "1 Depot", None, "Fenby", 10)],
        "customer_addresses": address_links
        + address_links[:20]
        + [(person_id, 500) for person_id in PERSON_IDS[::3]] * 3,
        "sales_orders": [(order_id, *generate_order()) for order_id in range(1, 700)]
        + [
            (700, 101, None, 1, None, None),
            (800, 102, None, 1, None, 3000),
            (801, 103, None, 1, "2023-01-01", None),
        ],
        "order_changes": changes + rng.sample(changes, 30) + changes[-1:] * 150,
        "match_reviews": [(review_id, *generate_review()) for review_id in range(150)],
        "order_export": [
            (line_number, f"branch{line_number % 2}.csv", line)
            for line_number, line in enumerate(EXPORT_LINES * 2)
        ],
    }
