"""Test account grouping and fuzzy name matching against brute force. All names and contact details are synthetic."""

import re
from collections import defaultdict
from itertools import combinations, product

import pytest

from tests.support import (
    brute_force_components,
    create_df,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    write_tables,
)
from tillbook.operators.spelling import find_one_edit_pairs
from tillbook.plans.customer_details_sql import LATEST_ADDRESS_LINKS
from tillbook.plans.related_accounts import (
    duplicate_customer_groups,
    shared_address_groups,
    similar_name_pairs,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    if request.param == "sample":
        return get_sample_data_dir("sf0.01")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward")


def fetch_rows(input_dir: str, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(input_dir, query).to_pylist()]


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_duplicate_customer_groups(spark, folder):
    customers_by_match_key = defaultdict(set)
    contacts_query = """
        SELECT customer_id, contact_id, email_address, phone FROM individuals LEFT JOIN contacts USING (contact_id)
    """
    for customer, contact, email, phone in fetch_rows(folder, contacts_query):
        customers_by_match_key["self", customer].add(customer)
        digits = re.sub("[^0-9]", "", phone or "")
        if contact is not None:
            customers_by_match_key["contact", contact].add(customer)
        if "@" in (email or ""):
            customers_by_match_key["email", email.strip(" ").lower()].add(customer)
        if len(digits) >= 7 and len(set(digits)) > 1:
            customers_by_match_key["phone", digits].add(customer)
    orders_by_customer = defaultdict(list)
    for customer, *order in fetch_rows(
        folder, "SELECT customer_id, total_due, order_ts FROM sales_orders"
    ):
        orders_by_customer[customer].append(order)

    expected = []
    for customer, group in sorted(
        brute_force_components(customers_by_match_key.values()).items()
    ):
        group_orders = [
            order for member in group for order in orders_by_customer[member]
        ]
        amounts, timestamps = (
            [order[i] for order in group_orders if order[i] is not None] for i in (0, 1)
        )
        total = sum(amounts) if amounts else None
        expected.append(
            (
                customer,
                min(group),
                len(group),
                len(group_orders),
                total,
                max(timestamps, default=None),
            )
        )
    assert sorted(collect_rows(duplicate_customer_groups(spark, folder))) == expected


def test_shared_address_groups(spark, folder):
    customers_by_address = defaultdict(set)
    addresses_by_customer = defaultdict(set)
    for customer, address in fetch_rows(
        folder, "FROM customer_addresses WHERE customer_id + address_id IS NOT NULL"
    ):
        customers_by_address[address].add(customer)
        addresses_by_customer[customer].add(address)
    expected = [
        (
            customer,
            min(group),
            len(group),
            len(set().union(*[addresses_by_customer[member] for member in group])),
        )
        for customer, group in sorted(
            brute_force_components(customers_by_address.values()).items()
        )
    ]
    assert sorted(collect_rows(shared_address_groups(spark, folder))) == expected


def test_long_chain_of_shared_addresses_forms_one_group(spark, tmp_path):
    address_links = [
        (customer, customer + offset) for customer in range(10_001) for offset in (0, 1)
    ]
    groups_df = shared_address_groups(
        spark, write_tables(tmp_path, customer_addresses=address_links)
    )
    assert sorted(collect_rows(groups_df)) == [
        (customer, 0, 10_001, 10_002) for customer in range(10_001)
    ]


def test_similar_name_pairs(spark, folder):
    names_query = f"""
        SELECT customer_id, province_id, city, first_name, last_name
        FROM individuals JOIN contacts USING (contact_id)
        JOIN ({LATEST_ADDRESS_LINKS}) USING (customer_id) JOIN addresses USING (address_id)
        ORDER BY customer_id
    """
    residents_by_city = defaultdict(list)
    for customer, province, *text_fields in fetch_rows(folder, names_query):
        city, first_name, last_name = (
            (text or "").strip(" ").lower() for text in text_fields
        )
        if province is not None and city and first_name and last_name:
            residents_by_city[province, city].append(
                (customer, f"{first_name} {last_name}")
            )
    expected = [
        (a, b, int(name_a != name_b))
        for residents in residents_by_city.values()
        for (a, name_a), (b, name_b) in combinations(residents, 2)
        if name_a == name_b or is_one_edit_apart(name_a, name_b)
    ]
    assert {distance for *_, distance in expected} == {0, 1}
    assert sorted(collect_rows(similar_name_pairs(spark, folder))) == sorted(expected)


def test_tiling_of_frequent_name_preserves_all_pairs(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        contacts=[
            (1, None, "Ari", "Stone", None, None),
            (2, None, "Ari", "Ston", None, None),
        ],
        individuals=[(n, 2 if n == 150 else 1) for n in range(600)],
        customer_addresses=[(n, 1) for n in range(600)],
        addresses=[(1, None, None, "Fenby", 1)],
    )
    expected = [(a, b, int(150 in (a, b))) for a, b in combinations(range(600), 2)]
    assert sorted(collect_rows(similar_name_pairs(spark, input_dir))) == expected


def test_one_edit_pairs_match_brute_force_for_short_and_long_strings(spark):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé𝒜", repeat=length)
    ]
    texts += ["x" * 1200, "x" * 1199 + "y", "x" * 1201, "y" + "x" * 1198 + "z"]
    rows = [(n, text, 1) for n, text in enumerate(texts)] + [(999, "a", 2)]
    actual = collect_rows(
        find_one_edit_pairs(
            create_df(spark, "id long, text string, block long", rows),
            "text",
            ["block"],
            ["id"],
        )
    )
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
        if is_one_edit_apart(a, b)
    ]
    assert sorted((a["id"], b["id"]) for a, b in actual) == expected
