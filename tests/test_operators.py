"""Test the generic operators against plain Python references and check how they handle key skew."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import support
from tests.support import (
    brute_force_components,
    get_executed_plan,
    create_df,
    in_order,
    collect_rows,
)
from tillbook import SalesData
from tillbook.functions.ids import count_distinct_in_block, id_block
from tillbook.operators.components import connected_components, shared_key_edges
from tillbook.operators.geography import with_home_address
from tillbook.operators.joins import (
    HotKeys,
    skew_aware_join,
    semi_join_null_safe,
    without_keys,
)
from tillbook.operators.percentiles import exact_percentiles
from tillbook.operators.sliced_windows import (
    desc_sort_keys,
    next_row,
    with_sliced_windows,
    previous_row,
    rank,
    running_min,
    running_sum,
)

hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


@pytest.fixture
def uncoalesced(spark):
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def max_partition_fraction(df) -> float:
    sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(sizes.values()) / sizes.total()


def create_skewed_df(spark, hot_key):
    """Return 20,000 rows, half of which have ``hot_key`` as their key."""
    return spark.range(20_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    rng = random.Random(1)
    keys = [rng.choice([7, 8, None, rng.randrange(50)]) for _ in range(900)]
    df = create_df(spark, "id long, key long", enumerate(keys))
    lookup_df = create_df(
        spark,
        "key long, label string",
        [(key, f"k{key}") for key in [None, *range(1, 50, 2)]],
    )
    joined_df = skew_aware_join(df, lookup_df, "key", how, spread_by="id")
    assert "_salt" in get_executed_plan(joined_df)
    assert in_order(collect_rows(joined_df)) == in_order(
        collect_rows(df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_aware_join_spreads_hot_key_across_partitions(
    spark, as_if_large, uncoalesced, hot_key
):
    lookup_df = spark.range(20_000).select(
        F.col("id").alias("key"), F.lit("x").alias("label")
    )
    assert (
        max_partition_fraction(
            skew_aware_join(
                create_skewed_df(spark, hot_key),
                lookup_df,
                "key",
                "left",
                spread_by="id",
            )
        )
        < 0.25
    )


def test_customers_without_address_do_not_skew_partitions(
    spark, as_if_large, uncoalesced
):
    customers_df = spark.range(30_000).toDF("customer_id")
    links_df = customers_df.filter("customer_id % 3 > 0").withColumn(
        "address_id", F.col("customer_id")
    )
    addresses_df = spark.range(30_000).selectExpr("id AS address_id", "'Fenby' AS city")
    with support.settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        joined_df = with_home_address(
            customers_df,
            SalesData.from_frames(customer_addresses=links_df),
            "left",
            addresses_df,
        )
        assert (
            max_partition_fraction(joined_df) < 1.2 / 8
            and joined_df.filter("city IS NULL").count() == 10_000
        )


def test_hot_key_detection_is_cached(spark):
    assert HotKeys(create_skewed_df(spark, 11), ["key"])
    job_ids = set(spark.sparkContext.statusTracker().getJobIdsForGroup())
    assert HotKeys(create_skewed_df(spark, 11), ["key"])
    assert set(spark.sparkContext.statusTracker().getJobIdsForGroup()) <= job_ids


@pytest.mark.parametrize(
    ("threshold", "table_rows", "is_broadcast"),
    [
        ("1m", 100_000, True),
        ("500k", 100_000, False),
        ("-1", 100_000, False),
        ("-1", 100, True),
    ],
)
def test_skew_aware_join_broadcasts_only_small_tables(
    spark, threshold, table_rows, is_broadcast
):
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = get_executed_plan(
            skew_aware_join(
                spark.range(100), spark.range(table_rows), "id", "left_semi"
            )
        )
    assert ("BroadcastHashJoin" in plan.split("== Initial Plan ==")[1]) == is_broadcast


def test_skew_aware_join_rejects_join_types_unsafe_for_salting(spark):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(spark.range(1), spark.range(1), "id", "full")


def test_salted_join_rejects_mismatched_key_types(spark, as_if_large):
    with pytest.raises(ValueError, match="same types"):
        skew_aware_join(
            create_skewed_df(spark, 7),
            spark.range(9).select(F.col("id").cast("int").alias("key")),
            "key",
        )


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not HotKeys(
        spark.range(20_000).select((F.col("id") % 500).alias("key")), ["key"]
    )


@pytest.mark.parametrize("others", [[], [None], [3, 6], [None, 0, 9, 50]])
def test_null_safe_semi_and_anti_joins_are_complementary(spark, as_if_large, others):
    keys = [None, *range(10)]
    left_df, right_df = (
        create_df(spark, "key long", [(key,) for key in values])
        for values in (keys, others)
    )
    assert in_order(collect_rows(semi_join_null_safe(left_df, right_df, ["key"]))) == [
        (key,) for key in keys if key in others
    ]
    assert in_order(collect_rows(without_keys(left_df, right_df, ["key"]))) == [
        (key,) for key in keys if key not in others
    ]


@pytest.mark.parametrize("by", [[], ["team"]])
def test_sliced_windows_compute_running_aggregates_and_ranks(spark, by):
    rng = random.Random(2)
    rows = [
        (
            n,
            rng.choice([1, None, n % 90]),
            rng.choice([None, 5, rng.randrange(99)]),
            rng.choice([None, n % 13 - 6]),
        )
        for n in range(700)
    ]
    measures = {
        "sum": running_sum(F.col("value")),
        "least": running_min(F.col("value")),
        "rank": rank(),
    }
    df = create_df(spark, "id long, team long, score long, value long", rows)
    result_df = with_sliced_windows(
        df, measures, by=by, order=desc_sort_keys("score"), row_id="id"
    )

    def sort_key(row):
        return row[2] is None, -(row[2] or 0)

    expected = []
    for row in rows:
        group_rows = [other for other in rows if not by or other[1] == row[1]]
        values = [
            other[3]
            for other in group_rows
            if sort_key(other) <= sort_key(row) and other[3] is not None
        ]
        num_preceding = sum(sort_key(other) < sort_key(row) for other in group_rows)
        expected.append(
            (
                *row,
                sum(values) if values else None,
                min(values, default=None),
                num_preceding + 1,
            )
        )
    assert sorted(collect_rows(result_df)) == expected


def test_sliced_lag_and_lead_cross_slices_but_not_groups(spark):
    rng = random.Random(3)
    rows = [(n, rng.choice([1, None, n % 40])) for n in rng.sample(range(5000), 900)]
    measures = {"before": previous_row("id"), "after": next_row("id")}
    df = create_df(spark, "id long, team long", rows)
    result_df = with_sliced_windows(
        df, measures, by=["team"], order=[F.col("id")], row_id="id"
    )
    ids_by_team = defaultdict(list)
    for n, team in sorted(rows):
        ids_by_team[team].append(n)
    expected = [
        row
        for ids in ids_by_team.values()
        for row in zip(ids, [None, *ids], [*ids[1:], None])
    ]
    assert sorted(
        collect_rows(
            result_df.selectExpr("id", "before.id AS before", "after.id AS after")
        )
    ) == sorted(expected)


@pytest.mark.parametrize(("by", "order"), [(["key"], "id"), ([], "id"), ([], "key")])
def test_sliced_windows_balance_hot_groups_global_windows_and_hot_sort_keys(
    spark, uncoalesced, by, order
):
    ranked_df = with_sliced_windows(
        create_skewed_df(spark, 7),
        {"rank": rank()},
        by=by,
        order=[F.col(order)],
        row_id="id",
    )
    assert max_partition_fraction(ranked_df) < 0.3


def test_sliced_window_planning_scales_to_many_shuffle_partitions(spark):
    with support.settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        ranked_df = with_sliced_windows(
            spark.range(400_000), {"rank": rank()}, order=[F.col("id")], row_id="id"
        )
        assert ranked_df.filter(F.col("rank") == F.col("id") + 1).count() == 400_000


amount_strategy = st.one_of(
    st.none(),
    st.sampled_from(
        [
            Decimal(0),
            Decimal("100.0001"),
            Decimal("100.0002"),
            Decimal("999999999999999.9999"),
        ]
    ),
    st.decimals(-(10**6), 10**6, places=4),
)


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1, 2]), amount_strategy),
        min_size=30,
        max_size=120,
    )
)
def test_exact_percentiles(spark, rows):
    percentiles = [1, 50, 95, 100]
    result_df = exact_percentiles(
        create_df(spark, "team long, amount decimal(19,4)", rows),
        "amount",
        ["team"],
        percentiles,
    )
    amounts_by_team = defaultdict(list)
    for team, amount in rows:
        if amount is not None:
            amounts_by_team[team].append(amount)
    expected = [
        (
            team,
            percentile,
            len(values),
            sorted(values)[math.ceil(percentile * len(values) / 100) - 1],
        )
        for team, values in amounts_by_team.items()
        for percentile in percentiles
    ]
    assert in_order(collect_rows(result_df)) == in_order(expected)


@hypothesis_settings
@given(
    st.lists(
        st.one_of(st.none(), st.integers(-130, 130), st.integers(-(2**63), 2**63 - 1)),
        min_size=40,
    )
)
def test_count_distinct_ids_by_block(spark, ids):
    block_counts_df = (
        create_df(spark, "id long", [(n,) for n in ids])
        .groupBy(id_block("id"))
        .agg(count_distinct_in_block("id"))
    )
    assert sum(count for _, count in collect_rows(block_counts_df)) == len(
        set(ids) - {None}
    )


@pytest.mark.parametrize(
    ("plan", "length"), [(support.LARGE_TABLE_CONF, 40), ({}, 300)]
)
def test_connected_components_of_chain_star_and_random_graphs(spark, plan, length):
    rng = random.Random(4)
    chain_edges = [(n, n + 1) for n in range(length)]
    star_edges = [(2**62, -n) for n in range(1, 200)]
    random_edges = [
        (rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(70)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5]
    nodes_by_component = defaultdict(set)
    with support.settings(spark, plan):
        for node, component in collect_rows(
            connected_components(create_df(spark, "a long, b long", edges))
        ):
            nodes_by_component[component].add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert set(map(frozenset, nodes_by_component.values())) == set(
        brute_force_components(edges).values()
    )


def test_shared_key_edges_emits_one_edge_per_member(spark):
    links_df = create_df(
        spark,
        "member long, key string",
        [(n, key) for n in range(500) for key in ("hub", None, f"own{n}")],
    )
    assert sorted(collect_rows(shared_key_edges(links_df, "member", ["key"]))) == [
        (0, n) for n in range(1, 500)
    ]
