"""Test that range filters keep every matching row with few false positives."""

from hypothesis import given
from hypothesis import strategies as st

from tests.support import create_df, in_order, collect_rows
from tillbook.functions.ranges import MAX_RANGES, coalesce_ranges
from tillbook.operators.joins import key_range_filter


@given(st.sets(st.integers(-(2**63), 2**63 - 1), max_size=200))
def test_each_value_is_in_exactly_one_range(values):
    ranges = coalesce_ranges((value, value) for value in values)
    assert all(
        sum(low <= value <= high for low, high in ranges) == 1 for value in values
    )


def test_coalesce_ranges_preserves_only_widest_gaps():
    assert coalesce_ranges([(9, 9), (1, 2), (3, 5)]) == [(1, 5), (9, 9)]
    ranges = coalesce_ranges((n * n, n * n) for n in range(100))
    assert len(ranges) == MAX_RANGES and ranges[0] == (0, (100 - MAX_RANGES) ** 2)


def test_key_range_filter_excludes_gaps_between_int64_extremes(spark):
    keys = [(None,), (-(2**63),), (5,), (7,), (2**63 - 1,)]
    df = create_df(spark, "id long", [*keys, (-(2**60),), (2**60,)])
    assert (
        in_order(
            collect_rows(
                df.filter(key_range_filter(create_df(spark, "id long", keys), "id"))
            )
        )
        == keys
    )
