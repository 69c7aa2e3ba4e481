"""Tests for the models on held-out data, edge cases and synthetic customer accounts."""

import math
import random
import string
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    write_tables,
)
from tillbook import SalesData
from tillbook.models.forecast import monthly_sales_forecast, monthly_sales_outlook
from tillbook.models.matching import (
    MatchModel,
    count_agreement_patterns,
    person_match_model,
)
from tillbook.models.predictions import (
    lapse_risk_model,
    next_year_spend_model,
    score_current_customers,
)
from tillbook.models.segments import MEASURES, SegmentModel, customer_clusters
from tillbook.plans.retention_sql import INDIVIDUAL_ORDERS
from tillbook.plans.sales_reports_sql import ORDERS_WITH_TERRITORY

FEATURES_AT_CUTOFF_SQL = f"""
SELECT customer_id, min(age) FILTER (age >= 0) AS days_since_order, min(age) >= 0 AS lapsed,
       coalesce(sum(total_due) FILTER (age BETWEEN 0 AND 364), 0) AS prior_spend,
       coalesce(sum(total_due) FILTER (age < 0), 0) AS actual_spend
FROM (SELECT *, max(order_date) OVER () - 365 - order_date AS age FROM ({INDIVIDUAL_ORDERS}))
GROUP BY customer_id HAVING max(age) >= 0 ORDER BY customer_id
"""


def to_pandas_by_customer(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values("customer_id", ignore_index=True)


def assert_features_match(
    result: pd.DataFrame, input_dir: str, condition: str = "true"
) -> None:
    expected = run_sql(
        input_dir,
        f"FROM ({FEATURES_AT_CUTOFF_SQL}) WHERE {condition} ORDER BY customer_id",
    ).to_pandas()
    common_columns = [name for name in result if name in expected]
    pd.testing.assert_frame_equal(result[common_columns], expected[common_columns])


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_lapse_risk_outperforms_recency_and_constant_baselines(spark):
    result = to_pandas_by_customer(
        lapse_risk_model(spark, get_sample_data_dir("sf0.01"))
    )
    assert_features_match(
        result, get_sample_data_dir("sf0.01"), "days_since_order < 365"
    )
    risk = result.lapse_probability
    lapsed = result.lapsed
    assert compute_roc_auc(risk, lapsed) > compute_roc_auc(
        result.days_since_order, lapsed
    )
    assert ((risk - lapsed) ** 2).mean() < 0.9 * lapsed.var(ddof=0)


def test_predicted_spend_approximates_actual_total_and_ranks_better_than_prior_spend(
    spark,
):
    result = to_pandas_by_customer(
        next_year_spend_model(spark, get_sample_data_dir("sf0.1"))
    )
    assert_features_match(result, get_sample_data_dir("sf0.1"))
    result = result.astype(float)
    assert result.predicted_spend.sum() == pytest.approx(
        result.actual_spend.sum(), rel=0.2
    )
    top_predicted, top_prior = (
        result.nlargest(len(result) // 5, column)
        for column in ("predicted_spend", "prior_spend")
    )
    assert top_predicted.actual_spend.sum() > top_prior.actual_spend.sum()


@pytest.mark.parametrize(
    ("job", "prediction", "ceiling"),
    [
        (lapse_risk_model, "lapse_probability", 1),
        (next_year_spend_model, "predicted_spend", 1e9),
    ],
)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, awkward, job, prediction, ceiling
):
    data = SalesData.from_parquet(spark, awkward)
    cutoff = date(2023, 6, 1)
    truncated_data = data.replace(
        sales_orders=data.sales_orders.where(F.to_date("order_ts") <= cutoff)
    )
    full_scores, truncated_scores = (
        to_pandas_by_customer(job(spark, source, cutoff=cutoff))[prediction]
        for source in (data, truncated_data)
    )
    assert full_scores.nunique() > 10 and full_scores.between(0, ceiling).all()
    np.testing.assert_allclose(full_scores, truncated_scores, rtol=1e-9)


def test_saved_models_score_current_customers(spark, awkward, tmp_path):
    assert_features_match(
        to_pandas_by_customer(lapse_risk_model(spark, awkward, str(tmp_path))),
        awkward,
        "days_since_order < 365",
    )
    assert_features_match(
        to_pandas_by_customer(next_year_spend_model(spark, awkward, str(tmp_path))),
        awkward,
    )
    scores = to_pandas_by_customer(
        score_current_customers(spark, awkward, str(tmp_path))
    )
    assert len(scores) == len(
        run_sql(awkward, f"SELECT DISTINCT customer_id FROM ({INDIVIDUAL_ORDERS})")
    )
    assert (scores.lapse_probability.notna() == (scores.days_since_order < 365)).all()
    assert (scores.predicted_spend >= 0).all()


def test_lapse_probability_defaults_to_half_with_insufficient_history(spark, worked):
    assert collect_rows(lapse_risk_model(spark, worked)) == [(2, 0, True, 0.5)]


def test_clusters_are_compact_and_saved_model_reproduces_assignments(spark, tmp_path):
    clusters_df = customer_clusters(spark, get_sample_data_dir("sf0.01"), str(tmp_path))
    result = to_pandas_by_customer(clusters_df)
    features = np.log1p(np.maximum(result[list(MEASURES)].to_numpy(float), 0))
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[result.cluster == cluster_id].mean(0) for cluster_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == result.cluster).mean() >= 0.95
    assert ((features - centroids[result.cluster]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()
    reassigned_df = SegmentModel.load(spark, str(tmp_path / "segment_model")).assign(
        clusters_df.drop("cluster")
    )
    pd.testing.assert_frame_equal(to_pandas_by_customer(reassigned_df), result)


def test_identical_customers_share_a_cluster_and_undated_orders_are_ignored(
    spark, tmp_path
):
    orders = [(n, n, None, 1, "2023-01-01", None) for n in range(3)] + [
        (9, 0, None, 1, None, "50")
    ]
    input_dir = write_tables(
        tmp_path, individuals=[(n, None) for n in range(4)], sales_orders=orders
    )
    assert sorted(collect_rows(customer_clusters(spark, input_dir))) == [
        (n, 0, 1, 0, 0) for n in range(3)
    ]


def write_filtered_sample(spark, target_dir, condition: str) -> str:
    data = SalesData.from_parquet(spark, get_sample_data_dir("sf0.1"))
    write_tables(target_dir, territories=collect_rows(data.territories))
    pq.write_table(
        data.sales_orders.where(condition).toArrow(),
        target_dir / "sales_orders.parquet" / "chosen.parquet",
    )
    return str(target_dir)


@pytest.mark.parametrize(
    "condition",
    [
        "true",
        *[
            f"order_ts < '{end_date}'"
            for end_date in ("2025-02-15", "2025-01-01", "2024-10-20", "2024-07-01")
        ],
        *[f"order_id % 8 IN {buckets}" for buckets in ((0, 1, 2), (3, 4, 5))],
    ],
)
def test_forecast_outperforms_trailing_12_month_average(spark, tmp_path, condition):
    input_dir = write_filtered_sample(spark, tmp_path, condition)
    baseline_query = f"""
        SELECT country_code, region, coalesce(sum(total_due) FILTER (age < 18), 0) / 12 AS baseline
        FROM (SELECT *, date_diff('month', order_month, max(order_month) OVER ()) AS age FROM ({ORDERS_WITH_TERRITORY}))
        WHERE age >= 6 GROUP BY ALL
    """
    baselines = run_sql(input_dir, baseline_query).to_pandas()
    result = (
        monthly_sales_forecast(spark, input_dir).toArrow().to_pandas().merge(baselines)
    )
    actual = result.actual_total.astype(float)
    assert len(result) == 6 * len(baselines)
    assert (result.forecast_total - actual).abs().sum() < 0.9 * (
        result.baseline - actual
    ).abs().sum()


def test_forecast_reproduces_stable_seasonality_without_holdout_leakage(
    spark, tmp_path
):
    history = [
        (1, str(day.date()), 100 * day.month)
        for day in pd.date_range("2020", periods=36, freq="ME")
    ]
    sales = [
        *history,
        (2, "2022-12-01", -50),
        (1, "2023-06-01", 7),
        (3, "2023-01-01", 9),
        (1, None, 9),
    ]
    orders = [
        (n, 1, None, territory_id, order_ts, amount)
        for n, (territory_id, order_ts, amount) in enumerate(sales)
    ]
    territories = [(1, None, None), (2, "Refunds", "US"), (3, "Too new", "US")]
    forecast_df = monthly_sales_forecast(
        spark,
        write_tables(tmp_path / "all", territories=territories, sales_orders=orders),
    )
    totals = {
        (month.month, region): (actual, forecast)
        for month, _, region, actual, forecast in collect_rows(forecast_df)
    }
    assert totals == {
        **{
            (month, None): (7 * (month == 6), pytest.approx(100 * month))
            for month in range(1, 7)
        },
        **{(month, "Refunds"): (0, 0) for month in range(1, 7)},
    }
    history_dir = write_tables(
        tmp_path / "past", territories=territories, sales_orders=orders[: len(history)]
    )
    assert collect_rows(monthly_sales_outlook(spark, history_dir, months=1)) == [
        (date(2023, 1, 1), None, None, pytest.approx(100))
    ]


def test_outlook_uses_full_history_unless_history_months_is_set(spark, tmp_path):
    days = pd.date_range("2005", periods=240, freq="MS")
    orders = [
        (n, 1, None, 1, str(day.date()), 100 + 10 * day.month * (day.year < 2014))
        for n, day in enumerate(days)
    ]
    input_dir = write_tables(
        tmp_path, territories=[(1, "Northwest", "US")], sales_orders=orders
    )
    limited_forecast, full_forecast = (
        monthly_sales_outlook(spark, input_dir, months=1, history_months=n).first()[-1]
        for n in (120, None)
    )
    assert limited_forecast == pytest.approx(100) and full_forecast < 99


def test_outlier_is_damped_in_forecast_but_kept_in_actuals(spark, tmp_path):
    sales = [(f"2023-{month:02d}-01", 990) for month in range(1, 13)] + [
        ("2023-10-01", 10**6),
        ("2023-12-01", 10**6),
    ]
    orders = [
        (n, 1, None, 1, order_ts, amount) for n, (order_ts, amount) in enumerate(sales)
    ]
    input_dir = write_tables(
        tmp_path, territories=[(1, "Northwest", "US")], sales_orders=orders
    )
    forecast_df = monthly_sales_forecast(spark, input_dir, months=1)
    assert collect_rows(forecast_df, "actual_total", "forecast_total") == [
        (1_000_990, pytest.approx(990))
    ]


def test_outlook_is_stable_when_latest_month_has_one_day_of_data(spark, tmp_path):
    def forecast_july_to_november(end_date: str) -> float:
        outlook_df = monthly_sales_outlook(
            spark,
            write_filtered_sample(
                spark, tmp_path / end_date, f"order_ts < '{end_date}'"
            ),
        )
        return sum(
            amount
            for month, _, _, amount in collect_rows(outlook_df)
            if 7 <= month.month <= 11
        )

    assert forecast_july_to_november("2025-06-02") == pytest.approx(
        forecast_july_to_november("2025-06-01"), rel=0.03
    )


def test_forecast_is_finite_and_non_negative_on_edge_cases(spark, awkward):
    forecasts = collect_rows(monthly_sales_forecast(spark, awkward), "forecast_total")
    assert forecasts and all(
        math.isfinite(value) and value >= 0 for (value,) in forecasts
    )


def test_agreement_pattern_counts_match_brute_force_comparison(spark):
    rng = random.Random(7)

    def generate_account():
        name, address, email, phone = (rng.choice([None, *range(6)]) for _ in range(4))
        return name and name // 2, name, address and address // 3, address, email, phone

    accounts = [generate_account() for _ in range(80)]
    expected = np.zeros((3, 3, 2, 2))
    for a, b in combinations(accounts, 2):
        matches = [int(x is not None and x == y) for x, y in zip(a, b)]
        expected[
            matches[0] + matches[1], matches[2] + matches[3], matches[4], matches[5]
        ] += 1
    schema = "similar_name long, same_name long, same_city long, same_address long, same_email long, same_phone long"
    np.testing.assert_array_equal(
        count_agreement_patterns(create_df(spark, schema, accounts)), expected
    )


def generate_synthetic_accounts() -> list[tuple]:
    """Return (person_id, first, last, email, phone, city) tuples with re-registrations, households, namesakes and duplicates."""
    rng = random.Random(8)

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    def random_contact() -> tuple[str, str]:
        return f"{random_word()}@example.test", f"555-{rng.randrange(10**7):07d}"

    accounts = [
        (person_id, random_word(), random_word(), *random_contact(), rng.randrange(150))
        for person_id in range(1500)
    ]
    for person_id, first, last, email, phone, city in accounts[:200]:
        new_email, new_phone = random_contact()
        first = rng.choice([first, first.upper(), first[1:], first + "e"])
        email, phone = rng.choice([email.upper(), new_email, "n/a"]), rng.choice(
            [f"({phone})", new_phone, None]
        )
        omit_first_name = email.isupper() and person_id % 5 == 0
        accounts.append(
            (person_id, None if omit_first_name else first, last, email, phone, city)
        )
    spouses = [
        (-1 - p, random_word(), last, random_contact()[0], phone, city)
        for p, _, last, _, phone, city in accounts[300:330]
    ]
    namesakes = [
        (-1 - p, first, last, *random_contact(), city + 1)
        for p, first, last, _, _, city in accounts[400:460]
    ]
    placeholders = [(5000 + n, None, "", "n/a", "000-000-0000", 0) for n in range(40)]
    return accounts + spouses + namesakes + placeholders + [accounts[1000]] * 899


def write_accounts(target_dir, accounts: list[tuple]) -> str:
    return write_tables(
        target_dir,
        individuals=[(n, n) for n in range(len(accounts))],
        contacts=[(n, None, *account[1:5]) for n, account in enumerate(accounts)],
        customer_addresses=[(n, n) for n in range(len(accounts))],
        addresses=[
            (n, f"{n} Fen Walk", None, f"City {account[5]}", 1)
            for n, account in enumerate(accounts)
        ],
    )


@pytest.mark.parametrize("people", [2000, 20_000])
def test_common_names_in_same_city_are_not_merged(spark, tmp_path, people):
    rng = random.Random(9)

    def sample_zipf(values: list) -> list:
        return rng.choices(
            values, [1 / rank for rank in range(1, len(values) + 1)], k=people
        )

    def random_words(count: int) -> list[str]:
        return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]

    samples = enumerate(
        zip(
            sample_zipf(random_words(300)),
            sample_zipf(random_words(2000)),
            sample_zipf(list(range(200))),
        )
    )
    accounts = [
        (n, first, last, f"a{n}@example.test", f"555-1{n:06d}", city)
        for n, (first, last, city) in samples
    ]
    namesake_pairs = sum(
        math.comb(size, 2)
        for size in Counter((a[1], a[2], a[5]) for a in accounts).values()
    )
    for n, first, last, email, phone, city in accounts[: people // 10]:
        email = rng.choice([email, f"b{n}@example.test"])
        phone = rng.choice([phone, f"555-2{n:06d}"])
        accounts.append(
            (n, rng.choice([first, first, first[1:]]), last, email, phone, city)
        )
    predicted_ids = to_pandas_by_customer(
        person_match_model(spark, write_accounts(tmp_path, accounts))
    ).person_id
    predicted_pairs = sum(
        math.comb(size, 2) for size in Counter(predicted_ids).values()
    )
    true_positives = sum(
        math.comb(size, 2)
        for size in Counter(
            zip(predicted_ids, [account[0] for account in accounts])
        ).values()
    )
    # About 75% of duplicates keep their email or phone. The rest can be distinguished from namesakes only by a rare name.
    shared_contact_pairs = sum(
        duplicate[3][0] == "a" or duplicate[4][4] == "1"
        for duplicate in accounts[people:]
    )
    assert (
        namesake_pairs > people // 100
        and true_positives / predicted_pairs > 0.95
        and true_positives > shared_contact_pairs
    )


def test_person_matching_precision_and_recall_on_held_out_manual_reviews(spark):
    input_dir = get_sample_data_dir("sf0.1")
    person_ids = (
        to_pandas_by_customer(person_match_model(spark, input_dir))
        .set_index("customer_id")
        .person_id
    )
    reviews = pd.read_parquet(
        f"{input_dir}/match_reviews.parquet", dtype_backend="numpy_nullable"
    ).dropna()
    predicted_match = reviews.customer_id_a.map(
        person_ids
    ) == reviews.customer_id_b.map(person_ids)
    true_positives = (predicted_match & reviews.same_person).sum()
    assert (
        true_positives / predicted_match.sum() > 0.95
        and true_positives / reviews.same_person.sum() > 0.8
    )


def test_person_matching_merges_re_registrations_but_not_households_or_namesakes(
    spark, tmp_path, as_if_large
):
    accounts = generate_synthetic_accounts()
    result = to_pandas_by_customer(
        person_match_model(
            spark, write_accounts(tmp_path / "in", accounts), str(tmp_path)
        )
    )
    accounts_by_person = defaultdict(list)
    for customer_id, (person_id, *_) in enumerate(accounts):
        accounts_by_person[person_id].append(customer_id)
    assert result.person_id.tolist() == [
        accounts_by_person[person_id][0] for person_id, *_ in accounts
    ]
    assert Counter(result.number_of_accounts) == {
        1: len(accounts) - 1300,
        2: 400,
        900: 900,
    }
    for old_id, new_id in (accounts_by_person[person_id] for person_id in range(200)):
        expected_email = (
            accounts[new_id][3] if "@" in accounts[new_id][3] else accounts[old_id][3]
        )
        assert (result.email_address[old_id], result.address_line1[old_id]) == (
            expected_email,
            f"{new_id} Fen Walk",
        )
    assert ["similar_name", "same_city"] in MatchModel.load(
        spark, str(tmp_path / "match_model")
    ).rules


def test_person_matching_retains_all_edge_case_accounts(spark, awkward):
    result = to_pandas_by_customer(person_match_model(spark, awkward))
    accounts_by_person = result.groupby("person_id").customer_id
    assert result.customer_id.tolist() == list(range(1, 121))
    assert (accounts_by_person.transform("min") == result.person_id).all()
    assert (accounts_by_person.transform("size") == result.number_of_accounts).all()


@pytest.mark.parametrize(
    "job",
    [
        customer_clusters,
        lapse_risk_model,
        next_year_spend_model,
        monthly_sales_forecast,
        person_match_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert collect_rows(job(spark, empty)) == []
