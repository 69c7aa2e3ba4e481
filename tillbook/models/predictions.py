"""Lapse (churn) risk and next-year spend predictions for individual customers.

Each job trains on the year ending at a cutoff and predicts the following year, so no data after the cutoff
leaks into a prediction. By default the latest year is held out and its actuals are returned with the predictions.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.models.parameters import StoredModel, fit_weights, linear_score
from tillbook.models.snapshots import (
    SATURATION_ORDERS,
    YEAR_DAYS,
    build_purchase_features,
    latest_order_date,
    order_rate,
    build_snapshots,
    build_training_and_scoring_sets,
)
from tillbook.operators.percentiles import exact_percentiles
from tillbook.sources.dataset import SalesDataSource, load
from tillbook.storage.scratch import resolve_output_folder

BELIEVED_PERCENTILE = 99

# At this many orders per year, a customer's own order count and the population model are weighted equally.
_SELF_EVIDENT_ORDERS = 50


def _is_active() -> Column:
    return F.col("days_since_order") < YEAR_DAYS


def _order_value() -> Column:
    return F.greatest(
        F.col("lifetime_spend").cast("double") / F.col("lifetime_orders"), F.lit(0.0)
    )


def _shrinkage_weight() -> Column:
    return _SELF_EVIDENT_ORDERS / (F.col("prior_orders") + _SELF_EVIDENT_ORDERS)


@dataclass(frozen=True)
class LapseModel(StoredModel):
    """Logistic regression that predicts whether an active customer places no order in the next year."""

    weights: dict[str, float]
    saturation: int

    @classmethod
    def fit(cls, train_df: DataFrame, saturation: int) -> LapseModel:
        lapsed = (F.col("next_orders") == 0).cast("double")
        weights = fit_weights(
            train_df.filter(_is_active()),
            build_purchase_features(saturation),
            "binomial",
            label=lapsed,
        )
        return cls(weights, saturation)

    def probability(self) -> Column:
        return 1 / (
            1
            + F.exp(
                -linear_score(self.weights, build_purchase_features(self.saturation))
            )
        )


@dataclass(frozen=True)
class SpendModel(StoredModel):
    """Predicts spend as expected order count times expected order value.

    A Poisson regression scales each customer's historical order rate; for frequent buyers, most of the weight goes
    to their own prior-year order count instead. A customer's mean order value is capped at ``believed_percentile``,
    because data entry errors do not recur, and then shrunk towards the population mean.
    """

    weights: dict[str, float]
    typical_value: float
    highest_value: float
    saturation: int

    @classmethod
    def fit(
        cls, train_df: DataFrame, saturation: int, believed_percentile: int
    ) -> SpendModel:
        glm_cols = {
            "label": F.col("next_orders"),
            "offset": F.log(order_rate()),
            "weight": _shrinkage_weight(),
        }
        weights = fit_weights(
            train_df, build_purchase_features(saturation), "poisson", **glm_cols
        )
        if not weights:
            return cls(weights, 0.0, sys.float_info.max, saturation)
        values_df = train_df.withColumn("value", _order_value())
        value_cap = (
            exact_percentiles(values_df, "value", ["years_back"], [believed_percentile])
            .first()
            .value
        )
        return cls(
            weights,
            values_df.agg(F.avg(F.least("value", F.lit(value_cap)))).first()[0],
            value_cap,
            saturation,
        )

    def spend(self) -> Column:
        modelled_orders = order_rate() * F.exp(
            linear_score(self.weights, build_purchase_features(self.saturation))
        )
        expected_orders = _shrinkage_weight() * modelled_orders + (
            1 - _shrinkage_weight()
        ) * F.col("prior_orders")
        capped_value = F.least(_order_value(), F.lit(self.highest_value))
        order_count = F.col("lifetime_orders")
        return (
            expected_orders
            * (capped_value * order_count + self.typical_value)
            / (order_count + 1)
        )


def lapse_risk_model(
    spark: SparkSession,
    source: SalesDataSource,
    output: str | None = None,
    *,
    cutoff: date | None = None,
    saturation: int = SATURATION_ORDERS,
) -> DataFrame:
    """Train and save ``lapse_model``, and return the risk and actual outcome of each customer active at the cutoff."""
    train_df, scoring_df = build_training_and_scoring_sets(load(spark, source), cutoff)
    model = LapseModel.fit(train_df, saturation)
    model.save(resolve_output_folder(spark, output) / "lapse_model")
    return scoring_df.filter(_is_active()).select(
        "customer_id",
        "days_since_order",
        (F.col("next_orders") == 0).alias("lapsed"),
        model.probability().alias("lapse_probability"),
    )


def next_year_spend_model(
    spark: SparkSession,
    source: SalesDataSource,
    output: str | None = None,
    *,
    cutoff: date | None = None,
    saturation: int = SATURATION_ORDERS,
    believed_percentile: int = BELIEVED_PERCENTILE,
) -> DataFrame:
    """Train and save ``spend_model``, and return the prior, actual and predicted spend of each buyer."""
    train_df, scoring_df = build_training_and_scoring_sets(load(spark, source), cutoff)
    model = SpendModel.fit(train_df, saturation, believed_percentile)
    model.save(resolve_output_folder(spark, output) / "spend_model")
    return scoring_df.select(
        "customer_id",
        "prior_spend",
        F.col("next_spend").alias("actual_spend"),
        model.spend().alias("predicted_spend"),
    )


def score_current_customers(
    spark: SparkSession, source: SalesDataSource, models: str
) -> DataFrame:
    """Score customers as of the latest order with both models in the ``models`` folder. Lapse risk is null if inactive."""
    data = load(spark, source)
    lapse_model = LapseModel.load(spark, f"{models}/lapse_model")
    spend_model = SpendModel.load(spark, f"{models}/spend_model")
    return build_snapshots(data, latest_order_date(data)).select(
        "customer_id",
        "days_since_order",
        F.when(_is_active(), lapse_model.probability()).alias("lapse_probability"),
        spend_model.spend().alias("predicted_spend"),
    )
