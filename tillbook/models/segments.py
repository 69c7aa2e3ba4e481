"""Customer segmentation by k-means on recency, order count and spend (RFM), as an alternative to fixed thresholds."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import coalesce_zero
from tillbook.models.parameters import StoredModel, with_feature_vector
from tillbook.operators.histories import dated_orders
from tillbook.operators.profiles import buyers
from tillbook.sources.dataset import SalesData, SalesDataSource, load
from tillbook.storage.scratch import materialize, resolve_output_folder

MEASURES = ("days_since_order", "number_of_orders", "total_amount")


def build_rfm_features(data: SalesData) -> DataFrame:
    """Compute each individual's recency, order count and spend from dated orders only."""
    buyers_df = buyers(data.replace(sales_orders=dated_orders(data.sales_orders)))
    return buyers_df.withColumn("total_amount", coalesce_zero("total_amount")).select(
        "customer_id", *MEASURES
    )


def _log_transform(measure: str) -> Column:
    return F.log1p(F.greatest(F.col(measure).cast("double"), F.lit(0.0)))


@dataclass(frozen=True)
class SegmentModel(StoredModel):
    """K-means centroids over the log-transformed, standardized RFM features, numbered by ascending spend."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, rfm_df: DataFrame, segments: int) -> SegmentModel:
        stats = [
            F.array(*[agg_fn(_log_transform(measure)) for measure in MEASURES])
            for agg_fn in (F.avg, F.stddev_pop)
        ]
        row_count, means, stddevs = rfm_df.agg(F.count("*"), *stats).first()
        if row_count == 0:
            zeros = [0.0] * len(MEASURES)
            return cls(zeros, zeros, [zeros])
        scaler = cls(means, stddevs, [])
        kmeans_model = KMeans(k=segments, maxIter=60, tol=0.01, seed=0).fit(
            with_feature_vector(rfm_df, scaler.point())
        )
        return replace(
            scaler,
            centres=sorted(
                (c.tolist() for c in kmeans_model.clusterCenters()),
                key=lambda c: c[::-1],
            ),
        )

    def point(self) -> dict[str, Column]:
        """Return the standardized feature columns. A feature with zero variance is set to 0."""
        return {
            measure: (
                (_log_transform(measure) - mean) / stddev
                if stddev > 1e-12
                else F.lit(0.0)
            )
            for measure, mean, stddev in zip(MEASURES, self.means, self.deviations)
        }

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add ``cluster``, the index of the nearest centroid, to a DataFrame with the ``MEASURES`` columns."""
        features = {f"_{measure}": scaled for measure, scaled in self.point().items()}
        distances = F.array(
            *[
                sum((F.col(name) - c) ** 2 for name, c in zip(features, centroid))
                for centroid in self.centres
            ]
        )
        nearest_index = F.array_position(distances, F.array_min(distances)) - 1
        return (
            rfm_df.withColumns(features)
            .withColumn("cluster", nearest_index.cast("int"))
            .drop(*features)
        )


def customer_clusters(
    spark: SparkSession,
    source: SalesDataSource,
    output: str | None = None,
    *,
    segments: int = 5,
) -> DataFrame:
    """Fit the model, save its scaling and centroids under ``segment_model``, and assign each individual a cluster."""
    rfm_df = materialize(build_rfm_features(load(spark, source)))
    model = SegmentModel.fit(rfm_df, segments)
    model.save(resolve_output_folder(spark, output) / "segment_model")
    return model.assign(rfm_df)
