"""Fit small models, store their parameters as one line of JSON, and apply them as column expressions."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.storage.folders import Folder


@dataclass(frozen=True)
class StoredModel:
    """Base class for models with JSON-serializable fields: numbers, lists and dictionaries."""

    def save(self, folder: Folder) -> None:
        json_df = folder.spark.range(0, 1, numPartitions=1).select(
            F.lit(json.dumps(asdict(self)))
        )
        folder.publish(json_df.write.text)

    @classmethod
    def load(cls, spark: SparkSession, path: str):
        return cls(**json.loads(spark.read.text(path).first().value))


def with_feature_vector(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add the ``features`` vector column that Spark ML estimators expect."""
    inputs = {f"_{name}": column for name, column in features.items()}
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(
        df.withColumns(inputs)
    )


def fit_weights(
    training: DataFrame, features: Mapping[str, Column], family: str, **columns: Column
) -> dict[str, float]:
    """Fit a generalized linear model and return its weights by name, or an empty dict if there are no training rows.

    :param columns: the ``label`` and, optionally, an ``offset`` and a ``weight``.
    """
    if training.isEmpty():
        return {}
    column_params = {f"{name}Col": name for name in columns}
    regression = GeneralizedLinearRegression(
        family=family, regParam=1e-3, tol=1e-3, maxIter=15, **column_params
    )
    model = regression.fit(with_feature_vector(training.withColumns(columns), features))
    return {
        "intercept": model.intercept,
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }


def linear_score(
    weights: Mapping[str, float], features: Mapping[str, Column]
) -> Column:
    """Return the intercept plus the weighted sum of the features. Missing weights default to 0."""
    terms = [column * weights.get(name, 0.0) for name, column in features.items()]
    return sum(terms, F.lit(weights.get("intercept", 0.0)))
