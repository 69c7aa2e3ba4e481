"""Toxicity scoring with two class-conditional Kneser-Ney language models.

A text is scored by the difference between its toxic and non-toxic log-likelihood per word; see ``kneser_ney``.
A logistic calibration curve, fitted on held-out documents, converts that difference to a probability.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import sanitize_text
from tillbook.llm.documents import join_to_documents
from tillbook.llm.kneser_ney import BROADCAST_ENTRIES, DISCOUNT, KneserNeyPair
from tillbook.storage.scratch import materialize

CALIBRATION_DOCUMENTS = 2000

_CALIBRATION_FRACTION = 0.2
_TOXIC_WORD_FRACTIONS = (0.9, 0.3, 0.1, 0.03, 0.01, 0.003)
_L2_PENALTY = 0.01


def _fit_logistic_regression(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit a weighted, L2-regularized logistic regression by Newton's method. Return the loss, slope and intercept."""
    design = np.column_stack([values, np.ones(len(values))])
    coefs = np.zeros(2)
    for _ in range(100):
        predicted = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
        hessian = (
            design.T * weights * predicted * (1 - predicted)
        ) @ design + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (weights * (predicted - labels)) + _L2_PENALTY * coefs
        )
        coefs -= step / max(1, np.abs(step).max())
    loss = (
        weights @ np.logaddexp(0, (1 - 2 * labels) * (design @ coefs))
        + _L2_PENALTY / 2 * coefs @ coefs
    )
    return float(loss), *coefs.tolist()


class Calibration(NamedTuple):
    """A logistic curve that maps a log-ratio, computed at the toxic word fraction ``share``, to a probability.

    Ratios far beyond the scale ``usual`` are compressed logarithmically, so a few outliers cannot flatten the curve.
    """

    share: float = 0.1
    usual: float = 0.01
    slope: float = 1.0
    intercept: float = -2.0

    @classmethod
    def fit(
        cls, ratios: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
    ) -> Calibration:
        """Return the best curve over all toxic word fractions, reweighting classes to match the full labelled set."""
        weights = (class_sizes / np.bincount(labels))[labels]
        fits = []
        for fraction, values in zip(_TOXIC_WORD_FRACTIONS, ratios.T):
            scale = float(np.median(np.abs(values))) or 1.0
            loss, slope, intercept = _fit_logistic_regression(
                np.arcsinh(values / scale), labels, weights / weights.mean()
            )
            fits.append(
                (slope <= 0, loss, cls(fraction, scale, max(slope, 0.0), intercept))
            )
        return min(fits)[-1]

    def probability(self, ratio: Column) -> Column:
        return 0.5 + 0.5 * F.tanh(
            (self.slope * F.asinh(ratio / self.usual) + self.intercept) / 2
        )


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    joined = join_to_documents(
        docs.select("doc_id", "text"), labels.select("key", "toxic"), "inner"
    )
    return joined.select("key", sanitize_text("record.text").alias("text"), "toxic")


def _is_in_class_sample(examples: DataFrame, label: int, size: int) -> Column:
    """Return a predicate for the ``size`` examples of class ``label`` with the lowest ``draw`` hash."""
    in_class = F.col("toxic") == label
    cutoff = (
        examples.filter(in_class)
        .orderBy("draw")
        .limit(size)
        .agg(F.max("draw"))
        .first()[0]
    )
    return in_class & (F.col("draw") <= cutoff)


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the calibration that converts their log-ratio to a probability."""

    models: KneserNeyPair
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        discount: float = DISCOUNT,
        broadcast_entries: int = BROADCAST_ENTRIES,
        calibration_documents: int = CALIBRATION_DOCUMENTS,
        seed: int = 0,
    ) -> ToxicityModel:
        """Train on all documents (``doc_id``, ``text``) that have a ``toxic`` value of 0 or 1 in ``labels``.

        Null labels are ignored, an id with several labels takes the highest, and texts are deduplicated across ids
        within each class. Other columns are ignored. If a class has fewer than two texts, none can be held out for
        calibration, so a default curve is used and a warning is issued. With no labels at all, the model gives every
        text the same low score.

        :param broadcast_entries: the maximum number of model weights to broadcast to the executors.
            The rest are joined, so this does not affect the scores.
        :param calibration_documents: the maximum number of documents held out of training for calibration.
            Each class contributes a fifth of its texts, up to half of this limit.
        """
        doc_id = F.col("doc_id").try_cast(docs.schema["doc_id"].dataType).alias("key")
        valid_labels = (
            labels.filter(F.col("toxic").isin(0, 1))
            .groupBy(doc_id)
            .agg(F.max("toxic").cast("int").alias("toxic"))
        )
        hashed = docs.select(
            "doc_id", F.xxhash64(F.lit(seed), sanitize_text("text")).alias("draw")
        )
        by_text_hash = join_to_documents(hashed, valid_labels, "inner").groupBy(
            "toxic", "record.draw"
        )
        deduplicated = by_text_hash.agg(F.min("key").alias("key"))
        examples = materialize(
            deduplicated.groupBy("key", "toxic").agg(F.min("draw").alias("draw"))
        )
        class_sizes = examples.agg(
            *[F.count_if(F.col("toxic") == label) for label in (0, 1)]
        ).first()
        holdout_sizes = [
            min(
                math.ceil(_CALIBRATION_FRACTION * size),
                calibration_documents // 2,
                size - 1,
            )
            for size in class_sizes
        ]

        def fit_models(training: DataFrame) -> KneserNeyPair:
            return KneserNeyPair.fit(
                _join_labels(docs, training),
                discount=discount,
                broadcast_entries=broadcast_entries,
            )

        if min(holdout_sizes) < 1:
            warnings.warn(
                "too few labelled texts to calibrate toxicity scores; using a default curve",
                stacklevel=2,
            )
            return cls(fit_models(examples), Calibration())
        is_holdout = _is_in_class_sample(
            examples, 0, holdout_sizes[0]
        ) | _is_in_class_sample(examples, 1, holdout_sizes[1])
        models = fit_models(examples.filter(~is_holdout))
        scored = models.log_ratios(
            _join_labels(docs, examples.filter(is_holdout)),
            _TOXIC_WORD_FRACTIONS,
            ["key", "toxic"],
        )
        sample = (
            scored.groupBy("key", "toxic")
            .agg(F.max("ratios").alias("ratios"))
            .toArrow()
            .sort_by("key")
        )
        ratios = np.array(sample["ratios"].to_pylist())
        return cls(
            models,
            Calibration.fit(ratios, sample["toxic"].to_numpy(), np.array(class_sizes)),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its ``text`` as a whole is toxic.

        Null texts and texts without words score zero. There is no length limit; scoring uses about 30 bytes of memory
        per character. Duplicate rows, duplicate ids and null ids are scored independently, empty input gives empty
        output, and other columns are ignored.
        """
        score = F.when(
            F.col("n_words") > 0, self.calibration.probability(F.col("ratios")[0])
        ).otherwise(0.0)
        return self.models.log_ratios(
            docs, [self.calibration.share], ["doc_id"]
        ).select("doc_id", score.alias("score"))
