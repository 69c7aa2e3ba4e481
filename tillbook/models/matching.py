"""Unsupervised record linkage of accounts that belong to one person (Fellegi and Sunter, 1969; Winkler, 1988).

Each pair of accounts has an agreement level for name, place, email and phone. The model treats all pairs
as a mixture of matches and non-matches, without ever materializing the pairs:

1. The pairs that agree at given levels are counted from group sizes, as n(n - 1) / 2.
2. Expectation maximization on those few counts gives each agreement pattern a match probability.
3. The weakest patterns that meet the probability threshold become match rules. All accounts that are equal on a
   rule's columns match each other, so they are linked by grouping and then resolved into connected components.
4. Name and city alone are weak evidence if the name is common or the city large. They link accounts only where
   the expected number of namesakes is small relative to the learned rate of duplicate registrations.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import (
    normalize_email,
    normalize_text,
    full_name,
    normalize_phone,
)
from tillbook.models.parameters import StoredModel
from tillbook.operators.components import (
    connected_components,
    relabel,
    shared_key_edges,
)
from tillbook.operators.customers import with_contact
from tillbook.operators.geography import with_home_address
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.spelling import find_one_edit_pairs
from tillbook.sources.dataset import SalesData, SalesDataSource, load
from tillbook.storage.scratch import materialize, resolve_output_folder

# For each field, the column that must be equal for two accounts to agree at level 1, 2 and so on.
# Each level implies the ones before it; level 0 is no agreement.
AGREEMENT_LEVELS = {
    "name": ("similar_name", "same_name"),
    "place": ("same_city", "same_address"),
    "email": ("same_email",),
    "phone": ("same_phone",),
}
_AGREEMENT_COLUMNS = [
    column for levels in AGREEMENT_LEVELS.values() for column in levels
]
_SHAPE = tuple(len(levels) + 1 for levels in AGREEMENT_LEVELS.values())
_PATTERNS = list(np.ndindex(_SHAPE))
_NAME_AND_CITY_PATTERNS = [(1, 1, 0, 0), (2, 1, 0, 0)]
_NAME_AND_CITY = ["similar_name", "same_city"]


def _pattern_columns(pattern: Sequence[int]) -> list[str]:
    return [
        levels[level - 1]
        for levels, level in zip(AGREEMENT_LEVELS.values(), pattern)
        if level
    ]


def _has_personal_agreement(pattern: Sequence[int]) -> bool:
    """Check that two or more fields agree, including name or email, since households often share place and phone."""
    agreeing_fields = {
        field for field, level in zip(AGREEMENT_LEVELS, pattern) if level
    }
    return len(agreeing_fields) >= 2 and not agreeing_fields.isdisjoint(
        {"name", "email"}
    )


def _hash_or_null(*parts: Column | str) -> Column:
    """Hash the columns into a comparison key, or return null if any is null so that missing values never match."""
    return F.when(reduce(operator.and_, map(F.isnotnull, parts)), F.xxhash64(*parts))


def _normalize_accounts(data: SalesData) -> DataFrame:
    """Return each individual's raw attributes along with the normalized columns used for comparison."""
    people = with_contact(
        with_home_address(data.individuals, data, "left", data.addresses),
        data.contacts,
        data.individuals,
    )
    return (
        people.withColumn(
            "name", full_name(normalize_text("first_name"), normalize_text("last_name"))
        )
        .withColumn("same_name", _hash_or_null("name"))
        .withColumn("same_city", _hash_or_null("province_id", normalize_text("city")))
        .withColumn(
            "same_address", F.when(F.col("same_city").isNotNull(), F.col("address_id"))
        )
        .withColumns(
            {
                "same_email": normalize_email("email_address"),
                "same_phone": normalize_phone("phone"),
            }
        )
    )


def _cluster_similar_names(accounts: DataFrame) -> DataFrame:
    """Return the ``similar_name`` key and expected number of chance ``namesakes`` for each spelling in each city.

    A cluster (``family``) holds the spellings connected by single edits within one city, and is represented by the one
    found in the most cities. Expected namesakes are its occurrences in other cities, scaled to this city's size.
    """
    distinct_names = (
        accounts.select("same_city", "name", "same_name").dropna().distinct()
    )
    spellings = materialize(
        distinct_names.withColumn("family", F.xxhash64("same_city", "same_name"))
    )
    typo_pairs = find_one_edit_pairs(spellings, "name", ["same_city"], ["family"])
    labels = connected_components(
        typo_pairs.select(F.col("a.family").alias("a"), F.col("b.family").alias("b"))
    )
    city_counts = materialize(
        spellings.groupBy("same_name").agg(F.count("*").alias("cities"))
    )
    cities = F.col("cities")
    total, singletons, doubletons = city_counts.agg(
        F.sum(cities), F.count_if(cities == 1), F.count_if(cities == 2)
    ).first()
    # Good-Turing estimate of how often a name seen in only one city would recur.
    smoothing = (2 * doubletons + 1) / (singletons + 1)
    members = materialize(
        skew_aware_join(
            relabel(spellings, "family", labels),
            city_counts,
            "same_name",
            keys_like=spellings,
        )
    )
    clusters = members.groupBy("family", "same_city").agg(
        F.max(F.struct(cities, "same_name"))["same_name"].alias("similar_name"),
        F.sum(cities - 1).alias("elsewhere"),
    )
    with_city_size = skew_aware_join(
        clusters,
        materialize(spellings.groupBy("same_city").count()),
        "same_city",
        keys_like=spellings,
    )
    namesakes = (
        (F.col("elsewhere") + smoothing)
        * F.col("count")
        / (F.lit(total) - F.col("count") + 1)
    )
    cluster_stats = with_city_size.select(
        "family", "similar_name", namesakes.cast("double").alias("namesakes")
    )
    return materialize(
        members.join(cluster_stats, "family").select(
            "same_city", "same_name", "similar_name", "namesakes"
        )
    )


def _build_comparison_keys(accounts: DataFrame) -> DataFrame:
    """Return each account's agreement columns and expected ``namesakes``."""
    keys = skew_aware_join(
        accounts,
        _cluster_similar_names(accounts),
        ["same_city", "same_name"],
        "left",
        spread_by="customer_id",
    )
    keys = keys.withColumn("similar_name", F.coalesce("similar_name", "same_name"))
    # A unique email or phone can never match. Nulling it out lets most accounts skip most patterns.
    for column in ("same_email", "same_phone"):
        shared_values = materialize(
            accounts.groupBy(column).count().filter(F.col("count") > 1)
        )
        keys = skew_aware_join(
            keys,
            shared_values,
            column,
            "left",
            spread_by="customer_id",
            keys_like=accounts,
        )
        keys = keys.withColumn(
            column, F.when(F.col("count").isNotNull(), F.col(column))
        ).drop("count")
    return keys.select("customer_id", "contact_id", *_AGREEMENT_COLUMNS, "namesakes")


def _with_account_weights(keys: DataFrame) -> DataFrame:
    """Add a ``weight`` to each account. Duplicates that differ at most in address share a total weight of two.

    Their pair count grows quadratically, so one heavily duplicated record would otherwise dominate the fit.
    """
    serialized_keys = F.to_json(
        F.struct(*[column for column in _AGREEMENT_COLUMNS if column != "same_address"])
    )
    records = keys.withColumn("record", F.xxhash64(serialized_keys))
    duplicate_counts = materialize(
        records.groupBy("record").count().filter(F.col("count") > 2)
    )
    with_counts = skew_aware_join(
        records, duplicate_counts, "record", "left", spread_by="customer_id"
    )
    return with_counts.withColumn("weight", F.coalesce(2 / F.col("count"), F.lit(1.0)))


def count_agreement_patterns(keys: DataFrame, weight: str | None = None) -> np.ndarray:
    """Count the account pairs with each exact agreement pattern, as an array with one axis per field.

    With a ``weight`` column, a pair counts as the product of its two weights.
    """
    pattern_keys = [
        _hash_or_null(*columns) if (columns := _pattern_columns(pattern)) else F.lit(0)
        for pattern in _PATTERNS
    ]
    row_weight = F.col("each")
    group_weight = F.col("size")
    pair_counts = (
        keys.withColumn("each", F.col(weight) if weight else F.lit(1.0))
        .select(
            row_weight, F.posexplode(F.array(*pattern_keys)).alias("pattern", "value")
        )
        .filter(F.col("value").isNotNull())
        .groupBy("pattern", "value")
        .agg(
            F.sum(row_weight).alias("size"),
            F.sum(row_weight * row_weight).alias("with_itself"),
        )
        .groupBy("pattern")
        .agg(F.sum((group_weight * group_weight - F.col("with_itself")) / 2))
    )
    counts = np.zeros(_SHAPE)
    for pattern_idx, pairs in pair_counts.collect():
        counts[_PATTERNS[pattern_idx]] = pairs
    # Counts are cumulative here (agreement at this level or higher); differencing along each axis makes them exact.
    for axis in range(counts.ndim):
        counts = -np.diff(counts, axis=axis, append=0)
    return np.maximum(counts, 0)


def _expected_counts_if_independent(pairs: np.ndarray) -> np.ndarray:
    """Return each pattern's expected pair count assuming independent fields, with add-one smoothing."""
    axes = range(pairs.ndim)
    marginals = [
        pairs.sum(axis=tuple(other for other in axes if other != axis), keepdims=True)
        + 1
        for axis in axes
    ]
    return reduce(
        np.multiply,
        [marginal / marginal.sum() for marginal in marginals],
        pairs.sum() + 1,
    )


def estimate_match_probabilities(
    counts: np.ndarray, iterations: int = 200
) -> np.ndarray:
    """Estimate each pattern's match probability by EM, initially treating two or more agreeing fields as a match."""
    probability = (np.count_nonzero(np.indices(counts.shape), axis=0) >= 2).astype(
        float
    )
    for _ in range(iterations):
        matches = _expected_counts_if_independent(counts * probability)
        non_matches = _expected_counts_if_independent(counts * (1 - probability))
        probability = matches / (matches + non_matches)
    return probability


@dataclass(frozen=True)
class MatchModel(StoredModel):
    """The learned match ``rules``, each a list of columns that must be equal, and the ``evidence`` for every pattern.

    The name-and-city rule applies only to accounts with at most ``max_namesakes`` expected namesakes.
    """

    rules: list[list[str]]
    max_namesakes: float
    evidence: list[dict]

    @classmethod
    def fit(cls, keys: DataFrame, min_probability: float) -> MatchModel:
        counts = count_agreement_patterns(_with_account_weights(keys), "weight")
        probability = estimate_match_probabilities(counts)
        candidates = [
            p
            for p in _PATTERNS
            if _has_personal_agreement(p) and p not in _NAME_AND_CITY_PATTERNS
        ]
        # A rule also links every stronger pattern, so all of those must meet the threshold too.
        accepted = [
            p
            for p in candidates
            if probability[tuple(slice(n, None) for n in p)].min() >= min_probability
        ]
        minimal_patterns = [
            p
            for p in accepted
            if not any(q != p and np.less_equal(q, p).all() for q in accepted)
        ]
        evidence = [
            {
                "agree_on": _pattern_columns(p),
                "pairs": counts[p],
                "probability": probability[p],
            }
            for p in _PATTERNS
        ]
        # Names are clustered per city, so identical names in different cities may not share a similar_name.
        minimal_patterns += [(2, *p[1:]) for p in minimal_patterns if p[:2] == (1, 0)]
        matches = sum(counts[p] * probability[p] for p in _NAME_AND_CITY_PATTERNS)
        matches_per_account = 2 * matches / (np.sqrt(2 * counts.sum()) + 1)
        rules = [
            ["contact_id"],
            _NAME_AND_CITY,
            *map(_pattern_columns, minimal_patterns),
        ]
        return cls(
            rules,
            matches_per_account * (1 - min_probability) / min_probability,
            evidence,
        )

    def link(self, keys: DataFrame) -> DataFrame:
        """Return connected component labels for the accounts linked by the rules."""

        def build_match_key(rule: list[str]) -> Column:
            applies = (
                F.col("namesakes") <= self.max_namesakes
                if rule == _NAME_AND_CITY
                else F.lit(True)
            )
            return F.when(
                applies & _hash_or_null(*rule).isNotNull(), F.to_json(F.struct(*rule))
            )

        match_keys = keys.select(
            "customer_id",
            F.explode(F.array(*map(build_match_key, self.rules))).alias("agreement"),
        ).dropna()
        return connected_components(
            shared_key_edges(match_keys, "customer_id", ["agreement"])
        )


def _build_golden_records(accounts: DataFrame) -> DataFrame:
    """Merge each component's accounts, keeping the newest account's valid value per field and the latest address."""

    def latest_valid(
        key_column: str, *columns: str, order_by: str = "customer_id"
    ) -> Column:
        return F.max_by(
            F.struct(*columns), F.when(F.col(key_column).isNotNull(), F.col(order_by))
        ).alias(key_column)

    merged = accounts.groupBy("component").agg(
        F.min("customer_id").alias("person_id"),
        F.count("*").alias("number_of_accounts"),
        latest_valid("same_name", "first_name", "last_name"),
        latest_valid("same_email", "email_address"),
        latest_valid("same_phone", "phone"),
        latest_valid(
            "same_address",
            "address_line1",
            "address_line2",
            "city",
            "province_id",
            order_by="address_id",
        ),
    )
    attribute_columns = (
        "same_name.*",
        "same_email.*",
        "same_phone.*",
        "same_address.*",
    )
    return merged.select(
        "component", "person_id", "number_of_accounts", *attribute_columns
    )


def person_match_model(
    spark: SparkSession,
    source: SalesDataSource,
    output: str | None = None,
    *,
    min_probability: float = 0.9,
) -> DataFrame:
    """Fit the account matching model, save it under ``match_model``, and merge each person's records.

    Returns one row per individual account: ``person_id`` is the lowest id among the person's accounts, and the
    other columns are that person's golden record. Filter on ``customer_id == person_id`` for one row per person.
    """
    accounts = materialize(_normalize_accounts(load(spark, source)))
    keys = materialize(_build_comparison_keys(accounts))
    model = MatchModel.fit(keys, min_probability)
    model.save(resolve_output_folder(spark, output) / "match_model")
    unlinked = accounts.withColumn("component", F.col("customer_id"))
    labelled = relabel(unlinked, "component", model.link(keys), "customer_id")
    people = skew_aware_join(
        labelled.select("customer_id", "component"),
        _build_golden_records(labelled),
        "component",
    )
    return people.drop("component")
