"""Rule-based quality filtering at the document and host level.

A few bad pages say little about a site, but a site on which most pages are bad rarely has good ones. Rule failures are
therefore aggregated per host, each failure rate is shrunk towards a beta prior fitted across all hosts, and the
host-level results are joined back to the documents. Texts are read once and never shuffled.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import once, sanitize_text
from tillbook.llm.documents import exclude_documents
from tillbook.operators.joins import skew_aware_join
from tillbook.storage.scratch import materialize

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW_WORDS = 3
# Lower and upper bounds on the prior weight, as an equivalent number of documents per host.
LEAST_PRIOR_WEIGHT = 2.0
MOST_PRIOR_WEIGHT = 1000.0

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_SYMBOL_PATTERN = r"[^#*$%&|<>]+"


@dataclass(frozen=True)
class QualityRule:
    """A quality check applied to each document.

    :param fails: a SQL predicate on the fields of ``compute_text_signals`` that is true when the document fails.
    :param is_base: whether a failure rejects the document itself. Every failure counts towards its host's failure rate.
    :param max_host_rate: the maximum smoothed failure rate at which a host is kept.
    """

    name: str
    fails: str
    is_base: bool = False
    max_host_rate: float = 0.5


QUALITY_RULES = (
    QualityRule("short", "n_words < 50", is_base=True, max_host_rate=0.9),
    QualityRule("repetitive", "100 * n_repeat_words > 50 * n_words", is_base=True),
    QualityRule("symbols", "10 * n_symbols > n_words"),
    QualityRule("duplicate_lines", "10 * n_dup_lines > 3 * n_lines"),
    QualityRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
)


def _filter_to_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` occurs more than once. Sorting the entries must make equal keys adjacent."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: key(entry).isin(
                *[key(F.get(ordered, i + n)) for n in (-1, 1)]
            ),
        )

    return once(F.sort_array(entries), filter_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as longs, with the hash in the high bits and the start index in the low bits.
    Only those with a duplicate hash are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def add_coverage(acc: Column, start: Column) -> Column:
        end = start + WINDOW_WORDS
        return F.struct(
            (acc["count"] + end - F.greatest(start, acc["end"])).alias("count"),
            end.alias("end"),
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    )
    hashed = F.transform(
        first_words,
        lambda _, start: F.shiftleft(F.xxhash64(*get_ngram(start)), 31) + start,
    )
    candidates = F.transform(
        _filter_to_duplicates(hashed, lambda packed: F.shiftright(packed, 31)),
        unpack_ngram,
    )
    starts = F.sort_array(
        _filter_to_duplicates(candidates, lambda candidate: candidate["text"])["start"]
    )
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("count"), F.lit(0).alias("end")), add_coverage
    )["count"]


def compute_text_signals(text: Column | str) -> Column:
    """Compute a struct of quality signals over the full text in near-linear time. Null or empty text yields zeros.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters in
    ``#*$%&|<>``, ``n_lines`` the non-blank lines and ``n_dup_lines`` the non-blank lines that repeat an earlier one.
    ``n_repeat_words`` counts the words covered by any occurrence of a trigram that appears at least twice.
    """
    sanitized = sanitize_text(text)

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(sanitized, _NON_SYMBOL_PATTERN, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    all_words = F.regexp_extract_all(sanitized, F.lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(sanitized, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return once(
        all_words,
        lambda words: once(non_blank_lines, lambda lines: build_signals(words, lines)),
    )


def extract_host(url: Column | str) -> Column:
    """Extract a URL's host, falling back to the value itself, lowercased and without ``www.``; null if empty."""
    host = F.lower(F.coalesce(F.try_parse_url(url, F.lit("HOST")), F.trim(url)))
    return F.nullif(F.regexp_replace(host, r"^www\.|\.$", ""), F.lit(""))


class BetaPrior(NamedTuple):
    """A beta prior on per-host failure rates, given by its ``mean`` and ``weight`` (a pseudo-count of documents)."""

    mean: float
    weight: float

    @classmethod
    def from_moments(
        cls, mean: float | None, variance: float | None, noise: float | None
    ) -> BetaPrior:
        """Fit the prior to the observed rates by the method of moments, correcting for sampling noise in small hosts.

        If sampling noise explains all of the variance, the prior gets the maximum weight.

        :param noise: the mean reciprocal of the document count per host.
        """
        overdispersion = (
            variance / (mean * (1 - mean)) - noise if variance and noise < 1 else 0
        )
        weight = (
            (1 - noise) / overdispersion - 1
            if overdispersion > 0
            else MOST_PRIOR_WEIGHT
        )
        return cls(mean or 0.0, min(max(weight, LEAST_PRIOR_WEIGHT), MOST_PRIOR_WEIGHT))

    def shrunk_rate(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.mean * self.weight) / (documents + self.weight)


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def _aggregate_host_counts(
    checked_df: DataFrame, rule_names: Sequence[str], earlier: DataFrame | None
) -> DataFrame:
    """Count ``documents`` and per-rule ``failures`` for each ``host``, adding any counts from ``earlier``."""
    failure_flags = F.struct(
        *[
            F.array_contains("failed_rules", name).cast("long").alias(name)
            for name in rule_names
        ]
    )
    counts_df = checked_df.select(
        "host", F.lit(1).alias("documents"), failure_flags.alias("failures")
    )
    if earlier is not None:
        if set(earlier.select("failures.*").columns) != set(rule_names):
            raise ValueError("the earlier verdicts were reached under other rules")
        counts_df = counts_df.unionByName(earlier.select(counts_df.columns))
    failures = F.struct(
        *[F.sum(F.col("failures")[name]).alias(name) for name in rule_names]
    ).alias("failures")
    return (
        counts_df.dropna(subset="host")
        .groupBy("host")
        .agg(F.sum("documents").alias("documents"), failures)
    )


def evaluate_hosts(
    checked_df: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    *,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return one row per ``host`` with ``documents``, per-rule ``failures`` and smoothed ``rates``, and ``host_faults``.

    Hosts are weighted equally when fitting the priors, so the largest hosts cannot dominate them.

    :param checked_df: each document's ``host`` and ``failed_rules``, as returned by ``evaluate_documents``.
    :param earlier: this function's output for all previous batches. The result then covers both old and new
        documents without rereading the old ones.
    """
    hosts_df = materialize(
        _aggregate_host_counts(checked_df, [rule.name for rule in rules], earlier)
    )
    documents = F.col("documents")
    counts = [F.col("failures")[rule.name] for rule in rules]
    moments = [
        F.struct(F.avg(n / documents), F.var_samp(n / documents), F.avg(1 / documents))
        for n in counts
    ]
    priors = [
        BetaPrior.from_moments(*rule_moments)
        for rule_moments in hosts_df.agg(*moments).first()
    ]
    rates = {
        rule: prior.shrunk_rate(count, documents)
        for rule, prior, count in zip(rules, priors, counts)
    }
    return hosts_df.select(
        "host",
        "documents",
        "failures",
        F.struct(*[rate.alias(rule.name) for rule, rate in rates.items()]).alias(
            "rates"
        ),
        _matching_condition_names(
            {rule.name: rate > rule.max_host_rate for rule, rate in rates.items()}
        ).alias("host_faults"),
    )


def evaluate_documents(
    docs: DataFrame,
    *,
    host: Column | str = "source",
    rules: Sequence[QualityRule] = QUALITY_RULES,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``SIGNALS``, ``base_failed``, ``kept``, ``failed_rules``, ``host`` and ``host_faults``.

    A document is kept if it passes all base rules and its host exceeds no threshold; a rate equal to the threshold
    passes. Documents without a host are evaluated on the base rules only. Null and empty texts have zero words, and
    texts may be of any length. Duplicate rows and null ids are each counted and get their own output row. Empty input
    yields empty output, and other columns are ignored.

    :param host: the column holding each row's URL or hostname; see ``extract_host``.
    :param earlier: the ``evaluate_hosts`` output for previous batches, so that hosts are evaluated on their full history.
    """
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("there must be rules, each with a name of its own")
    signals_df = docs.select(
        "doc_id",
        extract_host(host).alias("host"),
        F.inline(F.array(compute_text_signals("text"))),
    )
    failed_rules = _matching_condition_names(
        {rule.name: F.expr(rule.fails) for rule in rules}
    )
    checked_df = materialize(signals_df.withColumn("failed_rules", failed_rules))
    host_faults_df = materialize(
        evaluate_hosts(checked_df, rules, earlier=earlier).select("host", "host_faults")
    )
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in rules if rule.is_base])
    )
    host_faults = F.coalesce("host_faults", F.array())
    return skew_aware_join(
        checked_df, host_faults_df, "host", "left", spread_by="doc_id"
    ).select(
        "doc_id",
        *SIGNALS,
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(host_faults) == 0)).alias("kept"),
        "failed_rules",
        "host",
        host_faults.alias("host_faults"),
    )


def drop_low_quality(
    docs: DataFrame,
    *,
    host: Column | str = "source",
    rules: Sequence[QualityRule] = QUALITY_RULES,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the documents that pass ``evaluate_documents``, preserving all columns.

    Filtering is by ``doc_id``: rows that share an id are kept or dropped together, and rows with a null id are kept.
    """
    evaluated_df = evaluate_documents(docs, host=host, rules=rules, earlier=earlier)
    return exclude_documents(docs, evaluated_df.filter(~F.col("kept")))
