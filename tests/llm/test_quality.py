"""Test quality signals against a pure-Python reference, and host-level filtering on synthetic hosts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    get_executed_plan,
    create_df,
    in_order,
    collect_rows,
    get_sample_data_dir,
)
from tillbook.llm.quality import (
    MOST_PRIOR_WEIGHT,
    BetaPrior,
    QualityRule,
    drop_low_quality,
    extract_host,
    evaluate_hosts,
    evaluate_documents,
    compute_text_signals,
)
from tillbook.llm.queries import document_quality
from tillbook.llm.queries_sql import DOCUMENT_QUALITY

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def reference_signals(text: str) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_signals_match_reference_including_long_texts(spark):
    rng = random.Random(0)
    fragments = [
        *"aaabbA#<😀\xa0",
        "  ",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "a b a\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    # 300,000 distinct trigrams are enough to produce hash collisions.
    texts += [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        "x " * 200_000,
        " ".join(map(str, range(300_000))),
    ]
    actual = sorted(
        collect_rows(
            documents(spark, texts).select(
                "doc_id", compute_text_signals("text").alias("signals")
            )
        )
    )
    assert [signals for _, signals in actual] == [
        reference_signals(text or "") for text in texts
    ]


def test_sample_documents_match_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    report_df = document_quality(spark, data_dir)
    assert_matches_corpus_sql(report_df, data_dir, DOCUMENT_QUALITY)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report_df))


def test_drops_all_pages_of_low_quality_host_but_keeps_small_host(
    spark, tmp_path, nothing_broadcast
):
    rng = random.Random(0)
    page_counts = {"big": (900, 20), "spam": (10, 50), "tiny": (0, 1), None: (1, 30)}
    page_counts |= {f"site{n}": (20, n % 3) for n in range(30)}
    pages = [
        (host, generate_text(rng, 60) + suffix)
        for host, (n_good, n_bad) in page_counts.items()
        for suffix in [""] * n_good + [" $$$" * 3] * n_bad
    ]
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [(n, *page) for n, page in enumerate(pages)]
    )
    filtered_df = drop_low_quality(with_conflicting_columns(docs))
    assert filtered_df.columns == with_conflicting_columns(docs).columns
    assert Counter(host for (host,) in collect_rows(filtered_df, "source")) == {
        h: sum(n) for h, n in page_counts.items() if h != "spam"
    }
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_corpus_sql(
        document_quality(spark, str(tmp_path)), str(tmp_path), DOCUMENT_QUALITY
    )


def test_smoothed_rates_match_posterior_means_under_true_prior(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 30, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    rows = [
        (str(host), ["r"] * int(n < failures[host]))
        for host, size in enumerate(sizes)
        for n in range(size)
    ]
    host_stats = evaluate_hosts(
        create_df(spark, "host string, failed_rules array<string>", rows),
        [QualityRule("r", "false")],
    )
    rates = {
        int(host): rule_rates["r"]
        for host, rule_rates in collect_rows(host_stats, "host", "rates")
    }
    assert [rates[host] for host in range(len(sizes))] == pytest.approx(
        (failures + 2) / (sizes + 10), abs=0.025
    )


@pytest.mark.parametrize(
    "moments", [(None, None, None), (0.3, None, 0.1), (0.0, 0.0, 0.1), (0.5, 0.3, 1.0)]
)
def test_prior_has_max_weight_without_between_host_variance(moments):
    assert BetaPrior.from_moments(*moments).weight == MOST_PRIOR_WEIGHT


def test_extract_host_normalizes_urls(spark):
    urls = ["https://WWW.Example.org:80/a?b", " Example.org. ", "not a url", "", None]
    hosts = collect_rows(
        documents(spark, urls).select(extract_host("text").alias("host"))
    )
    assert hosts == [
        ("example.org",),
        ("example.org",),
        ("not a url",),
        (None,),
        (None,),
    ]


def test_handles_nulls_duplicates_ties_and_empty_input(spark):
    rows = [
        (None, "a", None),
        (1, "a", ""),
        (2, "a", "one"),
        (2, "a", "one"),
        (3, None, "one"),
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    evaluated_df = evaluate_documents(
        docs,
        rules=[QualityRule("empty", "n_words = 0", is_base=True, max_host_rate=0.5)],
    )
    expected = [
        (None, True, False),
        (1, True, False),
        (2, False, True),
        (2, False, True),
        (3, False, True),
    ]
    assert (
        in_order(collect_rows(evaluated_df, "doc_id", "base_failed", "kept"))
        == expected
    )
    strict_df = evaluate_documents(
        docs, rules=[QualityRule("empty", "n_words = 0", max_host_rate=0.4)]
    )
    assert collect_rows(strict_df.where("kept"), "doc_id") == [(3,)]
    assert (
        collect_rows(evaluate_documents(create_df(spark, DOCUMENTS_SCHEMA, []))) == []
    )


def test_incremental_batch_uses_cumulative_host_stats(spark):
    rules = [
        QualityRule("empty", "n_words = 0"),
        QualityRule("symbols", "n_symbols > 0"),
    ]
    old_docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, f"site{n % 5}", "fine" if n % 5 else "$$$") for n in range(100)],
    )
    new_docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (100, "site0", "fine"),
            (101, "site1", "$$$"),
            (102, "new", "fine"),
            (103, None, None),
        ],
    )
    previous_stats = evaluate_hosts(evaluate_documents(old_docs, rules=rules), rules)
    filtered_df = drop_low_quality(new_docs, rules=rules[::-1], earlier=previous_stats)
    assert sorted(collect_rows(filtered_df, "doc_id")) == [(101,), (102,), (103,)]

    incremental_stats = evaluate_hosts(
        evaluate_documents(new_docs, rules=rules), rules, earlier=previous_stats
    )
    full_stats = evaluate_hosts(
        evaluate_documents(old_docs.union(new_docs), rules=rules), rules
    )
    columns = "host", "documents", "failures", "host_faults"
    assert sorted(collect_rows(incremental_stats, *columns)) == sorted(
        collect_rows(full_stats, *columns)
    )
    with pytest.raises(ValueError, match="other rules"):
        evaluate_documents(new_docs, earlier=previous_stats)
