"""Test line deduplication against reference SQL and explicit cases, and the line index lifecycle."""

import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    get_executed_plan,
    create_df,
    in_order,
    collect_rows,
    get_sample_data_dir,
    stopping_at,
)
from tillbook.llm.line_dedup import LineIndex, drop_common_lines, hash_lines
from tillbook.llm.queries import cleaned_lines
from tillbook.llm.queries_sql import CLEANED_LINES


def test_sample_documents_match_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    report_df = cleaned_lines(spark, data_dir)
    assert_matches_corpus_sql(report_df, data_dir, CLEANED_LINES)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report_df))


def test_drop_common_lines_handles_edge_cases(spark, nothing_broadcast):
    many_lines = "\n".join(f"own {n}\nmenu" for n in range(30_000))
    cases = [
        (1, "Menu\nfirst\n\n \t", "first\n\n \t", 4, 1),
        (2, "second\n\x0b MENU\r\nÉté\nmenu", "second\nÉté", 4, 2),
        (3, "menu", "", 1, 1),
        (4, "été\ntwice\ntwice\ntwice\n menu", "été\ntwice\ntwice\ntwice\n menu", 5, 0),
        (5, "été\ntwice\n", "été\ntwice\n", 3, 0),
        (5, "été\ntwice\n", "été\ntwice\n", 3, 0),
        (6, None, "", 1, 0),
        (7, "", "", 1, 0),
        (8, many_lines, many_lines.replace("\nmenu", ""), 60_000, 30_000),
        (None, "menu\nlast", "last", 2, 1),
        (None, "other\nmenu", "other", 2, 1),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", [case[:2] for case in cases])
    )
    cleaned_df = drop_common_lines(
        docs.withColumn("n_lines", docs["text"]), min_documents=3, batches=2
    )
    assert cleaned_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    expected = in_order((doc_id, *rest) for doc_id, _, *rest in cases)
    assert (
        in_order(collect_rows(cleaned_df, "doc_id", "text", "n_lines", "n_dropped"))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_common_lines(documents(spark, []), batches=1)) == []


def test_index_rejects_reopening_with_higher_threshold(spark, tmp_path):
    LineIndex(spark, str(tmp_path), min_documents=2).add(
        hash_lines(documents(spark, ["line"] * 3)), 0
    )
    assert LineIndex(spark, str(tmp_path), min_documents=1).common_lines().count() == 1
    with pytest.raises(ValueError, match="only up to 2"):
        LineIndex(spark, str(tmp_path), min_documents=5)


def test_index_counts_across_batches_compactions_and_restarts(
    spark, tmp_path, nothing_broadcast
):
    def open_index() -> LineIndex:
        return LineIndex(
            spark,
            str(tmp_path / "an index"),
            min_documents=3,
            runs_per_level=2,
            buckets=2,
        )

    def create_batch(batch_id: int):
        return hash_lines(
            documents(spark, [f"always\nbatch {batch_id}\nparity {batch_id % 2}"])
        )

    open_index().add(create_batch(0), 0)
    with stopping_at("level-1"):
        open_index().add(create_batch(1), 1)
    for batch_id in (1, 1, 2, 3, 4):
        open_index().add(create_batch(batch_id), batch_id)

    index = open_index()
    assert [(run.level, run.first, run.last) for run in index.runs()] == [
        (2, 0, 3),
        (0, 4, 4),
    ]
    assert len(index.obsolete_paths()) == 6
    run_dirs = [tmp_path / "an index" / run.name for run in index.runs()]
    compacted_tables, latest_tables = (
        [*map(pq.read_table, run_dir.glob("*.parquet"))] for run_dir in run_dirs
    )
    assert all(
        hashes == sorted(hashes)
        for hashes in (table["line_hash"].to_pylist() for table in compacted_tables)
    )
    assert (
        sum(map(len, latest_tables)) == 2
    ), "a line that is already common is not stored again"
    assert "Exchange" not in get_executed_plan(index.common_lines())
    docs = documents(spark, ["always\nparity 0\nparity 1\nbatch 0"])
    assert collect_rows(index.clean(docs, hash_lines(docs)), "text") == [
        ("parity 1\nbatch 0",)
    ]
