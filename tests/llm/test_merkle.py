"""Test the Merkle manifest against a pure-Python reference implementation on synthetic rows."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    get_executed_plan,
    create_df,
    in_order,
    collect_rows,
    get_sample_data_dir,
    settings,
)
from tillbook.llm.merkle import (
    LEAF_FIELDS,
    ManifestMismatch,
    audit_rows,
    build_manifest,
    compare_with_manifest,
    folded_root,
    leaf_digest,
)
from tillbook.llm.queries import dataset_manifest, read_table

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
LEAVES_SCHEMA = "doc_id long, source string, leaf string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_digest(row: tuple) -> str:
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def reference_merkle_tree(
    nodes: list[str], fan_in: int
) -> tuple[str, list[list[dict]]]:
    """Return the root hash and the inclusion proof for each leaf."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fan_in] for start in range(0, len(nodes), fan_in)]
    root, parent_proofs = reference_merkle_tree(
        [digest(*group) for group in groups], fan_in
    )
    steps = [
        {"left": group[:n], "right": group[n + 1 :]}
        for group in groups
        for n in range(len(group))
    ]
    return root, [[step, *parent_proofs[n // fan_in]] for n, step in enumerate(steps)]


def reference_manifest(rows: list[tuple], fan_in: int = 3) -> list[tuple]:
    leaves_by_source = {}
    for source, doc_id, leaf in in_order(
        (row[1], row[0], reference_leaf_digest(row)) for row in rows
    ):
        leaves_by_source.setdefault(source, []).append((doc_id, source, leaf))
    trees = [
        reference_merkle_tree([leaf for *_, leaf in leaves], fan_in)
        for leaves in leaves_by_source.values()
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_in
    )
    return [
        (*leaf, subroot, root, proof + subroot_proof)
        for leaves, (subroot, proofs), subroot_proof in zip(
            leaves_by_source.values(), trees, subroot_proofs
        )
        for leaf, proof in zip(leaves, proofs)
    ]


@pytest.mark.parametrize(("fan_in", "block_levels"), [(3, 5), (3, 2), (2, 3)])
def test_manifest_matches_reference_with_nulls_ties_and_duplicates(
    spark, nothing_broadcast, fan_in, block_levels
):
    rng = random.Random(0)
    sizes = {
        None: 4,
        "": 1,
        "a": 2,
        "B": 3,
        "c": 9,
        "d": 10,
        "e": 27,
        "f": 28,
        "￮": 82,
        "😀": 250,
    }
    rows = [
        (
            rng.choice([None, *range(-9, 200)]),
            source,
            rng.choice([None, "en"]),
            n,
            rng.choice([None, "", "-", "é\n"]),
        )
        for source, size in sizes.items()
        for n in range(size)
    ]
    rows += [(1, "copies", None, None, "same")] * 40 + [
        (2, "long", "en", 1, "é word\n" * 500_000)
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rng.sample(rows, len(rows)))
    )
    manifest = build_manifest(docs, fan_in=fan_in, block_levels=block_levels)
    assert sorted(collect_rows(manifest), key=repr) == sorted(
        reference_manifest(rows, fan_in), key=repr
    )


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    row = (7, "a", None, 2, "é")
    leaf = digest("1:7", "1:a", "-", "1:2", "2:é")
    assert collect_rows(audit_rows(create_df(spark, DOCUMENTS_SCHEMA, [row]), {})) == [
        (7, leaf, leaf, leaf, digest(), leaf, True)
    ]
    assert collect_rows(audit_rows(create_df(spark, DOCUMENTS_SCHEMA, []), {})) == []


def test_only_changed_rows_fail_verification(spark):
    text_pairs = [("a", "a"), ("a", "b"), (None, None), (None, ""), ("", None)]
    rows = [(n, f"s{n % 2}", "en", 1, *texts) for n, texts in enumerate(text_pairs)]
    audit_df = audit_rows(
        create_df(spark, f"{DOCUMENTS_SCHEMA}, presented string", rows),
        {"text": "presented"},
    )
    assert [ok for _, ok in sorted(collect_rows(audit_df, "doc_id", "verified"))] == [
        True,
        False,
        True,
        False,
        False,
    ]
    assert sorted(collect_rows(audit_df, "doc_id", "proof_sha256")) == sorted(
        (
            doc_id,
            digest(
                *[sibling for step in proof for sibling in step["left"] + step["right"]]
            ),
        )
        for doc_id, *_, proof in reference_manifest([row[:-1] for row in rows])
    )


def test_stored_manifest_verifies_sample_documents(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.01")
    manifest = dataset_manifest(
        spark, data_dir, output=str(tmp_path / "manifest")
    ).drop("source")
    joined_df = read_table(spark, data_dir, "documents").join(manifest, "doc_id")
    assert (
        joined_df.filter(
            folded_root(leaf_digest(LEAF_FIELDS), "proof") == F.col("root")
        ).count()
        == 1000
    )


def test_skewed_source_is_spread_across_partitions_without_join(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("hot").alias("source")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = build_manifest(docs, fields=["doc_id"])
        counts_df = (
            manifest.filter(folded_root("leaf", "proof") == F.col("root"))
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert not re.search("Join|Python", get_executed_plan(counts_df))
        partition_sizes = [size for _, size in collect_rows(counts_df)]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5000


def reference_leaves_and_root(rows: list[tuple]) -> tuple[list[tuple], str]:
    manifest = reference_manifest(rows)
    return [entry[:3] for entry in manifest], manifest[0][4]


def test_compare_with_manifest_reports_status_per_doc_id(spark):
    def build_rows(*id_text_pairs: tuple) -> list[tuple]:
        return [
            (doc_id, None if doc_id == 2 else "a", "en", 1, text)
            for doc_id, text in id_text_pairs
        ]

    unchanged = [(None, None), (1, "word " * 200_000), (2, "x"), (2, "x"), (2, "y")]
    leaves, root = reference_leaves_and_root(
        build_rows(*unchanged, (3, None), (4, "lost"), (5, "once"))
    )
    modified_df = with_conflicting_columns(
        create_df(
            spark,
            DOCUMENTS_SCHEMA,
            build_rows(*unchanged, (3, ""), (5, "once"), (5, "once"), (6, "new")),
        )
    )
    assert in_order(
        collect_rows(
            compare_with_manifest(
                modified_df, create_df(spark, LEAVES_SCHEMA, leaves), root
            )
        )
    ) == [
        (None, 1, 1, 1, "intact"),
        (1, 1, 1, 1, "intact"),
        (2, 3, 3, 3, "intact"),
        (3, 1, 1, 0, "changed"),
        (4, 1, 0, 0, "missing"),
        (5, 1, 2, 1, "changed"),
        (6, 0, 1, 0, "added"),
    ]
    assert (
        collect_rows(
            compare_with_manifest(
                create_df(spark, DOCUMENTS_SCHEMA, []),
                create_df(spark, LEAVES_SCHEMA, []),
                None,
            )
        )
        == []
    )


def test_detects_row_deleted_from_both_data_and_manifest(spark):
    rows = [(n, "a", "en", 1, "text") for n in range(5)]
    leaves, root = reference_leaves_and_root(rows)
    with pytest.raises(ManifestMismatch):
        compare_with_manifest(
            create_df(spark, DOCUMENTS_SCHEMA, rows[:-1]),
            create_df(spark, LEAVES_SCHEMA, leaves[:-1]),
            root,
        )
