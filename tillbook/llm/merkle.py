"""Build a Merkle manifest of a dataset: one root digest and an inclusion proof for every row.

A leaf's rank, written in base ``fan_in``, is its path through the tree. Leaves are shuffled once into blocks of
bounded size. Each block is then aggregated one digit column at a time, nesting the children in their parent, until
the block is a single struct. Block digests are rolled up in the same way, tier by tier. In the top-down pass, each
block is grouped with the single row that holds its proof, and is then expanded by transforming and exploding its
children. Siblings are nested in their parent struct, so no joins between nodes are needed.
Only built-in Spark functions are used, and document text is read once and never shuffled.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.sliced_windows import (
    SlicedWindowFunction,
    with_sliced_windows,
    rank,
)
from tillbook.storage.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_IN = 3
BLOCK_LEVELS = 5

_PROOF_SCHEMA = "array<struct<left: array<string>, right: array<string>>>"


class ManifestMismatch(ValueError):
    """Raised when the manifest's leaves do not hash to the trusted root, so it cannot be used to verify any row."""


def _combine_digests(digests: Column | str) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of the columns, each encoded as ``-`` if null and otherwise as ``<UTF-8 length>:<text>``."""
    values = [F.col(name).cast("string") for name in fields]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    ]
    return F.sha2(F.concat(*encoded), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: _combine_digests(
            F.concat(step["left"], F.array(acc), step["right"])
        ),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of a proof's sibling digests, ordered from leaf to root and from left to right."""
    return _combine_digests(
        F.flatten(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
        )
    )


def _group_size_measure() -> SlicedWindowFunction:
    def with_unbounded_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    return SlicedWindowFunction(
        F.count("*"),
        lambda size, slice_window: F.sum(size).over(with_unbounded_frame(slice_window)),
        lambda size, row_window: F.coalesce(
            size, F.count("*").over(with_unbounded_frame(row_window))
        ),
    )


class _Tier(NamedTuple):
    """Materialized blocks, each ``levels`` deep. ``size`` is the node count of a ``tree`` at the tier's lowest level."""

    blocks: DataFrame
    levels: int


class _MerkleForest:
    """One Merkle tree per value of ``tree``, built from the leaves' ``digest`` values ordered by ``payload``.

    :ivar roots: the root ``digest`` of each ``tree``.
    """

    def __init__(self, leaves: DataFrame, fan_in: int, block_levels: int):
        self._fan_in, self._tiers = fan_in, []
        # Row ids break ties between duplicate leaves. Materialize them first so that a task retry cannot change them.
        leaves_with_ids = materialize(
            leaves.withColumn("row", F.monotonically_increasing_id())
        )
        max_leaf_count = (
            leaves_with_ids.groupBy("tree").count().agg(F.max("count")).first()[0] or 1
        )
        height = next(
            levels for levels in range(1, 64) if fan_in**levels >= max_leaf_count
        )
        window_functions = {"rank": rank(), "size": _group_size_measure()}
        order_cols = [F.col("payload"), F.col("row")]
        nodes = with_sliced_windows(
            leaves_with_ids,
            window_functions,
            by=["tree"],
            order=order_cols,
            row_id="row",
        )
        nodes = nodes.withColumn("rank", F.col("rank") - 1)
        for base_level in range(0, height, block_levels):
            levels = min(block_levels, height - base_level)
            self._tiers.append(
                _Tier(materialize(self._rolled_up(nodes, levels)), levels)
            )
            nodes = self._tiers[-1].blocks.select(
                "tree",
                "node.digest",
                F.col("block").alias("rank"),
                F.expr(f"(size - 1) div {fan_in**levels} + 1").alias("size"),
                F.col("block").alias("payload"),
            )
        self.roots = nodes.select("tree", "digest")

    def _has_parents(self, level: int) -> Column:
        """Check whether a tree has multiple nodes at this level of a tier. A sole node is propagated unchanged."""
        return F.col("size") > self._fan_in**level

    def _rolled_up(self, nodes: DataFrame, levels: int) -> DataFrame:
        """Aggregate nodes into one row per ``tree`` and ``block``, with the block's subtree nested in ``node``."""
        digit_cols = {
            f"digit_{n}": F.expr(f"rank div {self._fan_in**n} % {self._fan_in}")
            for n in range(levels)
        }
        block_cols = {
            **digit_cols,
            "block": F.expr(f"rank div {self._fan_in**levels}"),
            "node": F.struct("digest", "payload"),
        }
        level_df = nodes.withColumns(block_cols).repartition("block", "tree")
        remaining_digits = list(digit_cols)
        for level in range(levels):
            children = F.sort_array(
                F.collect_list(F.struct(remaining_digits.pop(0), "node"))
            )["node"].alias("children")
            child_digests = F.col("children.digest")
            digest = (
                F.when(self._has_parents(level), _combine_digests(child_digests))
                .otherwise(child_digests[0])
                .alias("digest")
            )
            parents = level_df.groupBy("block", "tree", "size", *remaining_digits).agg(
                children
            )
            level_df = parents.withColumn("node", F.struct(digest, "children"))
        return level_df.select("tree", "block", "size", "node")

    def _unfolded(self, blocks: DataFrame, level: int) -> DataFrame:
        """Explode each ``node`` into its children at ``level``, prepending each child's siblings to its proof."""
        child_digests = F.col("node.children.digest")

        def attach_proof(child: Column, index: Column) -> Column:
            left = F.slice(child_digests, 1, index)
            right = F.slice(child_digests, index + 2, self._fan_in)
            extended_proof = F.array_prepend(
                "proof", F.struct(left.alias("left"), right.alias("right"))
            )
            proof = F.when(self._has_parents(level), extended_proof).otherwise(
                F.col("proof")
            )
            return F.struct(child.alias("node"), proof.alias("proof"))

        return blocks.select(
            "tree",
            "size",
            "above",
            F.inline(F.transform("node.children", attach_proof)),
        )

    def proofs(self, root_proofs: DataFrame) -> DataFrame:
        """Return each leaf's ``tree``, ``payload``, ``digest`` and ``proof``, along with its tree's ``above`` value.

        :param root_proofs: each ``tree`` with its root's ``proof`` and a value ``above`` to propagate to its leaves.
        """
        nodes = root_proofs.withColumn("payload", F.lit(0).cast("long"))
        for blocks, levels in reversed(self._tiers):
            block_proofs = nodes.select(
                "tree", F.col("payload").alias("block"), "above", "proof"
            )
            agg_exprs = [
                F.any_value(name, True).alias(name)
                for name in ("size", "node", "above", "proof")
            ]
            nodes = (
                blocks.unionByName(block_proofs, allowMissingColumns=True)
                .groupBy("block", "tree")
                .agg(*agg_exprs)
            )
            for level in reversed(range(levels)):
                nodes = self._unfolded(nodes, level)
            nodes = nodes.select(
                "tree", "node.payload", "node.digest", "above", "proof"
            )
        return nodes


def _build_forests(
    hashed_df: DataFrame, carry_names: Iterable[str], fan_in: int, block_levels: int
) -> tuple[_MerkleForest, _MerkleForest]:
    """Build one tree per ``source`` over its ``leaf`` digests, and a dataset-level tree over their roots."""
    if fan_in < 2 or block_levels < 1:
        raise ValueError(
            "a parent needs room for two children, and a block for one level"
        )
    leaves = hashed_df.select(
        "source", "leaf", F.struct("doc_id", "leaf", *carry_names)
    ).toDF("tree", "digest", "payload")
    source_forest = _MerkleForest(leaves, fan_in, block_levels)
    subroots = source_forest.roots.select(F.lit(0), "digest", "tree").toDF(
        "tree", "digest", "payload"
    )
    return source_forest, _MerkleForest(subroots, fan_in, block_levels)


def build_manifest(
    docs: DataFrame,
    *,
    fields: Sequence[str] = LEAF_FIELDS,
    carry: Mapping[str, Column] | None = None,
    fan_in: int = FAN_IN,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``leaf``, source ``subroot``, dataset ``root`` and ``proof``.

    Each source's leaves are sorted by ascending id. Until one node remains, each group of ``fan_in`` consecutive nodes
    (the last may be smaller) is replaced by the SHA-256 of their concatenated hex digests. The subroots, sorted by
    source in byte order, are combined into the root in the same way.
    A proof lists the ``left`` and ``right`` siblings at each step from the leaf to the root; see ``folded_root``.

    Null sources and ids sort first, and ties on id are broken by leaf digest. Null and empty fields hash differently,
    and texts may be of any length. Duplicate rows produce duplicate leaves, empty input produces an empty manifest,
    and other columns are ignored.

    :param fields: the columns included in the leaf digest.
    :param carry: extra expressions to evaluate on each row and return with its proof, keyed by a distinct column name.
    :param block_levels: the maximum number of tree levels nested in one struct. Does not affect the result.
    """
    carry, leaf = carry or {}, leaf_digest(fields).alias("leaf")
    hashed_df = docs.select(
        "doc_id", "source", leaf, *[value.alias(name) for name, value in carry.items()]
    )
    source_forest, dataset_tree = _build_forests(hashed_df, carry, fan_in, block_levels)

    root_df = dataset_tree.roots.select(
        "tree", "digest", F.array().cast(_PROOF_SCHEMA)
    ).toDF("tree", "above", "proof")
    roots = F.struct(F.col("digest").alias("subroot"), F.col("above").alias("root"))
    proofs_df = source_forest.proofs(
        dataset_tree.proofs(root_df)
        .select("payload", roots, "proof")
        .toDF("tree", "above", "proof")
    )
    carry_cols = [F.col("payload")[name].alias(name) for name in carry]
    return proofs_df.select(
        "payload.doc_id",
        F.col("tree").alias("source"),
        "payload.leaf",
        "above.*",
        "proof",
        *carry_cols,
    )


def audit_rows(
    docs: DataFrame,
    field_overrides: Mapping[str, str],
    *,
    fields: Sequence[str] = LEAF_FIELDS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Build the manifest of ``docs`` and verify an alternate version of each row against the original's proof.

    Returns the original's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof_sha256``, the alternate version's
    ``folded_root``, and ``verified``, which is true if the roots match. Edge cases are handled as in ``build_manifest``.

    :param field_overrides: maps a subset of ``fields`` to the columns that hold their alternate values.
    """
    carry = {
        "presented": leaf_digest([field_overrides.get(name, name) for name in fields])
    }
    manifest = build_manifest(docs, fields=fields, carry=carry, fan_in=fan_in)
    audit_cols = proof_digest("proof").alias("proof_sha256"), folded_root(
        "presented", "proof"
    ).alias("folded_root")
    audit_df = manifest.select("doc_id", "leaf", "subroot", "root", *audit_cols)
    return audit_df.withColumn("verified", F.col("folded_root") == F.col("root"))


def recompute_root(manifest: DataFrame, *, fan_in: int = FAN_IN) -> str | None:
    """Recompute the root from a manifest's leaves, or return ``None`` if the manifest is empty.

    An inclusion proof only shows that one row belongs to the tree. Recomputing the root also shows that none is missing.
    """
    _, dataset_tree = _build_forests(manifest, [], fan_in, BLOCK_LEVELS)
    root_row = dataset_tree.roots.first()
    return root_row.digest if root_row else None


def compare_with_manifest(
    docs: DataFrame,
    manifest: DataFrame,
    root: str | None,
    *,
    fields: Sequence[str] = LEAF_FIELDS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compare a later copy of a dataset with its manifest, per ``doc_id``. Only the ``root`` needs to be trusted.

    ``n_listed`` counts the id's rows in the manifest, ``n_found`` those in ``docs`` and ``n_intact`` those in both.
    The ``status`` is ``missing`` if none is found, ``added`` if none is listed, ``intact`` if all match, and otherwise
    ``changed``. A different number of duplicates counts as a change. Null ids are grouped as one id, texts may be of
    any length, two empty inputs produce an empty result, and other columns are ignored.

    :param fields: must match the value passed to ``build_manifest``, as must ``fan_in``.
    :raises ManifestMismatch: if a leaf in the manifest has been removed, added or modified.
    """
    if recompute_root(manifest, fan_in=fan_in) != root:
        raise ManifestMismatch(
            f"the leaves of the manifest do not give the root {root}"
        )
    n_listed, n_found, n_intact = map(F.col, ("n_listed", "n_found", "n_intact"))
    sum_exprs = F.sum(n_listed).alias("n_listed"), F.sum(n_found).alias("n_found")
    manifest_leaves = manifest.select(
        "doc_id", "leaf", F.lit(1).alias("n_listed"), F.lit(0).alias("n_found")
    )
    all_leaves = manifest_leaves.union(
        docs.select("doc_id", leaf_digest(fields), F.lit(0), F.lit(1))
    )
    counts_by_leaf = all_leaves.groupBy("doc_id", "leaf").agg(*sum_exprs)
    counts_by_id = counts_by_leaf.groupBy("doc_id").agg(
        *sum_exprs, F.sum(F.least(n_listed, n_found)).alias("n_intact")
    )
    status = F.when(n_found == 0, "missing").when(n_listed == 0, "added")
    return counts_by_id.withColumn(
        "status",
        status.when(n_intact == F.greatest(n_listed, n_found), "intact").otherwise(
            "changed"
        ),
    )
