"""Connected components of linked records, for graphs of any diameter or component size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import skew_aware_join
from tillbook.storage.scratch import materialize


def shared_key_edges(
    links: DataFrame, node_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Build edges (``a``, ``b``) that connect nodes sharing a non-null key.

    Each node is linked to the key's minimum node, so a key with n nodes yields a star of n - 1 edges, not n squared.
    """
    min_nodes = materialize(
        links.groupBy(*key_cols)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("highest"))
        .filter(F.col("a") != F.col("highest"))
        .drop("highest")
    )
    joined_df = skew_aware_join(links, min_nodes, key_cols, spread_by=node_col)
    return joined_df.select("a", F.col(node_col).alias("b")).filter(
        F.col("a") != F.col("b")
    )


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by id, which collapses the stars from ``shared_key_edges``. Later ones rank by hash,
    which roughly halves any path, even one with sequential ids. Each hash seed is used for two iterations,
    because two iterations with the same ranking collapse any star.
    """
    incident_edges = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    a, b = F.col("a"), F.col("b")
    rank_a, rank_b = (
        F.xxhash64(F.lit((iteration + 1) // 2), endpoint) if iteration else endpoint
        for endpoint in (a, b)
    )
    min_endpoint = F.when(rank_a < rank_b, a).otherwise(b)
    return incident_edges.groupBy("node").agg(
        F.min_by(min_endpoint, F.least(rank_a, rank_b)).alias("component")
    )


def relabel(
    df: DataFrame,
    node_col: str,
    labels: DataFrame,
    spread_by: str | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their component labels, leaving unlabelled nodes unchanged."""
    lookup_df = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    labelled_df = skew_aware_join(
        df, lookup_df, node_col, "left", spread_by=spread_by, keys_like=keys_like
    )
    return labelled_df.withColumn(node_col, F.coalesce("_label", node_col)).drop(
        "_label"
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return the distinct edges between different representatives. Both joins share one hot-key sample of all endpoints."""
    contracted = edges
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node"))
    for endpoint in ("a", "b"):
        relabelled = relabel(
            contracted.withColumnRenamed(endpoint, "node"),
            "node",
            representatives,
            keys_like=nodes,
        )
        contracted = relabelled.withColumnRenamed("node", endpoint)
    non_loop_edges = contracted.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with a ``component``, the id of one node in that component.

    Each iteration merges nodes into a neighbour and contracts the edges, until none remain. The graph shrinks
    geometrically, so the iteration count is logarithmic in the longest path. Each iteration is materialized
    to truncate lineage.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_select_representatives(edges, len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    labels = mappings.pop()
    for representatives in reversed(mappings):
        labels = materialize(relabel(representatives, "component", labels))
    return labels.select("node", "component")


def with_group_aggregates(
    members: DataFrame,
    node_col: str,
    labels: DataFrame,
    metrics: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return each member with its group's minimum id, its group's size, and ``metrics`` aggregated over the group.

    Most members have no label. These singletons keep their own values and skip the aggregation.

    :param members: one row per ``node_col`` value, with a column for each entry in ``metrics``.
    :param labels: the output of ``connected_components``.
    """
    aggregates = {"group_id": F.min, "group_size": F.sum, **metrics}
    labelled_df = materialize(
        members.join(labels.withColumnRenamed("node", node_col), node_col, "left")
    ).withColumns({"group_id": F.col(node_col), "group_size": F.lit(1).cast("long")})
    singletons_df = labelled_df.filter(F.col("component").isNull())
    linked_df = labelled_df.filter(F.col("component").isNotNull())
    groups_df = linked_df.groupBy("component").agg(
        *[agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
    )
    enriched_df = skew_aware_join(
        linked_df.select(node_col, "component"),
        groups_df,
        "component",
        spread_by=node_col,
    )
    return singletons_df.unionByName(enriched_df).select(node_col, *aggregates)
