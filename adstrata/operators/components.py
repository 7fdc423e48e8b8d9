"""Compute connected components by randomized graph contraction.

Each iteration ranks the nodes with a newly seeded hash, merges every node into the lowest-ranked
node among itself and its neighbors, and drops the resulting self-loops. For any graph, a constant
fraction of the nodes is expected to be eliminated per iteration, so even a long chain takes a
logarithmic number of iterations, each over fewer edges than the last. See
Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstrata.operators.joins import join_lookup
from adstrata.session import checkpoint, checkpoint_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` in `edges` (a, b), with an arbitrary member as its `component` ID."""
    label_history = []
    edges = checkpoint_to_parquet(edges.where("a != b"))
    while not edges.isEmpty():
        label_history.append(_label_by_min_neighbor(edges, seed=len(label_history)))
        edges = checkpoint_to_parquet(_contract_edges(edges, label_history[-1]))
    labels = label_history.pop() if label_history else edges.toDF("node", "component")
    for previous_labels in reversed(label_history):
        labels = _relabel(previous_labels, "component", labels)
    return labels


def _label_by_min_neighbor(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("rank"), F.col(node_col).alias("id")
        )

    min_endpoint = F.least(rank_node("a"), rank_node("b")).alias("least")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(F.min("least")["id"].alias("component"))


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its component label, leaving unlabelled nodes as is."""
    joined = join_lookup(
        df, labels.select("node", "component").toDF(node_col, "_label"), node_col
    )
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).drop("_label")


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = _relabel(_relabel(edges, "a", labels), "b", labels).where("a != b")
    return relabelled.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def group_by_shared_items(
    pairs: DataFrame, member_col: str, item_col: str, group_col: str
) -> DataFrame:
    """Add `group_col` to (member, item) pairs: the smallest member reachable through shared items.

    Members that share an item are each linked to the smallest of them rather than pairwise, so a
    high-frequency item adds only one edge per row. Null items create no edges.
    """
    pairs = checkpoint(pairs.select(member_col, item_col))
    min_member_by_item = pairs.groupBy(item_col).agg(F.min(member_col).alias("_anchor"))
    edges = (
        join_lookup(pairs, min_member_by_item, item_col, how="inner")
        .select(member_col, "_anchor")
        .toDF("a", "b")
    )
    initial_labels = pairs.withColumn("_component", F.col(member_col))
    labelled = checkpoint(
        _relabel(initial_labels, "_component", connected_components(edges))
    )
    group_ids = labelled.groupBy("_component").agg(F.min(member_col).alias(group_col))
    return join_lookup(labelled, group_ids, "_component").drop("_component")
