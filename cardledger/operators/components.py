"""Group transitively linked rows using connected components.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration merges the nodes that share the same lowest-ranked neighbour, which removes a
constant fraction of the nodes on average. The iteration count is therefore logarithmic in the size of the
largest component, regardless of its diameter, and each iteration processes less data than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.nulls import all_not_null
from cardledger.operators.joins import skew_lookup_join
from cardledger.sinks.scratch import materialize


def group_linked_items(items: DataFrame, id_col: str, links_col: str) -> DataFrame:
    """Group items that share a link, directly or transitively.

    Args:
        id_col: name of a unique, non-null ID column.
        links_col: name of an array column of the item's distinct links, of any type. Null links are ignored.

    Returns:
        One row per item with `group_id` (the minimum item ID in the group), `group_size` and `shared_links`
        (the number of the item's links that it shares with another item).
    """
    item_links = items.select(id_col, F.explode_outer(links_col).alias("link"))
    link_anchors = (
        item_links.filter(all_not_null("link"))
        .groupBy("link")
        .agg(F.min(id_col).alias("anchor"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    # Represent each shared link by its minimum item ID (the anchor) to avoid generating all pairs of its items.
    item_anchors = skew_lookup_join(
        item_links, link_anchors, ["link"], row_id=id_col
    ).groupBy(id_col)
    item_anchors = materialize(
        item_anchors.agg(F.collect_list("anchor").alias("anchors")), "anchors"
    )
    item_nodes = item_anchors.withColumn(
        "node", F.coalesce(F.array_min("anchors"), id_col)
    )

    edges = item_nodes.select(F.col("node").alias("a"), F.explode("anchors").alias("b"))
    item_components = skew_lookup_join(
        item_nodes, connected_components(edges), ["node"], row_id=id_col
    ).select(
        id_col,
        F.coalesce("component", "node").alias("component"),
        F.array_size("anchors").cast("bigint").alias("shared_links"),
    )
    item_components = materialize(item_components, "components")
    groups = item_components.groupBy("component").agg(
        F.min(id_col).alias("group_id"), F.count("*").alias("group_size")
    )
    grouped_items = skew_lookup_join(
        item_components, groups, ["component"], "inner", id_col
    )
    return grouped_items.select(id_col, "group_id", "group_size", "shared_links")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to a representative node, `component`. Self-loops are ignored."""
    contractions = []
    edges = _materialize_distinct_edges(edges)
    while not edges.isEmpty():
        # Use each ranking for two iterations: a hub first takes the lowest adjacent rank, then absorbs its neighbours.
        contraction = materialize(
            _label_by_best_neighbour(edges, ranking=len(contractions) // 2), "merges"
        )
        edges = _materialize_distinct_edges(
            _relabel_nodes(_relabel_nodes(edges, contraction, "a"), contraction, "b")
        )
        contractions.append(contraction)

    # Compose the mappings in reverse so that each join is only as large as its own iteration.
    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for prev_contraction in reversed(contractions):
        labels = _relabel_nodes(prev_contraction, labels, "component")
    return labels


def _label_by_best_neighbour(edges: DataFrame, ranking: int) -> DataFrame:
    """Set each node's `component` to the node with the lowest hash rank among itself and its neighbours."""
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(ranking), endpoint).alias("rank"),
            F.col(endpoint).alias("id"),
        )
        for endpoint in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*ranked_endpoints).alias("best"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("best.id", "best.rank").alias("component")
    )


def _relabel_nodes(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace the node IDs in `column` with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        skew_lookup_join(df, label_lookup, [column])
        .withColumn(column, F.coalesce("_label", column))
        .select(df.columns)
    )


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the undirected edges and materialize the result."""
    canonical_edges = (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF("a", "b")
    )
    return materialize(canonical_edges.distinct(), "edges")
