"""Connected components of the bipartite user-item rating graph.

Uses randomized contraction, which needs a logarithmic number of passes even on long chains;
see Bögeholz et al., "In-database Connected Component Analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.operators.matrix import RatingMatrix
from starcast.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_and_measure,
)


def find_connected_components(matrix: RatingMatrix) -> DataFrame:
    """Return ``role, id, component, n_users, n_items``. Each component is identified by its smallest item id."""
    # Contract each user into their most rated item first, which leaves a much smaller item graph.
    representatives = matrix.ratings.groupBy("user_id").agg(
        F.max_by("item_id", "item_n").alias("node")
    )
    representatives = materialize(representatives)
    edges = lookup_join(matrix.ratings, representatives, "user_id").select(
        "node", F.col("item_id").alias("other")
    )

    members = matrix.entities.join(representatives.toDF("code", "node"), "code", "left")
    members = members.select("role", "id", F.coalesce("node", "code").alias("node"))
    members = materialize(relabel_nodes(members, "node", label_components(edges)))
    is_item = F.col("role") == "item"
    components = members.groupBy("node").agg(
        F.min(F.when(is_item, F.col("id"))).alias("component"),
        F.count_if(~is_item).alias("n_users"),
        F.count_if(is_item).alias("n_items"),
    )
    return lookup_join(members, materialize(components), "node").drop("node")


def label_components(edges: DataFrame, depth: int = 0) -> DataFrame | None:
    """Return ``node, label`` for the edges ``node, other``, or None if no edge joins two different nodes.

    All nodes in a component get the same label, which is the id of one of them.
    """
    endpoints = ("node", "other")
    distinct_edges, metrics = materialize_and_measure(
        edges.filter("node != other")
        .select(
            F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("other")
        )
        .distinct(),
        edges=F.count("*"),
    )
    if not metrics["edges"]:
        return None

    # Merge each node into the node with the lowest hash within two hops, so a star graph collapses in one pass.
    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        label_hash = F.xxhash64(F.lit(depth), "label")
        return candidates.groupBy("node").agg(
            F.min_by("label", label_hash).alias("label")
        )

    neighbors = distinct_edges.union(distinct_edges.select("other", "node")).toDF(
        "node", "label"
    )
    one_hop_labels = select_min_hash_label(
        neighbors.union(neighbors.select("node", "node"))
    )
    labels = materialize(
        select_min_hash_label(relabel_nodes(neighbors, "label", one_hop_labels))
    )
    contracted_labels = label_components(
        relabel_nodes(relabel_nodes(distinct_edges, "node", labels), "other", labels),
        depth + 1,
    )
    drop_materialized(distinct_edges)
    return relabel_nodes(labels, "label", contracted_labels)


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame | None) -> DataFrame:
    """Replace each node in ``column`` with its label, if it has one."""
    if labels is None:
        return df
    joined = lookup_join(
        df, labels.select("node", "label").toDF(column, "_label"), column
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(df.columns)
