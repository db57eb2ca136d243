"""Community detection on the bipartite user-item rating graph.

The objective is bipartite modularity (Barber, "Modularity and Community Detection in Bipartite
Networks", 2007). With item communities fixed, it is a sum with one term per user, so all users can be
reassigned in parallel, and then all items. These sweeps alone reach a local optimum with many small
communities, so between sweeps each community can merge into the neighbor with the largest gain.

Every step aggregates edges per node or community before comparing them, so a high-degree node yields
one row per adjacent community. Edges are partitioned and cached once, and labels are shuffled to
those partitions. Labels are DataFrames of ``node, n_links, community`` with encoded ids.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.components import label_components, relabel_nodes
from starcast.operators.concurrency import run_concurrently
from starcast.operators.joins import get_join_task_count, lookup_join, stripes
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import OTHER_ROLE, ROLES
from starcast.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_and_measure,
    scratch_scope,
)

MIN_MODULARITY_GAIN = 0.001
CONVERGENCE_TOLERANCE = 0.02
EDGES_PER_TASK = 1_000_000

_LABEL_COLUMNS = ["node", "n_links", "community"]


@dataclass(frozen=True)
class _CommunityAssignment:
    labels: dict[str, DataFrame]
    modularity: float


@dataclass(frozen=True)
class _AdjacencyLists:
    """Adjacency lists for each role, keyed by the ``other`` endpoint and split into ``pages`` of bounded size."""

    pages: dict[str, DataFrame]
    size: int

    def labelled(self, role: str, other_labels: DataFrame) -> DataFrame:
        """Return each edge's ``node, n_links`` for ``role``, with the ``other`` endpoint and its ``community``."""
        page = F.explode(F.sequence(F.lit(0), stripes(F.col("n_links")) - 1))
        page_labels = other_labels.select(
            F.col("node").alias("other"), page.alias("page"), "community"
        )
        joined = self.pages[role].join(page_labels, ["other", "page"])
        return joined.select(F.inline("nodes"), "other", "community")

    def counted(self, role: str, other_labels: DataFrame) -> DataFrame:
        """Count the edges from each node of ``role`` to each adjacent community, as ``n_inside``."""
        return (
            self.labelled(role, other_labels)
            .groupBy(_LABEL_COLUMNS)
            .agg(F.count("*").alias("n_inside"))
        )


def detect_communities(
    matrix: RatingMatrix,
    min_gain: float = MIN_MODULARITY_GAIN,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> DataFrame:
    """Return ``role, id, n_links, community, n_inside, modularity`` per user and item, ignoring rating values.

    Merging continues while a round raises modularity by more than ``min_gain``. Every resulting community
    is internally connected, and at most a fraction ``tolerance`` of the users, and of the items, could
    raise modularity by moving individually. Community ids are unique but not consecutive.
    """
    spark = matrix.ratings.sparkSession
    with scratch_scope(spark) as materialize_result, _cache_adjacency_lists(
        matrix
    ) as graph:
        singletons = (
            matrix.side("item", "n")
            .select("item_id", "item_n", "item_id")
            .toDF(*_LABEL_COLUMNS)
        )
        best, gain = _reassign_nodes(graph, singletons), 1.0
        while gain > min_gain:
            candidate = _reassign_nodes(graph, _merge_communities(graph, best.labels))
            gain = candidate.modularity - best.modularity
            best = candidate if gain > 0 else best

        # The loop terminates: splits never lower modularity, and a sweep raises it while any node can improve.
        while True:
            labels = _split_disconnected_communities(graph, best.labels)
            evaluations = run_concurrently(
                spark,
                (partial(_evaluate_labels, graph, labels, role) for role in ROLES),
            )
            if all(metrics["unsettled"] <= tolerance for _, metrics in evaluations):
                break
            best = _reassign_nodes(graph, labels["item"])

        (users, metrics), (items, _) = evaluations
        nodes = matrix.entities.withColumnRenamed("code", "node").join(
            users.union(items), "node"
        )
        modularity = F.lit(metrics["modularity"]).alias("modularity")
        return materialize_result(
            nodes.select("role", "id", "n_links", "community", "n_inside", modularity)
        )


@contextmanager
def _cache_adjacency_lists(matrix: RatingMatrix) -> Iterator[_AdjacencyLists]:
    """Yield adjacency lists cached until the context exits. Lost partitions are recomputed from the matrix."""
    n_tasks = get_join_task_count(
        matrix.ratings.sparkSession, matrix.n_ratings, EDGES_PER_TASK
    )
    pages = {}
    try:
        for role, other_role in OTHER_ROLE.items():
            page = F.pmod(F.hash(f"{role}_id"), stripes(F.col(f"{other_role}_n")))
            edges = matrix.ratings.select(
                f"{other_role}_id", page, f"{role}_id", f"{role}_n"
            )
            edges = edges.toDF("other", "page", "node", "n_links").repartition(
                n_tasks, "other", "page"
            )
            nodes = F.collect_list(F.struct("node", "n_links")).alias("nodes")
            pages[role] = (
                edges.groupBy("other", "page")
                .agg(nodes)
                .sortWithinPartitions("other", "page")
            )
            # Populate the cache eagerly: Spark only relies on its partitioning once it is materialized.
            pages[role].persist().count()
        yield _AdjacencyLists(pages, matrix.n_ratings)
    finally:
        for cached in pages.values():
            cached.unpersist()


def _score_candidate_communities(
    graph: _AdjacencyLists, role: str, other_labels: DataFrame
) -> DataFrame:
    """Return ``n_inside`` and the modularity contribution ``score`` per node of ``role`` and adjacent community.

    A node's scores sum to at least 0, so a non-adjacent community can never be its best.
    """
    volumes = other_labels.groupBy("community").agg(F.sum("n_links").alias("volume"))
    edge_counts = lookup_join(graph.counted(role, other_labels), volumes, "community")
    m = float(graph.size)
    return edge_counts.withColumn(
        "score", F.expr(f"(n_inside * {m}D - double(n_links) * volume) / {m * m}D")
    )


def _reassign_nodes(
    graph: _AdjacencyLists, item_labels: DataFrame
) -> _CommunityAssignment:
    """Assign each user to the best community given ``item_labels``, then reassign each item the same way."""
    labels = {"item": item_labels}
    for role in ROLES:
        candidates = _score_candidate_communities(
            graph, role, labels[OTHER_ROLE[role]]
        ).groupBy("node", "n_links")
        best = candidates.agg(F.max(F.struct("score", "community")).alias("best"))
        labels[role], metrics = materialize_and_measure(
            best.select("node", "n_links", "best.*"),
            modularity=F.zeroifnull(F.sum("score")),
        )
    return _CommunityAssignment(labels, metrics["modularity"])


def _merge_communities(
    graph: _AdjacencyLists, labels: dict[str, DataFrame]
) -> DataFrame:
    """Return item labels after merging each community into its best neighbor, if that is larger and not moving."""
    degrees = (
        labels[role].select("community", F.col("n_links").alias(role)) for role in ROLES
    )
    volumes = DataFrame.unionByName(*degrees, allowMissingColumns=True).groupBy(
        "community"
    )
    volumes = volumes.agg(
        F.struct(*(F.expr(f"double(nvl(sum({role}), 0)) AS {role}s") for role in ROLES))
    )

    cross_edges = _with_current_community(
        graph.counted("item", labels["user"]), labels["item"]
    ).filter("community != own")
    pairs = cross_edges.selectExpr(
        "stack(2, community, own, own, community) AS (node, label)", "n_inside"
    )
    pairs = pairs.groupBy("node", "label").agg(F.sum("n_inside").alias("count"))
    pairs = lookup_join(
        lookup_join(pairs, volumes.toDF("node", "a"), "node"),
        volumes.toDF("label", "b"),
        "label",
    )
    candidates = pairs.selectExpr(
        "node",
        f"count * {float(graph.size)}D - a.users * b.items - b.users * a.items AS gain",
        "label",
        "struct(b.users + b.items, label + 0) > struct(a.users + a.items, node + 0) AS is_larger",
    )
    proposals = (
        candidates.filter("gain > 0")
        .groupBy("node")
        .agg(F.max(F.struct(candidates.columns[1:])).alias("best"))
    )
    proposals = materialize(
        proposals.filter("best.is_larger").select("node", "best.label")
    )
    accepted_merges = lookup_join(
        proposals, proposals.selectExpr("node AS label"), "label", "left_anti"
    )
    merged = materialize(relabel_nodes(labels["item"], "community", accepted_merges))
    drop_materialized(proposals)
    return merged


def _split_disconnected_communities(
    graph: _AdjacencyLists, labels: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Relabel nodes so that each connected component of a community becomes its own community."""
    internal_edges = _with_current_community(
        graph.labelled("item", labels["user"]), labels["item"]
    ).filter("community = own")
    components = label_components(internal_edges.select("node", "other"))
    components = components and materialize(components)
    singletons = {
        role: labels[role].select("node", "n_links", "node").toDF(*_LABEL_COLUMNS)
        for role in ROLES
    }
    return {
        role: materialize(relabel_nodes(singletons[role], "community", components))
        for role in ROLES
    }


def _evaluate_labels(
    graph: _AdjacencyLists, labels: dict[str, DataFrame], role: str
) -> tuple[DataFrame, dict]:
    """Return a role's labels with ``n_inside``, plus ``modularity`` and the fraction that can improve (``unsettled``)."""
    candidates = _score_candidate_communities(graph, role, labels[OTHER_ROLE[role]])
    nodes = _with_current_community(candidates, labels[role])
    current_sums = (
        F.expr(f"sum(if(community = own, {name}, 0)) AS {name}")
        for name in ("n_inside", "score")
    )
    nodes = nodes.groupBy("node", "n_links", "own").agg(
        *current_sums, F.max("score").alias("best_score")
    )
    return materialize_and_measure(
        nodes.withColumnRenamed("own", "community"),
        modularity=F.zeroifnull(F.sum("score")),
        unsettled=F.expr("nvl(avg(int(best_score > score)), 0)"),
    )


def _with_current_community(df: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup_join(df, labels.selectExpr("node", "community AS own"), "node")
