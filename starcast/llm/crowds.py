"""Find dense clusters: sets of vectors so close to a pivot that every pair is a near-duplicate.

By the triangle inequality, two vectors within half the threshold angle of a pivot are within the
threshold angle of each other. Links within a cluster can therefore be counted from its size, without
pairwise comparisons. Which clusters are found affects only performance, not the result.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.columns import let
from starcast.operators.joins import lookup_join
from starcast.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_and_measure,
)

# Safety margin on the half-angle check, so rounding error cannot put two members below the threshold.
_MARGIN = 1e-9

_BUCKET_KEY = ["bucket", "label", "dimensions"]


def filter_large_buckets(probes: DataFrame, size_limit: int) -> DataFrame | None:
    """Return rows in buckets larger than ``size_limit``, with the bucket's ``count``, or None if there are none."""
    sizes = probes.groupBy("bucket").count().filter(F.col("count") > size_limit)
    large_buckets, metrics = materialize_and_measure(sizes, buckets=F.count("*"))
    if not metrics["buckets"]:
        return None
    return materialize(
        lookup_join(probes.drop("count"), large_buckets, "bucket", "inner")
    )


def find_dense_clusters(
    probes: DataFrame, nodes: DataFrame, min_cosine: float, size_limit: int
) -> DataFrame:
    """Return ``node, crowd, n_links`` per cluster member, where ``crowd`` is the cluster's minimum node id.

    ``probes`` comes from :func:`filter_large_buckets`, and ``nodes`` has ``node, label, dimensions, vector,
    copies``. ``n_links`` is the sum of the other members' ``copies``. Each pass finds one cluster per
    bucket, so passes repeat as long as they remove more than ``size_limit`` vectors.
    """
    results = []
    while probes is not None:
        members, n = _find_cluster_per_bucket(probes, nodes, min_cosine)
        results.append(members)
        probes = (
            filter_large_buckets(probes.join(members, "node", "left_anti"), size_limit)
            if n > size_limit
            else None
        )
    return reduce(DataFrame.union, results)


def _find_cluster_per_bucket(
    probes: DataFrame, nodes: DataFrame, min_cosine: float
) -> tuple[DataFrame, int]:
    # Some hash tables split a cluster, but the largest bucket its members probe contains nearly all of them.
    largest_buckets = probes.groupBy("node").agg(
        F.max(F.struct("count", "bucket"))["bucket"].alias("bucket")
    )
    direction = _normalize(F.col("vector").cast("array<double>")).alias("direction")
    candidates = materialize(
        largest_buckets.join(nodes, "node").select(
            "node", "copies", *_BUCKET_KEY, direction
        )
    )

    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _MARGIN
    is_inlier = (
        _dot("direction", "pivot")
        > half_angle_cosine * F.sqrt(_dot("pivot", "pivot")) + _MARGIN
    )
    inliers = lookup_join(
        candidates, _compute_pivots(candidates), _BUCKET_KEY, "inner"
    ).filter(is_inlier)
    inliers, metrics = materialize_and_measure(
        inliers.select("node", "copies", *_BUCKET_KEY), size=F.count("*")
    )
    clusters = inliers.groupBy(_BUCKET_KEY).agg(
        F.min("node").alias("crowd"), F.sum("copies").alias("total")
    )
    members = lookup_join(inliers, clusters, _BUCKET_KEY).selectExpr(
        "node", "crowd", "total - copies AS n_links"
    )
    members = materialize(members)
    for df in (candidates, inliers):
        drop_materialized(df)
    return members, metrics["size"]


def _compute_pivots(candidates: DataFrame) -> DataFrame:
    """Compute each bucket's coordinate-wise median, which is robust to a minority of outliers."""
    values = candidates.select(
        *_BUCKET_KEY, F.posexplode("direction").alias("axis", "value")
    )
    medians = values.groupBy(*_BUCKET_KEY, "axis").agg(
        F.percentile_approx("value", 0.5, 100).alias("value")
    )
    return medians.groupBy(_BUCKET_KEY).agg(
        F.expr("sort_array(collect_list(struct(axis, value))).value AS pivot")
    )


def _normalize(vector: Column) -> Column:
    """L2-normalize the vector, prescaling to avoid overflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda scale: F.transform(values, lambda value: value / scale)
        )

    scaled = divide(vector, F.greatest(F.array_max(vector), -F.array_min(vector)))
    return let(scaled, lambda values: divide(values, F.sqrt(_dot(values, values))))


def _dot(vector: Column | str, other: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(vector, other, lambda x, y: x * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
