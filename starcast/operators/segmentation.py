"""Segment vectors with k-means, running to convergence and leaving no cluster empty.

Duplicate vectors are merged into one weighted point. Initialization samples a few batches of points far
from earlier samples (Bahmani et al., "Scalable K-Means++", VLDB 2012), then clusters the centroids of their
Voronoi cells, a bounded-size summary of all points. Lloyd's algorithm then runs over the whole table.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.linear_algebra import (
    cell_totals,
    nearest_centers,
    squared_distances,
    to_matrix,
)
from starcast.operators.als import FactorModel
from starcast.operators.clustering import with_nearest_center
from starcast.sources.scratch import materialize, scratch_scope

DEFAULT_NUM_SEGMENTS = 20
CONVERGENCE_TOLERANCE = 0.01

_SEEDING_PASSES = 2
_SAMPLES_PER_CENTER = 25
_RESTARTS = 4
_MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class SegmentModel:
    """A fitted k-means model that assigns each vector to the segment of its nearest anchor.

    Each center is the mean of its segment's members. The anchors are the previous iteration's centers,
    so the nearest anchor and the nearest center agree for all but a few vectors.
    """

    anchors: np.ndarray
    centers: np.ndarray

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add the 1-based ``segment`` and the ``distance`` from ``features`` to that segment's center."""
        anchors, centers = self.anchors, self.centers

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = to_matrix(batch["features"], centers.shape[1])
                nearest = (
                    squared_distances(points, anchors).argmin(axis=1).astype(np.int32)
                )
                distance = np.linalg.norm(points - centers[nearest], axis=1)
                batch = batch.append_column("segment", pa.array(nearest + 1))
                yield batch.append_column("distance", pa.array(distance))

        return vectors.mapInArrow(
            assign_batches, f"{vectors.schema.toDDL()}, segment int, distance double"
        )


def segment_users(model: FactorModel, k: int = DEFAULT_NUM_SEGMENTS) -> DataFrame:
    """Return ``user_id, n_ratings, features, segment, distance`` for every user in a factor model."""
    users = model.side("user").selectExpr("id AS user_id", "n_ratings", "features")
    return fit_segments(users, model.settings.rank, k, model.settings.seed).assign(
        users
    )


def fit_segments(
    vectors: DataFrame,
    rank: int,
    k: int = DEFAULT_NUM_SEGMENTS,
    seed: int = 42,
    unsettled: float = CONVERGENCE_TOLERANCE,
) -> SegmentModel:
    """Cluster ``features`` into ``k`` non-empty segments, largest first.

    There are fewer segments only if there are fewer than ``k`` distinct vectors. ``unsettled`` is the
    convergence tolerance: the maximum fraction of rows closer to another center than to their own.
    """
    if k < 1:
        raise ValueError("need at least one segment")
    with scratch_scope(vectors.sparkSession):
        points = materialize(
            vectors.groupBy("features").agg(F.count("*").alias("weight"))
        )
        shuffled = points.orderBy(F.xxhash64("features", F.lit(seed)))
        sample = _collect_first_points(shuffled, k * _SAMPLES_PER_CENTER, rank)
        if not len(sample):
            return SegmentModel(sample, sample)
        return run_lloyd(
            points,
            sample if len(sample) <= k else _init_centers(points, sample, k, seed),
            unsettled,
        )


def run_lloyd(
    points: DataFrame, centers: np.ndarray, unsettled: float = CONVERGENCE_TOLERANCE
) -> SegmentModel:
    """Run Lloyd's algorithm on distinct ``features`` with a ``weight``.

    Requires at least as many points as ``centers``. The center of an empty cluster is reinitialized
    to the point farthest from the remaining centers.
    """
    (k, rank), anchors, sizes = centers.shape, None, None
    for _ in range(_MAX_ITERATIONS):
        totals, n_reassigned = _run_lloyd_iteration(points, centers, anchors)
        if anchors is not None and n_reassigned <= unsettled * sizes.sum():
            largest_first = np.argsort(-sizes, kind="stable")
            return SegmentModel(anchors[largest_first], centers[largest_first])
        anchors, (centers, sizes) = centers, _compute_centroids(totals)
        while len(centers) < k:
            farthest = (
                SegmentModel(centers, centers)
                .assign(points)
                .orderBy(F.desc("distance"), "features")
            )
            anchors = None
            centers = np.vstack([centers, _collect_first_points(farthest, 1, rank)])
    raise RuntimeError(f"the segments did not settle within {_MAX_ITERATIONS} passes")


def _run_lloyd_iteration(
    points: DataFrame, centers: np.ndarray, prev_centers: np.ndarray | None
) -> tuple[np.ndarray, float]:
    """Return the ``cell_totals`` for ``centers`` and the total weight reassigned since ``prev_centers``."""

    def aggregate_batch(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        labels = squared_distances(vectors, centers).argmin(axis=1)
        prev_labels = (
            labels
            if prev_centers is None
            else squared_distances(vectors, prev_centers).argmin(axis=1)
        )
        return np.append(
            cell_totals(vectors, weights, labels, len(centers)),
            weights[labels != prev_labels].sum(),
        )

    sums = _summed(points, centers.shape[1], aggregate_batch)
    return sums[:-1].reshape(len(centers), -1), sums[-1]


def _init_centers(
    points: DataFrame, candidates: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Choose ``k`` initial centers, sampling points in proportion to weight times squared distance."""
    rank = candidates.shape[1]
    for step in range(_SEEDING_PASSES):
        # Weighted sampling without replacement: take the top points by sampling weight / Exp(1) variate.
        exp_variate = F.expr(
            f"-ln((pmod(xxhash64(features, {seed}, {step}), {2**40}) + 0.5D) / {2**40})"
        )
        sampling_weight = F.expr("weight * distance * distance")
        ranked = with_nearest_center(points, candidates).orderBy(
            F.desc(sampling_weight / exp_variate)
        )
        candidates = np.vstack(
            [candidates, _collect_first_points(ranked, k * _SAMPLES_PER_CENTER, rank)]
        )

    def aggregate_batch(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return cell_totals(
            vectors, weights, nearest_centers(vectors, candidates), len(candidates)
        )

    summary = _compute_centroids(
        _summed(points, rank, aggregate_batch).reshape(len(candidates), -1)
    )
    rng = np.random.default_rng(seed)
    return min(
        (_fit_local_k_means(*summary, k, rng) for _ in range(_RESTARTS)),
        key=lambda fit: fit[0],
    )[1]


def _fit_local_k_means(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ on a summary of at most 75 vectors per center; return the cost and centers."""
    centers = vectors[:0]
    min_sq_distances = np.ones(len(vectors))
    while len(centers) < k:
        sampled_index = (
            weights * min_sq_distances / rng.exponential(size=len(vectors))
        ).argmax()
        centers = np.vstack([centers, vectors[sampled_index]])
        min_sq_distances = squared_distances(vectors, centers).min(axis=1)
    cost = np.inf
    while True:
        distances = squared_distances(vectors, centers)
        prev_cost = cost
        cost = weights @ distances.min(axis=1)
        if not cost < prev_cost:
            return cost, centers
        totals = cell_totals(vectors, weights, distances.argmin(axis=1), k)
        centers[totals[:, -1] > 0] = _compute_centroids(totals)[0]


def _compute_centroids(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and total weight of each non-empty cluster."""
    non_empty = totals[totals[:, -1] > 0]
    return non_empty[:, :-1] / non_empty[:, -1:], non_empty[:, -1]


def _collect_first_points(sorted_points: DataFrame, n: int, rank: int) -> np.ndarray:
    return to_matrix(
        sorted_points.limit(n).select("features").toArrow()["features"], rank
    ).astype(float)


def _summed(
    points: DataFrame, rank: int, aggregate_batch: Callable[..., np.ndarray]
) -> np.ndarray:
    """Sum ``aggregate_batch(vectors, weights)`` over all batches of points and return a flat array."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            aggregate_batch(
                to_matrix(batch["features"], rank), np.asarray(batch["weight"])
            )
            for batch in batches
        )
        yield pa.record_batch(
            {"place": np.arange(np.size(total)), "value": np.ravel(total).astype(float)}
        )

    sums = (
        points.mapInArrow(sum_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
    )
    return np.asarray(sums.toArrow().sort_by("place")[1])
