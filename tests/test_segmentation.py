"""Tests that k-means segments are non-empty, centered on their means, and assign nearly all vectors to the nearest center."""

from functools import partial

import numpy as np
import pytest

from starcast.operators.segmentation import fit_segments, run_lloyd
from starcast.plans.inputs_sql import means_sql
from tests.comparing import run_concurrently
from tests.datasets import make_df


def segmented(spark, points, k):
    vectors_df = make_df(
        spark, enumerate(points.tolist()), "id bigint, features array<double>"
    )
    return sorted(
        fit_segments(vectors_df, points.shape[1], k).assign(vectors_df).collect()
    )


def assert_valid_segmentation(rows, n_segments, unsettled=0.01):
    points = np.array([row.features for row in rows])
    segments = np.array([row.segment for row in rows])
    sizes = np.bincount(segments)[1:]
    assert (
        len(sizes) == n_segments
        and sizes.min() > 0
        and list(sizes) == sorted(sizes, reverse=True)
    )
    centers = np.array(
        [points[segments == n + 1].mean(axis=0) for n in range(n_segments)]
    )
    distances = np.linalg.norm(points[:, None] - centers, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments - 1]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances > distances.min(axis=1) + 1e-9) <= unsettled


def test_finds_small_distant_clusters_despite_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    labels = np.repeat(range(6), [3_000, 4_000, 1_990, 4, 3, 3])
    points = (
        200 * np.eye(6)[labels]
        + rng.normal(size=(len(labels), 6)) * (labels > 0)[:, None]
    )
    rows = segmented(spark, points, 6)
    assert_valid_segmentation(rows, 6)
    assert len({(label, row.segment) for label, row in zip(labels, rows)}) == 6


def test_converges_on_vectors_without_cluster_structure(spark):
    assert_valid_segmentation(
        segmented(spark, np.random.default_rng(2).normal(size=(4_000, 4)), 8), 8
    )


def test_segment_count_is_min_of_k_and_distinct_vectors(spark):
    def make_near_duplicates(n):
        return np.tile(1 + 1e-9 * np.arange(n), 3)[:, None] * (1.0, 0.1)

    results = run_concurrently(
        {
            n: partial(segmented, spark, make_near_duplicates(n), 5)
            for n in (0, 1, 3, 5, 6, 40)
        }
    )
    assert results.pop(0) == []
    for n, rows in results.items():
        assert_valid_segmentation(rows, min(n, 5))


def test_centers_of_empty_segments_are_relocated(spark):
    rows = [([float(x), float(y)], 1) for x in (0, 1, 10, 11, 30, 31) for y in (0, 1)]
    points_df = make_df(spark, rows, "features array<double>, weight bigint")
    segments = run_lloyd(
        points_df, np.array([[5.0, 0.0], [5.0, 0.0], [900.0, 900.0]]), unsettled=0
    )
    assert sorted(segments.centers.tolist()) == [[0.5, 0.5], [10.5, 0.5], [30.5, 0.5]]
    assert_valid_segmentation(segments.assign(points_df).collect(), 3, unsettled=0)
