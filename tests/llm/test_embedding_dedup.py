import math

import numpy as np
import pytest

from starcast.llm import embedding_dedup, queries
from starcast.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard,
    normalize_rows,
    probes_home_bucket,
)
from starcast.llm.embedding_dedup import deduplicate_embeddings
from starcast.llm.sign_sketch import SignSketch
from starcast.llm.tables import SCHEMAS, read_table
from tests.comparing import measuring
from tests.llm.corpora import to_multiset, find_component_ids, add_conflicting_columns

RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def all_pairs(rows):
    def get_group_key_and_unit_vector(vec_id, vector, label):
        vector = np.array(vector or [], np.float32).astype(float)
        if None not in (vec_id, label) and np.isfinite(vector).all() and vector.any():
            return (label, len(vector)), vector / np.linalg.norm(vector)
        return None, None

    group_keys, unit_vectors = zip(
        *(get_group_key_and_unit_vector(*row) for row in rows)
    )
    pairs = (
        (a, b)
        for a in range(len(rows))
        for b in range(a)
        if group_keys[a] and group_keys[a] == group_keys[b]
    )
    edges = [(a, b) for a, b in pairs if unit_vectors[a] @ unit_vectors[b] >= 0.93]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows))
    return [
        (vec_id, n, min_id, vec_id == min_id)
        for vec_id, n, min_id in zip(ids, degrees, find_component_ids(ids, edges))
    ]


def rotate_vectors(rng, vectors, cosine):
    """Return random unit vectors whose cosine similarity to the input unit vectors is exactly ``cosine``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_clusters_chains_and_duplicates_match_brute_force_across_tiles(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_STRIPE", 25)
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_BUCKET", 2)
    rng = np.random.default_rng(8)
    base_vectors = normalize_rows(rng.normal(size=(60, 48)))
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(rotate_vectors(rng, chain[-1], 0.94))
    cluster = rotate_vectors(rng, base_vectors[:1].repeat(150, axis=0), 0.965)
    borderline = [
        rotate_vectors(rng, base_vectors, cosine) for cosine in (0.9301, 0.9299)
    ]
    vectors = np.vstack([base_vectors, *chain, cluster, *borderline, base_vectors[:9]])
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(n, vector, int(n % 7 == 0)) for n, vector in zip(ids, vectors.tolist())]
    result_df = deduplicate_embeddings(
        spark.createDataFrame(rows, SCHEMAS["embeddings"]), recall=1 - 1e-7
    )
    assert to_multiset(result_df.select(RESULT_COLUMNS)) == to_multiset(all_pairs(rows))


def test_dense_clusters_with_duplicates_and_borderline_outliers_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_STRIPE", 25)
    rng = np.random.default_rng(31)
    center = normalize_rows(rng.normal(size=(1, 48)))
    # Two partially connected dense clusters, plus vectors at half the threshold angle and at the full angle.
    layers = [(center, 200, 0.998), (rotate_vectors(rng, center, 0.934), 70, 0.998)]
    layers += [(center, 30, 0.9823), (center, 30, 0.932), (center, 30, 0.2)]
    vectors = np.vstack(
        [
            rotate_vectors(rng, anchor.repeat(n, axis=0), cosine)
            for anchor, n, cosine in layers
        ]
    )
    vectors = np.vstack([vectors, vectors[:9], 1e30 * vectors[:3]])
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(n, vector, int(n % 6 == 0)) for n, vector in zip(ids, vectors.tolist())]
    result_df = deduplicate_embeddings(
        spark.createDataFrame(rows, SCHEMAS["embeddings"]), recall=1 - 1e-7
    )
    assert to_multiset(result_df.select(RESULT_COLUMNS)) == to_multiset(all_pairs(rows))


def test_shuffle_records_scale_linearly_with_cluster_size(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_STRIPE", 50)
    rng = np.random.default_rng(32)
    shuffle_records = []
    center = normalize_rows(rng.normal(size=(1, 32)))
    outliers = rotate_vectors(rng, center.repeat(20, axis=0), 0.8)
    for size in (1_500, 3_000):
        vectors = np.vstack(
            [rotate_vectors(rng, center.repeat(size, axis=0), 0.995), outliers]
        )
        rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
        with measuring(spark) as metrics:
            actual = deduplicate_embeddings(
                spark.createDataFrame(rows, SCHEMAS["embeddings"])
            ).collect()
        assert {
            (row.n_links, row.component_id) for row in actual if row.vec_id < size
        } == {(size - 1, 0)}
        shuffle_records.append(metrics["shuffleWriteRecords"])
    assert shuffle_records[1] < 2.2 * shuffle_records[0]


def test_handles_edge_case_and_duplicate_rows(spark):
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0],
        [1.0, 1.0, 0.0],
    ]
    rows = [
        (2 * n + copy, vector, 0)
        for n, vector in enumerate(edge_cases)
        for copy in range(2)
    ]
    rows += [
        (50, [1.0, 1.0], 0),
        (50, [1.0, 1.0], 0),
        (51, [3e38, 3e38], 0),
        (52, [1e-44, 1e-44], 0),
    ]
    rows += [
        (53, [1.0, 1.0], None),
        (54, [1.0, 1.0], None),
        (None, [1.0, 1.0], 0),
        (55, [1.0, 1.0], 1),
    ]
    rows += [(56, [1.0] * 300, 0), (57, [2.0] * 300, 0), (58, [-1.0, -1.0], 0)]
    embeddings = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["embeddings"]), "kept", "vector"
    )
    result_df = deduplicate_embeddings(embeddings)
    assert to_multiset(result_df.select(*RESULT_COLUMNS, "vector")) == to_multiset(
        (*row, "vector") for row in all_pairs(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        deduplicate_embeddings(
            spark.createDataFrame([], SCHEMAS["embeddings"])
        ).collect()
        == []
    )


@pytest.mark.parametrize("n_buckets", [1, 10**4, 10**8])
def test_recall_at_threshold_holds_for_any_bucket_count(n_buckets):
    rng = np.random.default_rng(9)
    # Use sparse, non-negative vectors, which differ from those used to estimate the collision rate.
    vectors = normalize_rows(rng.exponential(size=(2_000, 64)) ** 4)
    family = CrossPolytopeHash.for_recall(64, n_buckets, 0.93, recall=0.99, seed=0)
    keys = family.keys(vectors).swapaxes(0, 1)
    neighbor_keys = family.keys(rotate_vectors(rng, vectors, 0.93)).swapaxes(0, 1)

    def compute_collision_rate(other_keys):
        return np.any(
            [
                probes_home_bucket(a, b) | probes_home_bucket(b, a)
                for a, b in zip(keys, other_keys)
            ],
            axis=0,
        ).mean()

    assert compute_collision_rate(neighbor_keys) >= 0.98
    assert compute_collision_rate(neighbor_keys[:, ::-1]) < max(20 / n_buckets, 0.05)


@pytest.mark.parametrize("n_buckets", [129, 2_000, 16_385, 10**6, 10**9])
def test_bucket_count_is_within_4x_of_requested(n_buckets):
    family = CrossPolytopeHash.for_recall(64, n_buckets, 0.93, recall=0.9, seed=0)
    assert n_buckets <= math.prod(2 * n_axes for n_axes in family.axes) <= 4 * n_buckets


def test_sketch_accepts_pairs_at_threshold_and_rejects_distant_pairs():
    rng = np.random.default_rng(24)
    sketch = SignSketch.for_recall(0.93, recall=0.999, seed=0)
    vectors = normalize_rows(rng.exponential(size=(3_000, 64)) ** 4)

    def compute_pass_rate(other_vectors):
        return (
            sketch.close(sketch.of(vectors), sketch.of(other_vectors)).diagonal().mean()
        )

    assert compute_pass_rate(rotate_vectors(rng, vectors, 0.93)) >= 0.997
    assert (
        compute_pass_rate(rotate_vectors(rng, vectors, 0.5))
        == compute_pass_rate(-vectors)
        == 0
    )


def test_only_near_duplicate_candidates_reach_verification(spark, monkeypatch):
    rng = np.random.default_rng(25)
    candidate_nodes = set()
    vectors = normalize_rows(rng.normal(size=(5_000, 64)))
    vectors[:10] = rotate_vectors(rng, vectors[10:20], 0.96)
    original_filter = embedding_dedup._promising_visits

    def record_candidates(*args):
        candidate_nodes.update(row.node for row in original_filter(*args).collect())
        return original_filter(*args)

    monkeypatch.setattr(embedding_dedup, "_promising_visits", record_candidates)
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    linked_df = deduplicate_embeddings(
        spark.createDataFrame(rows, SCHEMAS["embeddings"])
    ).filter("n_links > 0")
    assert to_multiset(linked_df.select(RESULT_COLUMNS)) == to_multiset(
        (n, 1, n % 10, n < 10) for n in range(20)
    )
    assert len(candidate_nodes) < 30


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    np.testing.assert_allclose(hadamard(np.eye(16)), np.array(signs) / 4)


def test_query_matches_brute_force_and_finds_injected_near_duplicates(
    spark, small_dir, tmp_path
):
    rows = list(map(tuple, read_table(spark, small_dir, "embeddings").collect()))
    near_duplicates = rotate_vectors(
        np.random.default_rng(28),
        normalize_rows(np.array([row[1] for row in rows[:40]])),
        0.97,
    )
    rows += [
        (-1 - n, vector, rows[n][2])
        for n, vector in enumerate(near_duplicates.tolist())
    ]
    spark.createDataFrame(rows, SCHEMAS["embeddings"]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = queries.embedding_groups(spark, str(tmp_path)).collect()
    assert (
        to_multiset(actual) == to_multiset(all_pairs(rows))
        and sum(not row.kept for row in actual) >= 40
    )
