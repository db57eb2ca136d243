"""Deduplicate embeddings by cosine similarity, marking one representative per group to keep.

Identical vectors are collapsed into one node. Each node probes its home bucket and a few nearby
buckets in several cross-polytope hash tables. Two vectors are a candidate pair if either probes the
other's home bucket, and are linked if their exact cosine similarity meets the threshold.

Candidates are prefiltered with 32-byte sketches. A full vector is shuffled only to buckets where its
sketch has a close match, so a vector with no near-duplicate is usually not sent to any bucket.

Large buckets are split into tiles. Each tile emits a link count and a component per vector rather than
pairs, and a pair is counted only at its first collision. Members of a dense cluster (``crowd``) are known
to be linked, so they are compared only with non-members, keeping the cost linear in the cluster size.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.linear_algebra import to_lists, to_matrix, to_vectors
from starcast.llm.arrays import batch_udf
from starcast.llm.columns import pack, unpack
from starcast.llm.cross_polytope import (
    CrossPolytopeHash,
    padded_width,
    normalize_rows,
    probes_home_bucket,
)
from starcast.llm.crowds import find_dense_clusters, filter_large_buckets
from starcast.llm.groups import replicate_to_tiles, with_component_ids
from starcast.llm.sign_sketch import SKETCH_WORDS, SignSketch
from starcast.operators.components import label_components, relabel_nodes
from starcast.operators.joins import lookup_join
from starcast.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_and_measure,
    short_lived_shuffles,
)

# Target average bucket size. Hash keys get longer as the data grows to maintain it.
VECTORS_PER_BUCKET = 64
VECTORS_PER_STRIPE = 768
# Small buckets are prefiltered together, in batches of roughly this many sketches.
SKETCHES_PER_BATCH = 4_000

# Fraction of the false-negative budget allocated to the sketch filter. The hash tables get the rest.
_SKETCH_MISS_RATE = 0.01

_BUCKET_KEY = ["label", "dimensions", "table", "key"]
_PROBE_FIELDS = {
    "node": "long",
    "crowd": "long",
    "bucket": "long",
    "table": "int",
    "probe": "int",
}


def deduplicate_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Flag near-duplicates by adding ``n_links, component_id, kept`` to rows of ``vec_id, embedding, label``.

    Two rows are linked if they have the same label and dimensions and a double-precision cosine similarity
    of at least ``min_cosine``. There are no false positives. A pair at the threshold is found with probability
    ``recall`` regardless of table size, and more similar pairs have higher recall. ``component_id`` is the
    minimum id in the row's connected component, and ``kept`` is true if it equals the row's ``vec_id``.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros, or contains
    a null or non-finite element. Duplicate rows are linked to each other. Empty input yields empty output.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & is_finite
        & F.exists(vector, lambda x: x != 0)
    )
    fingerprint = F.struct(
        *(F.xxhash64(F.lit(salt), "label", vector) for salt in range(2))
    )
    temp_cols = {"vec_id": F.col("vec_id"), "label": F.col("label"), "vector": vector}
    rows = pack(embeddings, **temp_cols, fingerprint=F.when(is_valid, fingerprint))

    nodes = rows.filter(F.isnotnull("fingerprint")).groupBy("fingerprint", "label")
    nodes = nodes.agg(
        F.first("vector").alias("vector"),
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
    )
    nodes = nodes.withColumns(
        {"node": F.monotonically_increasing_id(), "dimensions": F.size("vector")}
    )
    with short_lived_shuffles(embeddings.sparkSession):
        nodes = materialize(nodes)
        links = _find_links(nodes, min_cosine, recall, seed)
    grouped = relabel_nodes(
        nodes.withColumn("group", F.col("node")), "group", label_components(links)
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_results = with_component_ids(grouped).join(degrees, "node", "left")
    node_results = node_results.selectExpr(
        "fingerprint", "component_id", "nvl(n_links, 0) + copies - 1 AS n_links"
    )

    result = lookup_join(rows, node_results, "fingerprint").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "vec_id"),
        }
    )
    result = result.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
    return unpack(result, "n_links", "component_id", "kept")


def _build_hash_families(
    nodes: DataFrame, cosine: float, recall: float, seed: int
) -> dict[int, CrossPolytopeHash]:
    """Build a hash family for each padded width, sized for the label with the most vectors."""
    sizes = nodes.groupBy("label", "dimensions").count()
    max_sizes = (
        sizes.groupBy(F.ceil(F.log2(F.col("dimensions") - 0.25))).max("count").collect()
    )
    return {
        (width := padded_width(2**bits)): CrossPolytopeHash.for_recall(
            width, n / VECTORS_PER_BUCKET, cosine, recall, seed
        )
        for bits, n in sorted(max_sizes, key=lambda row: row[1])
    }


def _find_links(
    nodes: DataFrame, min_cosine: float, recall: float, seed: int
) -> DataFrame:
    """Return ``node, other, n_links``: per tile, each node's link count and a node in the same component."""
    sketch_miss_rate = _SKETCH_MISS_RATE * (1 - recall)
    sketch = SignSketch.for_recall(min_cosine, 1 - sketch_miss_rate, seed)
    families = _build_hash_families(nodes, min_cosine, recall + sketch_miss_rate, seed)
    hash_udf = batch_udf(
        partial(_hash_vectors, families, sketch),
        "probes array<array<long>>, sketch array<long>",
    )
    hashed = nodes.withColumn("hashed", hash_udf("vector")).select(
        "node", "label", "dimensions", "hashed.*"
    )
    hashed, metrics = materialize_and_measure(
        hashed, visits=F.sum(F.size(F.flatten("probes")))
    )
    probes, members = _build_probes_and_clusters(hashed, nodes, min_cosine)
    candidates = materialize(_promising_visits(probes, metrics["visits"] or 0, sketch))

    probes = _assign_stripes(candidates, None if members is None else candidates)
    probes = probes.join(hashed, "node").join(
        nodes.select("node", "copies", "vector"), "node"
    )
    tiles = replicate_to_tiles(
        probes.withColumn("key", F.expr("probes[table][probe]")), F.col("n_partners")
    )
    tiles = tiles.drop("bucket", "sketch", "n_partners").groupBy(
        *_BUCKET_KEY, "low", "high"
    )
    links = tiles.applyInArrow(
        lambda tile: _verify_candidates(tile, min_cosine),
        "node long, other long, n_links long",
    )
    links = materialize(links)
    for df in (hashed, candidates):
        drop_materialized(df)
    return links if members is None else links.union(members)


def _build_probes_and_clusters(
    hashed: DataFrame, nodes: DataFrame, min_cosine: float
) -> tuple[DataFrame, DataFrame | None]:
    """Return all probes after :func:`_assign_stripes`, and dense cluster members (None if no bucket is large)."""
    skewed_probes = filter_large_buckets(
        _explode_probes(hashed).select("node", "bucket", "probe"), VECTORS_PER_STRIPE
    )
    if skewed_probes is None:
        return (
            _assign_stripes(
                _explode_probes(hashed).withColumn("crowd", F.lit(None).cast("long")),
                None,
            ),
            None,
        )
    members = find_dense_clusters(skewed_probes, nodes, min_cosine, VECTORS_PER_STRIPE)
    hashed, skewed_probes = (
        df.join(members.drop("n_links"), "node", "left")
        for df in (hashed, skewed_probes)
    )
    return _assign_stripes(_explode_probes(hashed), skewed_probes), members


def _explode_probes(hashed: DataFrame) -> DataFrame:
    return (
        hashed.select("*", F.posexplode("probes").alias("table", "keys"))
        .select("*", F.posexplode("keys").alias("probe", "key"))
        .withColumn("bucket", F.xxhash64(*_BUCKET_KEY))
        .drop("probes", "keys")
    )


def _promising_visits(
    probes: DataFrame, n_probes: int, sketch: SignSketch
) -> DataFrame:
    """Return the ``_PROBE_FIELDS`` of probes that find a candidate with a similar sketch."""
    batch = F.pmod("bucket", F.lit(n_probes // SKETCHES_PER_BATCH + 1)).alias("batch")
    tiles = replicate_to_tiles(probes, F.col("n_partners")).select(
        *_PROBE_FIELDS, "sketch", batch, "low", "high"
    )
    schema = ", ".join(map(" ".join, _PROBE_FIELDS.items()))
    return (
        tiles.groupBy("batch", "low", "high")
        .applyInArrow(lambda t: _filter_by_sketch(t, sketch), schema)
        .distinct()
    )


def _assign_stripes(probes: DataFrame, skewed_probes: DataFrame | None) -> DataFrame:
    """Assign each probe a ``stripe``, to be compared with the first ``n_partners`` stripes of its bucket.

    ``skewed_probes`` must include all probes of large buckets, if there are any. The largest dense cluster
    in such a bucket is assigned the last stripes, which are not compared with each other.
    """
    if skewed_probes is None:
        return probes.withColumns({"stripe": F.lit(0), "n_partners": F.lit(1)})
    counts = skewed_probes.groupBy("bucket", "crowd").agg(
        F.count("*").alias("n"), F.min("probe").alias("probe")
    )
    bucket_stats = counts.groupBy("bucket").agg(
        F.expr("sum(n) AS size"),
        F.expr("max(if(isnull(crowd), NULL, struct(n, crowd))) AS main"),
        F.expr("min(probe) > 0 AS only_guests"),
    )
    large_buckets = bucket_stats.filter(F.col("size") > VECTORS_PER_STRIPE).selectExpr(
        "bucket",
        "only_guests",
        "main.crowd AS main",
        f"ceil(main.n / {VECTORS_PER_STRIPE}) AS n_inner",
        f"ceil((size - zeroifnull(main.n)) / {VECTORS_PER_STRIPE}) AS n_outer",
    )
    with_stats = lookup_join(probes, materialize(large_buckets), "bucket").fillna(
        {"n_inner": 0, "n_outer": 1}
    )
    return with_stats.filter("only_guests IS NOT TRUE").selectExpr(
        *probes.columns,
        "if(crowd = main, n_outer + pmod(xxhash64(node), n_inner), pmod(xxhash64(node), n_outer)) AS stripe",
        "if(crowd = main, n_outer, n_outer + n_inner) AS n_partners",
    )


def _hash_vectors(
    families: Mapping[int, CrossPolytopeHash], sketch: SignSketch, vectors: pa.Array
) -> pa.Array:
    lengths = np.asarray(vectors.value_lengths())
    chunks = []
    for length in np.unique(lengths).tolist():
        matrix = to_matrix(vectors.filter(lengths == length), length)
        keys = families[padded_width(length)].keys(matrix)
        probes = to_lists(
            to_vectors(keys.reshape(-1, keys.shape[2])),
            np.full(len(keys), keys.shape[1]),
        )
        columns = [probes, to_vectors(sketch.of(matrix))]
        chunks.append(pa.StructArray.from_arrays(columns, ["probes", "sketch"]))
    return pa.concat_arrays(chunks).take(np.argsort(np.argsort(lengths, kind="stable")))


def _filter_by_sketch(probes: pa.Table, sketch: SignSketch) -> pa.Table:
    probes = probes.sort_by([("bucket", "ascending"), ("probe", "ascending")])
    sketches = to_matrix(probes["sketch"], SKETCH_WORDS)
    cluster_ids = _cluster_or_node_id(probes)
    _, starts, sizes = np.unique(
        probes["bucket"], return_index=True, return_counts=True
    )
    n_home = np.add.reduceat(np.asarray(probes["probe"]) == 0, starts, dtype=np.int64)
    bounds = np.column_stack([starts, starts + n_home, starts + sizes])

    has_match = np.zeros(len(probes), bool)
    for start, home_end, end in bounds[(n_home > 0) & (sizes > 1)].tolist():
        is_close = sketch.close(sketches[start:home_end], sketches[start:end])
        is_close &= cluster_ids[start:home_end, None] != cluster_ids[start:end]
        has_match[start:end] = is_close.any(axis=0)
        has_match[start:home_end] |= is_close.any(axis=1)
    return probes.select(list(_PROBE_FIELDS)).filter(has_match)


def _verify_candidates(tile: pa.Table, min_cosine: float) -> pa.Table:
    tile = tile.sort_by("node")
    node, copies, stripe, probe = (
        np.asarray(tile[name]) for name in ("node", "copies", "stripe", "probe")
    )
    dimensions, table, low, high = (
        tile[name][0].as_py() for name in ("dimensions", "table", "low", "high")
    )
    keys_by_table = pc.list_flatten(tile["probes"])
    probes = np.asarray(pc.list_flatten(keys_by_table)).reshape(
        len(tile), len(keys_by_table) // len(tile), -1
    )

    vectors = normalize_rows(to_matrix(tile["vector"], dimensions))
    home_idx = np.flatnonzero(probe == 0)
    cluster_ids = _cluster_or_node_id(tile)
    src, dst = np.nonzero(
        (vectors[home_idx] @ vectors.T >= min_cosine)
        & (cluster_ids[home_idx, None] != cluster_ids)
    )
    pairs = np.stack([home_idx[src], dst])
    if low != high:
        pairs = pairs[:, stripe[pairs[0]] != stripe[pairs[1]]]
    for prev_table in range(table):
        src_probes, dst_probes = probes[pairs, prev_table]
        pairs = pairs[
            :,
            ~(
                probes_home_bucket(src_probes, dst_probes)
                | probes_home_bucket(dst_probes, src_probes)
            ),
        ]
    # If two nodes probe each other's home buckets, count the pair only in that of the smaller node id.
    src, dst = pairs[
        :, (pairs[0] < pairs[1]) | ~probes_home_bucket(*probes[pairs, table])
    ]

    n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    roots = node[_connected_components(len(tile), src, dst)]
    return pa.table(
        {"node": node, "other": roots, "n_links": n_links.astype(np.int64)}
    ).filter(n_links > 0)


def _cluster_or_node_id(probes: pa.Table) -> np.ndarray:
    """Return each probe's cluster id, falling back to its node id. Probes with equal ids are not compared."""
    return np.asarray(pc.coalesce(probes["crowd"], probes["node"]))


def _connected_components(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``n`` nodes with the minimum node index in its connected component."""
    labels = np.arange(n)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
