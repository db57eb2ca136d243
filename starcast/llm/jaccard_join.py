"""Exact Jaccard self-join on word shingles, using prefix filtering under several global token orderings.

1. Prefilter in hash order, which needs no statistics. A document whose long prefix consists mostly
   of tokens found in no other prefix cannot match. This prunes most documents.
2. Deduplicate the remaining shingle sets and compute token frequencies across them.
3. Derive further orderings from the frequencies, rarest tokens first. Block on shared prefix tokens
   under the first ordering, then verify the pairs that share a prefix token under every ordering.

Only connectivity is needed, so each block emits a spanning forest instead of all matching pairs. A
block too large for one task is split into stripes, and adjacent stripes are compared first. Sets
outside its largest component are then compared with the whole block, in tiles, so no edge is missed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.linear_algebra import to_lists
from starcast.llm.arrays import batch_udf
from starcast.llm.groups import replicate_to_tiles, with_component_ids
from starcast.llm.shingles import JaccardRule, prefix
from starcast.operators.components import label_components, relabel_nodes
from starcast.operators.joins import broadcast_if_few_rows, lookup_join
from starcast.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_and_measure,
    short_lived_shuffles,
)

# Target stripe size in tokens. Each set is weighted by its token count plus a fixed overhead.
TOKENS_PER_STRIPE = 250_000
_TOKENS_PER_SET = 400

_LINK_SCHEMA = "node long, other long"


def jaccard_components(docs: DataFrame, rule: JaccardRule = JaccardRule()) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each row; other input columns are ignored.

    Each text is represented by its distinct shingles after ASCII lowercasing; a text shorter than
    the shingle size forms a single shingle. ``component_id`` is the minimum id in the row's connected
    component. Rows with a null id, a null text or no words never match.
    Duplicate rows match each other. Empty input returns an empty DataFrame.
    """
    with short_lived_shuffles(docs.sparkSession):
        flagged, n_candidates = _flag_candidates(docs, rule)
        candidates = broadcast_if_few_rows(
            flagged.filter("suspect").select("doc_id"), n_candidates
        )
        candidates = docs.select("doc_id", "text").join(
            candidates, "doc_id", "left_semi"
        )
        shingle_udf = batch_udf(
            partial(_compute_shingle_sets, rule),
            "fingerprint binary, tokens array<long>",
        )
        doc_sets = candidates.select("doc_id", shingle_udf("text").alias("set")).select(
            "doc_id", "set.*"
        )
        doc_sets = materialize(
            doc_sets.withColumn("size", F.size("tokens").cast("long"))
        )

        nodes = doc_sets.groupBy("fingerprint", "size").agg(
            F.min("doc_id").alias("first_id"), F.first("tokens").alias("tokens")
        )
        nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
        sets = materialize(_find_shared_tokens(nodes, rule))
        grouped = nodes.select("fingerprint", "first_id", F.col("node").alias("group"))
        for labels in _label_components(sets, rule):
            grouped = relabel_nodes(grouped, "group", labels)
        components = lookup_join(doc_sets, with_component_ids(grouped), "fingerprint")
        components = materialize(components.select("doc_id", "size", "component_id"))
    for table in (doc_sets, nodes, sets):
        drop_materialized(table)
    singletons = flagged.filter("NOT suspect").select("doc_id", "size", "doc_id")
    return components.union(singletons).withColumnRenamed("size", "n_shingles")


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Keep the row with the minimum id in each component found by :func:`jaccard_components`.

    Exact duplicates of that row are dropped. All unmatched rows are kept.
    """
    components = jaccard_components(docs, rule).filter(
        "doc_id IS NOT NULL AND n_shingles > 0"
    )
    is_representative = F.expr("any(doc_id = component_id) AS leads")
    id_stats = components.groupBy("doc_id").agg(
        is_representative, F.count("*").alias("n")
    )
    duplicate_ids, metrics = materialize_and_measure(
        id_stats.filter("NOT leads OR n > 1"),
        ids=F.count("*"),
        repeated=F.count_if("leads"),
    )

    def filter_docs(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_few_rows(ids, metrics["ids"]),
            docs["doc_id"] == ids["doc_id"],
            how,
        )

    retained = filter_docs(duplicate_ids, "left_anti")
    if not metrics["repeated"]:
        return retained
    return retained.union(
        filter_docs(duplicate_ids.filter("leads"), "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _flag_candidates(docs: DataFrame, rule: JaccardRule) -> tuple[DataFrame, int]:
    """Return ``doc_id, size, suspect`` per row and the candidate count. ``suspect`` flags possible matches."""
    prefix_udf = batch_udf(
        partial(_compute_long_prefixes, rule),
        "size long, prefix array<long>, most_own long",
    )
    prefixes = materialize(
        docs.select("doc_id", prefix_udf("text").alias("set")).select("doc_id", "set.*")
    )
    owners = prefixes.select("doc_id", F.explode("prefix").alias("token")).groupBy(
        "token"
    )
    owners = owners.agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id")
    ).filter("n = 1")
    # Rows with the same id are indistinguishable here, so they all remain candidates.
    limits = prefixes.groupBy("doc_id").agg(
        F.expr("if(count(*) = 1, min(most_own), NULL) AS most_own")
    )
    limits = limits.join(
        owners.groupBy("doc_id").agg(F.count("*").alias("own")), "doc_id", "left"
    )
    flagged = lookup_join(
        prefixes.select("doc_id", "size"), limits, "doc_id"
    ).selectExpr(
        "doc_id",
        "size",
        "doc_id IS NOT NULL AND size > 0 AND nvl(own <= most_own, true) AS suspect",
    )
    flagged, metrics = materialize_and_measure(flagged, suspects=F.count_if("suspect"))
    drop_materialized(prefixes)
    return flagged, metrics["suspects"]


def _find_shared_tokens(nodes: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return each set's shared tokens as ``node, size, tokens, counts``, dropping sets with too few to match."""
    postings = nodes.select("node", "size", F.explode("tokens").alias("token"))
    shared = lookup_join(
        postings,
        postings.groupBy("token").count().filter("count > 1"),
        "token",
        "inner",
    )
    sets = shared.groupBy("node", "size").agg(
        F.collect_list(F.struct("token", "count")).alias("shared")
    )
    sets = sets.filter(
        F.size("shared") * F.lit(100).cast("long") >= rule.percent * F.col("size")
    )
    return sets.selectExpr(
        "node", "size", "shared.token AS tokens", "shared.count AS counts"
    )


def _assign_blocks(sets: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return ``block, node, weight``. A token's blocking key is the minimum node whose prefix contains it.

    Near duplicates share most prefix tokens, so they are compared in a few blocks rather than once per token.
    """
    prefix_udf = batch_udf(partial(_compute_first_prefixes, rule), "array<long>")
    postings = sets.select(
        "node",
        (F.size("tokens") + _TOKENS_PER_SET).alias("weight"),
        F.explode(prefix_udf(F.struct("size", "tokens", "counts"))).alias("token"),
    )
    postings = materialize(postings)
    blocks = postings.groupBy("token").agg(
        F.min("node").alias("block"), F.count("*").alias("n")
    )
    members = lookup_join(postings, blocks.filter("n > 1"), "token", "inner")
    return members.select("block", "node", "weight").distinct()


def _label_components(sets: DataFrame, rule: JaccardRule) -> list[DataFrame | None]:
    """Return label mappings that, applied in order, give connected nodes the same label."""

    def compute_labels(tiles: DataFrame) -> DataFrame | None:
        tiles = tiles.select(
            "block", "low", "high", "group", "size", "tokens", "counts"
        )
        edges = tiles.groupBy("block", "low", "high").applyInArrow(
            lambda t: rule.spanning_links(t), _LINK_SCHEMA
        )
        return label_components(edges)

    members = _assign_blocks(sets, rule)
    n_stripes = members.groupBy("block").agg(
        _count_stripes(F.lit(True)).alias("n_stripes")
    )
    members, metrics = materialize_and_measure(
        lookup_join(members, n_stripes, "block"), stripes=F.max("n_stripes")
    )

    # Compare each stripe with its adjacent stripes. With two stripes, this covers all pairs.
    stripe = _hash_to_stripe(F.col("n_stripes"))
    max_low = F.greatest(F.col("n_stripes") - 2, F.lit(0))
    lows = F.sequence(F.greatest(stripe - 1, F.lit(0)), F.least(stripe, max_low))
    adjacent_tiles = members.join(sets, "node").withColumn("low", F.explode(lows))
    labels = compute_labels(
        adjacent_tiles.withColumns({"high": F.col("low") + 1, "group": F.col("node")})
    )
    if (metrics["stripes"] or 0) <= 2:
        return [labels]

    large_blocks = relabel_nodes(
        members.filter("n_stripes > 2").withColumn("group", F.col("node")),
        "group",
        labels,
    )
    tiles = replicate_to_tiles(
        _assign_stripes(materialize(large_blocks)).join(sets, "node"),
        F.col("n_partners"),
    )
    return [labels, compute_labels(tiles)]


def _assign_stripes(members: DataFrame) -> DataFrame:
    """Add ``stripe, n_partners``. A block's heaviest group is striped last and needs no internal comparisons."""
    groups = members.groupBy("block", "group").agg(F.sum("weight").alias("weight"))
    heaviest = groups.groupBy("block").agg(
        F.max(F.struct("weight", "group"))["group"].alias("heaviest")
    )
    flagged = lookup_join(members, heaviest, "block").withColumn(
        "inside", F.col("group") == F.col("heaviest")
    )
    flagged = materialize(flagged)
    inside = F.col("inside")
    counts = flagged.groupBy("block").agg(
        _count_stripes(inside).alias("n_inner"),
        _count_stripes(~inside).alias("n_outer"),
    )
    inner_stripe = F.col("n_outer") + _hash_to_stripe(F.col("n_inner"))
    stripe = F.when(inside, inner_stripe).otherwise(_hash_to_stripe(F.col("n_outer")))
    striped = lookup_join(flagged, counts.filter("n_outer > 0"), "block", "inner")
    return striped.withColumns(
        {"stripe": stripe, "n_partners": F.expr("n_outer + if(inside, 0, n_inner)")}
    )


def _count_stripes(condition: Column) -> Column:
    """Return an aggregate expression for the number of stripes needed by rows matching ``condition``."""
    weight = F.sum(F.when(condition, F.col("weight")).otherwise(0))
    return F.least(F.ceil(weight / TOKENS_PER_STRIPE), F.count_if(condition))


def _hash_to_stripe(n_stripes: Column) -> Column:
    return F.pmod(F.xxhash64("block", "node"), n_stripes)


def _compute_long_prefixes(rule: JaccardRule, texts: pa.Array) -> pa.Array:
    sets = rule.token_sets(texts)
    prefixes, n_shared = zip(*map(rule.long_prefix, sets))
    columns = [_lengths(sets), _as_lists(prefixes), _lengths(prefixes) - n_shared]
    return pa.StructArray.from_arrays(columns, ["size", "prefix", "most_own"])


def _compute_shingle_sets(rule: JaccardRule, texts: pa.Array) -> pa.Array:
    sets = rule.token_sets(texts)
    fingerprints = pa.array([xxhash.xxh3_128_digest(tokens) for tokens in sets])
    return pa.StructArray.from_arrays(
        [fingerprints, _as_lists(sets)], ["fingerprint", "tokens"]
    )


def _compute_first_prefixes(rule: JaccardRule, sets: pa.Array) -> pa.Array:
    rows = zip(*(column.to_numpy(zero_copy_only=False) for column in sets.flatten()))
    return _as_lists(
        [
            prefix(rule.in_order(*shared, 0), rule.least_overlap(size))
            for size, *shared in rows
        ]
    )


def _lengths(arrays) -> np.ndarray:
    return np.array([len(array) for array in arrays], np.int64)


def _as_lists(arrays) -> pa.Array:
    return to_lists(np.concatenate(arrays), _lengths(arrays))
