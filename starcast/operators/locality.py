"""Partition the matrix into load-balanced blocks that co-locate users with the items they rate.

A vector is replicated to every block that holds one of its ratings. With random partitioning, nearly
every rating of a large matrix costs one copy. Users mostly rate within one market, though, so a few
iterations of label propagation find communities that can share a block; see Raghavan et al., "Near
Linear Time Algorithm to Detect Community Structures in Large-Scale Networks", 2007.

The assignment affects only performance. Without community structure, it is as good as a random one.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.parcels import PAYLOAD_SCHEMA
from starcast.functions.votes import answered, elected
from starcast.operators.buckets import (
    get_bucket_count,
    hash_bucket,
    group_by_bucket,
    pack_rows,
    packed_lookup,
)
from starcast.operators.joins import lookup_join
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ordering import with_running_sums
from starcast.operators.ratings import PAIR_KEY, ROLES
from starcast.sources.scratch import materialize_and_measure, scratch_scope

LABEL_PROPAGATION_ITERATIONS = 2
# An id with more ratings than this gets a label but does not propagate it, as it would merge all communities.
MOST_VOTES = 1_000
# Communities up to this fraction of a block's target load are never split, so a block can exceed it by as much.
_WHOLE_GROUP_SHARE = 0.25


def assign_home_blocks(
    matrix: RatingMatrix, n_blocks: int, hot_key_threshold: int
) -> DataFrame:
    """Return the ratings with ``user_home`` and ``item_home``, the blocks assigned to their two ids.

    An id's load is its rating count, capped at ``hot_key_threshold``; the rest is assumed to be in other blocks.
    Only ids above the threshold keep their count in ``user_n`` or ``item_n``; all others get 1.
    """
    spark = matrix.ratings.sparkSession
    with scratch_scope(spark) as retain:
        home_blocks = retain(_compute_home_blocks(matrix, n_blocks, hot_key_threshold))
    ratings = matrix.ratings.select(*PAIR_KEY, "stars")
    n_buckets = get_bucket_count(spark, matrix.n_ratings)
    for role in reversed(ROLES):
        join_key, count_column = f"{role}_id", f"{role}_n"
        role_blocks = (
            home_blocks.filter(F.col("role") == role)
            .drop("role")
            .toDF(join_key, count_column, f"{role}_home")
        )
        ratings = packed_lookup(ratings, role_blocks, join_key, count_column, n_buckets)
    return ratings


def _compute_home_blocks(
    matrix: RatingMatrix, n_blocks: int, hot_key_threshold: int
) -> DataFrame:
    """Return ``role, code, n, home``, range-partitioning the communities evenly by cumulative load.

    A large community spans blocks. Splitting one in two makes up to half its ratings cross blocks, so a
    small community is assigned entirely to the block that contains its midpoint.
    """
    members = matrix.entities.join(
        _propagate_labels(matrix, hot_key_threshold), "code", "left"
    ).selectExpr(
        "role",
        "code",
        "n",
        "coalesce(label, code) AS label",
        f"least(n, {hot_key_threshold}) AS load",
    )
    members, metrics = materialize_and_measure(members, load=F.sum("load"))
    communities = (
        members.groupBy("label")
        .agg(F.sum("load").alias("load"))
        .withColumn("line", F.lit(0))
    )
    communities = with_running_sums(
        communities, ["line"], [F.xxhash64("label"), "label"], reached=F.col("load")
    )
    load_per_block = math.ceil(metrics["load"] / n_blocks)
    offset_expr = f"if(load <= {int(_WHOLE_GROUP_SHARE * load_per_block)}, load DIV 2, pmod(xxhash64(code), load))"
    block_expr = f"int((reached - 1 - {offset_expr}) DIV {load_per_block})"
    joined = lookup_join(members.drop("load"), communities, "label")
    return joined.selectExpr(
        "role",
        "code",
        f"if(n > {hot_key_threshold}, n, 1) AS n",
        f"{block_expr} AS home",
    )


def _propagate_labels(matrix: RatingMatrix, hot_key_threshold: int) -> DataFrame:
    """Run label propagation and return ``code, label``.

    Users are seeded with their most rated item; each id then adopts its neighbors' most common label.
    Ratings are exchanged as messages between the buckets of their two ids. Ids with more than
    ``hot_key_threshold`` ratings are excluded to keep bucket sizes bounded.
    """
    n_buckets = get_bucket_count(matrix.ratings.sparkSession, matrix.n_ratings)
    max_votes = MOST_VOTES

    def exchange_labels(payloads: DataFrame, is_final: bool) -> DataFrame:
        buckets = group_by_bucket(payloads, n_buckets)
        return buckets.applyInArrow(
            lambda bucket: answered(bucket, n_buckets, max_votes, is_final),
            PAYLOAD_SCHEMA,
        )

    edges = matrix.ratings.filter(
        F.greatest("user_n", "item_n") <= hot_key_threshold
    ).selectExpr(
        "user_id AS id",
        "item_id AS partner",
        f"if(item_n <= {max_votes}, item_n, 0) AS votes",
    )
    payloads = pack_rows(edges.withColumn("bucket", hash_bucket(n_buckets, "id")))
    for iteration in range(1, LABEL_PROPAGATION_ITERATIONS + 1):
        payloads = exchange_labels(
            exchange_labels(payloads, is_final=False),
            is_final=iteration == LABEL_PROPAGATION_ITERATIONS,
        )
    final_buckets = group_by_bucket(payloads, n_buckets)
    return final_buckets.applyInArrow(
        lambda bucket: elected(bucket), "code bigint, label bigint"
    )
