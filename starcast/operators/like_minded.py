"""Find the raters of an item who are most similar to the requesting user, without an all-pairs join.

The weight between two users is the Pearson correlation of their ratings, which requires two co-rated
items. The most rated items (*hubs*) would pair up a large share of all users, so they are excluded
from pair generation:

* Users are *linked* if they co-rated a non-hub item. Their sums over the hubs are then added from a
  short per-user vector of hub ratings. Links far outnumber ratings, so they are never shuffled:
  each item's rater list is sent to the requesting users, and only the top raters are emitted.
* For users who share only hubs, the weight depends only on their hub vectors. It is computed once per
  distinct vector, and since ties go to the smaller id, only the lowest rater ids per vector matter.

The result is exact, and every rater is a candidate. The choice of hubs affects only performance.
Requests come from ``RatingMatrix.requests``, and all ids are encoded.
"""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.rater_weights import (
    LIKED_LIST_SCHEMA,
    RATER_WEIGHT_SCHEMA,
    weigh_lists,
    compute_tile_weights,
)
from starcast.operators.joins import (
    fan_out_join,
    get_join_task_count,
    lookup_join,
    get_shuffle_pass_count,
    filter_by_keys,
    build_partition_filters,
    stripes,
)
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ordering import top_k_per_group
from starcast.operators.ratings import PAIR_KEY
from starcast.sources.scratch import materialize, materialize_and_measure, scratch_scope

HUB_RATERS = 1_000
MAX_HUBS = 8
MEETINGS_PER_TILE = 500_000

RATER_COLUMNS = [*PAIR_KEY, "rater_id", "weight", "deviation"]

_TILE_COLUMNS = ["block", "n_stripes", "stripe"]
_RUN_LENGTH = 32
# In packed pages, about this many raters take up the same space as one narrow row.
_RATERS_PER_ROW = 4


def find_similar_raters(requests: DataFrame, matrix: RatingMatrix, k: int) -> DataFrame:
    """Return positive-weight ``RATER_COLUMNS`` rows that include each request's top ``k`` other raters.

    ``deviation`` is the rater's rating of the item minus that rater's mean rating.
    """
    items = matrix.side("item", "n")
    most_rated = items.filter(F.col("item_n") > HUB_RATERS).orderBy(
        F.desc("item_n"), "item_id"
    )
    hubs = [row.item_id for row in most_rated.take(MAX_HUBS)]

    users = materialize(_get_users_with_variance(matrix, hubs))
    ratings = lookup_join(matrix.ratings, users, "user_id", "inner")
    centering_exprs = ("stars - origin AS centered", "stars - mean AS deviation")
    ratings = materialize(
        ratings.selectExpr(*PAIR_KEY, "item_n", "hub_stars", *centering_exprs)
    )
    hub_vectors = users.select("user_id", "hub_stars")
    eligible_requests = lookup_join(
        lookup_join(requests.select(PAIR_KEY), hub_vectors, "user_id", "inner"),
        items,
        "item_id",
        "inner",
    )
    eligible_requests = materialize(eligible_requests)

    def select_raters(rows: DataFrame, *columns: str) -> DataFrame:
        return _as_rater(
            filter_by_keys(
                rows.select(*PAIR_KEY, "deviation", *columns),
                eligible_requests,
                "item_id",
            )
        )

    linked = _find_linked_raters(eligible_requests, ratings, hubs, k)
    similar_raters = lookup_join(
        linked.filter("weight > 0"), select_raters(ratings), ["rater_id", "item_id"]
    ).select(RATER_COLUMNS)
    if len(hubs) < 2:
        return similar_raters
    hub_raters = select_raters(ratings.filter(_has_hub_variance()), "hub_stars")
    return similar_raters.union(
        _find_hub_only_raters(
            eligible_requests, linked.filter("n_hubs >= 2"), hub_raters, k
        )
    )


def _get_users_with_variance(matrix: RatingMatrix, hubs: list[int]) -> DataFrame:
    """Return ``user_id, mean, origin, hub_stars``, excluding zero-variance users, who have no correlation.

    Correlation is shift-invariant, so ratings are centered on one of the user's own ratings, preferably
    of a hub. This keeps the sums exact on any rating scale and makes more hub vectors identical.
    """
    hub_rating_aggs = [
        F.max(F.when(F.col("item_id") == hub, F.col("stars"))) for hub in hubs
    ]
    users = matrix.ratings.groupBy("user_id").agg(
        F.expr("sum(stars) / count(*) AS mean"),
        F.expr("min(stars) < max(stars) AS varies"),
        F.min_by("stars", F.when(F.col("item_id").isin(hubs), F.abs("stars"))).alias(
            "least_at_hubs"
        ),
        F.min_by("stars", F.abs("stars")).alias("least"),
        F.array(*hub_rating_aggs).cast("array<double>").alias("hub_stars"),
    )
    users = users.filter("varies").withColumn(
        "origin", F.coalesce("least_at_hubs", "least")
    )
    shifted = F.transform("hub_stars", lambda stars: stars - F.col("origin")).alias(
        "hub_stars"
    )
    return users.select("user_id", "mean", "origin", shifted)


def _find_linked_raters(
    eligible_requests: DataFrame, ratings: DataFrame, hubs: list[int], k: int
) -> DataFrame:
    """Return ``RATER_WEIGHT_SCHEMA`` rows for the top ``k`` linked raters of each request's item.

    Other linked raters are kept only if the hub-only path might assign them a weight. Large inputs are
    processed in multiple passes, so that only one pass's rater lists are on disk at a time.
    """
    is_hub = F.col("item_id").isin(hubs)
    non_hub_ratings = ratings.filter(~is_hub)
    requester_ratings = filter_by_keys(
        non_hub_ratings.select(*PAIR_KEY, "item_n", "centered"),
        eligible_requests,
        "user_id",
    )
    requests = eligible_requests.withColumn(
        "item_n", F.when(is_hub, 0).otherwise(F.col("item_n"))
    )

    def compute_weights(queries: pa.Table, pages: pa.Table) -> pa.Table:
        return compute_tile_weights(queries, pages, hubs, k)

    with scratch_scope(eligible_requests.sparkSession) as retain:
        queries, n_comparisons = _assign_tiles(
            requester_ratings.unionByName(requests, allowMissingColumns=True)
        )
        n_passes, pages, results = (
            get_shuffle_pass_count(n_comparisons / _RATERS_PER_ROW),
            _paginate_raters(queries, non_hub_ratings),
            [],
        )
        pages = materialize(pages) if n_passes > 1 else pages
        n_tasks = get_join_task_count(queries.sparkSession, n_comparisons / n_passes)
        for pass_filter in build_partition_filters("block", n_passes):
            # Re-alias the columns to avoid ambiguous references, as both sides share a source.
            sides = (
                queries.filter(pass_filter).toDF(*queries.columns),
                _pages_for(queries.filter(pass_filter), pages),
            )
            query_groups, page_groups = (
                side.repartition(n_tasks, *_TILE_COLUMNS).groupBy(_TILE_COLUMNS)
                for side in sides
            )
            results.append(
                retain(
                    query_groups.cogroup(page_groups).applyInArrow(
                        compute_weights, RATER_WEIGHT_SCHEMA
                    )
                )
            )
    return reduce(DataFrame.union, results)


def _assign_tiles(queries: DataFrame) -> tuple[DataFrame, float]:
    """Replicate each requester's ratings and requests to their tiles, and count the rater comparisons.

    Users with the same most rated item tend to need the same rater lists, so they are co-located in one
    block if they fit. A user with too many comparisons for one tile gets a tile per stripe of raters.
    """
    requesters = queries.groupBy("user_id").agg(
        F.expr("sum(double(item_n + 1)) AS reach"),
        F.expr("max(item_n + 1) AS anchor_n"),
        F.expr("max_by(item_id, item_n) AS anchor"),
    )
    requesters, metrics = materialize_and_measure(requesters, reach=F.sum("reach"))
    n_comparisons = metrics["reach"] or 1
    n_salts = F.when(
        F.col("anchor_n") > 1,
        F.ceil(F.col("reach") * F.col("anchor_n") / MEETINGS_PER_TILE),
    )
    # A user with only hub items needs no rater lists and can be assigned to any block.
    group_hash = F.xxhash64(
        "anchor", F.coalesce(F.pmod(F.hash("user_id"), n_salts), "user_id")
    )
    assignments = requesters.select(
        "user_id",
        F.pmod(group_hash, F.lit(math.ceil(n_comparisons / MEETINGS_PER_TILE))).alias(
            "block"
        ),
        stripes(F.col("reach"), MEETINGS_PER_TILE).alias("n_stripes"),
    )
    tiled = lookup_join(queries, assignments, "user_id").selectExpr(
        "*", "explode(sequence(0, n_stripes - 1)) AS stripe"
    )
    return materialize(tiled), n_comparisons


def _paginate_raters(queries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Pack the raters of the items in ``queries`` into pages of bounded size."""
    entries = filter_by_keys(ratings.drop("deviation"), queries, "item_id")
    pages = entries.groupBy(
        "item_id", F.pmod(F.hash("user_id"), stripes(F.col("item_n"))).alias("page")
    )
    return pages.agg(
        F.collect_list(F.struct("user_id", "centered", "hub_stars")).alias("raters")
    )


def _pages_for(queries: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the rater pages of each tile's items, filtered to the tile's stripe."""
    page_keys = (
        queries.filter("item_n > 0")
        .select(*_TILE_COLUMNS, "item_id", "item_n")
        .distinct()
    )
    page_keys = page_keys.withColumn(
        "page", F.explode(F.sequence(F.lit(0), stripes(F.col("item_n")) - 1))
    )
    stripe_raters = F.expr(
        "if(n_stripes = 1, raters, filter(raters, r -> pmod(r.user_id, n_stripes) = stripe))"
    )
    tile_pages = lookup_join(page_keys, pages, ["item_id", "page"], "inner").withColumn(
        "raters", stripe_raters
    )
    array_exprs = (
        "raters.user_id AS rater_ids",
        "raters.centered",
        "flatten(raters.hub_stars) AS hub_stars",
    )
    return tile_pages.selectExpr(*_TILE_COLUMNS, "item_id", *array_exprs)


def _find_hub_only_raters(
    eligible_requests: DataFrame, linked: DataFrame, raters: DataFrame, k: int
) -> DataFrame:
    """Return enough unlinked raters to fill each request's neighborhood.

    Requests with the same item and hub vector share one ranking by hub weight. Each reads enough of it
    to get ``k`` raters after excluding the user and the ``linked`` raters, whose true weight differs.
    """
    depths = eligible_requests.filter(_has_hub_variance()).join(
        linked.groupBy(PAIR_KEY).count(), PAIR_KEY, "left"
    )
    depths = depths.select(
        *PAIR_KEY, "hub_stars", (F.zeroifnull("count") + k + 1).alias("depth")
    )
    depths, metrics = materialize_and_measure(depths, deepest=F.max("depth"))
    deepest = metrics["deepest"] or 1
    group_key = ["item_id", "hub_stars"]

    request_groups = depths.groupBy(group_key).agg(
        F.min("user_id").alias("kind"), F.max("depth").alias("depth")
    )
    request_groups = materialize(request_groups)
    rankings = lookup_join(
        _rank_raters_by_hub_weight(request_groups, raters, deepest),
        request_groups.drop("depth"),
        ["item_id", "kind"],
    )
    run = F.ceil(F.col("rank") / _RUN_LENGTH).alias("run")
    rankings = materialize(
        rankings.select(*group_key, run, "rater_id", "weight", "deviation")
    )

    runs = F.sequence(F.lit(1).cast("bigint"), F.ceil(F.col("depth") / _RUN_LENGTH))
    candidates = fan_out_join(
        depths.withColumn("run", F.explode(runs)), rankings, [*group_key, "run"]
    )
    return (
        candidates.filter("user_id != rater_id")
        .join(linked, [*PAIR_KEY, "rater_id"], "left_anti")
        .select(RATER_COLUMNS)
    )


def _rank_raters_by_hub_weight(
    request_groups: DataFrame, raters: DataFrame, deepest: int
) -> DataFrame:
    """Return the top ``depth`` raters with positive hub weight per ``item_id, kind``, with their ``rank``.

    Distinct hub vectors are ranked first, each represented by its lowest rater id. A vector ranked after
    ``n`` others has at least ``n`` raters ahead of it, so each group joins few raters even for popular items.
    """

    def select_top_raters(rows: DataFrame) -> DataFrame:
        order = [F.desc("weight"), "rater_id"]
        return top_k_per_group(
            materialize(rows), ["item_id", "kind"], order, deepest
        ).filter("rank <= depth")

    def get_tier(column: str) -> Column:
        return F.floor(F.log(32.0, column))

    vector_key = ["item_id", "rater_hub_stars"]
    first_raters = top_k_per_group(raters, vector_key, ["rater_id"], deepest)
    first_raters = materialize(first_raters.withColumnRenamed("rank", "place"))
    leaders = first_raters.filter("place = 1").select(*vector_key, "rater_id")
    top_vectors = select_top_raters(
        fan_out_join(request_groups, leaders, "item_id").mapInArrow(
            weigh_lists, LIKED_LIST_SCHEMA
        )
    )
    top_vectors = top_vectors.withColumnRenamed("rater_id", "leader").withColumn(
        "room", F.expr("depth - rank + 1")
    )
    top_vectors = materialize(top_vectors.drop("rank")).withColumn(
        "tier", F.explode(F.sequence(F.lit(0), get_tier("room")))
    )

    members = lookup_join(
        first_raters, leaders.withColumnRenamed("rater_id", "leader"), vector_key
    )
    members = materialize(
        members.drop("rater_hub_stars").withColumn("tier", get_tier("place"))
    )
    candidates = fan_out_join(
        top_vectors, members, ["item_id", "leader", "tier"]
    ).filter("place <= room")
    return select_top_raters(
        candidates.select("item_id", "kind", "depth", "rater_id", "weight", "deviation")
    )


def _has_hub_variance() -> Column:
    return F.array_min("hub_stars") < F.array_max("hub_stars")


def _as_rater(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(
        {"user_id": "rater_id", "hub_stars": "rater_hub_stars"}
    )
