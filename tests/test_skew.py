"""Tests that core operators return complete results and balance partitions under key skew."""

from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from starcast.operators import joins
from starcast.operators.joins import (
    fan_out_join,
    hint_hash_join_if_fits,
    lookup_join,
    filter_by_keys,
)
from starcast.operators.ordering import (
    with_global_row_number,
    with_group_row_number,
    with_running_sums,
    top_k_per_group,
    with_lag,
)
from starcast.plans import item_cf, item_cf_sql, ratings
from starcast.sources.csv_output import sort_predictions
from tests.comparing import assert_matches_sql


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows of ``key, id``, two thirds of which share one hot key."""
    return spark.range(3_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id % 101, 50) AS key", "id"
    )


@pytest.fixture
def splittable(spark, sql_settings):
    """Disable auto-broadcast, lower the AQE skew thresholds, and return a DataFrame with one hot key."""
    sql_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 5 = 0, id, -1) AS key", "id"
    )


def test_lookup_join_allows_aqe_skew_split_between_aggregations(splittable):
    df = splittable
    counts_df = splittable.groupBy("key").count()

    def get_aggregation_plan(joined_df):
        return get_executed_plan(joined_df.groupBy("key", "id").sum("count"))

    assert "skew=true" not in get_aggregation_plan(df.join(counts_df, "key", "left"))
    assert "skew=true" in get_aggregation_plan(lookup_join(df, counts_df, "key"))


@pytest.mark.parametrize("tasks", [1, 2, 20])
def test_lookup_keeps_aqe_skew_split_when_followed_by_tiled_join(
    spark, splittable, monkeypatch, tasks
):
    monkeypatch.setattr(joins, "task_count", lambda *_: tasks)
    keys_df = spark.range(-1, 50).toDF("key")
    joined_df = fan_out_join(keys_df, filter_by_keys(splittable, keys_df, "key"), "key")
    assert "skew=true" in get_executed_plan(joined_df.groupBy("id").count())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_salts_hot_keys_when_aqe_is_disabled(
    skewed, sql_settings, low_limits, how
):
    sql_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = skewed.select("key")
    counts_df = (
        skewed.filter("key % 2 = 1" if how == "left_anti" else "key % 2 = 0")
        .groupBy("key")
        .count()
    )
    joined_df = lookup_join(df, counts_df, "key", how)
    assert sorted(joined_df.collect()) == sorted(
        df.join(counts_df, "key", how).collect()
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_queries_match_sql_when_lookups_are_salted(
    spark, odd_dir, sql_settings, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_SIDE", 3)
    sql_settings({"spark.sql.adaptive.skewJoin.enabled": "false"})
    assert_matches_sql(
        item_cf.attach_truth(spark, odd_dir), item_cf_sql.ATTACH_TRUTH, odd_dir
    )


def test_hash_join_is_used_only_when_partitions_fit_in_memory(skewed, sql_settings):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    counts_df = skewed.groupBy("key").count()
    assert "ShuffledHashJoin" in get_executed_plan(
        lookup_join(skewed, hint_hash_join_if_fits(counts_df, 101), "key")
    )
    assert "ShuffledHashJoin" not in get_executed_plan(
        lookup_join(skewed, hint_hash_join_if_fits(counts_df, 1e12), "key")
    )


def test_fan_out_join_tiles_hot_key_without_dropping_matches(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_SIDE", 30)
    monkeypatch.setattr(joins, "task_count", lambda *_: 12)
    left_df = skewed.filter("id < 600")
    right_df = skewed.filter("id >= 2700").toDF("key", "other")
    right_df = right_df.union(right_df.filter("other % 2 = 0"))
    joined_df = fan_out_join(left_df, right_df, "key")
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )
    assert max_partition_fraction(joined_df) < 0.2


def test_running_sums_and_lag_are_correct_across_chunk_boundaries(
    skewed, many_partitions
):
    sums_df = with_running_sums(skewed, ["key"], ["id"], total=F.col("id"), n=F.lit(1))
    actual_df = with_lag(sums_df, ["key"], ["id"], "id", "previous")
    expected = []
    for key, group in groupby(sorted(skewed.collect()), lambda row: row.key):
        ids = [row.id for row in group]
        expected += [
            (key, *values)
            for values in zip(ids, accumulate(ids), range(1, 3_001), [None, *ids])
        ]
    assert sorted(actual_df.collect()) == expected


def test_ranking_balances_hot_key_across_partitions(skewed, many_partitions):
    assert (
        max_partition_fraction(
            with_group_row_number(skewed, ["key"], ["id"]).filter("rank > 0")
        )
        < 0.16
    )


def test_global_row_numbers_are_consecutive_across_partitions(skewed, many_partitions):
    actual = (
        with_global_row_number(skewed, [F.desc("key"), "id"], "number")
        .select("number", "key", "id")
        .collect()
    )
    sorted_rows = sorted(skewed.collect(), key=lambda row: (-row.key, row.id))
    assert sorted(actual) == [(n + 1, *row) for n, row in enumerate(sorted_rows)]


def test_top_k_limits_before_shuffle_or_ranks_in_chunks(skewed, many_partitions):
    assert "Partial" in get_executed_plan(top_k_per_group(skewed, ["key"], ["id"], 3))
    top_rows = (
        top_k_per_group(skewed, ["key"], ["id"], 1_500)
        .filter("key = 50")
        .select("rank", "id")
        .collect()
    )
    ids = sorted(row.id for row in skewed.filter("key = 50").collect())
    assert sorted(top_rows) == list(enumerate(ids[:1_500], start=1))


def test_sort_splits_heavily_duplicated_pair_across_partitions(skewed, many_partitions):
    predictions_df = skewed.selectExpr(
        "string(key) AS user_id", "'i' AS item_id", "id AS seq"
    )
    assert max_partition_fraction(sort_predictions(predictions_df)) < 0.25


def test_plans_use_column_pruning_predicate_pushdown_and_partial_aggregation(
    spark, small_dir
):
    plan = get_executed_plan(ratings.known_entities(spark, small_dir))
    assert "ReadSchema: struct<user_id:string,item_id:string,stars:double>" in plan
    assert "PushedFilters: [IsNotNull(" in plan
    assert "partial_max_by" in get_executed_plan(
        ratings.latest_ratings(spark, small_dir)
    )
