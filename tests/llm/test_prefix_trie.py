"""Tests for the conversation prefix trie. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest

from starcast.llm import prefix_trie
from starcast.llm.prefix_trie import build_prefix_trie
from starcast.llm.queries import prefix_trie_report
from starcast.llm.tables import SCHEMAS, read_table
from tests.llm.brute_force import sha256, build_trie_report
from tests.llm.corpora import add_conflicting_columns


def make_conversation_dfs(spark, conversations):
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids_df = spark.createDataFrame(zip(conversations), "conv_id bigint")
    return spark.createDataFrame(rows, SCHEMAS["conversations"]), ids_df


@pytest.mark.parametrize("turns_per_shard", [1, 9, 100, 10_000])
def test_highly_branched_trie_matches_brute_force_for_any_shard_size(
    spark, sql_settings, monkeypatch, turns_per_shard
):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_SHARD", turns_per_shard)
    sql_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(turns_per_shard)
    turns = [("user", "Hi"), ("user", "😀é"), ("assistant", "Hi")]
    conversations = {
        conv_id: rng.choices(turns, [4, 2, 1], k=rng.randrange(7))
        for conv_id in rng.sample(range(-(2**40), 2**40), 300) + list(range(5, 105))
    }
    report = prefix_trie_report(*make_conversation_dfs(spark, conversations))
    assert sorted(report.collect()) == build_trie_report(conversations)


def test_frequent_conversation_spans_shards_and_end_ids_are_paginated(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_SHARD", 300)
    common_prefix = [("system", "Be brief."), ("user", "Hello")]
    conversations = {
        n: common_prefix + [("assistant", f"Hi {n}")] * (n % 3 > 0)
        for n in range(3_000)
    }
    trie = build_prefix_trie(make_conversation_dfs(spark, conversations)[0])
    assert sorted(trie.nodes.collect()) == [
        row[:-1] for row in build_trie_report(conversations)
    ]
    pages = sorted(
        row.end_ids for row in trie.ends.filter("conv_id = 0 AND depth = 2").collect()
    )
    assert max(map(len, pages)) <= 100 and sum(pages, []) == list(range(0, 3_000, 3))


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = "long " * 200_000
    rows = [
        (1, 5, None, None),
        (1, None, "user", "first"),
        (2, 0, "user", "first"),
        (2, 1, "", ""),
    ]
    rows += [(3, 0, "user", "again")] * 2
    rows += [(None, 0, "user", "nobody's"), (4, 0, "a:", "b"), (5, 0, "a", ":b")]
    rows += [
        (6, 0, "user", long_text),
        (7, 0, "user", long_text),
        (8, 0, "user", f"{long_text}!"),
    ]
    rows += [
        (9, 0, "user", "x"),
        (9, 0, "user", "y"),
        (10, 3, "user", "y"),
        (10, 3, "user", "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMAS["conversations"])
    turns = add_conflicting_columns(turns, "depth", "step", "shard")

    expected = dict.fromkeys((1, 2), [("user", "first"), ("", "")])
    expected |= {3: [("user", "again")] * 2, 4: [("a:", "b")], 5: [("a", ":b")]}
    expected |= dict.fromkeys((6, 7), [("user", long_text)]) | {
        8: [("user", f"{long_text}!")]
    }
    expected |= dict.fromkeys((9, 10), [("user", "x"), ("user", "y")])
    assert sorted(prefix_trie_report(turns).collect()) == build_trie_report(expected)


def test_empty_input_has_no_nodes_and_empty_conversations_have_only_root(spark):
    assert prefix_trie_report(*make_conversation_dfs(spark, {})).collect() == []
    root = (9, 0, None, 2, 0, 1, 0, sha256("9,10"))
    assert prefix_trie_report(
        *make_conversation_dfs(spark, {10: [], 9: []})
    ).collect() == [root]


def test_conversations_longer_than_shard_share_full_common_prefix(spark):
    n = 3 * prefix_trie.TURNS_PER_SHARD
    columns = (
        "id % 2 AS conv_id",
        "id DIV 2 AS turn",
        "'user' AS role",
        "'ab' AS text",
    )
    _, *shared_nodes, leaf = sorted(
        build_prefix_trie(spark.range(2 * n + 1).selectExpr(*columns)).nodes.collect()
    )
    assert shared_nodes == [
        (0, depth, 0, 2, 1, 1, 2 * (n + 1 - depth)) for depth in range(1, n + 1)
    ]
    assert leaf == (0, n + 1, 0, 1, 0, 1, 0)


def test_sample_conversations_match_brute_force(spark, medium_dir):
    turns = read_table(spark, medium_dir, "conversations")
    conversations = defaultdict(list)
    for row in turns.orderBy("turn").collect():
        conversations[row.conv_id].append((row.role, row.text))
    assert sorted(prefix_trie_report(turns).collect()) == build_trie_report(
        conversations
    )
