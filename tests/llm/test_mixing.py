import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starcast.llm import queries
from starcast.llm.mixing import (
    mix_sources,
    explode_epochs,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    words,
)


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(weights[s] for s in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if allocations[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def compute_totals(rows, value_fn):
    totals = Counter()
    for row in rows:
        totals[row.source] += value_fn(row)
    return totals


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(400)),
        generate_text(rng, 5_000),
    ]
    return make_documents_df(
        spark,
        texts,
        sources=["hot", "B", "hot", None, "é", "hot", "", "😀", "\uffff", "a"],
    )


def test_samples_each_source_to_exact_budget_in_hash_order(docs, many_partitions):
    rows = (
        mix_sources(docs, **queries.MIX_CONFIG)
        .withColumn("key", F.xxhash64(F.lit(0), "doc_id"))
        .collect()
    )
    sizes = compute_totals(rows, lambda row: len(words(row.text)))
    targets = compute_expected_targets(sizes)
    assert len(rows) == docs.count() and any(
        targets[source] == 2 * sizes[source] for source in sizes
    )
    for source, target in targets.items():
        epochs, remaining = divmod(int(target + 0.5), sizes[source])
        for row in sorted(
            (row for row in rows if row.source == source), key=lambda row: row.key
        ):
            assert (row.size, row.source_size) == (len(words(row.text)), sizes[source])
            assert (row.target, row.taken) == (
                pytest.approx(target),
                epochs * row.size + min(row.size, remaining),
            )
            remaining -= min(row.size, remaining)


def test_mix_depends_on_seed_but_not_partitioning(docs):
    def get_sampled_counts(df, seed):
        return to_multiset(
            mix_sources(df, weights_by_name({"hot": 1}), 0.1, seed=seed).select(
                "doc_id", "taken"
            )
        )

    assert (
        get_sampled_counts(docs.repartition(5), 0)
        == get_sampled_counts(docs, 0)
        != get_sampled_counts(docs, 1)
    )


def test_exploded_epochs_contain_exactly_the_sampled_words(docs):
    weights = weights_by_name({"hot": 1, None: 1, "missing": 9})
    mixed_df = mix_sources(
        add_conflicting_columns(docs, "cut", "epochs"), weights, share=0.3, max_epochs=3
    )
    rows = mixed_df.collect()
    copies = explode_epochs(mixed_df).collect()
    assert compute_totals(copies, lambda row: len(words(row.text))) == compute_totals(
        rows, lambda row: row.taken
    )
    assert {copy.source for copy in copies} == {"hot", None} and {
        copy.cut for copy in copies
    } == {"cut"}
    originals = {row.doc_id: row.text for row in rows}
    assert all(originals[copy.doc_id].startswith(copy.text) for copy in copies)
    assert sum(copy.text != originals[copy.doc_id] for copy in copies) <= 2
    assert len({(copy.doc_id, copy.epoch) for copy in copies}) == len(copies)


def test_rows_with_same_id_are_truncated_equally(spark):
    docs = make_documents_df(spark, ["a b c d"] * 3, ids=[None] * 3)
    assert [
        row.taken
        for row in mix_sources(docs, round_robin_weights([1]), share=0.5).collect()
    ] == [2, 2, 2]


def test_budget_is_capped_at_max_epochs(spark):
    docs = make_documents_df(spark, ["a b", "c"], sources=["x", "y"]).withColumn(
        "n_tokens", F.lit(10)
    )
    mixed_df = mix_sources(
        docs, round_robin_weights([3, 1]), share=5, max_epochs=1.5, size="n_tokens"
    )
    assert [row.taken for row in mixed_df.collect()] == [15, 15]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_samples_nothing_from_input_without_words(spark, texts):
    mixed_df = mix_sources(make_documents_df(spark, texts), **queries.MIX_CONFIG)
    assert to_multiset(
        mixed_df.select("size", "source_size", "target", "taken")
    ) == to_multiset([(0, 0, 0.0, 0)] * len(texts))
    assert explode_epochs(mixed_df).collect() == []


def test_query_meets_every_source_target(spark, small_dir):
    rows = queries.source_mix(spark, small_dir).collect()
    targets = compute_expected_targets(compute_totals(rows, lambda row: row.size))
    assert compute_totals(rows, lambda row: row.taken) == pytest.approx(
        targets, abs=0.501
    )
