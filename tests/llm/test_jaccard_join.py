import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import jaccard_join, queries, shingles
from starcast.llm.jaccard_join import drop_near_duplicates, jaccard_components
from starcast.llm.shingles import JaccardRule
from starcast.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    find_component_ids,
    generate_text,
    add_conflicting_columns,
    words,
)


def find_similar_pairs(sets, percent):
    pairs = ((a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b])
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def all_pairs(ids, texts, rule=JaccardRule()):
    def extract_shingles(text):
        lowered = [word.encode().lower() for word in words(text)]
        starts = range(max(len(lowered) - rule.width + 1, bool(lowered)))
        return {tuple(lowered[n : n + rule.width]) for n in starts}

    sets = list(map(extract_shingles, texts))
    edges = find_similar_pairs(
        [
            None if doc_id is None else shingle_set
            for doc_id, shingle_set in zip(ids, sets)
        ],
        rule.percent,
    )
    return list(zip(ids, map(len, sets), find_component_ids(ids, edges)))


def apply_random_edits(rng, text, n_edits):
    tokens = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice([[], ["new"], [f"new{rng.random()}"]])
    return " ".join(tokens)


def make_tile(sets):
    counts = np.bincount([token for tokens in sets for token in tokens])
    shared = [[token for token in tokens if counts[token] > 1] for tokens in sets]
    columns = {
        "group": range(len(sets)),
        "size": list(map(len, sets)),
        "tokens": pa.array(
            [[hash((token,)) for token in tokens] for tokens in shared],
            pa.list_(pa.int64()),
        ),
        "counts": pa.array([counts[tokens] for tokens in shared], pa.list_(pa.int64())),
    }
    return pa.table(columns)


@pytest.mark.parametrize(
    "rule", [JaccardRule(), JaccardRule(width=2, percent=90, orders=4)]
)
def test_clusters_chains_and_boilerplate_match_brute_force_across_tiles(
    spark, monkeypatch, rule
):
    monkeypatch.setattr(jaccard_join, "TOKENS_PER_STRIPE", 2_500)
    rng = random.Random(10)
    frequent_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    chain = [generate_text(rng, 150)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *chain,
        *[frequent_text] * 40,
        *(
            apply_random_edits(rng, frequent_text, rng.randint(1, 5))
            for _ in range(150)
        ),
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 60))}" for _ in range(60)
    ]
    texts += [generate_text(rng, rng.randint(1, 80)) for _ in range(60)]
    ids = rng.sample(range(10**12), len(texts))
    assert to_multiset(
        jaccard_components(make_documents_df(spark, texts, ids), rule)
    ) == to_multiset(all_pairs(ids, texts, rule))


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(11)
    long_text = generate_text(rng, 60_000)
    numbered_words = [f"w{n}" for n in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
        "a a a a a",
        "a " * 50,
        "a a a a",
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 500),
        *map(" ".join, (numbered_words, numbered_words[:84], numbered_words[21:])),
    ]
    return [
        *enumerate(texts),
        *[(None, "a b"), (99, "twice")] * 2,
        (98, "p"),
        (98, "q"),
    ]


def test_handles_edge_cases_long_texts_duplicates_and_pairs_at_threshold(
    spark, odd_rows
):
    ids, texts = zip(*odd_rows)
    docs = add_conflicting_columns(
        make_documents_df(spark, texts, ids), "set", "tokens", "component_id"
    )
    assert to_multiset(jaccard_components(docs)) == to_multiset(all_pairs(ids, texts))


def test_keeps_one_row_per_component(spark, odd_rows):
    ids, texts = zip(*odd_rows)
    docs = add_conflicting_columns(make_documents_df(spark, texts, ids), "leads", "n")
    expected = to_multiset(
        row
        for row, reference in zip(odd_rows, all_pairs(ids, texts))
        if reference[0] == reference[2]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(
        deduplicated_df.select("doc_id", "text")
    ) == expected - to_multiset([(99, "twice")])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=14),
    st.sampled_from([50, 80, 100]),
)
def test_prefix_filter_has_no_false_negatives(sets, percent):
    edges = JaccardRule(percent=percent, orders=5).spanning_links(make_tile(sets))
    nodes = range(len(sets))
    component_ids = find_component_ids(nodes, list(zip(*edges.to_pydict().values())))
    assert component_ids == find_component_ids(nodes, find_similar_pairs(sets, percent))
    assert len(edges) == len(sets) - len(set(component_ids))


def test_additional_token_orderings_reduce_candidate_pairs(monkeypatch):
    rng, verified_pairs = random.Random(12), []
    tile = make_tile([rng.sample(range(200), 30) for _ in range(300)])
    monkeypatch.setattr(
        shingles, "_overlap", lambda *sets: verified_pairs.append(sets) or 0
    )
    JaccardRule(orders=1).spanning_links(tile)
    baseline_count = len(verified_pairs)
    JaccardRule(orders=3).spanning_links(tile)
    # Under any single token ordering, the prefixes of two such sets overlap just over half the time.
    assert len(verified_pairs) - baseline_count < 0.6**2 * baseline_count


def test_query_matches_brute_force(spark, small_dir):
    ids, texts = zip(
        *read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert to_multiset(queries.near_duplicate_groups(spark, small_dir)) == to_multiset(
        all_pairs(ids, texts)
    )
