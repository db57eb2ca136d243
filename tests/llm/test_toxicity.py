"""Tests for toxicity scoring. All offensive words are synthetic."""

import math
import os
import random
import string
from collections import Counter

import numpy as np
import pytest
import xxhash

from starcast.llm import queries, toxicity
from starcast.llm.logistic import SparseRows, fit_logistic, predict_probabilities
from starcast.llm.tables import read_table
from starcast.llm.toxicity import fit_classifier_chain, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    words,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORY_KEYWORDS = {
    "insult": ["zorp", "Blarg!", "snivvet"],
    "threat": ["krunchyou", "WHOMP", "splatz,"],
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, texts, labels = random.Random(17), [], []
    for doc_id in range(1_200):
        tokens = generate_text(rng, rng.randint(10, 150)).split()
        doc_labels = [int(rng.random() < 0.12) for _ in CATEGORY_KEYWORDS]
        for label, keywords in zip(doc_labels, CATEGORY_KEYWORDS.values()):
            tokens += rng.choices(keywords, k=label * rng.randint(2, 4))
        texts.append(" ".join(tokens))
        labels.append((doc_id, *doc_labels, max(doc_labels)))
    return make_documents_df(spark, texts), labels


@pytest.fixture(scope="module")
def chain(spark, corpus):
    docs_df, labels = corpus
    edge_case_labels = [
        (0, None, None, None),
        (None, 1, 1, 1),
        (5_000, 1, 1, 1),
        (6_000, 0, None, 0),
        labels[1],
    ]
    docs_df = docs_df.union(
        make_documents_df(spark, [None, "", "no id"], [6_000, 6_000, None])
    )
    labels = spark.createDataFrame(labels[:800] + edge_case_labels, LABEL_SCHEMA)
    docs_df = add_conflicting_columns(docs_df, "marks", "fold")
    return fit_classifier_chain(docs_df, labels, CATEGORIES, max_examples=700)


def test_every_category_is_accurate_on_held_out_documents(corpus, chain):
    docs_df, labels = corpus
    rows = score_toxicity(docs_df.filter("doc_id >= 800"), chain).collect()
    for n, category in enumerate(CATEGORIES, 1):
        assert (
            np.mean(
                [
                    (row[f"{category}_probability"] >= 0.5) == labels[row.doc_id][n]
                    for row in rows
                ]
            )
            >= 0.99
        )


def test_later_classifiers_use_earlier_probabilities_as_features(chain):
    assert [len(weights) - len(chain.cues) - 1 for weights in chain.weights] == [
        0,
        1,
        2,
    ]
    assert (chain.weights[2][-3:-1] > 0).all()


@pytest.mark.parametrize("generalizes", [True, False])
def test_classifier_weight_reflects_out_of_fold_accuracy(generalizes):
    rng, n = np.random.default_rng(18), 600
    labels = rng.integers(0, 2, n)
    row_ids = np.arange(n)
    # With a unique feature per row, the first classifier can only memorize the training data.
    features = SparseRows(row_ids, labels if generalizes else row_ids, np.ones(n), n, n)
    strengths = np.stack([np.full((4, n), 10.0), np.zeros((4, n))])
    first_weights, second_weights = toxicity._fit_chain_classifiers(
        features, np.array([labels, labels], float), row_ids % 3, strengths, 1.0
    )
    assert ((predict_probabilities(features, first_weights) > 0.5) == labels).all()
    assert (second_weights[-2] > 4) == generalizes


def test_gradient_is_near_zero_at_fitted_weights():
    rng = np.random.default_rng(19)
    dense = rng.random((300, 4))
    labels = rng.integers(0, 2, 300).astype(float)
    features = SparseRows(
        *np.indices(dense.shape).reshape(2, -1), dense.ravel(), *dense.shape
    )
    weights = fit_logistic(
        features,
        np.where(np.arange(300) < 50, np.nan, labels),
        np.array([1, 2, 3, 0.0]),
        0.5,
    )
    gradient = (dense.T * (predict_probabilities(features, weights) - labels))[
        :3, 50:
    ].sum(axis=1)
    np.testing.assert_allclose(gradient + 0.5 * weights[:3] / [1, 4, 9], 0, atol=0.2)
    assert weights[3] == 0


def test_scores_edge_case_long_and_duplicate_texts(spark, chain):
    long_text = generate_text(random.Random(20), 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " zorp blarg" * 100,
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)),
        "scores",
        "toxic_probability",
    )
    rows = score_toxicity(docs_df, chain).collect()
    assert [row.toxic_probability >= 0.5 for row in rows] == [False] * (
        len(texts) - 1
    ) + [True]
    assert {row.scores for row in rows} == {"scores"}


def test_flags_nothing_without_training_labels(spark, corpus):
    docs_df, _ = corpus
    untrained_chain = fit_classifier_chain(
        docs_df, spark.createDataFrame([], LABEL_SCHEMA), CATEGORIES
    )
    assert (
        score_toxicity(docs_df, untrained_chain)
        .filter("toxic_probability > 0.1")
        .collect()
        == []
    )
    assert score_toxicity(make_documents_df(spark, []), untrained_chain).collect() == []


def test_toxicity_scores_match_python_reference(spark, medium_dir, monkeypatch):
    chains, original_fit = [], fit_classifier_chain
    monkeypatch.setattr(
        queries,
        original_fit.__name__,
        lambda *args: chains.append(original_fit(*args)) or chains[0],
    )
    scores_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, medium_dir).collect()
    }
    (chain,) = chains

    for doc in read_table(spark, medium_dir, "documents").collect():
        counts, n_words = Counter(), len(words(doc.text))
        for word, n in Counter(words(doc.text)).items():
            normalized = word.lower().strip(string.punctuation)
            for seed, term in enumerate(
                (normalized, normalized[:4], normalized[:6], word[-2:])
            ):
                counts[xxhash.xxh3_64_intdigest(term.encode(), seed) >> 24] += n
        features = [
            math.sqrt(counts[feature_hash] / math.sqrt(n_words))
            for feature_hash in chain.cues.tolist()
        ]
        for weights in chain.weights:
            features.append(1 / (1 + math.exp(-np.dot(weights, [*features, 1]))))
        row = scores_by_id[doc.doc_id]
        assert [row.junk_probability, row.toxic_probability] == pytest.approx(
            features[-2:], abs=1e-5
        )
    assert any(row.toxic for row in scores_by_id.values())


def test_toxicity_scores_match_labels(spark):
    # The smaller corpora have too few labelled toxic documents per language for most features to occur twice.
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        labels_df, "doc_id", "left"
    )
    flag_rates = dict(
        scored_df.selectExpr("label", "int(toxic)")
        .groupBy("label")
        .avg("toxic")
        .collect()
    )
    assert (
        flag_rates[0] <= 0.01
        and flag_rates[1] >= 0.9
        and 0.05 <= flag_rates[None] <= 0.15
    )


def test_chain_trained_on_few_labels_generalizes_to_another_corpus(spark, medium_dir):
    tables = ("documents", "labels")
    held_out_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    chain = fit_classifier_chain(
        *(read_table(spark, medium_dir, name) for name in tables), ["toxic"]
    )
    held_out_docs_df, held_out_labels_df = (
        read_table(spark, held_out_dir, name) for name in tables
    )
    held_out_df = held_out_docs_df.join(held_out_labels_df, "doc_id")
    scored_df = score_toxicity(held_out_df, chain).selectExpr(
        "toxic", "int(toxic_probability >= 0.5) AS flagged"
    )
    flag_rates = dict(scored_df.groupBy("toxic").avg("flagged").collect())
    assert flag_rates[0] <= 0.01 and flag_rates[1] >= 0.78
