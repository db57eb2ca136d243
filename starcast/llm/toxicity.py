"""Score documents for multiple toxicity categories with a chain of linear classifiers.

Each category has a logistic regression over text features and the probabilities of the preceding
categories. Training uses out-of-fold probabilities, so later classifiers learn how reliable the
earlier ones are on unseen text (Read et al., "Classifier Chains", 2011).

The text features (``cues``) are words, prefixes and suffixes that are significantly more frequent
in a category than outside it. They are counted in Spark, and feature selection is repeated per fold.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.linear_algebra import to_lists, to_matrix
from starcast.llm.arrays import batch_udf, hash_strings, split_words
from starcast.llm.columns import pack, unpack, word_count
from starcast.llm.logistic import SparseRows, fit_logistic, predict_probabilities
from starcast.sources.scratch import drop_materialized, materialize

# Minimum G statistic for selecting a feature. About one feature in 20,000 reaches it by chance.
MIN_G_STATISTIC = 15.0
# For feature selection, counts in longer texts are scaled down to this many words, and each
# feature's count per text is capped. Otherwise a few long or repetitive texts would dominate.
_VOTING_WORDS = 200
_MAX_VOTES = 3
_PREFIX_LENGTHS = (4, 6)
_ENDING_LENGTH = 2
_FEATURE_BITS = 40
_FEATURE_LIST_SCHEMA = "features array<long>, values array<float>"

# Computes a feature's value from its term frequency and the word count of the text.
_TermWeighting = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Each category's weights are ordered as ``cues``, preceding categories, intercept."""

    categories: tuple[str, ...]
    cues: np.ndarray
    weights: tuple[np.ndarray, ...]


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    n_folds: int = 3,
    penalty: float = 1.0,
) -> ClassifierChain:
    """Train a chain that predicts ``categories`` in the given order.

    ``labels`` has ``doc_id`` and a column of 0, 1 or null for each category. The chain is fitted on the
    full text of at most ``max_examples`` labelled documents, sampled by hash, and keeps every significant
    feature. A null label excludes a document from that category only. Duplicates of a ``doc_id`` resolve
    to the maximum label and the minimum text. A category without positive examples is never predicted,
    which also holds when there are no labels at all.
    """
    targets = F.array(*(F.max(F.col(name).cast("int")) for name in categories))
    sample = (
        labels.groupBy("doc_id")
        .agg(targets.alias("marks"))
        .filter(F.exists("marks", F.isnotnull))
    )
    sample = sample.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sample = sample.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = examples.groupBy("doc_id", "marks").agg(
        F.make_valid_utf8(F.min("text")).alias("text")
    )
    examples = materialize(
        examples.withColumn("fold", F.pmod(F.hash("doc_id"), F.lit(n_folds)))
    )

    cues, log_ratios = _select_features(examples, len(categories), n_folds)
    features = batch_udf(
        partial(_extract_feature_lists, cues, _presence_density_weight),
        _FEATURE_LIST_SCHEMA,
    )("text")
    table = examples.select("doc_id", "fold", "marks", features.alias("cues")).toArrow()
    table = table.sort_by("doc_id").flatten()
    drop_materialized(examples)

    rows = SparseRows.from_lists(
        table["cues.features"], table["cues.values"], len(cues)
    )
    targets = to_matrix(table["marks"], len(categories)).astype(float).T
    weights = _fit_chain_classifiers(
        rows, targets, np.asarray(table["fold"]), log_ratios, penalty
    )
    return ClassifierChain(tuple(categories), cues, weights)


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add ``<category>_probability`` for each category, computed from the full ``text``.

    Texts that are null, empty or have no selected features get the baseline probabilities from the
    intercepts. Duplicate rows are preserved with identical scores, and empty input produces empty
    output. No shuffle is needed.
    """
    score_udf = batch_udf(partial(_score_batch, chain), "array<double>")
    scored = pack(docs, scores=score_udf(F.make_valid_utf8("text")))
    columns = {
        f"{name}_probability": F.col("scores")[n]
        for n, name in enumerate(chain.categories)
    }
    return unpack(scored.withColumns(columns), *columns)


def _select_features(
    examples: DataFrame, n_categories: int, n_folds: int
) -> tuple[np.ndarray, ...]:
    """Return the selected features and their log ratios by category and held-out fold.

    The last entry along the fold axis uses all folds.
    """
    count_cols = {
        (category, label, fold): f"n_{category}_{label}_{fold}"
        for category, label, fold in np.ndindex(n_categories, 2, n_folds)
    }
    count_exprs = [
        F.expr(
            f"nvl(sum(votes) FILTER (WHERE marks[{category}] = {label} AND fold = {fold}), 0) AS {name}"
        )
        for (category, label, fold), name in count_cols.items()
    ]
    totals = examples.withColumn(
        "votes", F.least(word_count("text"), F.lit(_VOTING_WORDS))
    )
    totals = totals.agg(*count_exprs).first()

    def build_g_test(category: int, held_out: int) -> Column:
        train_folds = [fold for fold in range(n_folds) if fold != held_out]
        cols_by_label = [
            [count_cols[category, label, fold] for fold in train_folds]
            for label in (1, 0)
        ]
        feature_counts = (reduce(add, map(F.col, cols)) for cols in cols_by_label)
        return _g_test(
            *feature_counts,
            *(sum(totals[name] for name in cols) for cols in cols_by_label),
        )

    features = batch_udf(
        partial(_extract_feature_lists, None, _capped_term_frequency),
        _FEATURE_LIST_SCHEMA,
    )("text")
    occurrences = examples.withColumn("listed", features).selectExpr(
        "marks",
        "fold",
        "inline(arrays_zip(listed.features, listed.values)) AS (feature, votes)",
    )
    g_tests = F.array(
        *(build_g_test(*index) for index in np.ndindex(n_categories, n_folds + 1))
    )
    feature_stats = (
        occurrences.groupBy("feature")
        .agg(*count_exprs)
        .select("feature", g_tests.alias("tests"))
    )
    cues = feature_stats.filter(F.array_max("tests.evidence") >= MIN_G_STATISTIC)
    cues = cues.select("feature", "tests.strength").toArrow().sort_by("feature")
    log_ratios = to_matrix(cues["strength"], n_categories * (n_folds + 1))
    return np.asarray(cues["feature"]), log_ratios.T.reshape(
        n_categories, n_folds + 1, len(cues)
    )


def _g_test(
    pos_count: Column, neg_count: Column, pos_total: int, neg_total: int
) -> Column:
    """Return a feature's one-sided G statistic for the positive class, and its log ratio if significant."""
    pos_rate = (pos_total + 1) / (pos_total + neg_total + 2)
    total = pos_count + neg_count

    def g_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    statistic = g_term(pos_count, total * pos_rate) + g_term(
        neg_count, total * (1 - pos_rate)
    )
    one_sided_g = F.when(pos_count > total * pos_rate, statistic).otherwise(0.0)
    log_ratio = F.log((pos_count / pos_rate + 1) / (neg_count / (1 - pos_rate) + 1))
    significant_log_ratio = F.when(one_sided_g >= MIN_G_STATISTIC, log_ratio).otherwise(
        0.0
    )
    return F.struct(
        one_sided_g.alias("evidence"), significant_log_ratio.alias("strength")
    )


def _fit_chain_classifiers(
    rows: SparseRows,
    targets: np.ndarray,
    fold_ids: np.ndarray,
    log_ratios: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, ...]:
    """Fit each category's weights, using out-of-fold probabilities of preceding categories as features."""
    chain_weights = []
    for labels, ratios_by_fold in zip(targets, log_ratios):
        oof_probs = np.zeros(len(fold_ids))
        for held_out, ratios in enumerate(ratios_by_fold):
            # Scaling a column up weakens its regularization; 0 masks features not selected for this fold.
            scales = np.append(ratios, np.ones(len(chain_weights)))
            weights = fit_logistic(
                rows, np.where(fold_ids == held_out, np.nan, labels), scales, penalty
            )
            oof_probs = np.where(
                fold_ids == held_out, predict_probabilities(rows, weights), oof_probs
            )
        chain_weights.append(weights)
        rows = rows.with_column(oof_probs)
    return tuple(chain_weights)


def _score_batch(chain: ClassifierChain, texts: pa.Array) -> pa.Array:
    rows = SparseRows(
        *_extract_features(chain.cues, _presence_density_weight, texts),
        len(texts),
        len(chain.cues),
    )
    scores = []
    for weights in chain.weights:
        scores.append(predict_probabilities(rows, weights))
        rows = rows.with_column(scores[-1])
    return to_lists(np.column_stack(scores).ravel(), np.full(len(texts), len(scores)))


def _presence_density_weight(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Balance presence and density, so long texts neither dilute a few matches nor accumulate noise."""
    return np.sqrt(counts / np.sqrt(n_words))


def _capped_term_frequency(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.minimum(counts * np.minimum(_VOTING_WORDS / n_words, 1), _MAX_VOTES)


def _extract_features(
    cues: np.ndarray | None, weight_fn: _TermWeighting, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return arrays of text indices, features and values, sorted by text index.

    If ``cues`` is given, only those features are kept, each identified by its index in ``cues``.
    """
    words, text_ids = split_words(texts)
    words = words.dictionary_encode()
    normalized = pc.ascii_trim(pc.utf8_lower(words.dictionary), string.punctuation)
    variants = [
        normalized,
        *(pc.utf8_slice_codeunits(normalized, 0, length) for length in _PREFIX_LENGTHS),
    ]
    variants.append(pc.utf8_slice_codeunits(words.dictionary, -_ENDING_LENGTH))

    keys = []
    for seed, variant in enumerate(variants):
        features = (hash_strings(variant, seed) >> np.uint64(64 - _FEATURE_BITS)).view(
            np.int64
        )
        if cues is not None:
            features = np.asarray(pc.index_in(features, pa.array(cues)).fill_null(-1))
        features = features[np.asarray(words.indices)]
        keys.append(text_ids[features >= 0] << _FEATURE_BITS | features[features >= 0])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    n_words = np.bincount(text_ids, minlength=len(texts))
    text_ids, features = np.divmod(keys, 2**_FEATURE_BITS)
    return text_ids, features, weight_fn(counts, n_words[text_ids]).astype(np.float32)


def _extract_feature_lists(
    cues: np.ndarray | None, weight_fn: _TermWeighting, texts: pa.Array
) -> pa.Array:
    text_ids, features, values = _extract_features(cues, weight_fn, texts)
    lengths = np.bincount(text_ids, minlength=len(texts))
    columns = [to_lists(features, lengths), to_lists(values, lengths)]
    return pa.StructArray.from_arrays(columns, ["features", "values"])
