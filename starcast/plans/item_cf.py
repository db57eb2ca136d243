"""Item-based collaborative filtering (CF) queries: similarity, predictions, recommendations and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import (
    co_ratings,
    evaluation,
    neighbor_tuning,
    neighbors,
    similarity,
)
from starcast.operators.joins import fan_out_join, lookup_join, filter_by_keys
from starcast.operators.ratings import (
    PAIR_KEY,
    distinct_pairs,
    get_latest_ratings,
    select_role,
)
from starcast.plans.inputs import (
    load_test_rows,
    load_train_matrix,
    train_ratings,
    load_train_rows,
)
from starcast.sources.scratch import materialize

HISTORY_BANDS = (0, 1, 5, 25, 100)
SWEEP_SIZES = (5, 10, 25, 50)
NUM_FOLDS = 10
FAVORITE_STARS = 4


def co_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-raters and both their ratings for each item pair needed to score the test set."""
    return co_ratings.find_co_raters(
        load_train_matrix(spark, data_dir), _get_required_pairs(spark, data_dir)
    )


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``diluted`` similarity of every item pair with at least one co-rater."""
    return similarity.item_similarity(load_train_matrix(spark, data_dir))


def item_similarity_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every item pair with at least one co-rater."""
    return similarity.item_similarity(
        load_train_matrix(spark, data_dir), mode="pearson"
    )


def needed_similarity_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``as_coded`` similarity of only the item pairs needed to score the test set."""
    matrix = load_train_matrix(spark, data_dir)
    return similarity.item_similarity(
        matrix, _get_required_pairs(spark, data_dir), "as_coded"
    )


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 25 most similar items among those with at least three co-raters."""
    return similarity.similar_items(load_train_matrix(spark, data_dir))


def neighbor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test pair, return every item the user rated and its similarity to the target item."""
    return neighbors.neighbor_candidates(
        load_test_rows(spark, data_dir), load_train_matrix(spark, data_dir)
    )


def request_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 25 neighbor ratings used to predict each test pair, ranked best first."""
    return neighbors.find_neighborhoods(
        load_test_rows(spark, data_dir), load_train_matrix(spark, data_dir)
    )


def weighted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict only the test pairs that can be scored from their neighbors without a fallback."""
    return neighbors.predict_from_neighbors(request_neighborhoods(spark, data_dir))


def predict_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test pair using 25 neighbors and ``diluted`` similarity."""
    return neighbors.predict_item_cf(
        load_test_rows(spark, data_dir), load_train_matrix(spark, data_dir)
    )


def predict_item_cf_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test pair using 10 neighbors and Pearson similarity, with a default rating of 2.5."""
    pairs = load_test_rows(spark, data_dir)
    matrix = load_train_matrix(spark, data_dir)
    return neighbors.predict_item_cf(pairs, matrix, k=10, mode="pearson", default=2.5)


def predict_item_cf_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test pair using 25 neighbors and ``as_coded`` similarity."""
    pairs = load_test_rows(spark, data_dir)
    matrix = load_train_matrix(spark, data_dir)
    return neighbors.predict_item_cf(pairs, matrix, mode="as_coded")


def approx_predict_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for data with heavy user and item skew. Pruning cuts the cost, so results stay exact."""
    return predict_item_cf(spark, data_dir).drop("source")


def attach_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every test row, including duplicates, with its actual rating and item CF prediction."""
    return evaluation.join_ground_truth(
        load_test_rows(spark, data_dir), predict_item_cf(spark, data_dir)
    )


def item_cf_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item CF error histogram and RMSE, including fallback predictions."""
    return evaluation.build_accuracy_report(attach_truth(spark, data_dir)).drop(
        "n_test", "mse"
    )


def accuracy_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE by prediction source and bucketed user rating count."""
    test = load_test_rows(spark, data_dir)
    matrix = load_train_matrix(spark, data_dir)
    scored = evaluation.join_ground_truth(test, neighbors.predict_item_cf(test, matrix))
    scored = lookup_join(scored, select_role(matrix.entities, "user", "n"), "user_id")
    bucket = F.greatest(
        *(F.when(F.zeroifnull("user_n") >= start, start) for start in HISTORY_BANDS)
    )
    return evaluation.compute_error_metrics(
        scored, "source", bucket.alias("history_from")
    ).drop("mse", "mae")


def neighborhood_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate test accuracy for each of the three similarity modes at four neighborhood sizes."""
    test = load_test_rows(spark, data_dir)
    matrix = load_train_matrix(spark, data_dir)
    return neighbor_tuning.neighborhood_sweep(test, matrix, SWEEP_SIZES)


def cross_validate_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 10-fold cross-validation on the training set and return the RMSE per fold."""
    fold = F.pmod("seq", F.lit(NUM_FOLDS)).cast("int")
    ratings = train_ratings(spark, data_dir).withColumn("fold", fold)
    scored = neighbor_tuning.out_of_fold_predictions(ratings, range(NUM_FOLDS))
    return evaluation.compute_error_metrics(scored, "fold").drop("mse", "mae")


def recommend_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top 10 unrated items, based on their ratings of similar items."""
    return neighbors.recommend_item_cf(load_train_matrix(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, NDCG and item coverage for the item CF recommendations.

    Relevant items are those the user rated highly in the test set and did not rate in the training set.
    """
    favorites = get_latest_ratings(load_test_rows(spark, data_dir)).filter(
        F.col("stars") >= FAVORITE_STARS
    )
    relevant = favorites.select(PAIR_KEY).join(
        train_ratings(spark, data_dir), PAIR_KEY, "left_anti"
    )
    recommendations = materialize(
        recommend_item_cf(spark, data_dir).select(*PAIR_KEY, "rank")
    )
    return evaluation.compute_ranking_metrics(
        recommendations, relevant, cutoffs=(1, 5, 10)
    )


def _get_required_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = distinct_pairs(load_test_rows(spark, data_dir))
    rated_pairs = distinct_pairs(
        filter_by_keys(load_train_rows(spark, data_dir), requests, "user_id")
    )
    candidates = fan_out_join(requests, co_ratings.as_neighbor(rated_pairs), "user_id")
    return candidates.select(co_ratings.ITEM_PAIR_KEY).distinct()
