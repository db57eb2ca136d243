"""Incrementally update a factor model with new ratings between full training runs."""

from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.jobs.maintenance import (
    RATINGS_BY_ITEM,
    MaintainedRatings,
    ratings_of,
    update_by_item,
)
from starcast.jobs.saved_models import VECTORS, stored_model
from starcast.operators.als import DEFAULT_SETTINGS, AlsSettings, FactorModel, als_fit
from starcast.operators.changes import changed_means, moved_ratings
from starcast.operators.joins import get_shuffle_pass_count, build_partition_filters
from starcast.operators.least_squares import RidgeProblems, random_features
from starcast.operators.ratings import unpivot_roles, select_role
from starcast.sources.scratch import materialize, scratch_scope
from starcast.store import Commit

# The saved model's table with one more column, so ``load_model`` can read a running job's store.
_TRACKED_VECTORS = replace(VECTORS, schema=f"{VECTORS.schema}, total double")
_KEY_COLUMNS = list(VECTORS.key)
# A rating is shuffled with its ids and a vector, roughly the size of this many narrow rows.
_ROWS_PER_RATING = 16


class MaintainedFactors(MaintainedRatings):
    """A factor model that runs one alternating least squares iteration per batch, on the affected ids only.

    Users are solved exactly from all their current ratings, and then items, so the loss over the
    current ratings never increases and there is no learning rate to tune. A new item uses the average
    item vector until it is solved. Hot ids are split into slices across multiple tasks.

    An erasure deletes the users' vectors and refits the items they rated. Their indirect influence on
    other vectors through those items remains until the next full training run.
    """

    _derived = (_TRACKED_VECTORS, RATINGS_BY_ITEM)

    def __init__(
        self, spark: SparkSession, path: str, settings: AlsSettings = DEFAULT_SETTINGS
    ):
        super().__init__(spark, path)
        self._settings = settings

    def model(self) -> FactorModel:
        """Return the model as of the last batch."""
        return stored_model(self.store)

    def result(self) -> DataFrame:
        """Return the current factor vectors as ``role, id, n_ratings, mean, features``."""
        return self.model().vectors

    def _derive(self, commit: Commit, ratings: DataFrame) -> None:
        commit.replace(RATINGS_BY_ITEM, ratings)
        model = als_fit(ratings, self._settings)
        commit.replace(
            _TRACKED_VECTORS, model.vectors.selectExpr("*", "mean * n_ratings AS total")
        )
        average_item = model.side("item").agg(
            *(F.avg(F.col("features")[i]) for i in range(self._settings.rank))
        )
        commit.notes.update(
            settings=asdict(self._settings), average_item=list(average_item.first())
        )

    def _propagate(self, commit: Commit, changes: DataFrame) -> None:
        update_by_item(commit, changes)
        settings = stored_model(commit).settings
        average_item = commit.notes["average_item"]
        affected = materialize(_apply_changes(commit, moved_ratings(changes)))

        user_ratings = _load_ratings(commit, affected, "user")
        initial = (
            F.lit(average_item)
            if any(average_item)
            else random_features("id", settings.rank, settings.seed)
        )
        items = _load_stored_vectors(commit, "item", user_ratings).withColumn(
            "features", F.coalesce("features", initial)
        )
        solved_users = _solved("user", user_ratings, items, settings)

        item_ratings = _load_ratings(commit, affected, "item")
        users = (
            _load_stored_vectors(commit, "user", item_ratings)
            .join(solved_users, _KEY_COLUMNS, "left_anti")
            .union(solved_users)
        )
        solved = solved_users.union(_solved("item", item_ratings, users, settings))
        commit.merge(
            _TRACKED_VECTORS,
            affected.drop("features").join(solved, _KEY_COLUMNS),
            affected.filter("n_ratings = 0"),
        )


def _apply_changes(commit: Commit, changes: DataFrame) -> DataFrame:
    """Return the tracked rows of the changed ids, with updated counts and means."""
    stored = commit.read_for(
        _TRACKED_VECTORS, unpivot_roles(changes)
    ).withColumnRenamed("n_ratings", "n")
    return changed_means(changes, stored).withColumnRenamed("n", "n_ratings")


def _load_ratings(commit: Commit, ids: DataFrame, role: str) -> DataFrame:
    return materialize(ratings_of(commit, select_role(ids, role), f"{role}_id"))


def _load_stored_vectors(commit: Commit, role: str, ratings: DataFrame) -> DataFrame:
    """Load ``role, id, features`` for each ``role`` id in ``ratings``, with null features if none are stored."""
    ids = unpivot_roles(ratings).filter(F.col("role") == role).distinct()
    return ids.join(commit.read_for(VECTORS, ids), _KEY_COLUMNS, "left").select(
        *_KEY_COLUMNS, "features"
    )


def _solved(
    role: str, ratings: DataFrame, fixed_vectors: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Solve the ``role`` vectors, in multiple passes if needed, as a large batch's ids can cover most ratings."""
    n_passes = get_shuffle_pass_count(ratings.count() * _ROWS_PER_RATING)
    results = []
    fixed_vectors = fixed_vectors.select("id", F.col("features").cast("array<float>"))
    with scratch_scope(ratings.sparkSession) as persist_result:
        fixed_vectors = materialize(fixed_vectors) if n_passes > 1 else fixed_vectors
        for partition_filter in build_partition_filters(f"{role}_id", n_passes):
            solved = RidgeProblems.build(ratings.filter(partition_filter), role).solve(
                fixed_vectors, settings.ridge
            )
            results.append(
                persist_result(
                    solved.select(F.lit(role).alias("role"), "id", "features")
                )
            )
    return reduce(DataFrame.union, results)
