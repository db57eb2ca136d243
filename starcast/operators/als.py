"""ALS matrix factorization: a rating is predicted by the dot product of user and item factor vectors.

See Zhou et al., "Large-Scale Parallel Collaborative Filtering for the Netflix Prize", AAIM 2008.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import dot
from starcast.functions.ridge import Ridge
from starcast.operators.buckets import get_bucket_count, packed_join
from starcast.operators.concurrency import run_concurrently
from starcast.operators.fallbacks import (
    DEFAULT_STARS,
    coalesce_predictions,
    with_entity_columns,
)
from starcast.operators.joins import lookup_join
from starcast.operators.least_squares import (
    RidgeProblems,
    is_large,
    localize_matrix,
    random_features,
)
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import OTHER_ROLE, ROLES, select_role
from starcast.operators.resident import RESIDENT_ITERATIONS, ResidentAlsTrainer
from starcast.sources.scratch import drop_materialized, materialize, scratch_scope

VECTOR_COLUMNS = ["role", "id", "n_ratings", "mean", "features"]

# At most this many iterations are recomputed after an executor is lost.
ITERATIONS_PER_WRITE = 4
# An iteration shuffles up to two vectors per rating, and shuffle files are kept until the next write.
# Large fits therefore write sooner, once their iterations have processed this many ratings.
RATINGS_PER_WRITE = 4_000_000

# A vector with its id takes about as much memory as this many narrow rows.
_ROW_COST_PER_VECTOR = 5


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters: rank, number of iterations, regularization per rating, and random seed."""

    rank: int = 20
    iterations: int = 20
    reg: float = 0.3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.reg <= 0:
            raise ValueError(f"rank, iterations and reg must be positive: {self}")

    @property
    def ridge(self) -> Ridge:
        """The ridge regression used to solve for each factor vector."""
        return Ridge(self.rank, self.reg)


DEFAULT_SETTINGS = AlsSettings()


@dataclass(frozen=True)
class FactorModel:
    """Factors as ``VECTOR_COLUMNS`` rows with string ids, including mean ratings for cold-start predictions.

    If ``is_sorted`` is true, each role's rows are stored in long runs of ascending ids.
    """

    vectors: DataFrame
    settings: AlsSettings
    is_sorted: bool = False

    def side(self, role: str) -> DataFrame:
        """Return ``id, n_ratings, mean, features`` for either users or items."""
        return self.vectors.filter(F.col("role") == role).drop("role")


class AlsTrainer:
    """Context manager that trains one role at a time and keeps the partitioned ratings cached.

    Factors are DataFrames of ``id, features`` keyed by the matrix's encoded ids.
    """

    def __init__(self, matrix: RatingMatrix, settings: AlsSettings):
        self._matrix = matrix
        self._settings = settings

    def __enter__(self) -> Self:
        matrix = localize_matrix(self._matrix)
        builders = (partial(RidgeProblems.pinned, matrix, role) for role in ROLES)
        self._problems = dict(
            zip(ROLES, run_concurrently(matrix.ratings.sparkSession, builders))
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        for problems in self._problems.values():
            problems.layout.unpersist()

    def start(self) -> DataFrame:
        """Return randomly initialized item factors."""
        return init_item_factors(self._matrix, self._settings)

    def solve(
        self, role: str, fixed_factors: DataFrame, background: np.ndarray | None = None
    ) -> DataFrame:
        """Solve for the factors of ``role`` with the other role's factors held fixed; see ``Ridge``."""
        return self._problems[role].solve(
            fixed_factors, replace(self._settings.ridge, background=background)
        )

    def users_after(self, iterations: int, items: DataFrame) -> DataFrame:
        """Return the user factors after ``iterations`` iterations from ``items``, as one unmaterialized plan."""
        for role in ROLES * (iterations - 1):
            items = self._problems[role].pass_on(items, self._settings.ridge)
        return self.solve("user", items)

    def items_after(self, iterations: int, items: DataFrame) -> DataFrame:
        """Like :meth:`users_after`, but return the item factors, from which training can resume."""
        for role in (ROLES * iterations)[:-1]:
            items = self._problems[role].pass_on(items, self._settings.ridge)
        return self.solve("item", items).select("id", "features", "blocks")


def als_fit(
    ratings: DataFrame | RatingMatrix, settings: AlsSettings = DEFAULT_SETTINGS
) -> FactorModel:
    """Fit a factor model by alternating least squares. Ratings must be unique per user-item pair.

    Each iteration solves for the user factors and then the item factors. The result depends only
    on the ratings and the settings, regardless of input size or partitioning.
    """
    matrix = (
        ratings if isinstance(ratings, RatingMatrix) else RatingMatrix.build(ratings)
    )
    train = _train_resident if is_large(matrix) else _train_chained
    with scratch_scope(matrix.ratings.sparkSession) as materialize_result, train(
        matrix, settings
    ) as factors:
        # Training produces single-precision values, so storing them as float is lossless.
        vectors = materialize_result(
            _cast_features(decode_vectors(matrix, *factors), "float"),
            compact=is_large(matrix),
        )
    return FactorModel(
        _cast_features(vectors, "double"), settings, is_sorted=is_large(matrix)
    )


def init_item_factors(matrix: RatingMatrix, settings: AlsSettings) -> DataFrame:
    """Return random initial item factors as ``id, features`` with encoded ids."""
    features = random_features("id", settings.rank, settings.seed)
    return matrix.side("item").toDF("id").withColumn("features", features)


def decode_vectors(
    matrix: RatingMatrix, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Convert encoded ``id, features`` rows to ``VECTOR_COLUMNS`` rows, sorted if the matrix is large."""
    encoded = users.select("id", "features").union(items.select("id", "features"))
    encoded = encoded.selectExpr("bigint(id) AS code", "features")
    entities = matrix.entities.selectExpr(
        "code", "role", "id", "n AS n_ratings", "mean"
    )
    decoded = (
        _join_by_code_range(entities, encoded)
        if is_large(matrix)
        else entities.join(encoded, "code")
    )
    return _cast_features(decoded, "double").select(VECTOR_COLUMNS)


def predict_als(
    pairs: DataFrame, model: FactorModel, default: float = DEFAULT_STARS
) -> DataFrame:
    """Add ``prediction`` and ``source``: the dot product, else the known user or item mean, else ``default``."""
    # Shuffle vectors in single precision when the cast is lossless, as it is for trained vectors.
    float_features = F.col("features").cast("array<float>")
    is_lossless = float_features.cast("array<double>") == F.col("features")
    feature_columns = {
        "single": F.when(is_lossless, float_features),
        "features": F.when(~is_lossless, F.col("features")),
    }
    joined = with_entity_columns(
        pairs, model.vectors.withColumns(feature_columns), "mean", *feature_columns
    )
    rank = model.settings.rank
    user_vector, item_vector = (
        [
            F.expr(f"coalesce({role}_features[{i}], {role}_single[{i}])")
            for i in range(rank)
        ]
        for role in ROLES
    )
    prediction = coalesce_predictions(
        default,
        als=dot(user_vector, item_vector, rank),
        user_mean=F.col("user_mean"),
        item_mean=F.col("item_mean"),
    )
    return joined.select(*pairs.columns, *prediction)


def score_known_pairs(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Return the pairs whose user and item are both in the model, with an unclamped ``prediction``."""
    return predict_als(pairs, model).filter(F.col("source") == "als").drop("source")


def fold_in(model: FactorModel, ratings: DataFrame, role: str) -> DataFrame:
    """Return ``id, n_ratings, features`` for ids of ``role`` that are in ``ratings`` but not in the model.

    Each new vector is fitted to its ratings involving known ids. Existing vectors are unchanged.
    """
    other_role = OTHER_ROLE[role]
    new_id_ratings = lookup_join(
        ratings, select_role(model.vectors, role), f"{role}_id", "left_anti"
    )
    usable = lookup_join(
        new_id_ratings,
        select_role(model.vectors, other_role),
        f"{other_role}_id",
        "left_semi",
    )
    problems = RidgeProblems.build(materialize(usable), role)
    factors = problems.solve(model.side(other_role), model.settings.ridge)
    return factors.select("id", "n_ratings", F.col("features").cast("array<double>"))


def _join_by_code_range(entities: DataFrame, encoded: DataFrame) -> DataFrame:
    """Join on ``code`` using range partitioning. Codes count from 1, ordered by role and id."""
    n_ids = entities.count()
    n_buckets = get_bucket_count(entities.sparkSession, n_ids * _ROW_COST_PER_VECTOR)
    bucket = F.expr(f"int((code - 1) * {n_buckets} DIV {n_ids})")
    entities = entities.withColumns(
        {"id": F.col("id").cast("binary"), "bucket": bucket}
    )
    joined = packed_join(
        entities, encoded.withColumn("bucket", bucket), "code", n_buckets
    )
    return joined.withColumn("id", F.col("id").cast("string"))


def _cast_features(vectors: DataFrame, element_type: str) -> DataFrame:
    return vectors.withColumn(
        "features", F.col("features").cast(f"array<{element_type}>")
    )


@contextmanager
def _train_chained(
    matrix: RatingMatrix, settings: AlsSettings
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield encoded user and item factors, trained in a few jobs that shuffle every vector."""
    remaining = settings.iterations if matrix.n_ratings else 1
    write_interval = min(
        max(RATINGS_PER_WRITE // max(matrix.n_ratings, 1), 1), ITERATIONS_PER_WRITE
    )
    with AlsTrainer(matrix, settings) as trainer:
        items = trainer.start()
        while remaining > write_interval:
            previous_items, items = items, materialize(
                trainer.items_after(write_interval, items)
            )
            drop_materialized(previous_items)
            remaining -= write_interval
        users = materialize(trainer.users_after(remaining, items))
        yield users, trainer.solve("item", users)


@contextmanager
def _train_resident(
    matrix: RatingMatrix, settings: AlsSettings
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the same factors as :func:`_train_chained`, in more jobs that shuffle only vectors other blocks need."""
    with ResidentAlsTrainer(matrix, settings.ridge) as trainer:
        items = init_item_factors(matrix, settings)
        for n_completed in range(0, settings.iterations, RESIDENT_ITERATIONS):
            if n_completed:
                previous_items, items = items, materialize(
                    trainer.vectors("item"), compact=True
                )
                drop_materialized(previous_items)
            trainer.start_from(items)
            for _ in range(min(RESIDENT_ITERATIONS, settings.iterations - n_completed)):
                trainer.iterate()
        yield trainer.vectors("user"), trainer.vectors("item")
