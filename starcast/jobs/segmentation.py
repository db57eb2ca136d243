"""Cluster users by preference, profile each segment, and persist the segments for assigning new users."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.linear_algebra import to_matrix
from starcast.operators.als import FactorModel, fold_in
from starcast.operators.favorites import rank_segment_favorites
from starcast.operators.matrix import RatingMatrix
from starcast.operators.segmentation import (
    DEFAULT_NUM_SEGMENTS,
    SegmentModel,
    fit_segments,
)
from starcast.sources.scratch import scratch_scope
from starcast.store import Store, Table

MEMBERS = Table(
    "members", "user_id string, n_ratings bigint, segment int, distance double"
)
CENTERS = Table("centers", "segment int, anchor array<double>, center array<double>")
FAVORITE_ITEMS = Table(
    "favorites",
    "segment int, rank int, item_id string, n_ratings bigint, mean double, lift double",
)


def run_segmentation_job(
    model: FactorModel,
    ratings: DataFrame | RatingMatrix,
    path: str,
    k: int = DEFAULT_NUM_SEGMENTS,
) -> Store:
    """Fit user segments and atomically overwrite ``MEMBERS``, ``CENTERS`` and ``FAVORITE_ITEMS``."""
    store = Store(model.vectors.sparkSession, path)
    users = model.side("user")
    settings = model.settings
    with scratch_scope(store.spark), store.commit(settings=asdict(settings)) as commit:
        segments = fit_segments(users, settings.rank, k, settings.seed)
        points = enumerate(
            zip(segments.anchors.tolist(), segments.centers.tolist()), start=1
        )
        commit.replace(
            CENTERS,
            store.spark.createDataFrame(
                [(i, *pair) for i, pair in points], CENTERS.schema
            ),
        )
        commit.replace(MEMBERS, _assign_members(segments, users))
        commit.replace(
            FAVORITE_ITEMS, _compute_favorite_items(ratings, commit.read(MEMBERS))
        )
    return store


def load_segments(spark: SparkSession, path: str) -> SegmentModel:
    """Load the latest segment model published at ``path``."""
    store = Store(spark, path)
    if not store.holds(CENTERS):
        raise FileNotFoundError(f"no segments at {path}")
    centers = store.read(CENTERS).toArrow().sort_by("segment")
    rank = store.notes["settings"]["rank"]
    return SegmentModel(
        to_matrix(centers["anchor"], rank), to_matrix(centers["center"], rank)
    )


def assign_new_users(model: FactorModel, ratings: DataFrame, path: str) -> DataFrame:
    """Return ``MEMBERS`` rows for users in ``ratings`` unseen by the model the saved segments were fit on.

    Segments are not refit. Users who rated none of the model's items have no factors and are omitted.
    """
    return _assign_members(
        load_segments(ratings.sparkSession, path), fold_in(model, ratings, "user")
    )


def _compute_favorite_items(
    ratings: DataFrame | RatingMatrix, members: DataFrame
) -> DataFrame:
    """Rank items per segment. A ``RatingMatrix`` is aggregated by encoded id, which preserves tie-breaking."""
    if not isinstance(ratings, RatingMatrix):
        return rank_segment_favorites(ratings, members)
    return ratings.decode(
        rank_segment_favorites(ratings.ratings, ratings.encode(members, "user_id")),
        "item_id",
    )


def _assign_members(segments: SegmentModel, vectors: DataFrame) -> DataFrame:
    assignments = segments.assign(
        vectors.selectExpr("id AS user_id", "n_ratings", "features")
    )
    return assignments.select(MEMBERS.columns)
