"""An alternating least squares half-iteration: solve one role's factors with the other's held fixed.

Spark's ALS estimator only trains from scratch, exposes no intermediate results, and assigns all of
an id's ratings to one task. This step also supports resuming a run, folding new users into a trained
model and streaming updates, and it splits ids with too many ratings for a single task into slices.

Ratings are partitioned once into blocks of bounded size. After that only factor vectors are shuffled:
once to each block that needs them, in single precision. Solving uses double precision. In a large
matrix, related users and items are co-located, so that most vectors are needed by only a few blocks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.ridge import Ridge, lay_out, to_parcels
from starcast.functions.workers import freeze_loaded_modules
from starcast.operators.joins import lookup_join, task_count
from starcast.operators.locality import assign_home_blocks
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import OTHER_ROLE, PAIR_KEY, ROLES
from starcast.sources.scratch import materialize, materialize_and_measure

RATINGS_PER_BLOCK = 400_000
RATINGS_PER_SLICE = 100_000

_SOLUTION_SCHEMA = "id {}, n_ratings long, features array<float>, sq_error double, penalty double, blocks array<int>"
_PACKED_VECTORS_SCHEMA = "block int, ids array<{}>, vectors array<float>"
_RANDOM_RANGE = 2**32
# The partial sums of one slice take about as many bytes as this many vectors.
_VECTORS_PER_SLICE = 40
# Shared blocks keep their vectors locally and are larger by this factor, to reduce cross-block ratings.
_SHARED_BLOCK_SCALE = 6


def random_features(id_column: str, rank: int, seed: int) -> Column:
    """Return a random initial vector of roughly unit norm that depends only on the id and the seed."""
    random_int_sql = f"pmod(xxhash64({seed}, n, {id_column}), {_RANDOM_RANGE})"
    return F.expr(
        f"transform(sequence(0, {rank - 1}), n -> {random_int_sql} / {_RANDOM_RANGE} * {(3 / rank) ** 0.5}D)"
    )


def is_large(matrix: RatingMatrix) -> bool:
    """Return whether the matrix spans enough blocks to justify locality-aware partitioning."""
    return matrix.n_ratings > 4 * RATINGS_PER_BLOCK


def has_sliced_ids(matrix: RatingMatrix, role: str) -> bool:
    """Return whether any id of ``role`` has too many ratings for a single task."""
    return (
        matrix.side(role, "n").agg(F.max(f"{role}_n")).first()[0] or 0
    ) > RATINGS_PER_SLICE


def localize_matrix(matrix: RatingMatrix) -> RatingMatrix:
    """Assign a home block to every id if the matrix :func:`is_large`; otherwise return it unchanged."""
    if not is_large(matrix):
        return matrix
    _, n_blocks = _get_task_and_block_counts(matrix.ratings, matrix.n_ratings)
    return replace(
        matrix,
        ratings=materialize(assign_home_blocks(matrix, n_blocks, RATINGS_PER_SLICE)),
    )


def assign_shared_blocks(matrix: RatingMatrix) -> tuple[DataFrame, int]:
    """Return the ratings with ``<role>_block`` and ``<role>_is_slice`` for each role, and the block count.

    There are only a few, equally loaded blocks, so the count is rounded up to fill the last wave of tasks.
    """
    spark = matrix.ratings.sparkSession
    min_blocks = task_count(
        spark, matrix.n_ratings, _SHARED_BLOCK_SCALE * RATINGS_PER_BLOCK
    )
    parallelism = min(min_blocks, spark.sparkContext.defaultParallelism)
    n_blocks = math.ceil(min_blocks / parallelism) * parallelism
    block_exprs = (
        f"{_block_by_home(role, n_blocks)} AS {role}_block" for role in ROLES
    )
    slice_exprs = (
        f"{role}_n > {RATINGS_PER_SLICE} AS {role}_is_slice" for role in ROLES
    )
    ratings = assign_home_blocks(matrix, n_blocks, RATINGS_PER_SLICE)
    return ratings.selectExpr(*PAIR_KEY, "stars", *block_exprs, *slice_exprs), n_blocks


@dataclass(frozen=True)
class RidgeProblems:
    """One role's least-squares problems, partitioned once and reusable with any factors of the other role.

    ``placed`` holds each rating with its ``block``, and ``layout`` holds one row per block.
    """

    placed: DataFrame
    layout: DataFrame
    tasks: int
    has_slices: bool

    @classmethod
    def build(cls, ratings: DataFrame, role: str) -> "RidgeProblems":
        """Build one problem per id of ``role``, slicing ids with more than ``RATINGS_PER_SLICE`` ratings."""
        key, count_column = f"{role}_id", f"{role}_n"
        counts = ratings.groupBy(key).agg(F.count("*").alias(count_column))
        counts, stats = materialize_and_measure(
            counts, total=F.sum(count_column), most=F.max(count_column)
        )
        df = lookup_join(
            ratings.select(*PAIR_KEY, "stars"),
            counts.filter(F.col(count_column) > RATINGS_PER_SLICE),
            key,
        )
        has_slices = (stats["most"] or 0) > RATINGS_PER_SLICE
        return cls._of(
            df.fillna(1, [count_column]),
            role,
            stats["total"] or 0,
            has_slices,
            routed=False,
        )

    @classmethod
    def pinned(cls, matrix: RatingMatrix, role: str) -> "RidgeProblems":
        """Build and cache a matrix's partitioned problems, to be solved alternately with the other role's.

        Each solution lists the ``blocks`` that need it next, so a half-iteration needs no join. Lost
        cache partitions are recomputed from the matrix. Unpersist ``layout`` when done.
        """
        problems = cls._of(
            matrix.ratings,
            role,
            matrix.n_ratings,
            has_sliced_ids(matrix, role),
            routed=True,
        )
        # Spark only relies on the cache's partitioning once it is materialized.
        problems.layout.persist().count()
        return problems

    @classmethod
    def _of(
        cls, ratings: DataFrame, role: str, n_ratings: int, sliced: bool, routed: bool
    ) -> "RidgeProblems":
        n_tasks, n_blocks = _get_task_and_block_counts(ratings, n_ratings)
        other_role = OTHER_ROLE[role]
        block_fn = _block_by_home if "user_home" in ratings.columns else _block_by_hash
        blocked_ratings = ratings.selectExpr(
            f"{block_fn(role, n_blocks)} AS block",
            f"{role}_id AS id",
            f"{other_role}_id AS other_id",
            "stars",
            f"{role}_n > {RATINGS_PER_SLICE} AS is_slice",
            f"{block_fn(other_role, n_blocks) if routed else 'int(NULL)'} AS onward",
        )
        blocks = blocked_ratings.repartitionById(n_tasks, "block").groupBy("block")
        layout = blocks.applyInArrow(lay_out, "block int, problems binary")
        layout = layout.repartitionById(n_tasks, "block").sortWithinPartitions("block")
        return cls(blocked_ratings, layout, n_tasks, sliced)

    def solve(self, fixed_factors: DataFrame, ridge: Ridge) -> DataFrame:
        """Return ``id, n_ratings, features``, with ``sq_error`` and ``penalty`` summed over each id's ratings.

        ``fixed_factors`` has ``id, features`` for every id of the other role in the ratings, or is the
        output of the other role's :meth:`pass_on`.
        """
        return self._solved(
            fixed_factors, ridge, lambda solutions: solutions, _SOLUTION_SCHEMA
        )

    def pass_on(self, fixed_factors: DataFrame, ridge: Ridge) -> DataFrame:
        """Like :meth:`solve` for :meth:`pinned` problems, but pack only what the next half-iteration needs."""
        return self._solved(fixed_factors, ridge, to_parcels, _PACKED_VECTORS_SCHEMA)

    def _solved(
        self,
        fixed_factors: DataFrame,
        ridge: Ridge,
        format_output: Callable[[pa.Table], pa.Table],
        columns: str,
    ) -> DataFrame:
        """Solve each block, merging the partial sums of any sliced ids in a second stage.

        Unsliced solutions also pass through that stage. This shuffles each vector once more, but reads
        ``fixed_factors`` only once, so half-iterations can be chained without intermediate tables.
        """

        def solve_block(layout: pa.Table, packed_vectors: pa.Table) -> pa.Table:
            freeze_loaded_modules()
            return format_output(ridge.solve_block(layout, packed_vectors))

        def solve_block_partially(
            layout: pa.Table, packed_vectors: pa.Table
        ) -> pa.Table:
            freeze_loaded_modules()
            return ridge.solve_block_in_part(layout, packed_vectors)

        def merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for solutions in filter(len, ridge.finish_slices(batches)):
                yield from format_output(solutions).to_batches()

        id_type = self.placed.schema["id"].dataType.simpleString()
        # Re-alias the columns to disambiguate them from the same table earlier in a chain of half-iterations.
        blocks = self.layout.toDF("block", "problems").groupBy("block")
        blocks = blocks.cogroup(
            self._parcels(fixed_factors)
            .repartitionById(self.tasks, "block")
            .groupBy("block")
        )
        if not self.has_slices:
            return blocks.applyInArrow(solve_block, columns.format(id_type))
        partials = blocks.applyInArrow(
            solve_block_partially, f"{_SOLUTION_SCHEMA.format(id_type)}, gram binary"
        )
        return partials.repartition(self.tasks, "id").mapInArrow(
            merge_slices, columns.format(id_type)
        )

    def _parcels(self, fixed_factors: DataFrame) -> DataFrame:
        if "vectors" in fixed_factors.columns:
            return fixed_factors
        fixed_factors = fixed_factors.withColumn(
            "features", F.col("features").cast("array<float>")
        )
        packed_exprs = ("array(id) AS ids", "features AS vectors")
        if "blocks" in fixed_factors.columns:
            return fixed_factors.selectExpr(
                "explode_outer(blocks) AS block", *packed_exprs
            )
        required_ids = self.placed.selectExpr("block", "other_id AS id").distinct()
        return lookup_join(required_ids, fixed_factors, "id", "inner").selectExpr(
            "block", *packed_exprs
        )


def _get_task_and_block_counts(ratings: DataFrame, n_ratings: int) -> tuple[int, int]:
    n_tasks = task_count(ratings.sparkSession, n_ratings, RATINGS_PER_BLOCK)
    return n_tasks, max(n_tasks, n_ratings // RATINGS_PER_BLOCK)


def _block_by_hash(role: str, n_blocks: int) -> str:
    """Return SQL that assigns a rating to a block by hashing its ``role`` id."""
    return _block_with_slice_offset(
        f"pmod(xxhash64({role}_id), {n_blocks})", role, n_blocks
    )


def _block_by_home(role: str, n_blocks: int) -> str:
    """Return SQL that assigns a rating to a block using the home blocks from :func:`localize_matrix`.

    Ratings of a very popular id go to the other role's home block, giving it a slice in every block.
    """
    is_hot_sql = f"{role}_n > {max(RATINGS_PER_SLICE, _VECTORS_PER_SLICE * n_blocks)}"
    return f"if({is_hot_sql}, {OTHER_ROLE[role]}_home, {_block_with_slice_offset(f'{role}_home', role, n_blocks)})"


def _block_with_slice_offset(first: str, role: str, n_blocks: int) -> str:
    """Return SQL that assigns an id's slices to consecutive blocks, starting at ``first``."""
    slice_offset_sql = (
        f"pmod(hash({OTHER_ROLE[role]}_id), ceil({role}_n / {RATINGS_PER_SLICE}))"
    )
    return f"int(({first} + {slice_offset_sql}) % {n_blocks})"
