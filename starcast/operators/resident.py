"""Alternating least squares for a large matrix, with each vector cached in the block that computed it.

Users are co-located with most of their items, so most vectors are already where the next step needs them.
Only vectors for ratings that span two blocks are shuffled. Blocks are stored as co-partitioned RDDs,
because a DataFrame loses its partitioning after a grouped map and would shuffle every vector.
"""

from collections.abc import Iterator
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions import block_steps
from starcast.functions.parcels import unpack_payloads, unpack
from starcast.functions.ridge import Ridge
from starcast.operators.buckets import pack_rows
from starcast.operators.joins import lookup_join
from starcast.operators.least_squares import has_sliced_ids, assign_shared_blocks
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import OTHER_ROLE, ROLES

# Maximum iterations before the item vectors are checkpointed and training resumes from them. This
# bounds the shuffle files on disk and the iterations recomputed after an executor is lost.
RESIDENT_ITERATIONS = 5

_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK


class ResidentAlsTrainer:
    """ALS trainer that caches the ratings and latest vectors on the executors within a ``with`` block."""

    def __init__(self, matrix: RatingMatrix, ridge: Ridge):
        self._matrix = matrix
        self._ridge = ridge
        self._spark = matrix.ratings.sparkSession
        self._layouts: dict[str, RDD] = {}
        self._solutions: dict[str, RDD] = {}
        self._steps: list[RDD] = []
        self._vectors_at_hand: list[RDD] = []

    def __enter__(self) -> Self:
        ratings, self._n_blocks = assign_shared_blocks(self._matrix)
        blocks = F.explode(F.array_distinct(F.array("user_block", "item_block")))
        payloads = self._to_blocks(ratings.withColumn("bucket", blocks))
        self._sliced_roles = [
            role for role in ROLES if has_sliced_ids(self._matrix, role)
        ]
        for role in ROLES:
            build_layout = partial(
                block_steps.laid_out, role=role, other=OTHER_ROLE[role]
            )
            self._layouts[role] = payloads.mapPartitions(
                build_layout, preservesPartitioning=True
            ).persist(_STORAGE_LEVEL)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _release([*self._steps, *self._layouts.values()])

    def start_from(self, items: DataFrame) -> None:
        """Release the cached vectors and resume from ``items``: ``id, features`` and optionally ``blocks``."""
        _release(self._steps)
        items = items.withColumn("features", F.col("features").cast("array<float>"))
        if "blocks" in items.columns:
            replicas = items.withColumn("bucket", F.explode("blocks"))
        else:
            required_ids = self._layouts["user"].mapPartitions(block_steps.needed_ids)
            replicas = lookup_join(
                self._from_blocks(required_ids, "id bigint, bucket int"),
                items,
                "id",
                "inner",
            )
        payloads = self._to_blocks(replicas.select("id", "features", "bucket"))
        self._steps, self._vectors_at_hand = [], [
            payloads.mapValues(lambda payload: unpack([payload]))
        ]

    def iterate(self) -> dict[str, float]:
        """Solve for the user vectors, then the item vectors; return ``sq_error`` and ``penalty`` over all ratings."""
        self._solve("user")
        return dict(zip(("sq_error", "penalty"), self._solve("item").tolist()))

    def vectors(self, role: str) -> DataFrame:
        """Return a role's latest ``id, features, blocks``. Consume the result before training continues."""
        packed = self._solutions[role].mapPartitions(block_steps.packed_vectors)
        return self._from_blocks(
            packed, "id bigint, features array<float>, blocks array<int>"
        )

    def _solve(self, role: str) -> np.ndarray:
        ridge, rank = self._ridge, self._ridge.rank
        if len(self._steps) > 1:
            self._steps[-2].unpersist()
        # A union of co-partitioned RDDs merges their partitions without a shuffle.
        inputs = self._spark.sparkContext.union(
            [self._layouts[role], *self._vectors_at_hand]
        )
        step = inputs.mapPartitions(
            partial(block_steps.solved, ridge=ridge), preservesPartitioning=True
        )
        solutions = step.persist(_STORAGE_LEVEL)
        if role in self._sliced_roles:
            slices = step.mapPartitions(block_steps.slices).partitionBy(
                self._n_blocks // 10 + 1
            )
            solutions = step.union(
                slices.mapPartitions(partial(block_steps.finished, ridge=ridge))
            )
        messages = solutions.mapPartitions(
            partial(block_steps.mailed, rank=rank)
        ).partitionBy(self._n_blocks)
        messages = messages.mapPartitions(
            partial(block_steps.received, rank=rank), preservesPartitioning=True
        )
        self._steps.append(step)
        self._solutions[role], self._vectors_at_hand = solutions, [step, messages]
        return solutions.mapPartitions(block_steps.losses).sum()

    def _to_blocks(self, df: DataFrame) -> RDD:
        return pack_rows(df).rdd.partitionBy(self._n_blocks)

    def _from_blocks(self, packed: RDD, schema: str) -> DataFrame:
        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from unpack_payloads(batch).to_batches()

        return self._spark.createDataFrame(packed, "rows binary").mapInArrow(
            unpack_batches, schema
        )


def _release(rdds: list[RDD]) -> None:
    """Unpersist the RDDs and remove their shuffle files."""
    # Spark's shuffle dependency traversal stops at an RDD marked as cached, so it visits each only once.
    for rdd in rdds:
        rdd.persist(_STORAGE_LEVEL).cleanShuffleDependencies()
    for rdd in rdds:
        rdd.unpersist()
