"""Task-side ridge regression for one block of ratings.

A *problem* is a row of ``id, other_ids, stars``: all of an id's ratings, or one slice of them. A
*payload* is a row of ``block, ids, vectors``: the flattened factor vectors for one destination block.

This module is pickled by value, so executors need numpy and pyarrow but not this package.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from starcast.functions.linear_algebra import to_lists, to_matrix, to_vectors

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PROBLEMS_PER_BATCH = 2_048
_RATINGS_PER_BATCH = 100_000


def lay_out(ratings: pa.Table) -> pa.Table:
    """Serialize a block's ``id, other_id, stars, is_slice, onward`` rows into one ``block, problems`` row.

    ``problems`` is an Arrow stream, which the JVM copies as opaque bytes. Each problem also
    lists the distinct ``onward`` values of its ratings, as the ``blocks`` that need its solution.
    """
    problems = _group_ratings_by_id(ratings)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, problems.schema) as stream:
        stream.write_table(problems.combine_chunks())
    return pa.table(
        {
            "block": ratings["block"].take([0]),
            "problems": [sink.getvalue().to_pybytes()],
        }
    )


def to_parcels(solutions: pa.Table) -> pa.Table:
    """Group the solutions' ``id, features`` into one payload per destination in their ``blocks``."""
    blocks = np.asarray(pc.list_flatten(solutions["blocks"]))
    rows = np.asarray(pc.list_parent_indices(solutions["blocks"]))[
        np.argsort(blocks, kind="stable")
    ]
    blocks, sizes = np.unique(blocks, return_counts=True)
    ids, features = (
        solutions[name].take(rows).combine_chunks() for name in ("id", "features")
    )
    vectors = to_lists(
        features.flatten(), sizes * len(features[0]) if len(features) else sizes
    )
    return pa.table({"block": blocks, "ids": to_lists(ids, sizes), "vectors": vectors})


@dataclass(frozen=True)
class Ridge:
    """Solver for the ``u`` that minimizes ``(stars - u.v)^2 + reg * (|u|^2 + |v|^2)`` over its ratings.

    Setting ``background``, the Gram matrix of all fixed-side vectors, switches to implicit feedback:
    a rating's first term is ``(1 + stars) * (1 - u.v)^2``, and every unrated pair adds ``(u.v)^2``.

    A solution has ``id, n_ratings, features, sq_error, penalty, blocks``. The loss terms ``sq_error``
    and ``penalty`` are only meaningful for explicit feedback.
    """

    rank: int
    reg: float
    background: np.ndarray | None = None

    def solve_block(self, layout: pa.Table, payloads: pa.Table) -> pa.Table:
        """Solve a block's unsliced problems."""
        problems = _problems(layout, sliced=False)
        counts = np.asarray(pc.list_value_length(problems["stars"])).astype(np.int64)
        features = np.empty((len(counts), self.rank))
        target_products = np.empty((len(counts), self.rank + 1))
        sq_norms = np.empty(len(counts))
        for rows, augmented in self._design_matrices(problems, payloads):
            vectors = augmented[:, :, :-1]
            stars = augmented[:, :, -1:]
            n = counts[rows, None, None]
            # With fewer ratings than dimensions, the dual form gives the same solution from a smaller system.
            if augmented.shape[1] < self.rank and self.background is None:
                gram = vectors @ vectors.mT
                products = stars.mT @ augmented
                solutions = vectors.mT @ np.linalg.solve(
                    gram + self.reg * n * np.eye(augmented.shape[1]), stars
                )
            else:
                sums = augmented.mT @ augmented
                gram, products = sums[:, :-1, :-1], sums[:, -1:]
                solutions = np.linalg.solve(gram + self._prior(n), sums[:, :-1, -1:])
            features[rows], target_products[rows] = solutions[:, :, 0], products[:, 0]
            sq_norms[rows] = np.trace(gram, axis1=1, axis2=2)
        return self._solutions(problems, counts, features, target_products, sq_norms)

    def solve_block_in_part(self, layout: pa.Table, payloads: pa.Table) -> pa.Table:
        """Run :meth:`solve_block` and append a partial aggregate ``id, n_ratings, blocks, gram`` per slice."""
        slices = _problems(layout, sliced=True)
        grams = np.empty((len(slices), self.rank + 1, self.rank + 1))
        for rows, augmented in self._design_matrices(slices, payloads):
            grams[rows] = augmented.mT @ augmented
        partials = {
            "id": slices["id"],
            "n_ratings": pc.list_value_length(slices["stars"]).cast(pa.int64()),
            "blocks": slices["blocks"],
            "gram": pa.array([gram.tobytes() for gram in grams], pa.binary()),
        }
        tables = [self.solve_block(layout, payloads), pa.table(partials)]
        return pa.concat_tables(tables, promote_options="default").combine_chunks()

    def finish_slices(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Pass complete solutions through, then merge the partial aggregates and solve the sliced ids."""
        counts = Counter()
        sums = defaultdict(float)
        blocks_by_id = defaultdict(set)
        for batch in batches:
            yield pa.table(batch.filter(batch["features"].is_valid())).drop_columns(
                "gram"
            )
            for partial in batch.filter(batch["features"].is_null()).to_pylist():
                counts[partial["id"]] += partial["n_ratings"]
                sums[partial["id"]] += np.frombuffer(partial["gram"])
                blocks_by_id[partial["id"]].update(partial["blocks"])
        if counts:
            n = np.array(list(counts.values()))
            grams = np.reshape(
                list(sums.values()), (len(n), self.rank + 1, self.rank + 1)
            )
            gram = grams[:, :-1, :-1]
            target_products = grams[:, :, -1]
            solutions = np.linalg.solve(
                gram + self._prior(n[:, None, None]), target_products[:, :-1, None]
            )
            rows = [{"id": key, "blocks": sorted(blocks_by_id[key])} for key in counts]
            metadata = pa.Table.from_pylist(rows, batch.schema)
            yield self._solutions(
                metadata,
                n,
                solutions[:, :, 0],
                target_products,
                np.trace(gram, axis1=1, axis2=2),
            )

    def _design_matrices(self, problems: pa.Table, payloads: pa.Table):
        """Yield ``(rows, augmented)`` for batches of problems with similar rating counts.

        A problem's matrix holds the vectors of its ``other_ids``, augmented with a target column. It is
        padded to a common size within its batch with rows of zeros, which do not affect any sum.
        """
        if not len(problems):
            return
        vector_ids = pc.list_flatten(payloads["ids"]).combine_chunks()
        vector_idx = np.asarray(
            pc.index_in(pc.list_flatten(problems["other_ids"]), vector_ids)
        )
        stars = np.asarray(pc.list_flatten(problems["stars"]))
        scales = None
        if self.background is not None:
            stars, scales = (1 + stars) / np.sqrt(stars), np.append(np.sqrt(stars), 0)
        # The last entry and the last vector are used for zero padding.
        vector_idx = np.append(vector_idx, len(vector_ids))
        stars = np.append(stars, 0)
        vectors = np.zeros((len(vector_ids) + 1, self.rank + 1))
        vectors[:-1, :-1] = to_matrix(payloads["vectors"], self.rank)

        counts = np.asarray(pc.list_value_length(problems["stars"]))
        starts = np.cumsum(counts) - counts
        padded_sizes = _round_up_counts(counts)
        for size in np.unique(padded_sizes):
            same_size_rows = np.flatnonzero(padded_sizes == size)
            offsets = np.arange(size)
            batch_size = min(_PROBLEMS_PER_BATCH, _RATINGS_PER_BATCH // size + 1)
            for batch_start in range(0, len(same_size_rows), batch_size):
                rows = same_size_rows[batch_start : batch_start + batch_size]
                rating_idx = np.where(
                    offsets < counts[rows, None], starts[rows, None] + offsets, -1
                )
                augmented = vectors.take(vector_idx[rating_idx], axis=0)
                if scales is not None:
                    augmented *= scales[rating_idx, None]
                augmented[:, :, -1] = stars[rating_idx]
                yield rows, augmented

    def _prior(self, n: np.ndarray | int) -> np.ndarray:
        return self.reg * n * np.eye(self.rank) + (
            0 if self.background is None else self.background
        )

    def _solutions(
        self,
        metadata: pa.Table,
        n: np.ndarray,
        features: np.ndarray,
        target_products: np.ndarray,
        sq_norms: np.ndarray,
    ) -> pa.Table:
        """Build solution rows with their loss terms. ``sq_norms`` sums the fixed-side vectors' squared norms."""
        feature_penalty = self.reg * n * np.square(features).sum(axis=1)
        explained = (features * target_products[:, :-1]).sum(axis=1)
        columns = {
            "id": metadata["id"],
            "n_ratings": n,
            "features": to_vectors(features.astype(np.float32)),
            "sq_error": np.maximum(
                target_products[:, -1] - explained - feature_penalty, 0
            ),
            "penalty": feature_penalty + self.reg * sq_norms,
            "blocks": metadata["blocks"],
        }
        return pa.table(columns).combine_chunks()


def _group_ratings_by_id(ratings: pa.Table) -> pa.Table:
    """Group ratings into problems ordered by id. Columns are sorted one at a time to limit memory use."""
    order = pc.sort_indices(ratings, [("id", "ascending"), ("other_id", "ascending")])

    def sort_column(name: str) -> pa.Array:
        return ratings[name].take(order).combine_chunks()

    runs = pc.run_end_encode(sort_column("id"))
    ends = np.asarray(runs.run_ends)
    counts = np.diff(ends, prepend=0)
    dest_blocks = np.asarray(sort_column("onward").fill_null(-1))
    routes = np.unique(
        (np.repeat(np.arange(len(ends)) << 32, counts) + dest_blocks)[dest_blocks >= 0]
    )
    columns = {
        "id": runs.values,
        "is_slice": sort_column("is_slice").take(ends - 1),
        "other_ids": to_lists(sort_column("other_id"), counts),
        "stars": to_lists(sort_column("stars"), counts),
        "blocks": to_lists(
            routes.astype(np.int32), np.bincount(routes >> 32, minlength=len(ends))
        ),
    }
    return pa.table(columns)


def _round_up_counts(counts: np.ndarray) -> np.ndarray:
    """Round each count up to three significant bits, which increases it by less than 25%."""
    step = 1 << np.maximum(np.frexp(counts)[1] - 3, 0)
    return -(-counts // step) * step


def _problems(layout: pa.Table, sliced: bool) -> pa.Table:
    problems = pa.ipc.open_stream(layout["problems"][0].as_buffer()).read_all()
    mask = np.asarray(problems["is_slice"]) == sliced
    return problems if mask.all() else problems.filter(mask)
