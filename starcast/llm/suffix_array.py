"""Build a distributed suffix array over integer sequences and use it to find repeated substrings.

Suffixes are ranked by prefix doubling (Manber and Myers, 1993), and a sequence leaves the loop once
all its ranks are final. The ranks from every iteration are kept, so the longest common prefix (LCP)
of adjacent suffixes takes only a few jumps. No step sends all suffixes of one symbol to a single task.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.operators.ordering import with_running_sums
from starcast.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_and_measure,
)

LEAST_CHUNK = 256


def longest_earlier_matches(sequences: DataFrame) -> DataFrame:
    """Return ``place, offset, length``: each position's longest match starting at an earlier position.

    ``sequences`` has ``symbols``, a non-empty array of bigints, and ``place``, a flat struct without
    nulls that serves as the unique key and sort key. Matches never extend past the end of a sequence.
    """
    distinct = sequences.groupBy(F.xxhash64("symbols").alias("sequence")).agg(
        F.min("place").alias("place"), F.first("symbols").alias("symbols")
    )
    distinct, metrics = materialize_and_measure(
        distinct, symbols=F.sum(F.size("symbols"))
    )
    suffixes = rank_suffixes(distinct)

    with_place = suffixes.join(distinct.select("sequence", "place"), "sequence")
    earliest = F.min(F.struct("place", "offset", "sequence", "length", "ranks"))
    suffix_array = with_place.groupBy("rank").agg(
        F.count("*").alias("n_equal"), earliest.alias("first")
    )
    suffix_array = with_lcp(
        materialize(suffix_array.select("rank", "n_equal", "first.*")), suffixes
    )
    first_matches = _deepest_intervals(
        suffix_array, max(2 * math.isqrt(metrics["symbols"] or 0), LEAST_CHUNK)
    )

    # A duplicate of an earlier suffix matches over its full length.
    positions = sequences.select(
        "place", F.size("symbols").alias("size"), F.posexplode("symbols")
    )
    matches = (
        positions.selectExpr("place", "pos", "size - pos")
        .union(first_matches)
        .toDF("place", "offset", "length")
    )
    return matches.groupBy("place", "offset").agg(F.min("length").alias("length"))


def rank_suffixes(sequences: DataFrame) -> DataFrame:
    """Return ``sequence, offset, length, rank, ranks`` for each suffix of ``sequence, symbols``.

    ``rank`` is the position in the suffix array, defined as the number of smaller suffixes. ``ranks[k]``
    is the rank by the first ``2 ** k`` symbols only, up to the iteration in which the rank became final.
    """
    suffixes = sequences.select(
        "sequence", F.size("symbols").alias("size"), F.posexplode("symbols")
    )
    suffixes = suffixes.selectExpr(
        "sequence",
        "pos AS offset",
        "size - pos AS length",
        "0L AS rank",
        "CAST(array() AS array<long>) AS ranks",
        "col AS next",
    )
    sequence_window = Window.partitionBy("sequence")
    iteration_dfs, span = [], 1
    while True:
        # Only unresolved ties get a ``next``: the rank of the suffix that starts ``span`` symbols later.
        next_rank = F.lead("rank", span, -1).over(sequence_window.orderBy("offset"))
        refined = _refine_ranks(suffixes, span).withColumns(
            {
                "next": F.when(F.col("unsettled"), next_rank),
                "busy": F.max("unsettled").over(sequence_window),
            }
        )
        refined, metrics = materialize_and_measure(
            refined.drop("unsettled"), unsettled=F.count("next")
        )
        iteration_dfs.append(refined)
        if not metrics["unsettled"]:
            break
        suffixes = refined.filter("busy").drop("busy")
        span = 2 * span
    ranked = materialize(
        reduce(DataFrame.union, iteration_dfs).filter("NOT busy").drop("next", "busy")
    )
    for df in iteration_dfs:
        drop_materialized(df)
    return ranked


def _refine_ranks(suffixes: DataFrame, span: int) -> DataFrame:
    """Break rank ties by ``next``, so that suffixes are ranked by their first ``span`` symbols."""
    tied = suffixes.filter("next IS NOT NULL")
    classes = tied.groupBy("rank", "next").agg(
        F.count("*").alias("n"), F.max("length").alias("longest")
    )
    classes = with_running_sums(
        classes, ["rank"], ["next"], through=F.col("n")
    ).selectExpr(
        "rank",
        "next",
        "rank + through - n AS new_rank",
        f"n > 1 AND longest > {span} AS unsettled",
    )
    base_cols = ("sequence", "offset", "length")
    refined = lookup_join(tied, classes, ["rank", "next"], "inner")
    refined = refined.selectExpr(
        *base_cols, "new_rank AS rank", "ranks || array(new_rank) AS ranks", "unsettled"
    )
    return refined.union(
        suffixes.filter("next IS NULL").select(
            *base_cols, "rank", "ranks", F.lit(False)
        )
    )


def with_lcp(suffix_array: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return ``rank, head, place, offset, lcp``, with the LCP of each suffix and its predecessor.

    ``suffix_array`` has one suffix per rank, with its ``place`` and its occurrence count ``n_equal``.
    ``head`` is the rank of its first symbol. Two suffixes share ``2 ** k`` symbols if their ranks from
    iteration ``k`` are equal; both advance by the largest such step and are compared again.
    """
    suffix = "struct(sequence, offset, length, ranks)"
    predecessors = suffix_array.selectExpr(
        "rank + n_equal AS rank", f"{suffix} AS theirs"
    )
    pairs = suffix_array.selectExpr(
        "rank", "ranks[0] AS head", "place", "offset", "0 AS lcp", f"{suffix} AS ours"
    )
    pairs = pairs.join(predecessors, "rank", "left")

    n_equal_ranks = "array_position(zip_with(ours.ranks, theirs.ranks, (a, b) -> a <=> b), false) - 1"
    step = F.expr(f"int(nvl(shiftleft(1L, int({n_equal_ranks})) DIV 2, 0))")
    can_extend = F.expr("step > 1 AND step < least(ours.length, theirs.length)")
    finished_dfs = []
    while True:
        pairs = pairs.withColumn("step", step).withColumn("lcp", F.expr("lcp + step"))
        pairs, metrics = materialize_and_measure(pairs, going_on=F.count_if(can_extend))
        finished_dfs.append(
            pairs.filter(~can_extend).select("rank", "head", "place", "offset", "lcp")
        )
        if not metrics["going_on"]:
            return reduce(DataFrame.union, finished_dfs)
        pairs = pairs.filter(can_extend)
        for side in ("ours", "theirs"):
            suffix_lookup = suffixes.selectExpr(
                "struct(sequence, offset) AS target", f"{suffix} AS {side}"
            )
            join_key = F.expr(
                f"struct({side}.sequence, {side}.offset + step AS offset)"
            )
            pairs = (
                pairs.withColumn("target", join_key)
                .drop(side)
                .join(suffix_lookup, "target")
                .drop("target")
            )


def _deepest_intervals(suffix_array: DataFrame, chunk_size: int) -> DataFrame:
    """Return ``place, offset, depth`` for each suffix's deepest LCP interval that has an earlier suffix.

    Intervals contained in one chunk of the array are resolved locally. If an interval reaches a chunk
    boundary, only its earliest member stays unresolved (``open``). A second pass resolves those few rows.
    """
    suffix_array = suffix_array.withColumns({"depth": F.lit(0), "open": F.lit(True)})
    schema = suffix_array.schema.simpleString()

    def resolve_by(df: DataFrame, part: str) -> DataFrame:
        return (
            df.withColumn("part", F.expr(part))
            .groupBy("part")
            .applyInArrow(_resolve_intervals, schema)
        )

    chunk_results = materialize(resolve_by(suffix_array, f"rank DIV {chunk_size}"))
    resolved = chunk_results.filter("NOT open").union(
        resolve_by(chunk_results.filter("open"), "head")
    )
    return resolved.select("place", "offset", "depth")


def _resolve_intervals(part: pa.Table) -> pa.Table:
    """Update ``depth`` within one group of suffixes, and recompute ``lcp`` between consecutive open rows."""
    part = part.drop_columns("part").sort_by("rank")
    positions = part.select(["place", "offset"]).flatten()
    position_ranks = np.argsort(
        pc.sort_indices(
            positions, [(name, "ascending") for name in positions.column_names]
        )
    )
    lcp = np.asarray(part["lcp"]).copy()
    depth = np.maximum(
        part["depth"], _longest_previous_factors(position_ranks.tolist(), lcp.tolist())
    ).astype(np.int32)

    lcp_to_start = np.minimum.accumulate(lcp)
    lcp_to_end = np.append(np.minimum.accumulate(lcp[:0:-1])[::-1], np.inf)
    is_open = depth < np.maximum(lcp_to_start, lcp_to_end)
    lcp[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    columns = dict(zip(part.column_names, part.columns))
    return pa.table(columns | {"lcp": lcp, "depth": depth, "open": is_open})


def _longest_previous_factors(position_ranks: list[int], lcp: list[int]) -> list[int]:
    """Return each suffix's max LCP with the nearest earlier one on either side (Crochemore and Ilie, 2008)."""
    lpf, stack = [], []
    for row, current_lcp in enumerate(lcp):
        while stack and position_ranks[stack[-1]] > position_ranks[row]:
            top = stack.pop()
            lpf[top], current_lcp = max(lpf[top], current_lcp), min(
                lpf[top], current_lcp
            )
        lpf.append(current_lcp if stack else 0)
        stack.append(row)
    return lpf
