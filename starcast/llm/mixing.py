"""Mix sources according to target weights, with word-level precision.

Each source has a word budget, filled first with full passes over the source (epochs). To sample the
remainder, documents are ordered by a hashed key, a running sum of their sizes is computed over range
partitions, and a cutoff is set where the budget is exhausted. Only one cutoff per source is retained,
so texts are never sorted and even a very large source is distributed across many tasks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.columns import (
    NOT_SPACE,
    SPACE,
    null_to_empty,
    pack,
    unpack,
    word_count,
)
from starcast.operators.joins import lookup_join
from starcast.operators.ordering import with_global_row_number, with_running_sums
from starcast.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_and_measure,
)

# Takes one row per source, with its name as ``source.name``, and adds ``weight``.
Weights = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name, defaulting to 0 for unlisted sources."""
    cases = [
        F.when(F.col("source.name").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = F.lit([*map(float, weights)])[
            F.expr(f"int((place - 1) % {len(weights)})")
        ]
        return with_global_row_number(sources, ["source"], "place").withColumn(
            "weight", weight
        )

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Add ``size, source_size, target, taken``, where ``taken`` is the number of words sampled per document.

    A total budget of ``share`` times the corpus size is allocated to sources by weight. Each target
    is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.
    A source's ``taken`` values sum to its target, rounded to a whole word, so one document may be
    partially sampled. The result depends on ``seed`` and is independent of partitioning.

    ``docs`` must have ``doc_id``, ``source`` and ``text``. Pass a column name as ``size`` to use another
    unit, such as tokens. Null is treated as a regular source. Null or empty text has size 0 and is not
    sampled. Within a source, rows with the same id (or a null id) share a key: at the cutoff, they split
    the remaining budget in proportion to size, each rounded down. Empty input returns an empty DataFrame.
    """
    keyed = pack(
        docs,
        source=F.struct(
            F.isnull("source").alias("is_null"), F.col("source").alias("name")
        ),
        key=F.xxhash64(F.lit(seed), "doc_id"),
        size=(
            F.greatest(F.col(size).cast("long"), F.lit(0))
            if size
            else word_count("text")
        ),
    )
    sizes, metrics = materialize_and_measure(
        keyed.groupBy("source", "key").agg(F.sum("size").alias("size")),
        size=F.sum("size"),
    )
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = _compute_targets(
        weights(sources), share * (metrics["size"] or 0), max_epochs
    )
    cutoffs = materialize(_compute_cutoffs(sizes, targets))
    drop_materialized(sizes)

    prorated_size = F.expr("CAST(size AS DECIMAL(19)) * left_at_cut DIV size_at_cut")
    last_epoch = F.when(F.col("key") < F.col("cut"), F.col("size"))
    last_epoch = last_epoch.when(F.col("key") == F.col("cut"), prorated_size).otherwise(
        0
    )
    mixed = lookup_join(keyed, cutoffs, "source").withColumn(
        "taken", F.expr("epochs * size") + last_epoch
    )
    return unpack(mixed, "size", "source_size", "target", "taken")


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Return one row per document and ``epoch`` in which it is sampled. Sizes must be in words.

    Epochs are zero-based. If a source's budget ends partway through a document, that row's ``text``
    is truncated after the last sampled word.
    """
    packed = pack(mixed, text=F.col("text"), size=F.col("size"), taken=F.col("taken"))
    epochs = F.when(
        F.col("taken") > 0, F.sequence(F.lit(0), F.expr("int((taken - 1) DIV size)"))
    )
    exploded = packed.withColumn("epoch", F.explode(epochs))
    n_words = F.expr("taken - epoch * size")
    words = F.split(null_to_empty("text"), f"(?<={NOT_SPACE})(?={SPACE})")
    truncated = F.array_join(F.slice(words, 1, n_words.cast("int")), "")
    text = F.when(n_words < F.col("size"), truncated).otherwise(F.col("text"))
    return unpack(exploded.withColumn("text", text), "text", "epoch")


def _compute_targets(
    sources: DataFrame, total_budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by water-filling: raise words per unit weight until uncapped sources absorb the rest."""
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = F.least(cap, F.col("weight") * words_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = (total_budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _compute_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's number of full ``epochs`` and the cutoff key ``cut`` for its final partial epoch."""
    budgets = targets.withColumn("budget", F.round("target").cast("long")).withColumns(
        {
            "epochs": F.expr("budget DIV greatest(source_size, 1)"),
            "rest": F.expr("budget % greatest(source_size, 1)"),
        }
    )
    running_sums = with_running_sums(sizes, ["source"], ["key"], through=F.col("size"))
    cutoffs = lookup_join(
        running_sums, budgets.select("source", "rest"), "source", "inner"
    ).selectExpr(
        "source",
        "key AS cut",
        "size AS size_at_cut",
        "rest - (through - size) AS left_at_cut",
    )
    return budgets.join(
        cutoffs.filter("left_at_cut BETWEEN 1 AND size_at_cut"), "source", "left"
    )
