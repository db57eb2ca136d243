"""Remove closed or banned accounts from the stored ratings, means and item weights.

Afterwards the three tables match a full rebuild without those users. An erasure reads the users'
ratings, subtracts their contribution from the stored sums, and publishes all tables in one atomic
commit, so an interrupted run erases nothing and a rerun performs the full erasure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.numbers import BILLION, to_billionths
from starcast.jobs.maintenance import (
    MEANS,
    RATINGS,
    WEIGHTS,
    MaintainedMeans,
    MaintainedSimilarity,
)
from starcast.operators.co_ratings import ITEM_PAIR_KEY
from starcast.operators.ratings import unpivot_roles
from starcast.store import Commit


class MaintainedStatistics(MaintainedMeans, MaintainedSimilarity):
    """Ratings, means and item weights in one store, with updates and erasures applied atomically."""

    _derived = MaintainedMeans._derived + MaintainedSimilarity._derived

    def result(self) -> DataFrame:
        """Summarize the three tables per id as ``role, id, n, mean, n_neighbors, weight_total``.

        ``n`` counts the id's stored ratings and ``mean`` is its stored mean. For an item, the last two columns
        count its stored weights and sum their absolute values. Ids present in any table are included.
        """
        keys = ["role", "id"]
        counts = (
            unpivot_roles(self.store.read(RATINGS))
            .groupBy(keys)
            .agg(F.count("*").alias("n"))
        )
        item_weights = self.store.read(WEIGHTS).select(
            F.explode(F.array(*ITEM_PAIR_KEY)).alias("id"), "weight"
        )
        weights = item_weights.groupBy(F.lit("item").alias("role"), "id").agg(
            F.count("*").alias("n_neighbors"),
            (F.sum(to_billionths(F.abs("weight"))) / BILLION).alias("weight_total"),
        )
        means = self.store.read(MEANS).select(*keys, "mean")
        item_columns = {
            name: F.when(F.col("role") == "item", F.zeroifnull(name))
            for name in weights.columns[2:]
        }
        return (
            counts.join(means, keys, "full")
            .join(weights, keys, "full")
            .withColumns(item_columns)
        )

    def _derive(self, commit: Commit, ratings: DataFrame) -> None:
        MaintainedMeans._derive(self, commit, ratings)
        MaintainedSimilarity._derive(self, commit, ratings)

    def _propagate(self, commit: Commit, changes: DataFrame) -> None:
        MaintainedMeans._propagate(self, commit, changes)
        MaintainedSimilarity._propagate(self, commit, changes)

    def _retract(self, commit: Commit, removals: DataFrame) -> None:
        MaintainedMeans._retract(self, commit, removals)
        MaintainedSimilarity._retract(self, commit, removals)


def erase_users(spark: SparkSession, path: str, users: DataFrame) -> DataFrame:
    """Erase each ``user_id`` in ``users`` from the ``MaintainedStatistics`` at ``path`` and return its result."""
    return MaintainedStatistics(spark, path).erase(users).result()
