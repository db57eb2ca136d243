"""Helpers shared by the near-duplicate searches: tiling large buckets and assigning component ids.

Both searches first collapse exact duplicates into one ``node``, storing their minimum id as ``first_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join


def replicate_to_tiles(df: DataFrame, n_partners: Column) -> DataFrame:
    """Replicate each row to the ``low, high`` tiles pairing its ``stripe`` with the first ``n_partners`` stripes."""
    partners = F.when(n_partners > 0, F.sequence(F.lit(0), n_partners - 1))
    replicated = df.withColumn("partner", F.explode(partners))
    stripe_cols = ("stripe", "partner")
    return replicated.withColumns(
        {"low": F.least(*stripe_cols), "high": F.greatest(*stripe_cols)}
    ).drop("partner")


def with_component_ids(nodes: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` within each ``group``."""
    component_ids = nodes.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return lookup_join(nodes, component_ids, "group")
