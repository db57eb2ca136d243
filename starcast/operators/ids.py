"""Encode string ids as dense integers. The dictionary is a distributed table and is never collected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join, filter_by_keys
from starcast.operators.ordering import with_global_row_number, with_group_row_number
from starcast.operators.ratings import ROLES, unpivot_roles, select_role


def id_dictionary(
    train: DataFrame, test: DataFrame | None = None, shared: bool = False
) -> DataFrame:
    """Assign codes from 0 in order of first appearance: ``train`` by ``seq``, then ``test``.

    Users and items are numbered separately, giving ``role, id, code, in_train``. With ``shared`` they
    use a single sequence, with each row's user before its item, and ``role`` is omitted.
    """
    occurrences = unpivot_roles(train, "seq", F.lit(True).alias("in_train"))
    if test is not None:
        occurrences = occurrences.union(unpivot_roles(test, "seq", F.lit(False)))
    first_train_seq = F.min(F.when(F.col("in_train"), F.col("seq")))
    first_seen = occurrences.groupBy("role", "id").agg(
        first_train_seq.isNull().alias("test_only"),
        F.coalesce(first_train_seq, F.min("seq")).alias("seq"),
        (F.col("role") == "item").alias("is_item"),
    )
    order_by = ["test_only", "seq", "is_item"]
    output_exprs = ("id", "rank - 1 AS code", "NOT test_only AS in_train")
    if not shared:
        return with_group_row_number(first_seen, ["role"], order_by).selectExpr(
            "role", *output_exprs
        )
    first_seen_by_id = first_seen.groupBy("id").agg(
        F.min(F.struct(*order_by)).alias("first")
    )
    return with_global_row_number(
        first_seen_by_id.select("id", "first.*"), order_by, "rank"
    ).selectExpr(*output_exprs)


def assign_new_codes(dictionary: DataFrame, df: DataFrame, order_by: str) -> DataFrame:
    """Return ``role, id, code`` for ids in ``df`` missing from ``dictionary``, continuing its numbering."""
    first_seen = (
        unpivot_roles(df, order_by)
        .groupBy("role", "id")
        .agg(F.min(order_by).alias(order_by))
    )
    new_ids = first_seen.join(
        filter_by_keys(dictionary, first_seen, ["role", "id"]),
        ["role", "id"],
        "left_anti",
    )
    offsets = dictionary.groupBy("role").agg(F.count("*").alias("taken"))
    ranked = with_group_row_number(new_ids, ["role"], [order_by, "id"]).join(
        F.broadcast(offsets), "role", "left"
    )
    return ranked.select(
        "role", "id", (F.zeroifnull("taken") + F.col("rank") - 1).alias("code")
    )


def encode_ids(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``user_code`` and ``item_code``; null for ids missing from the dictionary."""
    return _translate(df, dictionary, "id", "code")


def decode_ids(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``item_id`` to rows that have ``user_code`` and ``item_code``."""
    return _translate(df, dictionary, "code", "id")


def _translate(
    df: DataFrame, dictionary: DataFrame, source_suffix: str, target_suffix: str
) -> DataFrame:
    is_shared = "role" not in dictionary.columns
    for role in ROLES:
        entries = (
            dictionary.withColumn("role", F.lit(role)) if is_shared else dictionary
        )
        joined = lookup_join(
            df, select_role(entries, role, "code"), f"{role}_{source_suffix}"
        )
        df = joined.select(*df.columns, f"{role}_{target_suffix}")
    return df
