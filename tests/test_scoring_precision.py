"""Tests that scoring shuffles vectors in single precision only when the downcast is lossless."""

from starcast.operators.als import AlsSettings, FactorModel, score_known_pairs
from starcast.operators.fallbacks import with_entity_columns
from tests.comparing import measuring
from tests.datasets import make_df


def test_trained_vectors_shuffle_fewer_bytes_than_doubles(spark, sql_settings):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    features_expr = (
        "transform(sequence(1, 20), n -> double(float(hash(id, n) / 3e9))) AS features"
    )
    role_expr = "if(id % 2 = 0, 'user', 'item') AS role"
    vectors_df = spark.range(4_000).selectExpr(
        role_expr, "string(id DIV 2) AS id", "3D AS mean", features_expr
    )
    pairs_df = spark.range(2_000).selectExpr(
        "string(id) AS user_id", "string(id) AS item_id"
    )
    with measuring(spark) as baseline_metrics:
        with_entity_columns(pairs_df, vectors_df, "mean", "features").collect()
    with measuring(spark) as scoring_metrics:
        score_known_pairs(pairs_df, FactorModel(vectors_df, AlsSettings())).collect()
    assert (
        scoring_metrics["shuffleWriteBytes"]
        < 0.85 * baseline_metrics["shuffleWriteBytes"]
    )


def test_double_precision_is_preserved_when_downcast_is_lossy(spark):
    rows = [
        ("user", "fine", [0.1, 1e300]),
        ("user", "plain", [1 + 2**-23, 2.0]),
        ("item", "i", [3.0, 0.0]),
    ]
    vectors_df = make_df(spark, rows, "role string, id string, features array<double>")
    model = FactorModel(vectors_df.selectExpr("*", "3D AS mean"), AlsSettings(rank=2))
    pairs_df = make_df(
        spark, [("fine", "i"), ("plain", "i")], "user_id string, item_id string"
    )
    assert [
        row.prediction for row in sorted(score_known_pairs(pairs_df, model).collect())
    ] == [0.1 * 3, 3 + 3 * 2**-23]
