"""Test that large models store their ratings and vectors in a compact, lossless format."""

from pathlib import Path
from urllib.parse import urlparse

from starcast.operators import least_squares, matrix
from starcast.operators.als import AlsSettings, als_fit
from starcast.operators.matrix import RatingMatrix
from starcast.sources.tables import RATING_SCHEMA
from tests.datasets import make_df, generate_ratings


def get_size_on_disk(df):
    return sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())


def test_compact_ratings_are_lossless_and_smaller_on_disk(spark, monkeypatch):
    monkeypatch.setattr(matrix, "UNPACKED_RATINGS", 0)
    id_exprs = (
        "string(id % 4999) AS user_id",
        "string(pmod(hash(id), 1009)) AS item_id",
    )
    log_df = spark.range(40_000).selectExpr(
        "id AS seq", *id_exprs, "double(1 + pmod(xxhash64(id), 5)) AS stars"
    )
    plain_df, compact_df = (
        RatingMatrix.of_log(log_df, compact).ratings for compact in (False, True)
    )
    assert sorted(compact_df.collect()) == sorted(plain_df.collect())
    assert get_size_on_disk(compact_df) < 0.7 * get_size_on_disk(plain_df)


def test_large_model_is_stored_with_zstd_compression(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "RATINGS_PER_BLOCK", 20)
    model = als_fit(
        make_df(spark, generate_ratings(4, 30, 10, 120), RATING_SCHEMA),
        AlsSettings(rank=3, iterations=1),
    )
    assert {Path(uri).suffixes[-2] for uri in model.vectors.inputFiles()} == {".zstd"}
    assert model.vectors.groupBy().sum("n_ratings").first()[0] == 2 * len(
        generate_ratings(4, 30, 10, 120)
    )
