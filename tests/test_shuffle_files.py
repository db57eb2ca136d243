"""Tests that shuffle files are deleted after each table write, so long jobs need disk for only one step at a time."""

import time
from pathlib import Path

import pytest

from starcast.operators import als
from starcast.operators.als import AlsSettings, als_fit
from starcast.sources.scratch import materialize, short_lived_shuffles
from starcast.sources.tables import RATING_SCHEMA
from starcast.store import Store, Table
from tests.datasets import make_df, generate_ratings

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


@pytest.mark.parametrize("stored", [False, True])
def test_shuffle_files_are_deleted_after_table_write(spark, tmp_path, stored):
    initial_files = list_shuffle_files(spark)
    df = spark.range(1_000).repartition(4)
    if stored:
        with Store(spark, str(tmp_path)).commit() as commit:
            commit.replace(Table("numbers", "id bigint"), df)
    else:
        materialize(df)
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - initial_files
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


def test_cleanup_stays_enabled_until_last_overlapping_write_finishes(spark):
    first_context = short_lived_shuffles(spark)
    first_context.__enter__()
    with short_lived_shuffles(spark):
        first_context.__exit__(None, None, None)
        conf_after_first_exit = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    assert (conf_after_first_exit, spark.conf.get(SHUFFLE_CLEANUP_KEY)) == (
        "true",
        "false",
    )


def test_large_fit_materializes_each_iteration_without_changing_vectors(
    spark, monkeypatch
):
    ratings_df = make_df(spark, generate_ratings(1, 30, 10, 120), RATING_SCHEMA)
    settings = AlsSettings(3, iterations=3)
    expected = sorted(als_fit(ratings_df, settings).vectors.collect())
    materialized_dfs = []
    monkeypatch.setattr(als, "RATINGS_PER_WRITE", 50)
    monkeypatch.setattr(
        als, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    assert sorted(als_fit(ratings_df, settings).vectors.collect()) == expected
    assert len(materialized_dfs) == 3
