"""Tests for the versioned table store and scratch tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starcast import store as store_module
from starcast.sources.scratch import (
    drop_materialized,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from starcast.store import Store, Table
from starcast.streaming.micro_batches import drop_seen_ids
from tests.comparing import measuring
from tests.datasets import make_df

SCHEMA = "key bigint, value string"
KEYED = Table("keyed", SCHEMA, key=("key",))
LOG = Table("log", SCHEMA)


def list_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_compaction_preserves_upserts_and_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 3)
    batches = [[(key, "first") for key in range(50)]]
    batches += [[(n % 3, f"v{n}"), (100 + n, None)] for n in range(5)]
    for batch in batches:
        with Store(spark, str(tmp_path)).commit() as commit:
            commit.merge(KEYED, make_df(spark, batch, SCHEMA))
            commit.merge(LOG, make_df(spark, batch, SCHEMA))

    store = Store(spark, str(tmp_path))
    all_rows = [row for batch in batches for row in batch]
    assert store.version == len(batches)
    assert sorted(store.read(KEYED).collect()) == sorted(dict(all_rows).items())
    assert sorted(store.read(LOG).collect()) == sorted(all_rows)
    matched_df = store.read_for(
        KEYED, make_df(spark, zip([1, 1, 40, 104, 999]), "key bigint")
    )
    assert sorted(matched_df.collect()) == [(1, "v4"), (40, "first"), (104, None)]
    assert len(store.live_folders()) <= 6
    assert sum("/v0000000001-" in folder for folder in store.live_folders()) == 2
    written_folders = sorted(map(str, tmp_path.glob("v*/*")))
    assert sorted(store.live_folders() + store.superseded_folders()) == written_folders


def test_deletes_survive_compaction_until_keys_are_reinserted(
    spark, tmp_path, few_layers
):
    store, expected = Store(spark, str(tmp_path)), {}
    steps = [
        (range(30), [99]),
        ([40], [1, 2]),
        ([2], [40, 3]),
        ([], [4]),
        (range(50, 90), [5]),
        ([1], [50]),
    ]
    for version, (upserted_keys, deleted_keys) in enumerate(steps):
        rows = {key: f"v{version}" for key in upserted_keys}
        with store.commit() as commit:
            commit.merge(
                KEYED,
                make_df(spark, rows.items(), SCHEMA),
                make_df(spark, zip(deleted_keys), "key bigint"),
            )
        expected = {
            key: value
            for key, value in (expected | rows).items()
            if key not in deleted_keys
        }
        assert sorted(store.read(KEYED).collect()) == sorted(expected.items())
    assert sorted(store.read_for(KEYED, spark.range(1, 4).toDF("key")).collect()) == [
        (1, "v5"),
        (2, "v2"),
    ]

    with store.commit() as commit:
        commit.compact(KEYED)
        with pytest.raises(ValueError, match="no key"):
            commit.delete(LOG, store.read(KEYED))
    assert sorted(spark.read.parquet(*store.live_folders()).collect()) == sorted(
        expected.items()
    )


def test_small_batch_lookup_and_deduplication_use_data_skipping(
    spark, tmp_path, many_partitions
):
    table = Table("sorted", SCHEMA, key=("key",), sorted_by=("key",))
    store = Store(spark, str(tmp_path))
    with store.commit() as commit:
        commit.replace(
            table,
            spark.range(400_000).selectExpr(
                "id * 7919 % 400000 AS key", "'v' AS value"
            ),
        )
    sparse_keys_df = materialize(
        make_df(spark, zip([3, 399_990, 400_001]), "key bigint")
    )
    with measuring(spark) as metrics:
        assert sorted(store.read_for(table, sparse_keys_df).collect()) == [
            (3, "v"),
            (399_990, "v"),
        ]
        assert drop_seen_ids(sparse_keys_df, store.read(table), "key").collect() == [
            (400_001,)
        ]
    assert metrics["inputRecords"] < 100_000


def test_multi_table_commit_is_atomic(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    df = make_df(spark, [(1, "a")], SCHEMA)
    with pytest.raises(Exception, match="half way"), store.commit(note=1) as commit:
        commit.replace(KEYED, df)
        commit.replace(
            LOG, df.selectExpr("key", "string(raise_error('half way')) AS value")
        )
    for reader in (store, Store(spark, str(tmp_path))):
        assert (reader.version, reader.notes, reader.read(KEYED).count()) == (0, {}, 0)


def test_concurrent_writer_cannot_overwrite_version(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.note(by="first")
    with pytest.raises(FileExistsError):
        second_writer.note(by="second")
    assert Store(spark, str(tmp_path)).notes == {"by": "first"}


def test_commit_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep me")
    for value in "ab":
        with Store(spark, str(tmp_path)).commit() as commit:
            commit.replace(KEYED, make_df(spark, [(ord(value), value)], SCHEMA))
    assert Store(spark, str(tmp_path)).read(KEYED).collect() == [(98, "b")]
    assert (tmp_path / "precious.txt").read_text() == "keep me"


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_external_tables(
    spark, tmp_path
):
    unscoped_df = materialize(spark.range(3))
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in list_input_files(unscoped_df)
    )
    with scratch_scope(spark):
        scoped_files = list_input_files(materialize(spark.range(3)))
    assert not any(path.exists() for path in scoped_files)

    spark.range(3).write.parquet(str(tmp_path / "input"))
    external_df = spark.read.parquet(str(tmp_path / "input"))
    unscoped_files = list_input_files(unscoped_df)
    drop_materialized(external_df)
    assert (external_df.count(), unscoped_df.count()) == (3, 3)
    drop_materialized(unscoped_df)
    assert not any(path.exists() for path in unscoped_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
