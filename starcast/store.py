"""Versioned output storage with atomic commits.

A store is a folder of Parquet or CSV outputs written by Spark, plus a numbered manifest for each
commit that lists the current outputs::

    root/_versions/0000000002.json
    root/v0000000001-9f3c01ab/ratings/part-....parquet
    root/v0000000002-5be7d210/ratings/part-....parquet

Each commit writes to its own folder and creates its manifest last. Readers therefore never see
partial writes from a failed job, and tables committed together are always consistent.
Files are never overwritten or deleted; the owner of the location can expire the folders returned by
:meth:`Store.superseded_folders`.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.operators.joins import lookup_join, build_pushdown_filter, filter_by_keys
from starcast.sources.filesystem import is_file, list_names, publish_text, read_text
from starcast.sources.scratch import short_lived_shuffles

MAX_LAYERS = 8

_COMMIT_FOLDER_PATTERN = re.compile("v[0-9]{10}-[0-9a-f]{8}")
# True for a tombstone, a key-only row that marks that key as deleted; otherwise null or absent.
_TOMBSTONE_COLUMN = "_deleted"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. If ``key`` is set, rows are upserted by that key.

    Files are range-partitioned by ``sorted_by``, so a selective filter on its first column skips most
    files. The same applies to a later column whose values follow the first in long runs.
    ``compression`` overrides the session's Parquet codec.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    compression: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


class Snapshot:
    """A view of the outputs listed in a single manifest."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = root
        self._manifest = manifest

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @property
    def notes(self) -> dict[str, Any]:
        """Small JSON metadata stored with the outputs, such as settings, metrics or progress."""
        return self._manifest["notes"]

    def read(self, table: Table) -> DataFrame:
        """Return the current rows of ``table``, or an empty DataFrame if it was never written."""
        return _drop_tombstones(self._overlay(table, self._layers(table.name)))

    def read_for(self, table: Table, few: DataFrame, *on: str) -> DataFrame:
        """Return the current rows that match ``few`` on the ``on`` columns (default: the table key).

        Each layer is filtered before the layers are merged, so a small batch costs at most one scan.
        """
        join_keys = list(on or table.key)
        layers = self._layers(table.name)
        sort_keys = [name for name in table.sorted_by if name in join_keys]
        pushdown_filter = (
            build_pushdown_filter(few, sort_keys[0])
            if layers and sort_keys
            else F.lit(True)
        )
        return _drop_tombstones(
            self._overlay(
                table,
                layers,
                lambda rows: filter_by_keys(
                    rows.filter(pushdown_filter), few, join_keys
                ),
            )
        )

    def holds(self, table: Table) -> bool:
        """Return whether any rows of ``table`` are stored, without reading data."""
        return bool(self._layers(table.name))

    def most_rows(self, table: Table) -> int:
        """Return an upper bound on the current row count of ``table``, without reading data."""
        return sum(layer["rows"] for layer in self._layers(table.name))

    def folder(self, name: str) -> str:
        """Return the current path of an output written with :meth:`Commit.new_folder`."""
        if not self._layers(name):
            raise FileNotFoundError(
                f"{self.root} holds no complete output named {name!r}"
            )
        return f"{self.root}/{self._layers(name)[0]['path']}"

    def live_folders(self) -> list[str]:
        """List the data folders referenced by this version."""
        outputs = self._manifest["outputs"].values()
        return sorted(
            f"{self.root}/{layer['path']}" for layers in outputs for layer in layers
        )

    def superseded_folders(self) -> list[str]:
        """List data folders from earlier commits, complete or not, that this version does not reference."""
        names = (
            name
            for name in list_names(self.spark, self.root)
            if _COMMIT_FOLDER_PATTERN.fullmatch(name)
        )
        commit_paths = [
            f"{self.root}/{name}"
            for name in names
            if int(name[1:].partition("-")[0]) <= self.version
        ]
        data_folders = {
            f"{path}/{name}"
            for path in commit_paths
            for name in list_names(self.spark, path)
        }
        return sorted(data_folders.difference(self.live_folders()))

    def _layers(self, name: str) -> list[dict[str, Any]]:
        return self._manifest["outputs"].get(name, [])

    def _overlay(
        self,
        table: Table,
        layers: list[dict[str, Any]],
        filter_layer: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        def scan(*paths: str) -> DataFrame:
            return filter_layer(
                self.spark.read.schema(
                    f"{table.schema}, {_TOMBSTONE_COLUMN} boolean"
                ).parquet(*paths)
            )

        paths = [f"{self.root}/{layer['path']}" for layer in layers]
        if len(paths) < 2 or not table.key:
            return scan(*paths)
        key_cols = list(table.key)
        changes = scan(paths[1])
        if len(paths) > 2:
            deltas = (
                scan(path).withColumn("_layer", F.lit(i))
                for i, path in enumerate(paths[1:])
            )
            latest_row = F.max_by(
                F.struct(*table.columns, _TOMBSTONE_COLUMN), "_layer"
            ).alias("_row")
            changes = (
                reduce(DataFrame.union, deltas)
                .groupBy(key_cols)
                .agg(latest_row)
                .select("_row.*")
            )
        return changes.unionByName(
            lookup_join(scan(paths[0]), changes, key_cols, "left_anti")
        )


class Commit(Snapshot):
    """An in-progress commit of the next version. Reads include its uncommitted writes."""

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.root, deepcopy(base._manifest))
        self._manifest["version"] += 1
        self._prefix = f"v{self.version:010d}-{uuid.uuid4().hex[:8]}"

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the contents of ``table`` with ``rows``."""
        self._manifest["outputs"][table.name] = self._write(table, rows, table.name)

    def merge(
        self, table: Table, rows: DataFrame, deleting: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by the table's key, or append them if it has none.

        Keys in ``deleting`` are deleted; they must be unique and must not appear in ``rows``.
        Only the changes are written. Small layers are compacted once the table exceeds ``MAX_LAYERS``,
        and a large layer is rewritten only when the newer layers together reach its size.
        """
        self._stack(
            table,
            self._write(table, _add_tombstones(table, rows, deleting), table.name),
        )

    @contextmanager
    def in_parts(self, table: Table, overwrite: bool) -> Iterator[Callable[..., None]]:
        """Run a :meth:`replace` or :meth:`merge` in parts, for data too large for a single shuffle.

        Yields a function that writes one part's ``rows`` and deletes any keys in ``deleting``.
        No two parts may share a key. Reads see the table's previous contents until the block exits.
        """
        parts = []

        def write_part(rows: DataFrame, deleting: DataFrame | None = None) -> None:
            parts.extend(
                self._write(
                    table, _add_tombstones(table, rows, deleting), table.name, "append"
                )
            )

        yield write_part
        if overwrite:
            self._manifest["outputs"][table.name] = []
        self._stack(
            table,
            (
                [{**parts[0], "rows": sum(part["rows"] for part in parts)}]
                if parts
                else []
            ),
        )

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows of ``table`` that match ``keys``, which must be unique."""
        self.merge(table, self._overlay(table, []), deleting=keys)

    def compact(self, table: Table) -> None:
        """Rewrite ``table`` if needed, so its live files contain no superseded or deleted rows."""
        if len(self._layers(table.name)) > 1:
            self.replace(table, self.read(table))

    def new_folder(self, name: str) -> str:
        """Register and return a path for the caller to write to, replacing any output of the same name."""
        self._manifest["outputs"][name] = [{"path": f"{self._prefix}/{name}"}]
        return self.folder(name)

    def _stack(self, table: Table, new_layers: list[dict[str, Any]]) -> None:
        layers = self._layers(table.name) + new_layers
        if len(layers) > MAX_LAYERS:
            layers_to_compact = [layers.pop(-2), layers.pop()]
            while layers and layers[-1]["rows"] <= sum(
                layer["rows"] for layer in layers_to_compact
            ):
                layers_to_compact.insert(0, layers.pop())
            compacted = self._overlay(table, layers_to_compact)
            layers += self._write(
                table,
                compacted if layers else _drop_tombstones(compacted),
                f"{table.name}-folded",
            )
        self._manifest["outputs"][table.name] = layers

    def _write(
        self, table: Table, rows: DataFrame, folder: str, mode: str = "error"
    ) -> list[dict[str, Any]]:
        path = f"{self._prefix}/{folder}"
        observation = Observation()
        schema = StructType.fromDDL(
            table.schema
            + f", {_TOMBSTONE_COLUMN} boolean" * (_TOMBSTONE_COLUMN in rows.columns)
        )
        rows = rows.select(schema.names).to(schema)
        rows = rows.orderBy(*table.sorted_by) if table.sorted_by else rows
        rows = rows.observe(observation, F.count("*").alias("rows"))
        with short_lived_shuffles(rows.sparkSession):
            rows.write.parquet(
                f"{self.root}/{path}", mode, compression=table.compression
            )
        return [{"path": path, **observation.get}] if observation.get["rows"] else []


class Store(Snapshot):
    """A store opened at the latest committed version under ``root``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        if version := _find_latest_version(spark, root):
            manifest = json.loads(read_text(spark, _get_manifest_path(root, version)))
        else:
            manifest = {"version": 0, "outputs": {}, "notes": {}}
        super().__init__(spark, root, manifest)

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[Commit]:
        """Atomically publish all writes in the block as one version, or nothing if the block fails.

        No new version is created if the block leaves an existing store unchanged.
        """
        commit = Commit(self)
        commit.notes.update(notes)
        yield commit
        if self.version and commit._manifest == {
            **self._manifest,
            "version": commit.version,
        }:
            return
        manifest_json = json.dumps(commit._manifest, indent=2)
        publish_text(
            self.spark, _get_manifest_path(self.root, commit.version), manifest_json
        )
        self._manifest = json.loads(manifest_json)

    def note(self, **notes: Any) -> None:
        """Publish a metadata-only version that updates ``notes``."""
        with self.commit(**notes):
            pass


def _add_tombstones(
    table: Table, rows: DataFrame, deleting: DataFrame | None
) -> DataFrame:
    if deleting is None:
        return rows
    if not table.key:
        raise ValueError(f"{table.name} has no key to delete by")
    tombstones = deleting.select(*table.key, F.lit(True).alias(_TOMBSTONE_COLUMN))
    return rows.select(table.columns).unionByName(tombstones, allowMissingColumns=True)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(F.isnull(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)


def _get_manifest_path(root: str, version: int) -> str:
    return f"{root}/_versions/{version:010d}.json"


def _find_latest_version(spark: SparkSession, root: str) -> int:
    """Find the latest version by exponential search. Versions are consecutive, so no listing is needed."""

    def is_missing(version: int) -> bool:
        return not is_file(spark, _get_manifest_path(root, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)
