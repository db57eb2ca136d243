"""Build a prefix trie over conversation turns and measure how much text prefix sharing would save.

Turns are hashed before any shuffle. Conversations are then sorted by their turn digests and
range-partitioned into shards with equal turn counts. This avoids skew: a very common first turn or
whole conversation simply spans many shards.

Each shard gets a vertical bitmap index that maps each (position, turn) pair to the conversations
containing it. A depth-first traversal intersects a node's bitmap with these postings to find its
children, counts members by popcount and lists the conversations that end there. Because the input is
sorted, only nodes on the path of a shard's first or last conversation can span shards, and their
partial aggregates are additive.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.llm.columns import null_to_empty
from starcast.operators.joins import lookup_join
from starcast.operators.ordering import with_running_sums
from starcast.sources.scratch import materialize, scratch_scope

TURNS_PER_SHARD = 8_192

NODE_KEY = ["conv_id", "depth"]
COUNT_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]

_DIGEST_BYTES = 16
# Per-shard partial aggregate of a node. Nodes that may span shards have a merge key, which their
# children reference as parent_key.
_PARTIAL_NODE_SCHEMA = pa.schema(
    {name: pa.int64() for name in (*NODE_KEY, "parent_conv_id", *COUNT_COLUMNS)}
    | {"end_ids": pa.list_(pa.int64()), "key": pa.binary(), "parent_key": pa.binary()}
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct turn prefix, keyed by its smallest conversation ID and depth.

    ``nodes`` has one row per node, including the empty root at depth 0:

    - ``conv_id, depth``: the node key.
    - ``parent_conv_id``: the parent's ``conv_id``, or null for the root.
    - ``n_convs``: the number of conversations that start with this prefix.
    - ``n_children``: the number of direct children.
    - ``n_leaves``: the number of leaves in the subtree, which includes the node itself.
    - ``saved_tokens``: the sum over that subtree of each node's last turn length, in code points,
      times ``n_convs - 1``.

    ``ends`` has columns ``conv_id, depth, end_ids`` and lists the conversations that end at each node,
    in ascending order. Long lists are split into consecutive ranges across several rows.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build a prefix trie from ``conv_id, turn, role, text`` rows. Other columns are ignored.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. They are compared by a
    SHA-256 of the role and full text, truncated to 128 bits; a null role or text is treated as empty.
    Duplicate rows count as additional turns, and rows with a null ``conv_id`` are dropped. IDs found
    only in ``conv_ids`` are conversations with no turns. With no conversations, the trie has no nodes.

    Each conversation is processed by a single task and takes about 40 bytes per turn.
    """
    with scratch_scope(turns.sparkSession) as materialize_result:
        shards = _assign_shards(materialize(_build_paths(turns, conv_ids))).groupBy(
            "shard"
        )
        partials = materialize_result(
            shards.applyInArrow(_walk_shard, from_arrow_schema(_PARTIAL_NODE_SCHEMA))
        )

    agg_exprs = (
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
    )
    merged = materialize(
        partials.where("key IS NOT NULL")
        .groupBy("key", "parent_key", "depth")
        .agg(*agg_exprs)
    )

    def resolve_merged_ids(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
        id_lookup = merged.select("key", "conv_id").toDF(key_col, id_col)
        resolved = lookup_join(
            df.where(F.isnotnull(key_col)).drop(id_col), id_lookup, key_col
        )
        return df.where(F.isnull(key_col)).unionByName(resolved)

    nodes = (
        partials.where("key IS NULL")
        .drop("end_ids")
        .unionByName(merged, allowMissingColumns=True)
    )
    return PrefixTrie(
        resolve_merged_ids(nodes, "parent_key", "parent_conv_id").select(
            *NODE_KEY, "parent_conv_id", *COUNT_COLUMNS
        ),
        resolve_merged_ids(
            partials.where("size(end_ids) > 0"), "key", "conv_id"
        ).select(*NODE_KEY, "end_ids"),
    )


def end_digests(ends: DataFrame) -> DataFrame:
    """Return ``conv_id, depth, ends_sha256``, hashing each node's comma-separated decimal ``end_ids``.

    Hashing is order-dependent, so long lists are streamed in order, one row of ``ends`` at a time.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
        )
        hashers = {}

        def flush(node_keys: list[tuple[int, int]]) -> pa.RecordBatch:
            rows = [
                dict(zip(schema.names, (*key, hashers.pop(key).hexdigest())))
                for key in node_keys
            ]
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            for conv_id, depth, encoded_ids in zip(*batch.to_pydict().values()):
                if (conv_id, depth) in hashers:
                    hashers[conv_id, depth].update(b"," + encoded_ids)
                else:
                    hashers[conv_id, depth] = hashlib.sha256(encoded_ids)
            yield flush(list(hashers)[:-1])
        yield flush(list(hashers))

    sorted_ends = ends.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, F.col("end_ids")[0]
    )
    encoded_ids = (
        F.array_join(F.col("end_ids").cast("array<string>"), ",")
        .cast("binary")
        .alias("listed")
    )
    return sorted_ends.select(*NODE_KEY, encoded_ids).mapInArrow(
        hash_partition, "conv_id long, depth long, ends_sha256 string"
    )


def _build_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return one ``conv_id, digests, sizes`` row per conversation, with both arrays in turn order."""
    role = null_to_empty("role")
    text = null_to_empty("text")
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256))
    digest = F.substring(digest, 1, _DIGEST_BYTES).alias("digest")
    steps = turns.select(
        "conv_id", F.struct("turn", digest, F.length(text).alias("size")).alias("step")
    )
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select("conv_id"), allowMissingColumns=True)
    return (
        steps.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .selectExpr(
            "bigint(conv_id) AS conv_id",
            "steps.digest AS digests",
            "steps.size AS sizes",
        )
    )


def _assign_shards(paths: DataFrame) -> DataFrame:
    """Add ``shard`` and the sort key ``reached``.

    Each shard's last path is copied into the next shard as an overlap row, flagged by ``is_guest``.
    """
    weight = F.size("digests") + 1
    cumulative = with_running_sums(paths, [], ["digests", "conv_id"], reached=weight)
    primary_shard, next_shard = (
        F.floor(n / TURNS_PER_SHARD)
        for n in (cumulative.reached - weight, cumulative.reached)
    )
    sharded = cumulative.withColumn(
        "shard", F.explode(F.array_distinct(F.array(primary_shard, next_shard)))
    )
    return sharded.withColumn("is_guest", F.col("shard") != primary_shard)


def _walk_shard(shard: pa.Table) -> pa.Table:
    """Compute a shard's partial nodes, rolling subtree aggregates up from children to parents."""
    partials = list(_BitmapIndex(shard.sort_by("reached")).walk())
    for node, parent in reversed(partials[1:]):
        parent["n_leaves"] += node["n_leaves"]
        parent["saved_tokens"] += node["saved_tokens"]
        parent["conv_id"] = min(parent["conv_id"], node["conv_id"])
    for node, parent in partials[1:]:
        node.update(parent_conv_id=parent["conv_id"], parent_key=parent["key"])
    return pa.Table.from_pylist([node for node, _ in partials], _PARTIAL_NODE_SCHEMA)


class _BitmapIndex:
    """Bitmap index over a shard's sorted conversations, keyed by (position, turn) and by turn count."""

    def __init__(self, shard: pa.Table):
        columns = (shard[name].to_pylist() for name in ("conv_id", "digests", "sizes"))
        self._ids, self._digests, self._sizes = columns
        self._guest = int(shard["is_guest"][0].as_py())
        self._postings = defaultdict(int)
        self._endings = defaultdict(int)
        for row, digests in enumerate(self._digests):
            self._endings[len(digests)] |= 1 << row
            for posting in enumerate(digests):
                self._postings[posting] |= 1 << row

    def walk(self) -> Iterator[tuple[dict, dict | None]]:
        """Yield ``(node, parent)`` pairs depth first, with counts not yet rolled up.

        A node containing the overlap row started in an earlier shard. That shard already counted it as
        a child, and also as a leaf if the overlap row ends there. If this shard finds a child of such
        a leaf, it emits -1 to cancel the leaf count.
        """
        overlap_bit = self._guest
        last_bit = 1 << (len(self._ids) - 1)
        stack = [(2 * last_bit - 1, 0, None)] if last_bit != overlap_bit else []
        while stack:
            members, depth, parent = stack.pop()
            owned, terminal, is_new = (
                members & ~overlap_bit,
                members & self._endings[depth],
                not members & overlap_bit,
            )
            children = list(self._children(members, owned & ~terminal, depth))
            row = _lowest_set_bit(owned)
            digest, size = (
                (self._digests[row][depth - 1], self._sizes[row][depth - 1])
                if depth
                else (b"", 0)
            )
            node = {
                "conv_id": self._ids[row],
                "depth": depth,
                "n_convs": owned.bit_count(),
                "n_children": sum(not child & overlap_bit for child in children),
                "n_leaves": -(terminal & overlap_bit) if children else int(is_new),
                "saved_tokens": (owned.bit_count() - is_new) * size,
                "end_ids": [self._ids[end_row] for end_row in _rows(owned & terminal)],
                "key": (
                    _chain_digest(parent, digest)
                    if members & (overlap_bit | last_bit)
                    else None
                ),
            }
            yield node, parent
            stack += [(child, depth + 1, node) for child in children]

    def _children(self, members: int, unassigned: int, depth: int) -> Iterator[int]:
        while unassigned:
            child = (
                members
                & self._postings[
                    depth, self._digests[_lowest_set_bit(unassigned)][depth]
                ]
            )
            unassigned &= ~child
            yield child


def _chain_digest(parent: dict | None, digest: bytes) -> bytes:
    return hashlib.sha256(parent["key"] + digest if parent else b"").digest()[
        :_DIGEST_BYTES
    ]


def _lowest_set_bit(bitmap: int) -> int:
    return (bitmap & -bitmap).bit_length() - 1


def _rows(bitmap: int) -> Iterator[int]:
    while bitmap:
        yield _lowest_set_bit(bitmap)
        bitmap &= bitmap - 1
