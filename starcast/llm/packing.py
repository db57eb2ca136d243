"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Pieces are placed by bounded-space best fit (Csirik and Johnson, "Bounded Space On-Line Bin Packing:
Best Is Better than First", 2001). The number of open sequences is capped. Each piece goes to the
fullest sequence that can hold it, found through a bitset of remaining capacities. When opening
another sequence would exceed the cap, the fullest one is closed.

Pieces are hash-partitioned into independently packed shards, so each shard has a similar length
distribution regardless of input order. The packer receives only lengths, not token data.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import batch_udf
from starcast.llm.byte_bpe import SPLIT_PATTERN
from starcast.llm.columns import null_to_empty, pack, unpack
from starcast.operators.joins import task_count
from starcast.sources.scratch import materialize_and_measure

SEQUENCE_LENGTH = 2_048
MAX_OPEN_SEQUENCES = 2_048
# Each shard wastes about one sequence, so this shard size keeps the overhead near 0.05%.
PIECES_PER_SHARD = 4_096

# The dtype of the ids in ``tokens``; decode them with ``numpy.frombuffer(tokens, TOKEN_ID)``.
TOKEN_ID = np.dtype("<u4")

Encoder = Callable[[str], Sequence[int]]

# Equivalent to SPLIT_PATTERN, but the branches without a lookahead form an atomic group. Whitespace
# is consumed in blocks first, because tiktoken fails beyond a million backtracking positions.
_SPLIT_PATTERN = r"(?>{})|(?:\s{{2048}})*\s+{}".format(*SPLIT_PATTERN.split(r"|\s+", 1))
_PIECE_TYPE = pa.struct(
    {"start": pa.int64(), "length": pa.int64(), "tokens": pa.binary()}
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def load_encoder(path: str) -> Encoder:
    """Load an encoder from a local byte-level BPE file in the ``tokenizers`` library format.

    The encoder produces the same ids as that library but uses tiktoken, which is several times faster.
    No special tokens are added, and special token strings in the input are encoded as ordinary text.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = spec["pre_tokenizer"] or {}
    kind = (
        spec["model"]["type"],
        spec["normalizer"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("add_prefix_space"),
    )
    has_custom_tokens = not all(token["special"] for token in spec["added_tokens"])
    if (
        kind != ("BPE", None, "ByteLevel", False)
        or not pre_tokenizer.get("use_regex", True)
        or has_custom_tokens
    ):
        raise ValueError(
            f"{path} is not a plain byte-level BPE; pass a function from text to ids instead"
        )

    nonprintable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = dict(enumerate(nonprintable_bytes, start=256))
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special_tokens
    }
    encoding = tiktoken.Encoding(
        path,
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    return partial(encoding.encode_to_numpy, disallowed_special=())


def split_into_pieces(
    docs: DataFrame, encode: Encoder, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents into one row per piece, replacing ``text`` with ``piece, start, length, tokens``.

    Each document is encoded in full and terminated with ``end_id``. If it fits within ``capacity``, it
    is a single piece. Otherwise it is split from the end, so only piece 0 can be short. ``start`` is the
    piece's token offset in the document, and ``tokens`` holds its ids as ``TOKEN_ID`` values.

    Null or empty text encodes to just ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Other
    columns may be null. Duplicate rows are split independently. Empty input returns an empty DataFrame.
    """
    split_udf = batch_udf(
        partial(_tokenize_and_split, encode, end_id, capacity),
        "array<struct<start long, length long, tokens binary>>",
    )
    rows = pack(docs, pieces=split_udf(F.make_valid_utf8(null_to_empty("text"))))
    pieces = rows.select(
        F.col("row").withField("text", F.lit("")).alias("row"), "pieces"
    )
    pieces = pieces.select("row", F.posexplode_outer("pieces").alias("piece", "cut"))
    return unpack(
        pieces.select("row", "piece", "cut.*"), "piece", *_PIECE_TYPE.names
    ).drop("text")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    open_sequences: int = MAX_OPEN_SEQUENCES,
) -> DataFrame:
    """Bin-pack pieces by ``length``, adding each row's ``sequence_id`` and ``offset``.

    Each sequence is filled contiguously from offset 0 and holds at most ``capacity`` tokens. Within
    a shard, pieces are packed longest first, with ties in stored order. Among equally full sequences,
    the most recently updated is chosen. Sequence ids are unique but not consecutive.

    A null length is treated as 0; a length below 0 or above ``capacity`` raises ``ValueError``. Other
    columns may be null. Duplicate rows are placed independently. Empty input returns an empty DataFrame.
    """
    if capacity < 1 or open_sequences < 1:
        raise ValueError("capacity and open_sequences must be positive")
    rows = pack(
        pieces,
        length=F.zeroifnull("length").cast("long"),
        number=F.monotonically_increasing_id(),
    )
    rows, metrics = materialize_and_measure(
        rows,
        n=F.count("*"),
        n_misfits=F.count_if(~F.col("length").between(0, capacity)),
    )
    if metrics["n_misfits"]:
        raise ValueError(
            f"{metrics['n_misfits']} pieces have a length outside 0 to {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("number", "ascending")])
        bins = OpenBins(capacity, open_sequences)
        bin_ids, offsets = zip(
            *map(bins.place, shard["number"].to_pylist(), shard["length"].to_pylist())
        )
        return pa.table(
            {"number": shard["number"], "sequence_id": bin_ids, "offset": offsets}
        )

    n_shards = max(math.ceil(metrics["n"] / PIECES_PER_SHARD), 1)
    lengths = rows.select(
        "number", "length", F.pmod(F.xxhash64("number"), F.lit(n_shards)).alias("shard")
    )
    shards = lengths.repartition(
        task_count(pieces.sparkSession, metrics["n"]), "shard"
    ).groupBy("shard")
    assignments = shards.applyInArrow(
        pack_shard, "number long, sequence_id long, offset long"
    )
    return unpack(rows.join(assignments, "number"), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, doc_ids, offsets, length, tokens`` for each sequence from :func:`pack_pieces`.

    ``doc_ids`` and ``offsets`` give the piece boundaries needed to build an attention mask. Null ids
    are preserved and sequences are not padded. Empty input returns an empty DataFrame.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "tokens"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        "length",
        F.aggregate("pieces.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "tokens"
        ),
    )


class OpenBins:
    """Best-fit packer with at most ``limit`` open bins. A bitset tracks their remaining capacities."""

    def __init__(self, capacity: int, limit: int):
        self._capacity = capacity
        self._vacancies = limit
        self._free_spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)

    def place(self, item: int, length: int) -> tuple[int, int]:
        """Place an item and return its bin id and offset. A bin's id is the id of its first item."""
        if candidate_spaces := self._free_spaces >> length << length:
            bin_id, space = self._remove_fullest(candidate_spaces)
        else:
            bin_id, space = item, self._capacity
        if space > length:
            if not self._vacancies:
                self._remove_fullest(self._free_spaces)
            self._bins_by_space[space - length].append(bin_id)
            self._free_spaces |= 1 << (space - length)
            self._vacancies -= 1
        return bin_id, self._capacity - space

    def _remove_fullest(self, spaces: int) -> tuple[int, int]:
        lowest_bit = spaces & -spaces
        space = lowest_bit.bit_length() - 1
        bin_id = self._bins_by_space[space].pop()
        if not self._bins_by_space[space]:
            self._free_spaces ^= lowest_bit
        self._vacancies += 1
        return bin_id, space


def _tokenize_and_split(
    encode: Encoder, end_id: int, capacity: int, texts: pa.Array
) -> pa.Array:
    def split_text(text: str) -> list[tuple[int, int, bytes]]:
        ids = np.append(np.asarray(encode(text), TOKEN_ID), TOKEN_ID.type(end_id))
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        return [
            (start, end - start, ids[start:end].tobytes())
            for start, end in pairwise(boundaries)
        ]

    return pa.array(map(split_text, texts.to_pylist()), pa.list_(_PIECE_TYPE))
