import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcast.llm import packing, queries
from starcast.llm.packing import (
    TOKEN_ID,
    OpenBins,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from starcast.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder():
    return packing.load_encoder(queries.tokenizer_file(queries.PACKING_FILE))


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.PACKING_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def reference_best_fit(lengths, capacity, max_open_bins):
    """Run bounded-space best-fit packing by scanning ``(bin_id, filled)`` pairs, most recently updated first."""
    bins, placements = [], []
    for item, length in enumerate(lengths):
        candidate_bins = [entry for entry in bins if entry[1] + length <= capacity]
        bin_id, filled = max(
            candidate_bins, key=lambda entry: entry[1], default=(item, 0)
        )
        placements.append((bin_id, filled))
        bins = [entry for entry in bins if entry[0] != bin_id]
        if filled + length < capacity:
            if len(bins) == max_open_bins:
                bins.remove(max(bins, key=lambda entry: entry[1]))
            bins.insert(0, (bin_id, filled + length))
    return placements


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 20), max_size=60), st.integers(1, 6))
def test_bitset_placement_matches_linear_scan(lengths, max_open_bins):
    bins = OpenBins(20, max_open_bins)
    assert [bins.place(*item) for item in enumerate(lengths)] == reference_best_fit(
        lengths, 20, max_open_bins
    )


def test_closes_fullest_bin_first():
    bins = OpenBins(capacity=10, limit=2)
    assert [bins.place(*item) for item in enumerate([6, 8, 7, 2])] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
    ]


@pytest.mark.parametrize(
    "length", [1, 2, 2_047, 2_048, 2_049, 2_050, 4_096, 4_097, 1_200_000]
)
def test_encoder_matches_reference_tokenizer_on_whitespace_of_any_length(
    encoder, library_ids, length
):
    whitespace = "".join(
        random.Random(length).choices(" \n\t\u00a0\u3000", k=min(length, 5_000))
    )
    for text in (
        " " * length + "word",
        "word" + "\n" * length,
        f"a{whitespace}'s{whitespace}7",
    ):
        assert [*encoder(text).tolist(), 0] == library_ids(text)


@settings(max_examples=500, deadline=None)
@given(
    st.text(
        st.sampled_from(" \n\r\x1c\x85'stdl7.")
        | st.characters(codec="utf-8", max_codepoint=0x52F)
    )
)
def test_encoder_matches_reference_tokenizer_on_arbitrary_text(
    encoder, library_ids, text
):
    assert [*encoder(text).tolist(), 0] == library_ids(text)


def test_splits_only_oversized_documents_with_remainder_in_first_piece(spark):
    docs = make_documents_df(spark, ["abc", "abcd", "abcdefg", None])
    pieces = split_into_pieces(
        docs, lambda text: list(text.encode()), end_id=0, capacity=4
    )
    assert pieces.select("doc_id", "piece", "start", "length").collect() == [
        *[(0, 0, 0, 4), (1, 0, 0, 1), (1, 1, 1, 4)],
        *[(2, 0, 0, 4), (2, 1, 4, 4), (3, 0, 0, 1)],
    ]


def test_edge_case_long_and_duplicate_documents_round_trip(
    spark, encoder, library_ids, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 100)
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        " " * 5_000 + "x" * 5_000,
        *[generate_text(rng, 150)] * 3,
    ]
    docs = make_documents_df(spark, texts, [None, *range(len(texts) - 4), 99, 99, 99])
    docs = add_conflicting_columns(
        docs, "length", "offset", "number", "pieces", "cut", "shard"
    )
    packed_df = pack_pieces(
        split_into_pieces(docs, encoder, 0, 128), 128, open_sequences=3
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert count_gapless_sequences(rows, 128) == len(sequences)
    assert all(
        row[name] == name
        for row in rows
        for name in ("number", "pieces", "shard", "row", "a.b")
    )

    restored = []
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        token_ids = np.frombuffer(sequence.tokens, TOKEN_ID)[
            row.offset : row.offset + row.length
        ]
        restored += [
            (row.doc_id, *entry) for entry in enumerate(token_ids.tolist(), row.start)
        ]
    expected = (
        (row.doc_id, *entry)
        for row in docs.collect()
        for entry in enumerate(library_ids(row.text))
    )
    assert to_multiset(restored) == to_multiset(expected)
    assert (
        assemble_sequences(
            pack_pieces(split_into_pieces(docs.limit(0), encoder, 0))
        ).collect()
        == []
    )


def test_sharding_adds_few_sequences_with_skewed_lengths(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 1_000)
    lengths = [1_100] * 3_000 + [
        random.Random(n).randrange(1, 1_000) for n in range(6_000)
    ]
    rows = pack_pieces(
        spark.createDataFrame(zip([*lengths, None]), "length int")
    ).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(zip([*lengths, None]))
    unbounded_bins = OpenBins(2_048, len(lengths))
    unsharded_bin_ids = {
        unbounded_bins.place(*item)[0]
        for item in enumerate(sorted(lengths, reverse=True))
    }
    assert count_gapless_sequences(rows, 2_048) < 1.02 * len(unsharded_bin_ids)


def test_rejects_invalid_piece_lengths_and_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.createDataFrame(zip([-1, 8, 9]), "length int"), capacity=8)
    with pytest.raises(ValueError, match="byte-level"):
        packing.load_encoder(queries.tokenizer_file("word_bpe_49k.json"))


def test_query_matches_reference_tokenizer_and_packs_near_optimally(
    spark, medium_dir, library_ids
):
    expected = []
    for doc in read_table(spark, medium_dir, "documents").collect():
        token_ids = np.array(library_ids(doc.text), "<u4")
        start = 0
        for piece, end in enumerate(
            range((len(token_ids) - 1) % 2_048 + 1, len(token_ids) + 1, 2_048)
        ):
            expected.append(
                (
                    doc.doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end].tobytes()),
                )
            )
            start = end
    rows = queries.packed_pieces(spark, medium_dir).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert (
        count_gapless_sequences(rows, 2_048)
        <= math.ceil(sum(row.length for row in rows) / 2_048) + 1
    )
