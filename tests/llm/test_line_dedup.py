import os
import random
from bisect import bisect_left
from collections import defaultdict

import pytest

from starcast.llm import queries, suffix_array
from starcast.llm.line_dedup import deduplicate_lines
from starcast.llm.suffix_array import longest_earlier_matches, rank_suffixes
from starcast.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    add_conflicting_columns,
    words,
)

LONG_LINE = "one two three four five six seven eight"


def find_earlier_matches(sequences):
    """Yield ``(sequence, offset, length)`` for each suffix's longest earlier match, found by brute force."""
    suffixes_by_symbol = defaultdict(list)
    for n, sequence in enumerate(sequences):
        for offset, first_symbol in enumerate(sequence):
            suffix = tuple(sequence[offset:])
            common_prefixes = (
                os.path.commonprefix([suffix, earlier])
                for earlier in suffixes_by_symbol[first_symbol]
            )
            yield n, offset, max(map(len, common_prefixes), default=0)
            suffixes_by_symbol[first_symbol].append(suffix)


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(13)
    samples = [
        rng.choices([-5, 0, 7], [6, 3, 1], k=rng.randint(1, 25)) for _ in range(60)
    ]
    return [
        *samples,
        *samples[:5],
        [7] * 40,
        [7] * 31 + [0],
        [0, 7] * 16,
        samples[0][1:] + samples[1],
    ]


def test_ranks_match_sorted_suffix_positions(spark, sequences, many_partitions):
    ranked_df = rank_suffixes(
        spark.createDataFrame(
            enumerate(sequences), "sequence long, symbols array<long>"
        )
    )
    sorted_suffixes = sorted(
        sequence[n:] for sequence in sequences for n in range(len(sequence))
    )
    rows = ranked_df.collect()
    assert len(rows) == len(sorted_suffixes)
    assert all(
        row.rank == bisect_left(sorted_suffixes, sequences[row.sequence][row.offset :])
        for row in rows
    )


def test_finds_matches_across_chunks_of_skewed_symbol(spark, sequences, monkeypatch):
    monkeypatch.setattr(suffix_array, "LEAST_CHUNK", 1)
    rows = [((n,), sequence) for n, sequence in enumerate(sequences)]
    matches_df = longest_earlier_matches(
        spark.createDataFrame(rows, "place struct<n int>, symbols array<long>")
    )
    assert to_multiset(matches_df.select("place.n", "offset", "length")) == to_multiset(
        find_earlier_matches(sequences)
    )


def test_removes_later_duplicates_of_line_runs(spark):
    unique_lines = "\n".join(f"line {n}" for n in range(50_000))
    cases = [
        (1, f"{LONG_LINE}\nend\nmine", f"{LONG_LINE}\nend\nmine", 0),
        (2, f"before\n\n  {LONG_LINE}\r\n\nend\n\nafter", "before\n\n\nafter", 3),
        (3, "end\nnew lines stay", "new lines stay", 1),
        (4, "a b c\nd e f\ng h\ni", "a b c\nd e f\ng h\ni", 0),
        (5, "a b c\nd e f\nbreak\na b c\nd e f\ng h", "break", 5),
        (6, f"{LONG_LINE}\nend\nmine", "", 3),
        (7, "p q r s\n" * 5, "p q r s\n", 4),
        (8, f"twice {LONG_LINE}\n{LONG_LINE}", f"twice {LONG_LINE}", 1),
        (8, f"twice {LONG_LINE}\n{LONG_LINE}", f"twice {LONG_LINE}", 1),
        (9, f"{unique_lines}\n{LONG_LINE}", unique_lines, 1),
        (None, f"no id\n{LONG_LINE}", "no id", 1),
        *((10 + n, text, text, 0) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *(
            (30 + n, text, text, 0)
            for n, text in enumerate(EDGE_CASE_TEXTS)
            if not words(text)
        ),
        *(
            (30 + n, text, "", text.count("\n") + 1)
            for n, text in enumerate(EDGE_CASE_TEXTS)
            if words(text)
        ),
    ]
    ids, texts, _, _ = zip(*reversed(cases))
    result_df = deduplicate_lines(
        add_conflicting_columns(make_documents_df(spark, texts, ids), "runs", "version")
    )
    expected = (
        (doc_id, expected_text, n_deleted, "runs")
        for doc_id, _, expected_text, n_deleted in cases
    )
    assert to_multiset(
        result_df.select("doc_id", "text", "n_deleted_lines", "runs")
    ) == to_multiset(expected)


def test_keeps_short_header_and_footer_only_in_first_document(spark):
    # Synthetic pages.
    texts = [f"Home\nbody {n}\nAll rights reserved." for n in range(30)] + [
        "body 7\nlast"
    ]
    rows = (
        deduplicate_lines(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == [
        texts[0],
        *(f"body {n}" for n in range(1, 30)),
        "last",
    ]
    assert [row.n_deleted_lines for row in rows] == [0, *[2] * 29, 1]


def test_removes_long_duplicate_passage_from_later_document(spark):
    lines = [f"line {n}" for n in range(20_000)]
    texts = ["\n".join(lines), "\n".join(["before", *lines[5:], lines[0], "after"])]
    rows = (
        deduplicate_lines(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == [texts[0], "before\nafter"]


@pytest.mark.parametrize("texts", [[], ["nothing", "repeats"]])
def test_input_without_duplicates_is_unchanged(spark, texts):
    assert (
        sorted(
            row.text
            for row in deduplicate_lines(make_documents_df(spark, texts)).collect()
        )
        == texts
    )


def test_query_matches_brute_force(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    lines = [
        [line.strip() for line in doc.text.split("\n") if words(line)] for doc in docs
    ]
    deleted = set()
    for doc_index, start, length in find_earlier_matches(lines):
        deleted.update((doc_index, n) for n in range(start, start + length))
    texts = dict(
        queries.texts_without_repeated_lines(spark, small_dir)
        .select("doc_id", "text")
        .collect()
    )
    assert deleted and len(texts) == len(docs)
    for doc_index, doc_lines in enumerate(lines):
        remaining_lines = [
            line for n, line in enumerate(doc_lines) if (doc_index, n) not in deleted
        ]
        assert words(texts[docs[doc_index].doc_id]) == words(" ".join(remaining_lines))
