import random
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.periodic_runs import collapse_periodic_runs, find_runs
from starcast.llm.queries import periodic_run_report
from starcast.llm.tables import read_documents
from tests.llm.brute_force import (
    kept_words,
    build_repetition_report,
    find_periodic_runs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    words,
)


def found(symbols, min_length=2):
    return list(
        zip(
            *(
                column.tolist()
                for column in find_runs(np.array(symbols, np.int64), min_length)
            )
        )
    )


def test_all_short_binary_sequences_match_brute_force():
    for length in range(11):
        for symbols in product((0, 1), repeat=length):
            assert found(symbols) == find_periodic_runs(symbols, 2)


def repeated(patterns):
    extended = st.builds(
        lambda pattern, n_extra: (pattern * 41)[: len(pattern) + n_extra],
        patterns,
        st.integers(1, 40),
    )
    doubled = patterns.map(lambda pattern: pattern * 2)
    return st.lists(extended | doubled, min_size=1, max_size=3).map(
        lambda segments: sum(segments, [])
    )


@settings(max_examples=500, deadline=None)
@given(
    st.recursive(
        st.lists(st.integers(0, 2), min_size=1, max_size=3), repeated, max_leaves=12
    )
)
def test_nested_runs_match_brute_force(symbols):
    assert found(symbols) == find_periodic_runs(symbols, 2)


def test_overlapping_runs_in_fibonacci_word_match_brute_force():
    previous, word = [0], [0, 1]
    while len(word) < 2_000:
        previous, word = word, word + previous
    assert len(found(word)) > 1_500 and found(word) == find_periodic_runs(word, 2)


def test_collapse_keeps_one_period_and_preserves_other_bytes(spark):
    cases = {
        "Go:\n" + "on and\t" * 6 + " stop. ": "Go:\non and\t stop. ",
        "a " * 11: "a " * 11,
        " " + "é " * 12: " é ",
        "a A " * 5 + "a a": "a A " * 5 + "a a",
        ("x " * 12 + "y\n") * 3: "x y\n",
    }
    rows = collapse_periodic_runs(make_documents_df(spark, list(cases))).collect()
    assert {row.text: row.collapsed for row in rows} == cases
    assert rows[-1].runs == [(0, 12, 1), (0, 39, 13), (13, 12, 1), (26, 12, 1)]
    assert (
        collapse_periodic_runs(make_documents_df(spark, ["no no no"]), min_words=3)
        .first()
        .collapsed
        == "no"
    )


def test_edge_case_and_duplicate_rows_keep_columns_and_runs_do_not_span_documents(
    spark,
):
    texts = [*EDGE_CASE_TEXTS, *["ab cd " * 4] * 3, *["ab cd " * 6] * 2]
    docs = make_documents_df(spark, texts, [None, *[7] * (len(texts) - 1)]).coalesce(1)
    docs = add_conflicting_columns(docs, "runs", "found", "start")
    rows = collapse_periodic_runs(docs).collect()
    assert [row.collapsed for row in rows] == [*texts[:-2], "ab cd ", "ab cd "]
    assert [row.runs for row in rows] == [
        find_periodic_runs(words(text)) for text in texts
    ]
    assert all(
        row[name] == name for row in rows for name in ("row", "found", "start", "a.b")
    )
    assert periodic_run_report(docs.limit(0)).collect() == []


def test_invalid_utf8_is_compared_and_preserved_as_raw_bytes(spark):
    # Synthetic text with deliberately invalid UTF-8.
    docs = spark.createDataFrame([(b"\xff \xfe " * 6,)], "text binary").selectExpr(
        "string(text) AS text"
    )
    row = collapse_periodic_runs(docs).selectExpr("runs", "binary(collapsed)").first()
    assert tuple(row) == ([(0, 12, 2)], b"\xff \xfe ")


def test_scans_very_long_texts_in_full(spark):
    passage = " ".join(f"w{n}" for n in range(100_001))
    texts = [
        "la " * 300_000,
        f"{generate_text(random.Random(1), 1_000)} {passage} {passage} w0",
    ]
    rows = collapse_periodic_runs(make_documents_df(spark, texts)).collect()
    assert [row.runs for row in rows] == [
        [(0, 300_000, 1)],
        [(1_000, 200_003, 100_001)],
    ]
    assert all(
        words(row.collapsed) == kept_words(words(row.text), row.runs) for row in rows
    )


def test_report_matches_brute_force_and_breaks_length_ties_by_first_run(
    spark, small_dir
):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, "z " + "a b " * 7 + "c " * 14]
    texts += [
        " ".join(rng.choices(["a", "a b", "a a a", "b\na"], k=rng.randrange(200)))
        for _ in range(100)
    ]
    docs = make_documents_df(spark, texts).union(read_documents(spark, small_dir))
    expected = (
        build_repetition_report(row.doc_id, words(row.text)) for row in docs.collect()
    )
    assert to_multiset(periodic_run_report(docs)) == to_multiset(expected)
    assert build_repetition_report(0, words(texts[len(EDGE_CASE_TEXTS)]))[1:6] == (
        2,
        1,
        14,
        2,
        7_000,
    )
