import random

import pytest

import corpus_pipeline
from starcast.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    words,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(21)
    clean_texts = [
        f"{generate_text(rng, 100)}\n{generate_text(rng, 100)}" for _ in range(40)
    ]
    # Synthetic cases: all-caps text, an exact duplicate, a duplicated line, and a near-duplicate with every line edited.
    dirty_texts = [
        clean_texts[0].upper(),
        clean_texts[1],
        f"{generate_text(rng, 50)}\n{clean_texts[2].splitlines()[0]}",
    ]
    dirty_texts.append(clean_texts[3].replace("\n", " also\n") + " also")
    docs = make_documents_df(spark, clean_texts + dirty_texts, sources=["a", "b", "c"])
    outputs = []
    for stage in list(STAGES.values())[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, ""))
        assert (
            docs.dtypes == input_docs.dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        outputs.append(
            [(row.doc_id, row.text) for row in docs.orderBy("doc_id").collect()]
        )

    assert [[doc_id for doc_id, _ in output[40:]] for output in outputs[:3]] == [
        [41, 42, 43],
        [42, 43],
        [42],
    ]
    assert outputs[2] == [*enumerate(clean_texts), (42, dirty_texts[2].splitlines()[0])]
    words_before_mix, words_after_mix = (
        sum(len(words(text)) for _, text in output) for output in outputs[2:]
    )
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, abs=2)
    encoded = STAGES["byte_bpe"](spark, docs, "").collect()
    assert len(encoded) == len(outputs[3]) and all(
        row.round_trips and row.token_ids for row in encoded
    )


def test_quality_rules_drop_corrupted_text_with_misspelled_language_code(spark):
    rng = random.Random(24)
    valid_rows = [(generate_text(rng, 100), lang) for lang in ["en"] * 20 + ["enn"]]
    # Deliberately corrupted synthetic text.
    corrupted_row = (generate_text(rng, 100).replace(" ", "### "), "enn")
    docs = spark.createDataFrame(
        [*valid_rows, corrupted_row], "text string, lang string"
    )
    assert sorted(STAGES["quality_rules"](spark, docs, "").collect()) == sorted(
        valid_rows
    )


def test_line_dedup_removes_repeated_short_footer_and_footer_only_document(spark):
    # Synthetic pages that share a footer.
    texts = [f"body {n}\nAll rights reserved." for n in range(12)] + [
        "All rights reserved."
    ]
    rows = (
        STAGES["line_dedup"](spark, make_documents_df(spark, texts), "")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        texts[0],
        *(f"body {n}" for n in range(1, 12)),
    ]


def test_line_dedup_drops_near_duplicates_and_documents_left_too_short(spark):
    rng = random.Random(26)
    lines = [generate_text(rng, 30) for _ in range(20)]
    near_duplicate = [*lines[:7], generate_text(rng, 30), *lines[8:]]
    partial_overlap = [lines[0], generate_text(rng, 20)]
    texts = [
        "\n".join(parts)
        for parts in (
            lines,
            near_duplicate,
            [lines[0], generate_text(rng, 19)],
            partial_overlap,
        )
    ]
    rows = (
        STAGES["line_dedup"](spark, make_documents_df(spark, texts), "")
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:2] for row in rows] == [(0, texts[0]), (3, partial_overlap[1])]


@pytest.mark.parametrize(("name", "n_rows"), list(zip(STAGES, [3, 12, 11, None, 12])))
def test_each_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, name, n_rows
):
    rng = random.Random(22)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *[generate_text(rng, 40)] * 2,
    ]
    docs = make_documents_df(spark, texts, [*range(len(texts) - 2), 99, 99])
    docs = docs.union(spark.createDataFrame([[None] * 5], docs.schema))
    docs = add_conflicting_columns(
        docs, "kept", "taken", "epoch", "n_words", "n_deleted_lines", "decoded"
    )
    result = STAGES[name](spark, docs, "")
    rows = result.collect()
    if name == "source_mixing":
        word_counts = [len(words(row.text)) for row in rows]
        assert min(word_counts) > 0 and sum(word_counts) == pytest.approx(
            1.5 * sum(map(len, map(words, texts))), abs=1
        )
    else:
        assert len(rows) == n_rows
    if name != "byte_bpe":
        assert result.dtypes == docs.dtypes and {row[5:] for row in rows} == {
            tuple(docs.columns[5:])
        }
    assert STAGES[name](spark, docs.limit(0), "").collect() == []


def test_pipeline_encodes_corpus_end_to_end(spark, small_dir, sql_settings):
    sql_settings({"spark.sql.execution.arrow.maxBytesPerBatch": "50000000"})
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "50000000"
    assert rows and all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in rows
    )
