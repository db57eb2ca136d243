import math
import random
import unicodedata
from collections import Counter
from itertools import product

import pytest

from starcast.llm import queries
from starcast.llm.quality import CLASSES, fit_language_profiles, evaluate_quality
from starcast.llm.tables import read_table
from tests.llm.corpora import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
    words,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
SCHEMA = "text string, lang string"


def compute_base_metrics(text):
    all_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(all_words[n : n + 8]) for n in range(len(all_words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(all_words) < 20 or 100 * n_repeated > 30 * len(all_words)
    return [
        len(all_words),
        sum(map(len, all_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    ]


def class_of(character):
    category = unicodedata.category(character)
    if not words(character):
        return "spaces"
    if character in "#*$%&|<>":
        return "symbols"
    if category in ("Lu", "Lt"):
        return "capitals"
    return {"L": "letters", "M": "letters", "N": "digits", "P": "punctuation"}.get(
        category[0], "remaining"
    )


def distance(counts, reference_probs):
    def entropy(probs):
        return -sum(p * math.log2(p) for p in probs if p)

    observed_probs = [n / sum(counts) for n in counts]
    mixture = [(p + q) / 2 for p, q in zip(observed_probs, reference_probs)]
    return math.sqrt(
        entropy(mixture) - (entropy(observed_probs) + entropy(reference_probs)) / 2
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(3)
    clean_rows = [
        (generate_text(rng, 150, lang), lang)
        for lang in COMMON_WORDS
        for _ in range(30)
    ]
    junk_rows = [
        (generate_text(rng, 150).upper().replace(" ", " $$$ "), "en") for _ in range(3)
    ]
    invalid_rows = [
        (None, "en"),
        (generate_text(rng, 150), None),
        (generate_text(rng, 19), "rare"),
    ]
    return fit_language_profiles(
        spark.createDataFrame(clean_rows + junk_rows + invalid_rows, SCHEMA),
        n_common_words=10,
    )


def test_profiles_contain_common_words_per_language_and_ignore_junk(profiles):
    assert sorted(profile.language for profile in profiles.collect()) == ["en", "fr"]
    for profile in profiles.collect():
        assert profile.common_words[:2] == COMMON_WORDS[profile.language][:2]
        assert sum(profile.word_shares) == pytest.approx(1) == sum(profile.class_shares)
        assert profile.class_shares[CLASSES.index("symbols")] == 0


def test_profiles_and_evaluation_scale_to_hundreds_of_languages(spark):
    # Synthetic languages and corrupted text. Each language has one unique common word.
    languages = ["".join(letters) for letters in product("abcdefé", repeat=3)]
    texts = {
        lang: " ".join(f"{lang} w{word}rd," for word in languages[:60])
        for lang in languages
    }
    docs_df = spark.createDataFrame(
        [(text, lang) for lang, text in texts.items()], SCHEMA
    )
    profiles_df = fit_language_profiles(docs_df)
    assert sorted(profile.language for profile in profiles_df.collect()) == languages
    last = languages[-1]
    cases_df = spark.createDataFrame(
        [(texts[last], last), (texts[last].replace(" ", "### "), last)], SCHEMA
    )
    result_df = evaluate_quality(cases_df, profiles_df)
    clean_row, junk_row = result_df.collect()
    assert (
        clean_row.kept
        and clean_row.nearest_language == last
        and not junk_row.kept
        and not junk_row.base_failed
    )
    assert (
        "JsonToStructs" not in result_df._jdf.queryExecution().optimizedPlan().toJSON()
    )
    assert (
        languages[100]
        not in result_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .split("Relation")[0]
    )


@pytest.mark.parametrize("n", [1, 19, 20, 600])
def test_prose_is_profiled_and_junk_is_rejected_regardless_of_document_count(spark, n):
    rng = random.Random(n)
    # Synthetic data: a language of reversed words and deliberately corrupted texts.
    generators = {
        "reversed": lambda: generate_text(rng, 400)[::-1],
        "symbols": lambda: generate_text(rng, 100).replace(" ", "### "),
        "keywords": lambda: " ".join(
            word
            for word in generate_text(rng, 2_000 // n + 300).split()
            if len(word) > 4
        ),
    }
    cases = [(generate_text(rng, 150), "en", True) for _ in range(30)]
    cases += [
        (generate(), lang, lang == "reversed")
        for lang, generate in generators.items()
        for _ in range(n)
    ]
    cases += [
        (generators[kind](), lang, False)
        for kind in ("symbols", "keywords")
        for lang in ("en", None)
    ]
    docs_df = spark.createDataFrame(cases, f"{SCHEMA}, good boolean")
    profiles_df = fit_language_profiles(docs_df)
    assert sorted(profile.language for profile in profiles_df.collect()) == [
        "en",
        "reversed",
    ]
    assert (
        evaluate_quality(docs_df, profiles_df)
        .filter("base_failed OR kept != good")
        .drop("text")
        .collect()
        == []
    )


def test_nearest_language_ties_break_by_declared_language_then_name(spark):
    text = generate_text(random.Random(25), 200)
    docs_df = spark.createDataFrame([(text, lang) for lang in ("b", "a", None)], SCHEMA)
    nearest_df = evaluate_quality(docs_df, fit_language_profiles(docs_df)).select(
        "lang", "nearest_language"
    )
    assert dict(nearest_df.collect()) == {"b": "b", "a": "a", None: "a"}


def test_long_common_words_are_counted_exactly(spark):
    rng = random.Random(23)
    texts = [
        generate_text(rng, 60).replace(" the ", " notwithstanding ") for _ in range(25)
    ]
    docs_df = spark.createDataFrame([(text, "en") for text in texts], SCHEMA)
    (profile,) = fit_language_profiles(docs_df).collect()
    counts = Counter(word for text in texts for word in words(text) if word.isalpha())
    assert (
        profile.common_words
        == sorted(counts, key=lambda word: (-counts[word], word))[:24]
    )
    assert profile.word_shares[0] == counts["notwithstanding"] / (25 * 60)


def test_metrics_match_brute_force_on_edge_case_long_and_repeated_texts(
    spark, profiles
):
    rng = random.Random(4)
    small_vocab_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randint(5, 90)))
        for _ in range(40)
    ]
    passage = generate_text(rng, 15)
    boundary_texts = [f"{passage} {generate_text(rng, n)} {passage}" for n in (69, 70)]
    texts = [
        *EDGE_CASE_TEXTS,
        *small_vocab_texts,
        *boundary_texts,
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\nx \n#<>",
        "x",
        "x",
    ]
    texts.append(f"{passage} {generate_text(rng, 100_000)} {passage}")
    docs_df = add_conflicting_columns(
        spark.createDataFrame([(text, "en") for text in texts], SCHEMA), "kept"
    )
    rows = evaluate_quality(docs_df, profiles).collect()
    profiles_by_lang = {row.language: row for row in profiles.collect()}
    assert [row.text for row in rows] == texts
    for row in rows:
        assert [row[name] for name in BASE_METRIC_COLUMNS] == compute_base_metrics(
            row.text
        )
        assert row.kept in (False, not row.base_failed) and row["row"] == "row"
        if not row.n_words:
            assert (
                row.nearest_language is row.char_distance is row.word_distance is None
            )
            continue
        profile = profiles_by_lang[row.nearest_language]
        class_counts, word_counts = Counter(map(class_of, row.text)), Counter(
            words(row.text)
        )
        common_counts = [word_counts[word] for word in profile.common_words]
        char_distance = distance(
            [class_counts[name] for name in CLASSES], profile.class_shares
        )
        word_distance = distance(
            [*common_counts, row.n_words - sum(common_counts)], profile.word_shares
        )
        assert (row.char_distance, row.word_distance) == pytest.approx(
            (char_distance, word_distance)
        )


def test_divergence_rejects_junk_that_passes_base_rules(spark, profiles):
    rng = random.Random(5)
    # Synthetic, deliberately corrupted text.
    keywords = " ".join(
        word for word in generate_text(rng, 1_500).split() if len(word) > 4
    )
    junk_texts = [
        generate_text(rng, 100).upper(),
        generate_text(rng, 100).replace(" ", "### "),
        keywords,
    ]
    junk_texts.append(" ".join(str(rng.random()) for _ in range(100)))
    cases = [
        (text, lang, False) for text in junk_texts for lang in ("en", None, "rare")
    ]
    cases += [
        (generate_text(rng, n), "en", True)
        for n in (20, 21, 30, 60, 200, 3_000)
        for _ in range(5)
    ]
    cases += [
        (generate_text(rng, 900, "fr"), lang, True) for lang in ("en", None, "rare")
    ]
    result_df = evaluate_quality(
        spark.createDataFrame(cases, f"{SCHEMA}, good boolean"), profiles
    )
    assert result_df.filter("base_failed OR kept != good").collect() == []


def test_empty_input_yields_no_profiles_and_falls_back_to_generic_prose(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    profiles_df = fit_language_profiles(empty_df)
    assert (
        profiles_df.collect() == [] == evaluate_quality(empty_df, profiles_df).collect()
    )
    texts = [
        *(generate_text(random.Random(6), n) for n in (19, 20)),
        generate_text(random.Random(6), 100).upper(),
    ]
    docs_df = spark.createDataFrame([(text, None) for text in texts], SCHEMA)
    assert [row.kept for row in evaluate_quality(docs_df, profiles_df).collect()] == [
        False,
        True,
        False,
    ]


def test_filtering_runs_in_jvm_and_computes_metrics_once(spark, small_dir, profiles):
    filtered_df = evaluate_quality(
        read_table(spark, small_dir, "documents"), profiles
    ).filter("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Python" not in plan
        and " Exchange" not in plan
        and plan.count("map_from_entries") == 1
    )


def test_quality_verdicts_match_labels(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir).filter("n_words >= 20")
    labelled_df = verdicts_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.2
