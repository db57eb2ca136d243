"""Reject documents whose character or word distributions match no known language.

Each document has two histograms: one of its character classes, and one of a language's most common
words versus all other words. Both are compared with that language's profile using the
Jensen-Shannon distance, which ranges from 0 to 1. Only built-in Spark expressions are used.

Whether a language tag gets a profile depends on the content of its documents, never on their count.
Profiles stay in a DataFrame, and a document is compared with other languages only if it does not
match its tagged language.
"""

import json
import string
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.columns import (
    NOT_SPACE,
    SPACE,
    let,
    null_to_empty,
    pack,
    unpack,
    extract_words,
)
from starcast.operators.joins import lookup_join
from starcast.operators.ordering import top_k_per_group
from starcast.sources.scratch import materialize, materialize_and_measure

# Character classes that are rare in prose. The other classes are whitespace, non-capital letters,
# and all remaining characters.
RARE_CLASSES = {
    "capitals": r"[\p{Lu}\p{Lt}]",
    "digits": r"\p{N}",
    "symbols": r"[#*$%&|<>]",
    "punctuation": r"[\p{P}&&[^#*%&]]",
}
CLASSES = ("spaces", "letters", *RARE_CLASSES, "remaining")
_SPACES_AND_LETTERS = r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"

# Approximate baseline for prose in any space-delimited language: the share of each of CLASSES and
# of the most frequent word. By Zipf's law, the word of rank n has 1/n of the top word's share.
PROSE_CLASS_SHARES = (0.155, 0.785, 0.025, 0.004, 0.0, 0.03, 0.001)
PROSE_TOP_WORD_SHARE = 0.1

# Documents that do not match their tag fall back to languages with at least this share of all words.
MAJOR_LANGUAGE_SHARE = 0.01

_WINDOW_LEVELS = 3
REPEAT_WINDOW = 2**_WINDOW_LEVELS

_SHORT_WORD_BYTES = 5
_N_BUCKETS = 2_048

_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_NEAREST_PROFILE_FIELDS = ("nearest_language", "char_distance", "word_distance")
_PROFILE_FIELDS = {
    "language": "string",
    "class_shares": "array<double>",
    "common_words": "array<string>",
    "word_shares": "array<double>",
}


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality filter.

    Histograms of short texts are noisy, so a document of ``n`` words may have a squared distance of
    up to ``distance ** 2 + noise / n``. The same bound applies to the distance between a language
    profile and the prose baseline.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    char_distance: float = 0.15
    char_noise: float = 3.5
    word_distance: float = 0.3
    word_noise: float = 10.0

    def diverges(
        self, char_distance: Column, word_distance: Column, n_words: Column
    ) -> Column:
        """Return whether either distance exceeds its threshold, adjusted for ``n_words``."""

        def exceeds_threshold(
            distance: Column, threshold: float, noise: float
        ) -> Column:
            return distance**2 > threshold**2 + F.try_divide(F.lit(noise), n_words)

        chars_diverge = exceeds_threshold(
            char_distance, self.char_distance, self.char_noise
        )
        return chars_diverge | exceeds_threshold(
            word_distance, self.word_distance, self.word_noise
        )


def fit_language_profiles(
    docs: DataFrame,
    n_common_words: int = 24,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Fit a profile for each ``lang`` from all its documents with at least ``thresholds.min_words`` words.

    Each row has ``language``, ``n_words``, ``class_shares``, ``common_words`` and ``word_shares`` (the
    share of each common word, followed by that of all other words). Class shares are medians across
    documents, making them robust to outliers. A tag whose character or word frequencies diverge from
    the prose baseline gets no profile, so junk is never validated against itself, whatever its volume.
    One good document is enough to fit a profile. Rows with a null language or text are ignored.
    """
    has_min_words = F.col("text").rlike(
        f"^(?:{SPACE}*+{NOT_SPACE}++){{{max(thresholds.min_words, 1)}}}"
    )
    texts = docs.filter(F.col("lang").isNotNull() & has_min_words).select(
        "lang", "text"
    )

    # Rounded shares have low cardinality, so their exact median needs little memory.
    medians = (F.median(F.rint(F.col("col")[i] * 1e4)) for i in range(len(CLASSES)))
    shares = texts.select(
        "lang", F.explode(F.array(let(_class_counts(F.col("text")), _class_shares)))
    )
    class_medians = shares.groupBy("lang").agg(F.array(*medians).alias("medians"))

    words = texts.select("lang", F.explode(extract_words("text")).alias("word"))
    # Common words tend to be short, so long words are counted in hash buckets. They are recounted
    # individually only for languages where a bucket ranks among the top words.
    has_bucket = F.exists("common_words", lambda word: word.startswith("#"))
    top_words, metrics = materialize_and_measure(
        _find_top_words(
            words, F.octet_length("word") <= _SHORT_WORD_BYTES, n_common_words
        ),
        with_buckets=F.count_if(has_bucket),
    )
    if metrics["with_buckets"]:
        texts_to_recount = lookup_join(
            texts, top_words.filter(has_bucket).select("lang"), "lang", "left_semi"
        )
        words = texts_to_recount.select(
            "lang", F.explode(extract_words("text")).alias("word")
        )
        top_words = top_words.filter(~has_bucket).union(
            _find_top_words(words, F.lit(True), n_common_words)
        )

    median_sum = F.greatest(_array_sum(F.col("medians")), F.lit(1))
    profiles = class_medians.join(top_words, "lang").select(
        F.col("lang").alias("language"),
        "n_words",
        F.transform("medians", lambda median: median / median_sum).alias(
            "class_shares"
        ),
        "common_words",
        _shares_with_remainder(F.col("counts"), F.col("n_words")).alias("word_shares"),
    )
    zipf_shares = F.transform(
        "common_words", lambda _, i: PROSE_TOP_WORD_SHARE / (i + 1)
    )
    char_distance = jensen_shannon_distance(
        F.col("class_shares"), F.lit(list(PROSE_CLASS_SHARES))
    )
    word_distance = jensen_shannon_distance(
        F.col("word_shares"), _shares_with_remainder(zipf_shares, F.lit(1))
    )
    is_prose = ~thresholds.diverges(char_distance, word_distance, F.col("n_words"))
    return materialize(profiles).filter(is_prose)


def evaluate_quality(
    docs: DataFrame,
    profiles: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics computed over each full ``text``, and the pass/fail flag ``kept``.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once.
    - ``base_failed``: the text is too short to evaluate, or repeated 8-grams cover too much of it.
    - ``nearest_language``, ``char_distance``, ``word_distance``: taken from the ``lang`` profile if it
      matches. Otherwise, from whichever of that profile and the major language profiles has the
      smallest sum of distances, with ties broken by ascending language name.
    - ``kept``: the base rules pass and neither distance exceeds its threshold.

    Junk is therefore rejected regardless of its tag, while prose in a major language passes even with
    a wrong or null tag. If there is no candidate profile, characters are compared with the prose
    baseline and the language is null. A null text is treated as empty: it has null distances and fails.
    Duplicate rows are preserved and get the same result, and empty input gives empty output. Texts are
    shuffled only if the profile table is too large for Spark to broadcast.
    """
    profile_lookup = profiles.select(
        F.col("language").alias("lang"), F.struct(*_PROFILE_FIELDS).alias("own")
    )
    joined = lookup_join(
        pack(docs, text=F.col("text"), lang=F.col("lang")), profile_lookup, "lang"
    )
    text = null_to_empty("text")
    major_profiles = _collect_major_profiles(profiles)
    metrics = let(
        extract_words(text),
        lambda words: _compute_metrics(text, words, major_profiles, thresholds),
    )
    # The generator blocks predicate pushdown, so downstream filters do not recompute the metrics.
    with_metrics = joined.select("row", F.inline(F.array(metrics)))

    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < max(thresholds.min_words, 1)) | is_repetitive
    passed = ~base_failed & ~thresholds.diverges(
        F.col("char_distance"), F.col("word_distance"), n_words
    )
    evaluated = with_metrics.withColumns({"base_failed": base_failed, "kept": passed})
    return unpack(
        evaluated, *_COUNT_FIELDS, "base_failed", "kept", *_NEAREST_PROFILE_FIELDS
    )


def jensen_shannon_distance(shares: Column, other_shares: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, other_shares, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.abs(_array_sum(terms)) / 2)


def _find_top_words(words: DataFrame, use_exact_count: Column, k: int) -> DataFrame:
    """Return ``lang, n_words, common_words, counts`` for each language's top ``k`` alphabetic words.

    Words for which ``use_exact_count`` is false are ranked as hash buckets named ``#<number>``. A
    bucket's count is an upper bound on the count of any word in it.
    """
    word = F.when(use_exact_count, F.col("word")).otherwise("#").alias("word")
    bucket = (
        F.when(use_exact_count, -1)
        .otherwise(F.pmod(F.hash("word"), F.lit(_N_BUCKETS)))
        .alias("bucket")
    )
    counts = (
        words.select("lang", word, bucket).groupBy("lang", "word", "bucket").count()
    )
    label = F.when(F.col("bucket") >= 0, F.concat("word", "bucket"))
    label = label.when(F.col("word").rlike(r"^[\p{L}\p{M}]+\z"), F.col("word"))
    counts = counts.withColumn(
        "word", F.explode(F.array_compact(F.array(F.lit(""), label)))
    )
    counts = counts.groupBy("lang", "word").agg(F.sum("count").alias("n"))
    # The empty string is a sentinel for the total word count and always ranks first.
    top_words = top_k_per_group(counts, ["lang"], [F.desc("n"), "word"], k + 1).groupBy(
        "lang"
    )
    return top_words.agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("top")
    ).selectExpr(
        "lang",
        "top[0].n AS n_words",
        f"slice(top.word, 2, {k}) AS common_words",
        f"slice(top.n, 2, {k}) AS counts",
    )


def _collect_major_profiles(profiles: DataFrame) -> list[dict]:
    """Collect profiles with at least ``MAJOR_LANGUAGE_SHARE`` of all words, which bounds the result size."""
    min_words = MAJOR_LANGUAGE_SHARE * (profiles.agg(F.sum("n_words")).first()[0] or 0)
    major_profiles = profiles.filter(F.col("n_words") >= min_words).select(
        *_PROFILE_FIELDS
    )
    return [row.asDict() for row in major_profiles.collect()]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _shares_with_remainder(counts: Column, total: Column) -> Column:
    """Return each count as a share of ``total``, followed by the remaining share."""
    all_counts = F.array_append(
        counts.cast("array<double>"), total - _array_sum(counts)
    )
    return F.transform(all_counts, lambda count: count / total)


def _compute_metrics(
    text: Column,
    words: Column,
    major_profiles: list[dict],
    thresholds: QualityThresholds,
) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))

    def build_metrics(class_counts: Column) -> Column:
        counts = (
            F.size(words),
            class_counts["total"] - class_counts["spaces"],
            class_counts["symbols"],
            let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
            _count_repeated_words(words),
        )
        counts = [
            count.cast("long").alias(name) for name, count in zip(_COUNT_FIELDS, counts)
        ]
        nearest = F.when(
            F.size(words) > 0,
            _find_nearest_profile(
                _class_shares(class_counts), words, major_profiles, thresholds
            ),
        )
        return let(
            nearest,
            lambda nearest: F.struct(
                *counts,
                *(nearest[name].alias(name) for name in _NEAREST_PROFILE_FIELDS),
            ),
        )

    return let(_class_counts(text), build_metrics)


def _class_counts(text: Column) -> Column:
    """Return a struct with the character count for each of ``CLASSES`` and the ``total``.

    Spaces and lowercase ASCII letters make up most text, so they are stripped with a cheap pattern
    before the slower Unicode classes are matched against the rest.
    """

    def count_matching(stripped: Column, pattern: str) -> Column:
        return F.length(stripped) - F.length(
            F.regexp_replace(stripped, f"{pattern}+", "")
        )

    def build_counts(
        total: Column, n_spaces: Column, stripped: Column, rare_chars: Column
    ) -> Column:
        counts = {
            "total": total,
            "n_rare": F.length(rare_chars),
            "spaces": n_spaces + count_matching(stripped, SPACE),
        }
        counts |= {
            name: count_matching(rare_chars, pattern)
            for name, pattern in RARE_CLASSES.items()
        }
        return F.struct(*(count.alias(name) for name, count in counts.items()))

    def count_classes(stripped: Column) -> Column:
        n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        rare_chars = F.regexp_replace(stripped, _SPACES_AND_LETTERS, "")
        return let(
            rare_chars,
            lambda rare_chars: build_counts(
                F.length(text), n_spaces, stripped, rare_chars
            ),
        )

    def add_derived_counts(counts: Column) -> Column:
        letters = counts["total"] - counts["spaces"] - counts["n_rare"]
        remaining = counts["n_rare"] - reduce(
            add, (counts[name] for name in RARE_CLASSES)
        )
        return counts.withField("letters", letters).withField("remaining", remaining)

    return let(
        let(F.regexp_replace(text, f"[ {string.ascii_lowercase}]+", ""), count_classes),
        add_derived_counts,
    )


def _class_shares(counts: Column) -> Column:
    return F.array(
        *(counts[name] / F.greatest(counts["total"], F.lit(1)) for name in CLASSES)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram of ``REPEAT_WINDOW`` words, comparing n-grams by hash."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                F.get(ngrams, i + offset)["hash"] for offset in (-1, 1)
            )
            return ngram["hash"].eqNullSafe(prev_hash) | ngram["hash"].eqNullSafe(
                next_hash
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda total, gap: total + F.least(gap, F.lit(REPEAT_WINDOW)),
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
        has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_repeats,
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    def hash_adjacent_spans(spans: Column, span: int) -> Column:
        return F.zip_with(
            spans,
            F.slice(spans, span + 1, F.size(spans)),
            lambda a, b: F.xxhash64(a, b),
        )

    # Build each n-gram's hash from the hashes of its halves to avoid hashing every word eight times.
    hashes = words
    for level in range(_WINDOW_LEVELS):
        hashes = let(hashes, partial(hash_adjacent_spans, span=2**level))
    hashes = F.slice(hashes, 1, F.size(words) - (REPEAT_WINDOW - 1))
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(hashes, count_from_hashes)
    ).otherwise(0)


def _find_nearest_profile(
    class_shares: Column,
    words: Column,
    major_profiles: list[dict],
    thresholds: QualityThresholds,
) -> Column:
    """Return a ``_NEAREST_PROFILE_FIELDS`` struct for the row's ``own`` profile or one of ``major_profiles``."""
    # A single JSON literal, parsed at planning time, keeps the expression tree small.
    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in _PROFILE_FIELDS.items()
    )
    fallbacks = F.from_json(
        F.lit(json.dumps(major_profiles)), f"array<struct<{fields}>>"
    )
    vocabulary = sorted(
        {word for profile in major_profiles for word in profile["common_words"]}
    )
    own_profile = F.col("own")

    def count_common_words(extra_words: Column) -> Column:
        common_words = F.filter(
            words,
            lambda word: word.isin(vocabulary) | F.array_contains(extra_words, word),
        )
        return let(F.sort_array(common_words), _value_counts)

    def find_best_match(word_counts: Column) -> Column:
        def apply_fallback(match: Column) -> Column:
            is_match = ~thresholds.diverges(
                match.found.char_distance, match.found.word_distance, F.size(words)
            )
            candidates = F.transform(
                fallbacks,
                lambda profile: _compare_to_profile(
                    class_shares, words, word_counts, profile
                ),
            )
            return F.when(is_match, match).otherwise(
                F.least(match, F.array_min(candidates))
            )

        return let(
            F.when(
                own_profile.isNotNull(),
                _compare_to_profile(class_shares, words, word_counts, own_profile),
            ),
            apply_fallback,
        )

    # Vocabulary lookups use a single hash set; only the profile words missing from it are scanned linearly.
    extra_words = F.filter(
        own_profile["common_words"], lambda word: ~word.isin(vocabulary)
    )
    nearest = let(let(extra_words, count_common_words), find_best_match)
    baseline_distance = jensen_shannon_distance(
        class_shares, F.lit(list(PROSE_CLASS_SHARES))
    )
    return F.coalesce(
        nearest,
        _build_match_struct(F.lit(None).cast("string"), baseline_distance, F.lit(0.0)),
    )["found"]


def _compare_to_profile(
    class_shares: Column, words: Column, word_counts: Column, profile: Column
) -> Column:
    counts = F.transform(
        profile["common_words"], lambda word: F.coalesce(word_counts[word], F.lit(0))
    )
    word_shares = let(
        counts, lambda counts: _shares_with_remainder(counts, F.size(words))
    )
    return _build_match_struct(
        profile["language"],
        jensen_shannon_distance(class_shares, profile["class_shares"]),
        jensen_shannon_distance(word_shares, profile["word_shares"]),
    )


def _build_match_struct(*values: Column) -> Column:
    """Build a struct of the sort key ``sum`` (total distance) and ``found`` (``_NEAREST_PROFILE_FIELDS``)."""

    def add_sort_key(match: Column) -> Column:
        return F.struct(
            (match.char_distance + match.word_distance).alias("sum"),
            match.alias("found"),
        )

    return let(
        F.struct(
            *(value.alias(name) for name, value in zip(_NEAREST_PROFILE_FIELDS, values))
        ),
        add_sort_key,
    )


def _value_counts(values: Column) -> Column:
    """Return a map from each distinct value to its count. ``values`` must be sorted."""

    def build_entries(run_ends: Column) -> Column:
        return F.transform(
            run_ends,
            lambda end, i: F.struct(
                values[end], end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
            ),
        )

    run_ends = F.transform(
        values, lambda value, i: F.when(~value.eqNullSafe(F.get(values, i + 1)), i)
    )
    return F.map_from_entries(let(F.array_compact(run_ends), build_entries))
