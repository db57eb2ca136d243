"""Small corpora for testing the text operators. All text is synthetic."""

import random
import re
from collections import Counter

from starcast.llm.tables import SCHEMAS

COMMON_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "fr": "de la le et les des en un du une".split(),
}
SYLLABLES = "ka lo mi ne ru sa ti vo ber dan fel gor".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\x0b\x0c ",
    "x",
    "it's  two\u00a0spaces \x1c\x85 and\r\na tab\t",
    "naïve ÉCOLE straße 東京都 😀👍🏽 e\u0301 \x00",
    "<|endoftext|> 1234567890 !!!???",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words, lang="en"):
    """Generate sentences that mix synthetic words with the language's stopwords."""
    stopwords = COMMON_WORDS[lang]

    def generate_word():
        if rng.random() < 0.35:
            return rng.choices(
                stopwords, [1 / rank for rank in range(1, len(stopwords) + 1)]
            )[0]
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    tokens = [generate_word() for _ in range(n_words)]
    return " ".join(
        " ".join(tokens[n : n + 12]).capitalize() + "." for n in range(0, n_words, 12)
    )


def make_documents_df(spark, texts, ids=None, sources=("web",)):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, "en", sources[n % len(sources)], text and len(text) or 0)
        for n, (doc_id, text) in enumerate(zip(ids, texts))
    ]
    return spark.createDataFrame(rows, SCHEMAS["documents"])


def add_conflicting_columns(df, *names):
    """Add string columns that collide with the operators' internal column names. Each holds its own name."""
    names = ("row", "size", "count", "key", "col", "pos", "group", "a.b", *names)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in dict.fromkeys(names))
    )


def find_component_ids(ids, edges):
    """Return the minimum id in each element's connected component; ``edges`` are pairs of indices into ``ids``."""
    labels, changed = list(ids), True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
