"""Delete runs of lines that already occurred earlier in the corpus.

Each document is encoded as a sequence of line ids. A unique line cannot be part of a duplicate run,
so only the spans between unique lines go into the suffix array. Its LCP intervals give the longest
run starting at each line that also occurs earlier. Texts are shuffled once, for the final rewrite.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.arrays import batch_udf
from starcast.llm.columns import WHITESPACE, pack, unpack
from starcast.llm.suffix_array import longest_earlier_matches
from starcast.operators.joins import lookup_join
from starcast.sources.scratch import drop_materialized, materialize

_MAX_ID = 2**63 - 1


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and add ``n_deleted_lines``.

    A run of one or more consecutive lines is deleted if the same run starts earlier in any document,
    ordered by ``doc_id`` and then by line. Only the first occurrence of each line is therefore kept.
    Lines are split on ``\\n``, trimmed of surrounding whitespace and compared by 64-bit hash.
    Blank lines do not break a run and are deleted only when inside one.

    Null or empty text is unchanged, and a later duplicate of a whole document becomes empty. Null ids
    sort last; different texts with the same id are ordered by hash. Rows with the same id and text
    are treated as one document and get the same result. Empty input returns an empty DataFrame.
    """
    keyed = pack(
        docs,
        doc_id=F.coalesce("doc_id", F.lit(_MAX_ID)),
        version=F.xxhash64("text"),
        text=F.col("text"),
    )
    matches = longest_earlier_matches(_find_repeated_spans(keyed)).filter("length > 0")
    runs = matches.groupBy("place.doc_id", "place.version").agg(
        F.expr("sort_array(collect_list(array(place.start + offset, length))) AS runs")
    )
    joined = keyed.join(materialize(runs), ["doc_id", "version"], "left")

    delete_udf = batch_udf(_delete_runs, "text string, n_deleted long")
    text_to_edit = F.when(F.isnotnull("runs"), F.col("text").cast("binary"))
    edited = joined.withColumn(
        "edit", delete_udf(F.struct(text_to_edit.alias("text"), "runs"))
    )
    edited = edited.withColumns(
        {
            "text": F.coalesce("edit.text", "text"),
            "n_deleted_lines": F.col("edit.n_deleted"),
        }
    )
    return unpack(edited, "text", "n_deleted_lines")


def _find_repeated_spans(keyed: DataFrame) -> DataFrame:
    """Return ``place, symbols`` for each maximal span of lines that all occur more than once."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    line_ids = F.transform(F.array_remove(trimmed, ""), lambda line: F.xxhash64(line))
    lines = materialize(
        keyed.select(
            "doc_id", "version", F.posexplode(line_ids).alias("line", "line_id")
        )
    )
    repeated = lookup_join(
        lines,
        lines.groupBy("line_id").count().filter("count > 1"),
        "line_id",
        "left_semi",
    )

    line_rank = F.dense_rank().over(
        Window.partitionBy("doc_id", "version").orderBy("line")
    )
    spans = repeated.withColumn("gap", F.col("line") - line_rank).groupBy(
        "doc_id", "version", "gap"
    )
    spans = spans.agg(
        F.sort_array(F.collect_set(F.struct("line", "line_id"))).alias("lines")
    )
    spans = materialize(
        spans.selectExpr(
            "struct(doc_id, version, lines[0].line AS start) AS place",
            "lines.line_id AS symbols",
        )
    )
    drop_materialized(lines)
    return spans


def _delete_runs(docs: pa.Array) -> pa.Array:
    texts, runs = (column.to_pylist() for column in docs.flatten())
    texts, counts = zip(
        *(
            _delete_runs_from_text(text, text_runs)
            for text, text_runs in zip(texts, runs)
        )
    )
    columns = [
        pa.array(texts, pa.binary()).view(pa.string()),
        pa.array(counts, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_deleted"])


def _delete_runs_from_text(
    text: bytes | None, runs: list[list[int]]
) -> tuple[bytes | None, int]:
    """Return the new text and deleted line count. ``runs`` are sorted ``[start, length]`` in non-blank lines."""
    if text is None:
        return None, 0
    lines = text.split(b"\n")
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
    output_lines, cursor = [], 0
    for start, length in runs:
        output_lines += lines[cursor : nonblank_indices[start]]
        cursor = max(cursor, nonblank_indices[start + length - 1] + 1)
    output_lines += lines[cursor:]
    return b"\n".join(output_lines), len(lines) - len(output_lines)
