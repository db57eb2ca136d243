"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix sources and tokenize.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is the output of the previous stage.
All but the last stage preserve their input columns and update ``n_chars`` when the text changes.
Every stage accepts nulls, duplicate rows, extra columns and an empty DataFrame.
Texts are read in full regardless of length. Stages that run Python set the session's Arrow batch
size to ``ARROW_BATCH_BYTES``, and :func:`run` restores the original setting on exit.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.byte_bpe import BytePairVocabulary, decode, encode
from starcast.llm.columns import let, null_to_empty, pack, unpack, word_count
from starcast.llm.jaccard_join import drop_near_duplicates
from starcast.llm.line_dedup import deduplicate_lines
from starcast.llm.mixing import mix_sources, explode_epochs
from starcast.llm.quality import (
    QualityThresholds,
    fit_language_profiles,
    evaluate_quality,
)
from starcast.llm.queries import BYTE_BPE_FILE, MIX_CONFIG, tokenizer_file
from starcast.llm.tables import read_documents
from starcast.sources.scratch import drop_materialized, materialize

# With Spark's default, each task would hold several off-heap copies of 10,000 texts.
ARROW_BATCH_BYTES = 8 * 2**20
# A document that loses at least this fraction of its words to line deduplication is a near duplicate.
NEAR_DUPLICATE_THRESHOLD = 0.8

_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Does not deduplicate."""
    evaluated_df = evaluate_quality(
        _isolate_columns(docs, "lang"), fit_language_profiles(docs)
    )
    return unpack(evaluated_df.filter("kept"), "text")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents with too little left.

    A document is dropped if it loses at least ``NEAR_DUPLICATE_THRESHOLD`` of its words, or if the
    deletions take it below the quality rules' minimum word count. Unchanged texts are kept, even null
    or empty ones, as are all duplicates of a retained row.
    """
    _limit_arrow_batch_size(spark)
    deduped_df = deduplicate_lines(
        _isolate_columns(docs, "doc_id").withColumn("n_words", word_count("text"))
    )
    before = F.col("n_words")
    min_words = QualityThresholds.min_words

    def should_drop(after: Column) -> Column:
        return (before - after >= NEAR_DUPLICATE_THRESHOLD * before) | (
            (before >= min_words) & (after < min_words)
        )

    should_keep = (F.col("n_deleted_lines") == 0) | ~let(
        word_count("text"), should_drop
    )
    return _unpack_edited_text(deduped_df.filter(should_keep))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Rows with no words or no id are kept."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, preserving document ids.

    The copy that crosses a source's word budget is truncated to fit. Texts with no words are dropped.
    """
    return _unpack_edited_text(
        explode_epochs(
            mix_sources(_isolate_columns(docs, "doc_id", "source"), **MIX_CONFIG)
        )
    )


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it decodes to the original. Null text is treated as empty."""
    _limit_arrow_batch_size(spark)
    vocabulary = BytePairVocabulary.load(tokenizer_file(BYTE_BPE_FILE))
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == null_to_empty("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``STAGES`` on the corpus, materializing each stage's output as Parquet."""
    docs = read_documents(spark, data_dir)
    original_batch_bytes = spark.conf.get(_ARROW_BATCH_CONF_KEY)
    try:
        for _, stage in STAGES:
            previous_docs, docs = docs, materialize(stage(spark, docs, data_dir))
            drop_materialized(previous_docs)
    finally:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, original_batch_bytes)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    spark.conf.set(_ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)


def _isolate_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``text`` and ``columns``, packing the rest into a struct so operators cannot overwrite them."""
    packed_df = pack(docs, **{name: F.col(name) for name in ("text", *columns)})
    return packed_df.withColumn("row", F.col("row").withField("text", F.lit("")))


def _unpack_edited_text(edited_df: DataFrame) -> DataFrame:
    return unpack(
        edited_df.withColumn("n_chars", F.length("text").cast("long")),
        "text",
        "n_chars",
    )
