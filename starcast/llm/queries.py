"""Queries that run each operator with its production settings on the full tables in a corpus directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.byte_bpe import BytePairVocabulary, decode, encode
from starcast.llm.columns import word_count, extract_words
from starcast.llm.embedding_dedup import deduplicate_embeddings
from starcast.llm.jaccard_join import jaccard_components
from starcast.llm.line_dedup import deduplicate_lines
from starcast.llm.mixing import mix_sources, round_robin_weights
from starcast.llm.packing import split_into_pieces, load_encoder, pack_pieces
from starcast.llm.periodic_runs import collapse_periodic_runs
from starcast.llm.prefix_trie import NODE_KEY, build_prefix_trie, end_digests
from starcast.llm.quality import fit_language_profiles, evaluate_quality
from starcast.llm.tables import read_documents, read_table
from starcast.llm.token_counts import UnigramVocabulary, count_tokens
from starcast.llm.toxicity import fit_classifier_chain, score_toxicity
from starcast.llm.url_templates import (
    Rule,
    classify_urls,
    learn_templates,
    extract_path,
)
from starcast.operators.joins import lookup_join
from starcast.sources.scratch import materialize

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
MIX_CONFIG = {"weights": round_robin_weights((5, 2, 1)), "share": 1.5, "max_epochs": 2}
BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
PACKING_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its learned path template.

    The last number in a page's URL path is its document ID. A page counts as bad if that document is
    labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels")
    labels = labels.groupBy("doc_id").agg(
        F.expr("any(quality = 0 OR toxic = 1) AS bad")
    )
    doc_id = F.reverse(
        F.regexp_extract(F.reverse(extract_path("url")), "[0-9]+", 0)
    ).try_cast("long")
    templates = learn_templates(
        lookup_join(pages.withColumn("doc_id", doc_id), labels, "doc_id"), F.col("bad")
    )
    return classify_urls(pages, templates, URL_RULES).drop("url")


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return the token count and digests of the IDs and decoded text."""
    vocabulary = BytePairVocabulary.load(tokenizer_file(BYTE_BPE_FILE, tokenizer_dir))
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label at cosine similarity >= 0.93 and keep one per group."""
    embeddings = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    return deduplicate_embeddings(embeddings, min_cosine=0.93).drop(
        "embedding", "label"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and log probability under a 32,000-piece unigram model."""
    vocabulary = UnigramVocabulary.load(tokenizer_file(PIECES_FILE, tokenizer_dir))
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return count_tokens(docs, vocabulary).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against language profiles fitted on the corpus, and flag those that pass."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return evaluate_quality(docs, fit_language_profiles(docs)).drop("text", "lang")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents using a classifier chain over two labels: junk, then toxic."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS junk", "toxic"
    )
    scored = score_toxicity(docs, fit_classifier_chain(docs, labels, ["junk", "toxic"]))
    is_toxic = F.expr("toxic_probability >= 0.5 AS toxic")
    return scored.select("doc_id", is_toxic, "toxic_probability", "junk_probability")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix of 150% of the corpus, per ``MIX_CONFIG``."""
    docs = read_documents(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = mix_sources(sizes, **MIX_CONFIG, size="size")
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard_components(read_documents(spark, data_dir))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen runs of lines removed."""
    return deduplicate_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences; return each piece's position and token ID checksum."""
    encoder = load_encoder(tokenizer_file(PACKING_FILE, tokenizer_dir))
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    pieces = split_into_pieces(docs, encoder, END_OF_DOCUMENT)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def prefix_trie_report(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with a digest of the IDs of the conversations that end there."""
    trie = build_prefix_trie(turns, conv_ids)
    nodes = trie.nodes.join(end_digests(trie.ends), NODE_KEY, "left")
    return nodes.withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of all runs and of the retained words.

    Ties for the longest run go to the earliest. If there are no runs, the four longest-run columns are null.
    """
    longest_run_sql = "array_min(transform(runs, run -> struct(-run.length, run.start, run.period, run))).run"
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    collapsed = collapse_periodic_runs(docs.select("doc_id", "text")).withColumn(
        "longest", F.expr(longest_run_sql)
    )
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period AS exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.array_join(extract_words("collapsed"), " "), 256).alias(
            "collapsed_sha256"
        ),
    )
