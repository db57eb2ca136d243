"""Read the Parquet tables of a text corpus, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.joins import task_count
from starcast.sources.filesystem import resolve_hadoop_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

ROW_GROUP_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. It has the columns in ``SCHEMAS``, possibly with wider types or extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. A single small file is repartitioned, as its only row group would go to one task."""
    docs = read_table(spark, data_dir, "documents")
    fs, path = resolve_hadoop_path(spark, f"{data_dir}/documents.parquet")
    if (
        fs.isFile(path)
        and (size_bytes := fs.getFileStatus(path).getLen()) <= ROW_GROUP_BYTES
    ):
        return docs.repartition(task_count(spark, size_bytes, ROW_GROUP_BYTES))
    return docs
