"""Write ratings and predictions to CSV directories so that all IDs round-trip unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV headers for prediction files and for train and test rating files.
PREDICTION_HEADER = ("User ID", "Business ID", "Stars")
RATING_HEADER = ("user_id", "business_id", "stars")

# Spark's defaults would escape quotes with a backslash and trim whitespace around IDs.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def sort_predictions(predictions: DataFrame) -> DataFrame:
    """Sort by user ID, then item ID, in UTF-8 byte order, so ``u10`` comes before ``u2``.

    If present, ``seq`` breaks ties, which lets a heavily duplicated pair span several partitions.
    """
    return predictions.orderBy(_get_sort_keys(predictions))


def write_predictions(
    predictions: DataFrame, path: str, single_file: bool = False
) -> None:
    """Write unrounded predictions to a new directory, globally sorted across part files in name order.

    ``single_file`` writes all rows in one task, so use it only for small outputs.
    """
    if single_file:
        sorted_df = predictions.repartition(1).sortWithinPartitions(
            _get_sort_keys(predictions)
        )
    else:
        sorted_df = sort_predictions(predictions)
    output_df = sorted_df.select("user_id", "item_id", "prediction").toDF(
        *PREDICTION_HEADER
    )
    output_df.write.options(**_CSV_OPTIONS).csv(path)


def write_ratings(ratings: DataFrame, path: str) -> None:
    """Write ``user_id, item_id, stars`` to a new directory that the rating jobs can read as input."""
    output_df = ratings.select("user_id", "item_id", "stars").toDF(*RATING_HEADER)
    output_df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv_output(spark: SparkSession, path: str, value_col: str) -> DataFrame:
    """Read a directory written by this module as ``user_id, item_id, <value_col>, file, place``.

    ``place`` increases monotonically within each file.
    """
    reader = spark.read.schema(f"user_id string, item_id string, {value_col} double")
    return (
        reader.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_name").alias("file"),
            F.monotonically_increasing_id().alias("place"),
        )
    )


def _get_sort_keys(predictions: DataFrame) -> list[str]:
    return [
        name for name in ("user_id", "item_id", "seq") if name in predictions.columns
    ]
