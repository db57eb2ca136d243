"""Column expressions and row helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
# In Java regexes, \s matches exactly these six characters and is faster than an explicit character class.
SPACE, NOT_SPACE = r"\s", r"\S"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.array_remove(F.split(null_to_empty(text), f"{SPACE}+"), "")


def word_count(text: Column | str) -> Column:
    """Count the words returned by :func:`extract_words`, as a bigint."""
    return F.size(extract_words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_cols``."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unpack(packed: DataFrame, *output_cols: str) -> DataFrame:
    """Restore the columns nested by :func:`pack`, adding or overwriting ``output_cols``."""
    names = packed.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    return packed.select(
        *(columns | {name: F.col(name) for name in output_cols}).values()
    )
