"""Column expressions for parsing and validating raw CSV lines.

Spark's CSV reader silently drops blank lines and repeated headers, and cannot distinguish a short
row from an empty field. Parsing raw lines ensures that every line is accounted for.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.numbers import is_finite

MIN_STARS = 1.0
MAX_STARS = 5.0

ACCEPTED_STATUSES = ("ok", "out_of_range")
MALFORMED_STATUSES = ("short_row", "empty_id", "bad_stars")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'((?:"{_INSIDE_QUOTES}"?+)?+[^,]*+)'
_THREE_FIELDS = rf"^{_FIELD},{_FIELD},{_FIELD}"
_QUOTED_FIELD = rf'(?s)^"({_INSIDE_QUOTES})"?+(.*)'
_DECIMAL = r"^ *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_leading_fields(line: Column) -> Column:
    """Return an array starting with the line's first three fields, or a shorter array if it has fewer.

    Inside double quotes, commas are literal and a doubled quote is an escaped quote. An unclosed quote
    extends to the end of the line. Lines without quotes, the common case, use a plain split.
    """
    unquoted_fields = F.array(
        *(_unquote(F.regexp_extract(line, _THREE_FIELDS, n)) for n in (1, 2, 3))
    )
    return (
        F.when(~line.contains('"'), F.split(line, ",", 4))
        .when(line.rlike(_THREE_FIELDS), unquoted_fields)
        .otherwise(F.array())
    )


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (F.regexp_extract(field, _QUOTED_FIELD, n) for n in (1, 2))
    text = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), text).otherwise(field)


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite number in decimal notation, returning null if it is invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``4d`` and hexadecimal.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & is_finite(number), number)


def line_status(line: Column, fields: Column, stars: Column) -> Column:
    """Return the status of the first validation check that a data line fails, or ``ok``."""
    return (
        F.when(F.trim(line) == "", "blank")
        .when(F.size(fields) < 3, "short_row")
        .when((F.get(fields, 0) == "") | (F.get(fields, 1) == ""), "empty_id")
        .when(stars.isNull(), "bad_stars")
        .when(~stars.between(MIN_STARS, MAX_STARS), "out_of_range")
        .otherwise("ok")
    )
