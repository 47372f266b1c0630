"""Strict CSV parsing.

Spark's CSV reader silently repairs stray quotes and applies one header to all files. Each delivered
file has its own header and malformed lines must be rejected, so lines are parsed here instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_UNQUOTED_FIELD = r'[^",]*+'
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_RECORD_PATTERN = rf'\A(?:,(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD}))++\z'
_FIELD_PATTERN = rf',"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})'
_NUMBER_PATTERN = r"\A *+([+-]?[0-9]++)(?:\.[0-9]++)? *+\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip their enclosing quotes.

    Returns null unless every field is quote-free or fully quoted. Embedded quotes stay escaped,
    so the cost of ``field_text`` is only incurred where needed.
    """
    prefixed_line = concat(lit(","), line)
    return when(~line.contains('"'), split(line, ",")).when(
        prefixed_line.rlike(_RECORD_PATTERN),
        regexp_extract_all(prefixed_line, lit(_FIELD_PATTERN), 1),
    )


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field; null if the field is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def parse_integer(
    field: Column, data_type: DataType, allow_commas: bool = False
) -> Column:
    """Parse a plain decimal, truncating its fraction; null if invalid or out of range."""
    number_text = replace(field, lit(",")) if allow_commas else field
    return regexp_extract(number_text, _NUMBER_PATTERN, 1).try_cast(data_type)
