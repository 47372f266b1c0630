"""Whitespace and case normalization for manually entered text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, nullif, translate, when

TRIM_CHARS = " \t\r\n\N{NO-BREAK SPACE}"


def trim_to_null(col_name: str) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    text = col(col_name)
    trim_chars = lit(TRIM_CHARS)
    # Trimming by a set of characters is slow, and few values need it.
    needs_trim = trim_chars.contains(text.substr(1, 1)) | trim_chars.contains(
        text.substr(-1, 1)
    )
    return when(needs_trim, nullif(btrim(text, trim_chars), lit(""))).otherwise(text)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)
