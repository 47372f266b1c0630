"""Predicates over large lists of literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def is_in_values(col_name: str, values: Iterable) -> Column:
    """Like ``isin``, for thousands of values. Integers and strings reach the JVM in one call."""
    values = list(values)
    if not values or any(type(value) not in (int, str) for value in values):
        return col(col_name).isin(values)
    return expr(f"`{col_name}` IN ({', '.join(map(_to_sql_literal, values))})")


def _to_sql_literal(value: int | str) -> str:
    if isinstance(value, int):
        return str(value)
    # Hex-encode non-alphanumeric strings so they need no escaping under any parser setting.
    return (
        f"'{value}'"
        if value.isalnum()
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )
