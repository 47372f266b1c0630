"""Derived sales columns and common aggregate expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    substring_index,
    try_divide,
    when,
)


def model_category() -> Column:
    """Return the model_id prefix before the first hyphen, or the whole id if it has none."""
    return substring_index("model_id", "-", 1)


def rev_per_unit() -> Column:
    """Return revenue per unit; null if either input is null or units_sold is zero."""
    return try_divide("revenue", "units_sold")


def is_purchase() -> Column:
    """Return whether revenue and units are positive, which excludes returns and missing amounts."""
    return (col("revenue") > 0) & (col("units_sold") > 0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions)


def any_null(*col_names: str) -> Column:
    """Return whether any of the columns is null."""
    return any_of(isnull(col_name) for col_name in col_names)


def sums(*col_names: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(col_name).alias(col_name) for col_name in col_names]


def sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 instead of null."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def row_count(alias: str = "row_count") -> Column:
    """Count the rows in the group."""
    return count("*").alias(alias)
