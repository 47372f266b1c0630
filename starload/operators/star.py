"""Map between the natural keys of sales and the surrogate keys of the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from starload.operators.lookup import lookup_join_all
from starload.operators.sizes import get_input_bytes
from starload.schemas import Dimension

Dimensions = Mapping[Dimension, DataFrame]


def get_min_key_per_id(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the smallest surrogate key per natural key, so duplicates cannot fan out sales."""
    non_null_df = dim_df.filter(isnotnull(dimension.id))
    return non_null_df.groupBy(dimension.id).agg(
        F.min(dimension.key).alias(dimension.key)
    )


def lookup_surrogate_keys(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Replace natural keys with surrogate keys (null if null or unmatched), keeping all rows."""
    lookups = [
        (get_min_key_per_id(dim_df, dim), [dim.id])
        for dim, dim_df in _sort_dimensions_by_size(dimensions)
    ]
    return lookup_join_all(sales, lookups).drop(*(dim.id for dim in dimensions))


def lookup_natural_keys(
    fact: DataFrame, dimensions: Dimensions, attributes: bool = False
) -> DataFrame:
    """Add each dimension's natural key and optional attribute; null for a null or unmatched key."""
    lookups = [
        (
            dim_df.select(dim.schema.names if attributes else [dim.key, dim.id]),
            [dim.key],
        )
        for dim, dim_df in reversed(_sort_dimensions_by_size(dimensions))
    ]
    return lookup_join_all(fact, lookups)


def _sort_dimensions_by_size(
    dimensions: Dimensions,
) -> list[tuple[Dimension, DataFrame]]:
    """Sort dimensions by input size, smallest first.

    Only large dimensions need a shuffle, which should carry the other dimensions' surrogate keys
    rather than their natural keys.
    """
    return sorted(dimensions.items(), key=lambda entry: get_input_bytes(entry[1]))
