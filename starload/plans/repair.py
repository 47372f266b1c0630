"""Repair a star schema whose dimension members have multiple surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, struct, when

from starload.functions.sales import any_of
from starload.operators.lookup import lookup_join, lookup_join_all
from starload.operators.parallel import parallel_map
from starload.operators.scratch import materialize
from starload.operators.star import Dimensions, get_min_key_per_id
from starload.schemas import MEASURES_SCHEMA, Dimension
from starload.tables.lake import Lake
from starload.tables.table import KEPT, NEW


def repair_star(lake: Lake) -> DataFrame:
    """Keep the lowest surrogate key per id and return the fact table with a ``repointed`` flag.

    The fact table is rewritten first, while the dimensions still map duplicate keys to their ids.
    It is valid against both the old and the repaired dimensions, so readers never see broken
    references, and a restart only needs to deduplicate the remaining dimensions.
    """
    versions = {dim.name: table.commits for dim, table in lake.dimensions.items()}
    checkpoint = lake.fact.notes.get("repair", {})
    is_resumed = checkpoint.get("fact") == lake.fact.commits and any(
        checkpoint[name] == version for name, version in versions.items()
    )
    if not is_resumed:
        repaired = remap_fact_keys(lake.fact.read(), lake.dimension_rows())
        row_kind = when(col("_repointed"), NEW).otherwise(KEPT)
        staged = lake.fact.stage(
            repaired.withColumnRenamed("repointed", "_repointed"), kind=row_kind
        )
        lake.fact.replace(staged, repair=versions | {"fact": lake.fact.commits + 1})

    def deduplicate_dimension(dimension: Dimension) -> None:
        table = lake.dimensions[dimension]
        # Clearing silver_version makes the next load refresh member names from all of silver.
        table.replace(deduplicate_members(table.read(), dimension), silver_version=None)

    parallel_map(lake.spark, lake.dimensions, deduplicate_dimension)
    return lake.fact.read_with_flag("repointed")


def deduplicate_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the row with the lowest surrogate key for each non-null id."""
    valid_members = members.filter(isnotnull(dimension.id))
    min_key_row = F.min(struct(*dimension.schema.names)).alias("lowest")
    return valid_members.groupBy(dimension.id).agg(min_key_row).select("lowest.*")


def remap_fact_keys(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Remap each foreign key to the lowest surrogate key for its id, or null if it has no id."""

    def build_key_mapping(dimension: Dimension) -> DataFrame:
        members = dimensions[dimension].select(dimension.key, dimension.id)
        min_keys = get_min_key_per_id(members, dimension).withColumnRenamed(
            dimension.key, dimension.name
        )
        return materialize(
            lookup_join(members, min_keys, [dimension.id], "inner").drop(dimension.id)
        )

    mappings = parallel_map(fact.sparkSession, dimensions, build_key_mapping)
    lookups = [
        (mapping, [dim.key]) for dim, mapping in zip(dimensions, mappings, strict=True)
    ]
    return lookup_join_all(fact, lookups).select(
        *MEASURES_SCHEMA.names,
        *(col(dimension.name).alias(dimension.key) for dimension in dimensions),
        any_of(~equal_null(dim.key, dim.name) for dim in dimensions).alias("repointed"),
    )
