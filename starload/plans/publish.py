"""Publish the star schema as catalog tables or as a single denormalized table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starload import files
from starload.checks import require_equal
from starload.functions.sales import row_count, sum_or_zero
from starload.operators.frames import union_all
from starload.operators.parallel import parallel_map, run_in_parallel
from starload.operators.star import Dimensions, lookup_natural_keys
from starload.schemas import (
    ATTRIBUTES,
    GRAIN_IDS,
    LONG,
    MEASURES_SCHEMA,
    STRING,
    schema,
)
from starload.tables.catalog import format_path_identifier
from starload.tables.lake import Lake
from starload.tables.table import Table

FLAT_SALES_SCHEMA = schema(
    schema(**dict.fromkeys(GRAIN_IDS + ATTRIBUTES, STRING)), MEASURES_SCHEMA
)
TABLE_METRICS_SCHEMA = schema(
    table_name=STRING,
    rows_by_name=LONG,
    rows_by_path=LONG,
    revenue_by_name=LONG,
    revenue_by_path=LONG,
)


def publish_star(lake: Lake, fact: DataFrame, dimensions: Dimensions) -> None:
    """Write the fact and dimensions unchanged to the gold layer as five external tables."""
    lake.create_schemas()
    dfs_by_table = {
        lake.dimensions[dimension]: df for dimension, df in dimensions.items()
    }
    dfs_by_table[lake.fact] = fact

    def publish_table(table: Table) -> None:
        table.replace(dfs_by_table[table], **dict.fromkeys(table.notes))

    parallel_map(lake.spark, dfs_by_table, publish_table)


def describe_published(lake: Lake) -> DataFrame:
    """Summarize each published table's columns and row counts, querying by catalog name and by path."""
    spark = lake.spark

    def describe_table(table: Table) -> DataFrame:
        catalog_df = spark.sql(f"SELECT * FROM {table.name}")
        count_by_path = spark.sql(
            f"SELECT count(*) FROM {format_path_identifier(table.path)}"
        )
        return (
            catalog_df.groupBy(*catalog_df.columns)
            .agg(row_count("copies"))
            .agg(
                sum_or_zero("copies").alias("rows_by_name"), row_count("distinct_rows")
            )
            .select(
                lit(table.name.removeprefix(lake.schema_prefix)).alias("table_name"),
                "rows_by_name",
                count_by_path.scalar().alias("rows_by_path"),
                "distinct_rows",
                lit(",".join(catalog_df.columns)).alias("column_names"),
            )
        )

    return union_all(
        parallel_map(spark, [*lake.dimensions.values(), lake.fact], describe_table)
    )


def collect_table_metrics(lake: Lake) -> list[tuple]:
    """Query silver and the star schema by name and by path, returning ``TABLE_METRICS_SCHEMA`` rows."""

    def query_metrics(table: Table) -> tuple:
        revenue_expr = "sum(revenue)" if "revenue" in table.columns.names else "NULL"
        by_name, by_path = (
            lake.spark.sql(f"SELECT count(*), {revenue_expr} FROM {identifier}").first()
            for identifier in (table.name, format_path_identifier(table.path))
        )
        table_name = table.name.removeprefix(lake.schema_prefix)
        return table_name, by_name[0], by_path[0], by_name[1], by_path[1]

    return parallel_map(
        lake.spark, [lake.silver, *lake.dimensions.values(), lake.fact], query_metrics
    )


def export_flat(fact: DataFrame, dimensions: Dimensions, output_dir: str) -> Table:
    """Join the fact table to its dimensions and overwrite the export in ``output_dir``."""
    export_table = Table(
        fact.sparkSession,
        files.qualify_path(fact.sparkSession, output_dir),
        FLAT_SALES_SCHEMA,
    )
    denormalized = lookup_natural_keys(fact, dimensions, attributes=True).select(
        *FLAT_SALES_SCHEMA.names
    )
    staged, expected_count = run_in_parallel(
        fact.sparkSession, lambda: export_table.stage(denormalized), fact.count
    )
    require_equal("exported rows", staged.count, expected_count)
    export_table.replace(staged)
    return export_table
