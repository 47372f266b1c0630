"""Read tables by name from a directory of ``<name>.parquet`` datasets or from a lake.

Named queries accept either layout. Queries that modify tables run in a sandbox lake, which is
initialized from the input tables without copying or modifying them.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starload import files, schemas
from starload.operators.parallel import parallel_map
from starload.operators.scratch import scratch_folder, scratch_path
from starload.schemas import DIMENSIONS, CANONICAL_NAMES, Dimension
from starload.sources.deliveries import split_headers_and_lines
from starload.tables.catalog import list_table_locations
from starload.tables.lake import LAYERS, Lake
from starload.tables.table import Table

LANDING_TABLES = ("landing_files", "landing_lines")
DIMENSION_TABLES = {dimension: f"gold_{dimension.name}" for dimension in DIMENSIONS}
STAR_TABLES = (*DIMENSION_TABLES.values(), "gold_fact")
LAKE_TABLES = ("source_cars", "water_mark", "bronze_cars", *STAR_TABLES)
TABLE_SCHEMAS = {
    "landing_files": schemas.LANDING_FILES_SCHEMA,
    "landing_lines": schemas.LANDING_LINES_SCHEMA,
    "source_cars": schemas.SOURCE_SCHEMA,
    "water_mark": schemas.WATERMARK_SCHEMA,
    "bronze_cars": schemas.BRONZE_SCHEMA,
    "gold_fact": schemas.FACT_SCHEMA,
    "customer_sales": schemas.CUSTOMER_SALES_SCHEMA,
} | {name: dimension.schema for dimension, name in DIMENSION_TABLES.items()}


def read_table(
    spark: SparkSession, tables_dir: str, name: str, as_stored: bool = False
) -> DataFrame:
    """Read a table with its declared schema, or infer it from the files if ``as_stored``."""
    path = f"{tables_dir}/{name}.parquet"
    if files.exists(spark, path):
        return (
            spark.read if as_stored else spark.read.schema(TABLE_SCHEMAS[name])
        ).parquet(path)
    table = _get_lake_table(spark, tables_dir, name)
    if name in LANDING_TABLES:
        return split_headers_and_lines(table.read())[LANDING_TABLES.index(name)]
    return (
        spark.read.parquet(table.paths[-1])
        if as_stored and table.paths
        else table.read()
    )


def read_dimensions(spark: SparkSession, tables_dir: str) -> dict[Dimension, DataFrame]:
    """Read the four dimension tables."""
    return {
        dimension: read_table(spark, tables_dir, name)
        for dimension, name in DIMENSION_TABLES.items()
    }


def with_canonical_names(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns to their canonical names, given a canonical-to-external mapping."""
    return df.withColumnsRenamed(
        {external: canonical for canonical, external in column_mapping.items()}
    )


def get_tables_by_name(lake: Lake) -> dict[str, Table]:
    """Return the lake's main tables, keyed by their standalone Parquet dataset names."""
    tables = (lake.source, lake.mark, lake.bronze, *lake.dimensions.values(), lake.fact)
    return dict(zip(LAKE_TABLES, tables, strict=True))


def import_tables_in_place(lake: Lake, tables_dir: str, *table_names: str) -> None:
    """Initialize the named lake tables from existing data without copying or moving files."""
    spark = lake.spark
    tables = get_tables_by_name(lake)

    def import_table(name: str) -> None:
        path = f"{tables_dir}/{name}.parquet"
        is_standalone = files.exists(spark, path)
        tables[name].adopt(
            [path] if is_standalone else _get_lake_table(spark, tables_dir, name).paths
        )

    lake.create_schemas()
    parallel_map(spark, table_names, import_table)


def copy_table(lake: Lake, name: str, df: DataFrame) -> None:
    """Initialize a lake table by copying data that cannot be imported in place.

    Surrogate keys are preserved, so foreign keys stay valid. Narrower types are widened.
    """
    table = get_tables_by_name(lake)[name]
    if table.exists:
        raise FileExistsError(table.path)
    table.replace(df.select(*table.columns.names).to(table.columns))


def create_views(
    lake: Lake, column_mapping: Mapping[str, str] = CANONICAL_NAMES
) -> None:
    """Create temp views for the main tables and ``silver_cars``, applying ``column_mapping``."""
    for name, table in (
        get_tables_by_name(lake) | {"silver_cars": lake.silver}
    ).items():
        table.read().withColumnsRenamed(dict(column_mapping)).createOrReplaceTempView(
            name
        )


def create_sandbox_lake(
    spark: SparkSession, tables_dir: str, *table_names: str
) -> Lake:
    """Create a lake in scratch storage that contains only the named tables.

    It never overwrites a real lake's catalog entries. If a real lake is registered or the catalog
    is persistent, the sandbox uses the ``trial_silver`` and ``trial_gold`` schemas.
    """
    lake = Lake(
        spark,
        scratch_path(spark, "lake"),
        "" if _are_catalog_names_available(spark) else "trial_",
    )
    import_tables_in_place(lake, tables_dir, *table_names)
    return lake


def _are_catalog_names_available(spark: SparkSession) -> bool:
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        return False
    scratch_dir_name = scratch_folder(spark).rpartition("/")[2]
    return all(
        f"/{scratch_dir_name}/" in path
        for layer in LAYERS
        for path in list_table_locations(spark, layer)
    )


def _get_lake_table(spark: SparkSession, root: str, name: str) -> Table:
    lake = Lake(spark, root)
    table = (
        lake.landed_lines
        if name in LANDING_TABLES
        else get_tables_by_name(lake).get(name)
    )
    if table is None or not table.exists:
        raise FileNotFoundError(f"{root} holds no table {name}")
    return table
