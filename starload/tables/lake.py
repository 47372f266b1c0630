"""The lake layout: table definitions and their paths under a root directory."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starload import files, schemas
from starload.functions.dates import date_id_period, date_key_period
from starload.schemas import DIM_DATE, DIMENSIONS, Dimension
from starload.tables import catalog
from starload.tables.table import PartitionSpec, Table

LAYERS = ("silver", "gold")
BY_DATE_ID = PartitionSpec(DIM_DATE.id, date_id_period)
BY_DATE_KEY = PartitionSpec(DIM_DATE.key, date_key_period)


class Lake:
    """The tables under ``root``. All state is stored there, so a restart needs only the path.

    Silver and gold tables are registered in the catalog schemas ``silver`` and ``gold``;
    ``schema_prefix`` lets several lakes share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = ""):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.schema_prefix = schema_prefix
        self._tables: dict[str, Table] = {}

        self.landed_lines = self.table("landing/lines", schemas.RAW_LINES_SCHEMA)
        self.parsed_lines = self.table("landing/parsed", schemas.PARSED_LINES_SCHEMA)
        self.source = self.table("source/sales", schemas.SOURCE_SCHEMA)
        self.rejected_lines = self.quarantine(
            "lines",
            schemas.REJECTED_LINES_SCHEMA,
            optional=schemas.ATTEMPTED_DIALECT_SCHEMA,
        )
        self.invalid_dates = self.quarantine("invalid_dates", schemas.SOURCE_SCHEMA)
        self.mark = self.table("state/mark", schemas.WATERMARK_SCHEMA)
        optional_schema = schemas.schema(
            schemas.SUPPLEMENT_SCHEMA, schemas.ARRIVAL_SCHEMA
        )
        self.bronze = self.table(
            "bronze/sales",
            schemas.BRONZE_SCHEMA,
            periods=BY_DATE_ID,
            optional=optional_schema,
        )
        self.silver = self.table(
            "silver/sales", schemas.SILVER_SCHEMA, registered=True, periods=BY_DATE_ID
        )
        self.dimensions = {
            dimension: self.table(
                f"gold/dim_{dimension.name}", dimension.schema, registered=True
            )
            for dimension in DIMENSIONS
        }
        self.fact = self.table(
            "gold/factsales", schemas.FACT_SCHEMA, registered=True, periods=BY_DATE_KEY
        )

    def table(
        self,
        folder: str,
        columns: StructType,
        registered: bool = False,
        **table_options: Any,
    ) -> Table:
        """Return the table at ``layer/name``. If registered, its catalog name is ``layer.name``."""
        name = self.schema_prefix + folder.replace("/", ".") if registered else None
        table = Table(
            self.spark, f"{self.root}/{folder}", columns, name, **table_options
        )
        return self._tables.setdefault(folder, table)

    def quarantine(self, name: str, columns: StructType, **table_options: Any) -> Table:
        """Return the quarantine table for a job's rejected rows."""
        return self.table(f"quarantine/{name}", columns, sparse=True, **table_options)

    def dimension_rows(self) -> dict[Dimension, DataFrame]:
        """Read the current rows of the four dimensions."""
        return {dimension: table.read() for dimension, table in self.dimensions.items()}

    def existing_tables(self) -> list[Table]:
        """Return the tables that exist, among the main tables and any requested via ``table``."""
        return [table for table in self._tables.values() if table.exists]

    def create_schemas(self) -> None:
        """Create the silver and gold catalog schemas if they do not exist."""
        for layer in LAYERS:
            catalog.create_schema(
                self.spark, self.schema_prefix + layer, f"{self.root}/{layer}"
            )

    def register(self) -> None:
        """Sync the catalog with the lake, as required in a new session or after a restart."""
        self.create_schemas()
        for table in self.existing_tables():
            table.register()

    def reopened(self) -> "Lake":
        """Return a new instance of this lake with no cached state."""
        return Lake(self.spark, self.root, self.schema_prefix)
