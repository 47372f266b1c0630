"""Register Parquet directories in the Spark catalog so the lake can be queried with SQL."""

import re
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_REGISTRATION_LOCK = Lock()


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog schema if it does not exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_literal(location)}")


def register_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Create or refresh the external table ``name`` over all files currently under ``location``.

    The table exposes only the columns in ``schema``, and new partitions need no catalog entry.
    """
    with _REGISTRATION_LOCK:
        if not spark.catalog.tableExists(name):
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
                f"OPTIONS (recursiveFileLookup true) LOCATION {_quote_literal(location)}"
            )
        elif spark.catalog.getTable(name).tableType == "EXTERNAL":
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(location)}")
        else:
            raise ValueError(
                f"{name} is not an external table; replacing it would delete its data"
            )


def list_table_locations(spark: SparkSession, schema_name: str) -> list[str]:
    """Return the table locations in a catalog schema, or an empty list if it does not exist."""
    if not spark.catalog.databaseExists(schema_name):
        return []
    tables = spark.sql(f"SHOW TABLE EXTENDED IN {schema_name} LIKE '*'").collect()
    return re.findall(
        r"^Location: (.*)", "\n".join(row.information for row in tables), re.M
    )


def format_path_identifier(path: str) -> str:
    """Return the SQL identifier for querying the Parquet files under a path."""
    return f"parquet.`{path.replace('`', '``')}`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
