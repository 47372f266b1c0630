"""Generic table checks: null and blank counts, and schema validation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, lit, struct, trim
from pyspark.sql.types import StructField, StructType

from starload.functions.sales import row_count
from starload.operators.frames import literal_frame, union_all
from starload.schemas import LONG, STRING, schema

SCHEMA_REPORT_SCHEMA = schema(
    check_name=STRING,
    column_name=STRING,
    expected_type=STRING,
    actual_type=STRING,
    status=STRING,
)


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls and blank (empty or space-only) strings per table and column in a single pass."""

    def profile_column(field: StructField) -> Column:
        is_string = field.dataType == STRING
        blank_count = (
            count_if(trim(field.name) == "") if is_string else lit(0).cast(LONG)
        )
        return struct(
            lit(field.name.lower()).alias("column_name"),
            row_count(),
            (count("*") - count(field.name)).alias("null_count"),
            blank_count.alias("blank_count"),
        )

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = df.agg(array(*map(profile_column, df.schema)).alias("columns"))
        return column_stats.select(lit(name).alias("table_name"), inline("columns"))

    return union_all(profile_table(name, df) for name, df in tables.items())


def build_schema_report(
    spark: SparkSession, checks: Mapping[str, tuple[DataFrame, StructType]]
) -> DataFrame:
    """Report the status of every column in the actual or expected schema, for each named check."""
    rows = []
    for check_name, (df, expected_schema) in checks.items():
        expected = _get_type_names(expected_schema)
        actual = _get_type_names(df.schema)
        for column_name in expected | actual:
            types = expected.get(column_name), actual.get(column_name)
            rows.append((check_name, column_name, *types, _get_column_status(*types)))
    return literal_frame(spark, rows, SCHEMA_REPORT_SCHEMA)


def _get_type_names(table_schema: StructType) -> dict[str, str]:
    """Map column names to type names, treating ``timestamp_ntz`` as ``timestamp``."""
    return {
        field.name: field.dataType.simpleString().removesuffix("_ntz")
        for field in table_schema
    }


def _get_column_status(expected: str | None, actual: str | None) -> str:
    if actual is None:
        return "missing"
    if expected is None:
        return "unexpected"
    return "ok" if expected == actual else "wrong_type"
