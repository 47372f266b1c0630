"""Data quality checks that jobs run on written rows before publishing them to readers."""

from pyspark.sql.types import StructType


class CheckFailed(Exception):
    """Raised when a data quality check fails. The affected table is left unchanged."""


def require_columns(label: str, actual: StructType, expected: StructType) -> None:
    """Validate that ``actual`` has every expected column and type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual}
    missing = [
        f.simpleString() for f in expected if actual_types.get(f.name) != f.dataType
    ]
    if missing:
        raise CheckFailed(
            f"{label} lacks {', '.join(missing)}; it has {actual.simpleString()}"
        )


def require_equal(label: str, actual: object, expected: object) -> None:
    """Validate that a metric equals its expected value."""
    if actual != expected:
        raise CheckFailed(f"{label}: found {actual}, expected {expected}")
