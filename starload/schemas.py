"""Schema definitions for every layer and the four dimensions of the star schema."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE_TYPE = DateType()
TIMESTAMP = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension with a surrogate key, a natural key and at most one attribute.

    The attribute is determined by the natural key, unless ``is_renamed`` marks it as slowly
    changing.
    """

    name: str
    attribute: str | None
    is_renamed: bool = False

    @property
    def key(self) -> str:
        return f"dim_{self.name}_key"

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def attributes(self) -> list[str]:
        return [self.attribute] if self.attribute else []

    @property
    def schema(self) -> StructType:
        return schema(
            **{self.key: LONG}, **dict.fromkeys([self.id, *self.attributes], STRING)
        )


DIM_MODEL = Dimension("model", "model_category")
DIM_BRANCH = Dimension("branch", "branch_name", is_renamed=True)
DIM_DEALER = Dimension("dealer", "dealer_name", is_renamed=True)
DIM_DATE = Dimension("date", None)
DIMENSIONS = (DIM_MODEL, DIM_BRANCH, DIM_DEALER, DIM_DATE)

GRAIN_IDS = [dimension.id for dimension in DIMENSIONS]
GRAIN_KEYS = [dimension.key for dimension in DIMENSIONS]
ATTRIBUTES = [name for dimension in DIMENSIONS for name in dimension.attributes]
AMOUNTS = ["revenue", "units_sold"]

SALE_SCHEMA = schema(
    branch_id=STRING,
    dealer_id=STRING,
    model_id=STRING,
    revenue=LONG,
    units_sold=LONG,
    date_id=STRING,
    sale_day=INT,
    sale_month=INT,
    sale_year=INT,
    branch_name=STRING,
    dealer_name=STRING,
    product_name=STRING,
)
SALE_COLUMNS = SALE_SCHEMA.fieldNames()
SALE_STRING_COLUMNS = [field.name for field in SALE_SCHEMA if field.dataType == STRING]
SALE_NUMERIC_COLUMNS = [field.name for field in SALE_SCHEMA if field.dataType != STRING]
SALE_ID_COLUMNS = [name for name in SALE_COLUMNS if name in GRAIN_IDS]
MAX_TEXT_LENGTH = 200

ARRIVAL_SCHEMA = schema(source_system=STRING, inserted_at=TIMESTAMP)
MEASURES_SCHEMA = schema(revenue=LONG, units_sold=LONG, rev_per_unit=DOUBLE)

# One row per line of a file, including the header. Positions are consecutive within a file block.
RAW_LINES_SCHEMA = schema(
    file_id=LONG,
    file_name=STRING,
    source_system=STRING,
    fetched_at=TIMESTAMP,
    block_start=LONG,
    position=LONG,
    line_text=STRING,
)
LANDING_FILES_SCHEMA = schema(
    file_id=LONG,
    file_name=STRING,
    source_system=STRING,
    fetched_at=TIMESTAMP,
    header_line=STRING,
)
LANDING_LINES_SCHEMA = schema(file_id=LONG, line_no=LONG, line_text=STRING)
REJECTED_LINES_SCHEMA = schema(LANDING_LINES_SCHEMA, reason=STRING, bad_column=STRING)
SOURCE_SCHEMA = schema(SALE_SCHEMA, ARRIVAL_SCHEMA)
# A digest of the settings last used to parse the line.
ATTEMPTED_DIALECT_SCHEMA = schema(tried_with=STRING)
PARSED_LINES_SCHEMA = schema(
    REJECTED_LINES_SCHEMA, SOURCE_SCHEMA, ATTEMPTED_DIALECT_SCHEMA, is_retry=BOOLEAN
)
CUSTOMER_SALES_SCHEMA = schema(SALE_SCHEMA[:6], customer_id=LONG)
WATERMARK_SCHEMA = schema(last_load=STRING)
BRONZE_SCHEMA = schema(SALE_SCHEMA, batch_id=LONG)
# True for a bronze row that appends to the earlier batches for its date instead of replacing them.
SUPPLEMENT_SCHEMA = schema(supplement=BOOLEAN)
SILVER_SCHEMA = schema(SALE_SCHEMA, model_category=STRING, rev_per_unit=DOUBLE)
FACT_SCHEMA = schema(MEASURES_SCHEMA, **dict.fromkeys(GRAIN_KEYS, LONG))

# Map each sales column to its name in a source file header, database table or existing warehouse.
CANONICAL_NAMES = {name: name for name in SILVER_SCHEMA.names}
CAPITALISED_NAMES = {
    "branch_id": "Branch_ID",
    "dealer_id": "Dealer_ID",
    "model_id": "Model_ID",
    "revenue": "Revenue",
    "units_sold": "Units_Sold",
    "date_id": "Date_ID",
    "sale_day": "Day",
    "sale_month": "Month",
    "sale_year": "Year",
    "branch_name": "BranchName",
    "dealer_name": "DealerName",
    "product_name": "Product_Name",
    "model_category": "Model_category",
    "rev_per_unit": "RevPerUnit",
}
