"""Value checks for sales: rule violations, invalid date ids, price outliers, unmatched returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    min_by,
    regexp_extract,
    struct,
    when,
)

from starload.functions.dates import (
    as_date_id,
    day_number,
    has_valid_date_id,
    make_sale_date,
)
from starload.functions.sales import (
    any_of,
    is_purchase,
    rev_per_unit,
    row_count,
    sum_or_zero,
    sums,
)
from starload.functions.text import trim_to_null
from starload.operators.lookup import lookup_join
from starload.operators.median import lower_median
from starload.operators.scratch import materialize
from starload.schemas import (
    DIM_BRANCH,
    DIM_DEALER,
    GRAIN_IDS,
    MEASURES_SCHEMA,
    DIM_MODEL,
)

OUTLIER_FACTOR = 5


def get_value_rules() -> dict[str, Column]:
    """Map each rule name to a condition that is true for rows violating the rule."""
    id_columns = [
        col(dimension.id) for dimension in (DIM_BRANCH, DIM_DEALER, DIM_MODEL)
    ]
    return {
        "date_id_format": ~has_valid_date_id(),
        "calendar": make_sale_date().isNull(),
        "model_separator": ~col("model_id").contains("-"),
        "unit_price": rev_per_unit().isNull(),
        "padded_id": any_of(
            column.startswith(" ") | column.endswith(" ") for column in id_columns
        ),
    }


def count_rule_violations(source: DataFrame) -> DataFrame:
    """Count the violating rows per source system and rule."""
    rules = get_value_rules()
    violation_counts = [
        count_if(is_violated).alias(name) for name, is_violated in rules.items()
    ]
    return (
        source.groupBy("source_system")
        .agg(row_count(), *violation_counts)
        .unpivot(["source_system", "row_count"], list(rules), "rule_name", "violations")
        .select("source_system", "rule_name", "violations", "row_count")
    )


def suggest_date_id_repairs(sales: DataFrame) -> DataFrame:
    """Suggest corrections for each null or invalid date_id, per calendar date of its rows.

    These rows are never extracted. ``by_spelling`` is the id with whitespace, case and width
    normalized. ``by_calendar`` is the most frequent valid id for that date, with ties broken by
    lowest id.
    """
    date_counts = materialize(
        sales.groupBy("date_id", "sale_year", "sale_month", "sale_day")
        .agg(row_count())
        .select("date_id", make_sale_date().alias("calendar_date"), "row_count")
    )
    most_frequent_id = min_by("date_id", struct(-col("row_count"), "date_id")).alias(
        "by_calendar"
    )
    date_id_lookup = (
        date_counts.filter(has_valid_date_id())
        .groupBy("calendar_date")
        .agg(most_frequent_id)
    )
    digits = regexp_extract(trim_to_null("date_id"), r"\A[Dd][Tt]0*([0-9]{1,5})\z", 1)
    invalid_ids = (
        date_counts.filter(~has_valid_date_id())
        .groupBy("date_id", "calendar_date")
        .agg(*sums("row_count"))
        .withColumn(
            "by_spelling", when(digits != "", as_date_id(digits.try_cast("int")))
        )
    )
    return lookup_join(invalid_ids, date_id_lookup, ["calendar_date"]).select(
        *invalid_ids.columns, "by_calendar"
    )


def find_price_outliers(sales: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return purchases with a unit price over ``factor`` times above or below the median.

    The median is exact and computed per model.
    """
    purchases = sales.filter(is_purchase() & isnotnull("model_id"))
    purchases = purchases.withColumn("rev_per_unit", rev_per_unit()).select(
        *GRAIN_IDS, *MEASURES_SCHEMA.names
    )
    medians = lower_median(purchases, "model_id", "rev_per_unit", "median_price")
    price = col("rev_per_unit")
    median = col("median_price")
    with_median = lookup_join(purchases, medians, ["model_id"], "inner")
    return with_median.filter((price > median * factor) | (median > price * factor))


def find_unmatched_returns(sales: DataFrame) -> DataFrame:
    """Find dealer-model pairs whose cumulative returns exceed units sold at the end of any day.

    This indicates a missing sale or a return recorded under the wrong id. ``unmatched_units`` is
    the maximum shortfall. Window partitions are bounded to one row per valid date.
    """
    group_keys = [DIM_DEALER.id, DIM_MODEL.id]
    units = col("units_sold")
    valid_sales = sales.filter(has_valid_date_id()).select(
        *group_keys, day_number().alias("day"), units
    )
    keys_with_returns = materialize(
        valid_sales.filter(units < 0).select(*group_keys).distinct()
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("day")
    return (
        lookup_join(valid_sales, keys_with_returns, group_keys, "left_semi")
        .groupBy(*group_keys, "day")
        .agg(
            sum_or_zero(units, units > 0).alias("sold_units"),
            sum_or_zero(-units, units < 0).alias("returned_units"),
        )
        .withColumn(
            "shortfall",
            F.sum(col("returned_units") - col("sold_units")).over(cumulative_window),
        )
        .groupBy(*group_keys)
        .agg(
            *sums("sold_units", "returned_units"),
            F.max("shortfall").alias("unmatched_units"),
            as_date_id(F.min(when(col("shortfall") > 0, col("day")))).alias(
                "first_date_id"
            ),
        )
        .filter(col("unmatched_units") > 0)
    )
