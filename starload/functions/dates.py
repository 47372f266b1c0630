"""Date id helpers. An id is ``DT`` plus a five-digit day number, so ids sort chronologically."""

from bisect import bisect_right

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    format_string,
    lit,
    pmod,
    substring,
    try_make_timestamp_ntz,
    when,
)

from starload.functions.literals import is_in_values

INITIAL_WATERMARK = "DT00000"
DAY_NUMBERS = range(100_000)
FIRST_YEAR, LAST_YEAR = 1900, 2100
MAX_IN_LIST_DAYS = 250
# Number of days per partition in the large tables.
PERIOD_DAYS = 128
KEY_PERIODS = 1024


def has_valid_date_id() -> Column:
    """Return whether date_id exactly matches the expected format; false for null.

    An id with a different width or case can sort above every valid id. Using it as a watermark
    would skip all later sales.
    """
    date_id = col("date_id")
    return date_id.isNotNull() & date_id.rlike(r"\ADT[0-9]{5}\z")


def is_above_watermark(watermark: Column | str) -> Column:
    """Return whether date_id is valid and above ``watermark``, so the row is pending extraction."""
    return (col("date_id") > watermark) & has_valid_date_id()


def is_in_day_range(days: range) -> Column:
    """Return whether date_id is valid and its day number is in ``days``.

    Short ranges use an IN list. Invalid ids defeat min/max pruning on nearly every source file,
    but dictionary filtering can still skip files that contain none of the listed ids.
    """
    if len(days) <= MAX_IN_LIST_DAYS:
        return is_in_values("date_id", map(date_id_text, days))
    first_id = date_id_text(days[0])
    last_id = date_id_text(days[-1])
    return col("date_id").between(first_id, last_id) & has_valid_date_id()


def day_number() -> Column:
    """Extract the day number from a valid date_id."""
    return substring("date_id", 3, 5).try_cast("int")


def date_id_period() -> Column:
    """Return the partition period for date_id, or -1 if its day number cannot be parsed."""
    return coalesce(floor(day_number() / PERIOD_DAYS).cast("int"), lit(-1))


def date_key_period() -> Column:
    """Return the partition period for dim_date_key, or -1 for null.

    Date keys are assigned chronologically. Sparse external keys wrap modulo ``KEY_PERIODS``.
    """
    period = pmod(floor(col("dim_date_key") / PERIOD_DAYS), KEY_PERIODS)
    return coalesce(period.cast("int"), lit(-1))


def as_date_id(number: Column) -> Column:
    """Format a day number column as a date id."""
    return format_string("DT%05d", number)


def date_id_text(number: int) -> str:
    """Format a day number known at planning time as a date id."""
    return f"DT{number:05d}"


def days_above_watermark(watermark: str) -> range:
    """Return the day numbers whose date id sorts above ``watermark``, which need not be valid."""
    return DAY_NUMBERS[bisect_right(DAY_NUMBERS, watermark, key=date_id_text) :]


def days_through_watermark(watermark: str) -> range:
    """Return the day numbers whose date id sorts at or below ``watermark``."""
    return DAY_NUMBERS[: days_above_watermark(watermark).start]


def has_plausible_month() -> Column:
    """Return whether sale_year and sale_month are within their valid ranges."""
    return col("sale_year").between(FIRST_YEAR, LAST_YEAR) & col("sale_month").between(
        1, 12
    )


def make_sale_date() -> Column:
    """Build a date from sale_year, sale_month and sale_day; null if the date is invalid."""
    zero = lit(0)
    midnight = try_make_timestamp_ntz(
        "sale_year", "sale_month", "sale_day", zero, zero, zero
    )
    return when(has_plausible_month(), midnight.cast("date"))
