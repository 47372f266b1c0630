"""Tests for business rules implemented as single column expressions."""

import csv
import itertools
import re
from datetime import date

import pytest
from pyspark.sql.functions import col, date_from_unix_date, length, transform

from starload.functions import dates
from starload.functions.delimited import field_text, split_fields, parse_integer
from starload.functions.literals import is_in_values
from starload.functions.sales import model_category, rev_per_unit
from starload.functions.text import lower_ascii, trim_to_null
from starload.schemas import INT, LONG
from tests.support import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each input (a scalar or tuple)."""

    def assert_results(expression, schema: str, expected: dict) -> None:
        rows = [value if isinstance(value, tuple) else (value,) for value in expected]
        results = [
            row[0] for row in make_df(spark, rows, schema).select(expression).collect()
        ]
        assert dict(zip(expected, results, strict=True)) == expected

    return assert_results


def test_model_category_is_prefix_before_first_hyphen(check):
    expected = {
        "Ald-M10": "Ald",
        "QM13": "QM13",
        "a-b-c": "a",
        "-9": "",
        "": "",
        None: None,
    }
    check(model_category(), "model_id string", expected)


def test_revenue_per_unit_is_null_when_undefined(check):
    expected = {
        (10, 4): 2.5,
        (-6, -2): 3.0,
        (5, 0): None,
        (None, 1): None,
        (1, None): None,
    }
    check(rev_per_unit(), "revenue long, units_sold long", expected)


def test_valid_date_id_requires_exact_format(check):
    invalid = [
        None,
        "",
        "DT9999",
        "DT100000",
        "dt00001",
        "DT00001 ",
        "DT00001\n",
        "DT0000٥",
    ]
    expected = dict.fromkeys(invalid, False) | {"DT00000": True, "DT99999": True}
    check(dates.has_valid_date_id(), "date_id string", expected)


def test_sale_date_is_null_when_invalid_or_out_of_range(check):
    invalid = [(2023, 2, 29), (1900, 2, 29), (23, 1, 1), (2101, 1, 1), (2024, None, 1)]
    expected = dict.fromkeys(invalid) | {(2024, 2, 29): date(2024, 2, 29)}
    check(
        dates.make_sale_date(), "sale_year int, sale_month int, sale_day int", expected
    )


@pytest.mark.parametrize(
    "mark", ["", "DT00000", "DT00123", "DT0012", "DT001230", "DT99999", "dt"]
)
def test_days_above_watermark_use_lexicographic_order(mark):
    assert list(dates.days_above_watermark(mark)) == [
        n for n in range(100_000) if f"DT{n:05d}" > mark
    ]
    assert [
        *dates.days_through_watermark(mark),
        *dates.days_above_watermark(mark),
    ] == list(range(100_000))


@pytest.mark.parametrize("last", [11, 11 + dates.MAX_IN_LIST_DAYS])
def test_day_range_matches_only_valid_ids_with_or_without_in_list(check, last):
    inside = ["DT00009", f"DT{last:05d}"]
    outside = ["DT00008", f"DT{last + 1:05d}", "DT000100"]
    expected = dict.fromkeys(inside, True) | dict.fromkeys(outside, False)
    check(dates.is_in_day_range(range(9, last + 1)), "date_id string", expected)


def test_trim_to_null_strips_only_surrounding_whitespace(check):
    expected = {" a  b\t": "a  b", "\xa0\r\nÀ\xa0": "À", "à": "à", " a": " a"}
    check(
        trim_to_null("text"), "text string", expected | dict.fromkeys(["", " \t", None])
    )


def test_lower_ascii_preserves_non_ascii_letters(check):
    check(lower_ascii(col("text")), "text string", {"AÉİZ": "aÉİz"})


def test_split_fields_matches_strict_csv_on_all_short_lines(check):
    field_pattern = r'(?:[^",]*|"(?:[^"]|"")*")'

    def parse_strict_csv(line: str) -> list | None:
        if not re.fullmatch(f"{field_pattern}(?:,{field_pattern})*", line):
            return None
        return [text or None for text in next(csv.reader([line])) or [""]]

    lines = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a," ', repeat=n)
    ]
    fields = transform(split_fields(col("line")), field_text)
    check(fields, "line string", {line: parse_strict_csv(line) for line in lines})


def test_split_fields_handles_very_long_quoted_field(check):
    lengths = transform(
        split_fields(col("line")), lambda field: length(field_text(field))
    )
    check(lengths, "line string", {'a,"' + 'x,""' * 50_000 + '"': [1, 150_000]})


def test_parse_integer_truncates_decimals_and_nulls_invalid_or_overflowing_values(
    check,
):
    invalid = dict.fromkeys(
        ["", " ", "ten", "12.", ".5", "1e3", "1,000", "12\n", "١٢", "--1"]
    )
    expected = {" 12 ": 12, "+7": 7, "12.7": 12, "-0.9": 0, "0" * 30 + "5": 5} | invalid
    for dtype, limit in ((INT, 2**31), (LONG, 2**63)):
        bounds = {
            f"{limit - 1}.9": limit - 1,
            f"{limit}": None,
            f"{-limit}": -limit,
            f"{-limit - 1}": None,
        }
        check(parse_integer(col("field"), dtype), "field string", expected | bounds)


def test_is_in_values_matches_special_characters_and_extremes_exactly(check):
    ids = [
        "DT00001",
        "",
        " ",
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "é",
        "😀",
        "a\0\n",
    ]
    expected = dict.fromkeys(ids, True) | {"dt00001": False, "its": False, None: None}
    check(is_in_values("id", ids), "id string", expected)
    extremes = {-(2**63): True, 2**63 - 1: True, 0: True}
    check(is_in_values("key", extremes), "key long", extremes | {2**63 - 2: False})
    check(is_in_values("key", []), "key long", {1: False, None: False})


def test_is_in_values_supports_dates(spark):
    days_df = spark.range(3).select(
        date_from_unix_date(col("id").cast("int")).alias("day")
    )
    target = date(1970, 1, 2)
    assert [
        row.day for row in days_df.filter(is_in_values("day", [target])).collect()
    ] == [target]
