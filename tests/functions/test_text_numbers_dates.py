from datetime import date, datetime
from decimal import Decimal

from tests.support.comparison import evaluate_on_texts, collect_values
from tests.support.inputs import table
from tierhouse.functions.dates import date_from_parts, year_month
from tierhouse.functions.numbers import (
    exact_number,
    natural_number,
    number_between,
    real_number,
    whole_number,
)
from tierhouse.functions.text import ascii_lower, is_missing, composite_key, label

INVALID_NUMBERS = [
    None,
    "",
    "-",
    "NaN",
    "1e3",
    "7d",
    "+1",
    ".5",
    "5.",
    "1,200",
    "\t7",
    "7\n",
    "٣",
    "−1",
    "9" * 19,
]


def test_ascii_lower_only_lowercases_ascii_letters(spark):
    expected = {
        "ABC xyz": "abc xyz",
        "ÉCOLE": "École",
        "İI": "İi",
        "\u212aK": "\u212ak",
        None: None,
    }
    assert evaluate_on_texts(spark, ascii_lower, expected) == expected


def test_label_normalizes_missing_values_and_trims_only_spaces(spark):
    unknown_cases = dict.fromkeys(
        [None, "", "  ", "-", " NA ", "na", "Na", "nA", "Unknown"], "unknown"
    )
    expected = unknown_cases | {
        " Two  Words ": "two  words",
        "\tNA": "\tna",
        "n/a": "n/a",
    }
    assert evaluate_on_texts(spark, label, expected) == expected


def test_is_missing_is_case_sensitive(spark):
    expected = {None: True, " ": True, " - ": True, "NA": True, "na": False, "0": False}
    assert evaluate_on_texts(spark, is_missing, expected) == expected


def test_natural_number_accepts_padding_and_leading_zeros(spark):
    expected = dict.fromkeys([*INVALID_NUMBERS, "-1", "31.0"]) | {
        " 031 ": 31,
        "9" * 18: 10**18 - 1,
    }
    assert evaluate_on_texts(spark, natural_number, expected) == expected


def test_whole_number_accepts_minus_sign(spark):
    expected = dict.fromkeys([*INVALID_NUMBERS, "31.0"]) | {"-1": -1, "-0": 0}
    assert evaluate_on_texts(spark, whole_number, expected) == expected


def test_real_number_accepts_only_plain_decimal_notation(spark):
    expected = dict.fromkeys(INVALID_NUMBERS) | {" -0.25": -0.25, "7": 7.0}
    assert evaluate_on_texts(spark, real_number, expected) == expected


def test_bounds_are_compared_without_rounding(spark):
    just_above_max = "100.000000000000000001"
    assert evaluate_on_texts(spark, exact_number, [just_above_max]) == {
        just_above_max: Decimal(just_above_max)
    }
    expected = {
        "0": 0.0,
        "100": 100.0,
        just_above_max: None,
        "-0.000000000000000001": None,
    }
    assert (
        evaluate_on_texts(spark, lambda text: number_between(text, 0, 100), expected)
        == expected
    )


def test_date_from_parts_returns_null_for_invalid_or_ambiguous_dates(spark):
    valid = {
        (" fEBRUARY ", "29", "2024"): date(2024, 2, 29),
        ("October", "09 ", "1582"): date(1582, 10, 9),
    }
    invalid = [
        ("February", "29", "1900"),
        ("February", "30", "2024"),
        ("Feb", "1", "2024"),
        ("2", "1", "2024"),
        ("May", "0", "2024"),
        ("May", "001", "2024"),
        ("May", "1", "24"),
        ("May", "1", "0999"),
        ("May", None, "2024"),
    ]
    df = table(spark, "month string, day string, year string", *valid, *invalid)
    result_rows = df.withColumn(
        "date", date_from_parts("month", "day", "year")
    ).collect()
    assert {row[:3]: row.date for row in result_rows} == valid | dict.fromkeys(invalid)


def test_year_month_handles_last_microsecond_of_month(spark):
    df = table(
        spark, "moment timestamp_ntz", (datetime(2023, 12, 31, 23, 59, 59, 999_999),)
    )
    assert collect_values(df.select(year_month("moment"))) == ["2023-12"]


def test_composite_key_is_unique_for_distinct_rows(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ('a","b', "c"),
        ("a", 'b","c'),
        (None, None),
    ]
    assert table(spark, "x string, y string", *pairs).select(
        composite_key("x", "y")
    ).distinct().count() == len(pairs)
