"""Test edge cases of the column expressions. The malformed values are synthetic."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from profitloom.functions import dates, documents, identifiers, numbers, text
from profitloom.operators.columns import small_frame
from profitloom.session import session_settings

TEXT_CASES = {
    text.strip: {
        "\t a b\xa0\u3000\n": "a b",
        "\u200ba": "\u200ba",
        " ": "",
        None: None,
    },
    text.title_case: {
        "add-ons": "Add-Ons",
        "2nd-hand": "2Nd-Hand",
        "kids'  ÉLAN": "Kids'  Élan",
        "": "",
        None: None,
    },
    text.marker_to_null: {
        "None": None,
        "N/A": None,
        "": None,
        "none": "none",
        " None": " None",
    },
    text.strict_flag: {
        "True": True,
        "False": False,
        "TRUE": None,
        "yes": None,
        None: None,
    },
    text.lenient_flag: {
        **dict.fromkeys(["TRUE", "1", "Yes"], True),
        **dict.fromkeys(["y", "1\n", None], False),
    },
    numbers.to_number: {
        " -1.5e2\xa0": -150.0,
        "+.5": 0.5,
        "7.": 7.0,
        **dict.fromkeys(
            ["4,2", "1d", "NaN", "Infinity", "1e999", "-1e999", "0x1", "٣", ".", ""]
        ),
    },
    numbers.to_whole_number: {
        " +12 ": 12,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(["9223372036854775808", "12.0", "12.5", "1e2", ""]),
    },
    dates.parse_timestamp: {
        "2024-02-29": datetime(2024, 2, 29),
        "\t2024-01-31T23:59:59\xa0": datetime(2024, 1, 31, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["2023-02-29", "2024-09", "2024-1-1", "0000-01-01", "1718000000", ""]
        ),
        **dict.fromkeys(
            ["2024-01-01 24:00:00", "2024-01-01 10:00", "2024-01-01 10:00:00.5"]
        ),
    },
    identifiers.normalize_customer_id: {
        "x_CUST-007_CUST-8": "CUST-007",
        "\tguest\xa0": "guest",
        "cust-7": "cust-7",
        "  ": None,
        None: None,
    },
    identifiers.customer_id_of_key: {
        "usr_profile_usr_profile_CUST-1_old": "CUST-1_old"
    },
    documents.log_keys: {" SRC = a |x|=1|k=|É=b=c": ["É", "src"], "": [], None: None},
    documents.log_values: {" SRC = a |x|=1|k=|É=b=c\nd ": ["b=c\nd", "a"]},
}


def apply(spark, function, values, data_type="string"):
    df = small_frame(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", TEXT_CASES)
def test_string_parsing_and_normalization(spark, function, ansi):
    cases = TEXT_CASES[function]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(cases, apply(spark, function, cases))) == cases


def test_whitespace_pattern_matches_whitespace_chars(spark):
    characters = [chr(code) for code in range(0x3100)]
    matches = apply(
        spark, lambda column: col(column).rlike(text.WHITESPACE_PATTERN), characters
    )
    assert (
        "".join(c for c, is_space in zip(characters, matches) if is_space)
        == text.WHITESPACE_CHARS
    )


def test_round_half_even_matches_numpy(spark):
    values = np.arange(-5_000, 5_000) / 1_000
    rounded = apply(
        spark,
        lambda column: numbers.round_half_even(column, 2),
        values.tolist(),
        "double",
    )
    assert rounded == values.round(2).tolist()


def test_safe_divide_returns_null_for_near_zero_denominators(spark):
    denominators = [4.0, -4.0, 0.0, 0.1 + 0.2 - 0.3, None]
    quotients = apply(
        spark,
        lambda column: numbers.safe_divide(lit(1), column),
        denominators,
        "double",
    )
    assert quotients == [0.25, -0.25, None, None, None]


def test_month_indexes_are_consecutive_and_round_trip(spark):
    months = ["0001-01", "2023-12", "2024-01", "9999-12"]
    indexes = apply(spark, dates.month_index, months)
    assert indexes[2] - indexes[1] == 1
    assert apply(spark, dates.month_from_index, indexes, "int") == months


def test_elapsed_days_counts_full_days_and_weeks_start_on_monday(spark):
    start = lit("2024-03-09 23:00:00").cast("timestamp_ntz")
    timestamps = [
        datetime(2024, 3, 10, 1),
        datetime(2024, 3, 10, 23),
        datetime(2024, 3, 11),
    ]
    elapsed = apply(
        spark,
        lambda column: dates.elapsed_days(start, column),
        timestamps,
        "timestamp_ntz",
    )
    assert elapsed == [0, 1, 1]
    week_starts = apply(spark, dates.week_start, timestamps, "timestamp_ntz")
    assert week_starts == [date(2024, 3, 4), date(2024, 3, 4), date(2024, 3, 11)]
