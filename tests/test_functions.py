"""Tests for text, time, topic and numeric column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from postpulse.functions import numbers, text, times, topics
from tests.support import make_dataframe


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each key of a dict to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        df = make_dataframe(spark, [(value,) for value in cases], f"value {data_type}")
        assert dict(df.select("value", expression("value")).collect()) == cases

    return assert_cases


def test_words_tokenizes_into_lowercase_letter_sequences(check):
    cases = {
        "Velmor's 2nd WIN": ["velmor", "s", "nd", "win"],
        "SCHÖN, Выборы 選挙": ["schön", "выборы", "選挙"],
        "cafe\u0301s": ["cafe", "s"],
        "ΟΔΟΣ İz": ["οδος", "i", "z"],
        "😀 42": [],
        None: [],
    }
    check(text.words, cases)


def test_keywords_match_once_as_case_insensitive_substrings(check):
    cases = {
        "TAX, tax and Rent": ["tax", "rent"],
        "syntax": ["tax"],
        "t ax": [],
        None: [],
    }
    check(lambda title: text.matched_keywords(title, ["Tax", "rent", "tax"]), cases)


def test_is_blank_matches_null_empty_and_unicode_whitespace(check):
    cases = {
        None: True,
        "": True,
        " \t\n\u00a0\u3000\u0085": True,
        "\u200b": False,
        " a ": False,
    }
    check(text.is_blank, cases)


def test_one_line_trims_whitespace_and_is_idempotent(check):
    cases = {
        "\u3000a\nb\r\n c\t\u00a0": "a b\r  c",
        " \n": "",
        "\u200ba ": "\u200ba",
        None: None,
    }
    check(text.one_line, cases)
    check(lambda value: text.one_line(text.one_line(value)), cases)


def test_one_line_handles_long_internal_whitespace(check):
    long_text = "a" + " " * 500_000 + "b"
    check(text.one_line, {long_text + " ": long_text})


def test_preview_counts_code_points(check):
    cases = {"😀😀😀😀": "😀😀😀", " a": " a", "": "NULL", None: "NULL"}
    check(lambda value: text.preview(value, 3), cases)


def test_parse_time_requires_valid_timestamp_in_exact_format(check):
    invalid_inputs = [
        "2023-02-29 10:00:00",
        "2024-11-05 24:00:00",
        "2024-11-05 23:59:60",
        "2024-11-5 10:00:00",
        "2024-11-05T10:00:00",
        "2024-11-05 10:00:00.5",
        "2024-11-05 10:00:00\n",
        "２０２４-11-05 10:00:00",
        "2024-11-05",
        "",
        None,
    ]
    valid_cases = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    check(times.parse_time, {**dict.fromkeys(invalid_inputs), **valid_cases})


def test_fractional_epoch_seconds_are_truncated(check):
    cases = {1730419199.999: "2024-10-31 23:59:59", 1730419200.0: "2024-11-01 00:00:00"}
    check(lambda value: times.format_time(times.from_epoch(value)), cases, "double")


def test_weeks_start_on_monday(check):
    cases = {"2024-11-03": date(2024, 10, 28), "2024-11-04": date(2024, 11, 4)}
    check(times.week_start, cases)


def test_topic_parsing_preserves_case_and_underscores(check):
    check(
        topics.topic_keyword,
        {"posts_drask_Tax_porch": "drask", "posts_velmor": "velmor"},
    )
    cases = {
        "posts_drask_Tax_porch": "Tax_porch",
        "posts_drask__": "_",
        "posts_velmor": None,
    }
    check(topics.topic_community, cases)


def test_aggregates_handle_nulls_and_negative_weights(spark):
    df = make_dataframe(
        spark,
        [(0.5, None, None), (1.0, -2, None)],
        "value double, weight int, none int",
    )
    aggregates = df.select(
        numbers.sum_or_zero("none"),
        numbers.weighted_mean("value", "weight"),
        numbers.safe_ratio(F.sum("value"), F.sum("weight")),
    )
    assert aggregates.first() == (0, None, None)
