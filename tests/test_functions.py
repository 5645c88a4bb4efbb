"""Tests for column functions. The malformed input strings are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.types import FloatType, IntegerType, LongType, TimestampType

from clickmill.functions.conditions import (
    has_allowed_values,
    null_as_false,
    all_null,
    concat_matching_names,
    all_not_null,
)
from clickmill.functions.parsing import field_count, parse
from clickmill.functions.synthetic_ids import (
    count_full_groups,
    group_size,
    synthetic_id,
)
from clickmill.functions.times import utc_date, utc_hour, utc_time
from clickmill.functions.values import finite_or_null, strip_query_string
from tests.builders import at, make_df


def assert_maps(spark, data_type: str, expression, expected: dict):
    df = make_df(spark, list(enumerate(expected)), f"n int, x {data_type}")
    results = [row[1] for row in sorted(df.select("n", expression).collect())]
    assert dict(zip(expected, results)) == expected


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            LongType(),
            {"007": 7, "-3": -3, str(2**63 - 1): 2**63 - 1},
            [str(2**63), " 7", "7.0"],
        ),
        (
            IntegerType(),
            {"+5": 5, "2147483647": 2**31 - 1},
            ["3000000000", "7\n", "٣", ""],
        ),
        (
            FloatType(),
            {"-2.50": -2.5, ".5": 0.5, "1e2": 100.0},
            ["NaN", "$5", "5f", "free"],
        ),
    ],
)
def test_numbers_are_parsed_strictly(spark, data_type, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, None])
    assert_maps(spark, "string", parse(col("x"), data_type), expected)


def test_timestamps_are_parsed_as_utc_in_any_session_timezone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    valid_inputs = [
        "2024-02-29 10:15:00 UTC",
        "2024-02-29T10:15:00Z",
        "2024-02-29 10:15:00",
    ]
    valid_inputs += ["2024-02-29T12:15:00.000+02:00"]
    invalid_inputs = [
        "2023-02-29 10:15:00 UTC",
        "2024-02-29 24:00:00 UTC",
        "2024",
        "10:15:00",
        "now",
    ]
    expected = dict.fromkeys(valid_inputs, at("2024-02-29 10:15").timestamp())
    epoch_seconds = unix_seconds(parse(col("x"), TimestampType()))
    assert_maps(
        spark, "string", epoch_seconds, expected | dict.fromkeys(invalid_inputs)
    )


def test_utc_functions_ignore_session_timezone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    end_of_day = at("2024-02-29 23:59:59.999999")
    pre_epoch = at("1969-12-31 23:59:59.500")
    expected_dates = {
        end_of_day: date(2024, 2, 29),
        pre_epoch: date(1969, 12, 31),
        None: None,
    }
    assert_maps(spark, "timestamp", utc_date("x"), expected_dates)
    expected_hours = {end_of_day: at("2024-02-29 23:00").timestamp(), pre_epoch: -3600}
    assert_maps(spark, "timestamp", unix_seconds(utc_hour("x")), expected_hours)
    assert_maps(
        spark, "date", unix_seconds(utc_time(col("x"), 60)), {date(1970, 1, 2): 86460}
    )


def test_group_size_rounds_half_to_even_and_is_at_least_one(spark):
    expected = {None: 1, 0.0: 1, 0.5: 1, 1.5: 2, 2.5: 2, 2.51: 3, 3.5: 4}
    assert_maps(spark, "double", group_size("x"), expected)


def test_count_full_groups_is_exact_beyond_double_precision(spark):
    assert_maps(
        spark,
        "long",
        count_full_groups("x", lit(3)),
        {2**62 + 1: (2**62 + 1) // 3, 2: 0},
    )


def test_synthetic_ids_are_one_based_and_unpadded(spark):
    expected = {0: "fake_id_1_2024-03-01", 9: "fake_id_10_2024-03-01"}
    assert_maps(spark, "long", synthetic_id(col("x"), lit(date(2024, 3, 1))), expected)


def test_field_count_ignores_quoted_commas(spark):
    assert_maps(spark, "string", field_count("x"), {"": 1, ",,": 3, 'a,"b,c",""': 3})


def test_non_finite_values_become_null(spark):
    expected = {float("nan"): None, float("-inf"): None, None: None, -1.5: -1.5}
    assert_maps(spark, "double", finite_or_null("x"), expected)


def test_strip_query_string_truncates_at_first_question_mark(spark):
    assert_maps(
        spark, "string", strip_query_string("x"), {"/a?b?c": "/a", "/a": "/a", "?": ""}
    )


def test_null_and_allowed_value_conditions(spark):
    is_allowed = has_allowed_values({"x": ["a"]})
    matching_names = concat_matching_names(
        {
            "set": all_not_null("x"),
            "null": all_null("x"),
            "listed": is_allowed,
            "not": ~null_as_false(is_allowed),
        }
    )
    expected = {"a": "set,listed", "A": "set,not", None: "null,not"}
    assert_maps(spark, "string", matching_names, expected)
