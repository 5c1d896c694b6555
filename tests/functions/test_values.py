"""Tests for the label, numeric, date and text column functions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import days, histories, labels, numbers, text
from tallyhouse.plans.players import SCORING_THRESHOLDS
from tallyhouse.plans.traffic import TRAFFIC_SOURCES
from tallyhouse.session import overridden
from tests.support import collect_rows


@pytest.fixture
def check(frame):
    """Check a column function against a list of ``(input, expected)`` pairs."""

    def assert_results(column_fn, data_type, cases):
        input_df = frame(
            f"n int, value {data_type}", [(n, case[0]) for n, case in enumerate(cases)]
        )
        results = collect_rows(input_df, "n", column_fn(F.col("value")).alias("result"))
        assert [(case[0], result) for case, (_, result) in zip(cases, results)] == cases

    return assert_results


def test_classify_tier_thresholds_are_exclusive(check):
    cases = [(20.1, "star"), (20, "good"), (15, "average"), (10, "bad"), (None, "bad")]
    check(
        lambda score: labels.classify_tier(score, SCORING_THRESHOLDS, "bad"),
        "double",
        cases,
    )


def test_classify_referrer_uses_first_matching_rule(check):
    cases = [
        ("google.example/linkedin", "Linkedin"),
        ("chat.commons", "Twitter"),
        ("taco", "taco"),
        ("lnkd.example/google", "Google"),
        ("GOOGLE", "GOOGLE"),
        ("a.kurstav.example", "On Site"),
        ("", ""),
        (None, None),
    ]
    check(
        lambda referrer: labels.classify_referrer(referrer, TRAFFIC_SOURCES),
        "string",
        cases,
    )


def test_growth_ratio_handles_zeros_nulls_and_empty_histories(check):
    cases = [
        ([(2,), (9,), (3,)], 1.5),
        ([(0,), (7,)], 7),
        ([(None,), (7,)], None),
        ([], None),
    ]
    check(
        lambda h: histories.growth_ratio(h, "pts"), "array<struct<pts: double>>", cases
    )


def test_is_integer_text(check):
    valid = [" 7 ", "+0007", "-2147483648", "0" * 40 + "1"]
    invalid = ["", "1.0", "1e3", "2147483648", "7\n", "\t7", "- 7", "٧"]
    cases = [(value, value in valid) for value in valid + invalid]
    check(numbers.is_integer_text, "string", cases)


def test_non_finite_values_become_null(check):
    cases = [
        (-1.5, -1.5),
        (float("inf"), None),
        (float("-inf"), None),
        (float("nan"), None),
    ]
    check(numbers.finite, "double", cases)


def test_ipv4_number_requires_four_valid_octets(check):
    malformed = [
        "1.2.3",
        "1.2.3.256",
        " 1.2.3.4",
        "1.2.3.4\n",
        "1.2.3.0004",
        "::1.2.3.4",
        None,
    ]
    cases = [("0.0.1.2", 258), ("255.255.255.255", 2**32 - 1), ("000.00.001.010", 266)]
    check(
        text.ipv4_number, "string", cases + [(address, None) for address in malformed]
    )


def test_utc_parsing_is_strict_and_ignores_session_time_zone(spark, check):
    invalid = [
        "2023-02-29T08:05:09.120Z",
        "2023-03-31T24:00:00.000Z",
        "2023-03-31T23:59:60.000Z",
        "2023-03-31T08:05:09Z",
        "2023-03-31 08:05:09.120Z",
        "2023-03-31T08:05:09.120+00:00",
        "2023-03-31T08:05:09.120Z\n",
        "0000-01-01T00:00:00.000Z",
    ]
    instant = datetime(2023, 3, 31, 23, 5, 9, 120_000, tzinfo=UTC)
    cases = [
        ("2023-03-31T23:05:09.120Z", instant),
        *[(value, None) for value in invalid],
    ]
    before_epoch = datetime(1969, 12, 31, 23, tzinfo=UTC)
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        check(text.parse_utc_time, "string", cases)
        check(days.utc_day, "timestamp", [(instant, date(2023, 3, 31))])
        check(days.utc_day, "timestamp", [(before_epoch, date(1969, 12, 31))])


def test_parse_json_object_requires_single_complete_object(check):
    # The malformed inputs are synthetic test data.
    malformed = [
        '{"a":"x"',
        '{"a":"x"} x',
        '{"a":"x"}]',
        '{"a":"x"},{}',
        '{"a":"x"}{}',
        "{'a':'x'}",
    ]
    malformed += [
        '[{"a":"x"}]',
        '{"a":"x",}',
        '{"b":NaN}',
        '"{}"',
        '""',
        "[]",
        "42",
        "null",
        "",
        None,
    ]
    malformed += ['{"a":"x"},{"_closing":true}] junk', '{"a":"x"},{"_closing":"0"}]']
    cases = [(' {"a":"\\u00e9\\n", "b":[{"a":1}]}\n', ("é\n",)), ("{}", (None,))]
    cases += [
        ('{"a":"x","_closing":[1]}', ("x",)),
        *((value, None) for value in malformed),
    ]
    check(lambda value: text.parse_json_object(value, "a string"), "string", cases)


def test_unicode_upper_uses_full_case_mapping(check):
    check(text.unicode_upper, "string", [("straße i", "STRASSE I"), (None, None)])


def test_json_and_maps_preserve_null_fields(check):
    check(
        lambda value: text.to_json_object({"a": value}), "int", [(None, '{"a":null}')]
    )
    check(
        lambda value: text.to_string_map({"a": value}), "int", [(None, [("a", None)])]
    )
