"""Test scalar functions. The malformed numeric and JSON inputs are synthetic."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from starmart.functions import dates, json_text, labels, numbers, text
from starmart.plans.dimensions import build_calendar
from starmart.session import create_small_df
from tests.support import column, rows


def assert_cases(spark, expression, data_type, cases):
    """Check `expression` against `cases`, which maps each value of column `x` to its expected result."""
    input_df = create_small_df(
        spark, [(value,) for value in cases], f"x {data_type}"
    ).repartition(1)
    assert dict(input_df.select("x", expression).collect()) == cases


def test_parse_integer_accepts_only_sign_and_ascii_digits(spark):
    valid = {
        " 7": 7,
        "+7 ": 7,
        "0007": 7,
        "-0": 0,
        str(-(2**63)): -(2**63),
        "0" * 50 + "1": 1,
    }
    invalid = [
        None,
        "",
        " ",
        "7.0",
        "7 uds",
        "1e2",
        "\t7",
        "7\n",
        "1_0",
        "٧",
        "--7",
        "7L",
        str(2**63),
    ]
    assert_cases(
        spark, numbers.parse_integer("x"), "string", valid | dict.fromkeys(invalid)
    )


def test_parse_money_rounds_half_away_from_zero_and_rejects_overflow(spark):
    valid = {
        "1.00005": "1.0001",
        "-1.00005": "-1.0001",
        "1.00004" + "9" * 60: "1.0000",
        " 1.25e+01 ": "12.5",
        ".5": "0.5",
        "+5.": "5",
        "99999999999999.99994": "99999999999999.9999",
        "5E-5": "0.0001",
        "1e-999999999": "0",
        "0e99": "0",
        "0" * 50 + "1.5": "1.5",
    }
    invalid = [
        None,
        "",
        ".",
        "12,50",
        "$3",
        "NaN",
        "inf",
        "1e",
        "1d",
        "99999999999999.99995",
    ]
    invalid += ["1e14", "1e999999999", "1e2147483647", "1e99999999999"]
    cases = {
        raw_value: Decimal(amount) for raw_value, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert_cases(spark, numbers.parse_money("x"), "string", cases)


def test_ratios_round_in_decimal_arithmetic(spark):
    cases = {
        Decimal("5.35"): Decimal("2.68"),
        Decimal("-5.35"): Decimal("-2.68"),
        None: None,
    }
    assert_cases(spark, numbers.rounded_ratio("x", "2", 2), "decimal(18,4)", cases)
    assert_cases(spark, numbers.rounded_ratio("1", "x", 2), "bigint", {0: None})


def test_date_key_from_text_does_not_parse_dates(spark):
    cases = {"2024-01-05": 20240105, " 20240105": 20240105, "2024-1-5": 202415, "-5": 5}
    assert_cases(
        spark,
        dates.date_key_from_text("x"),
        "string",
        cases | {"2024-01-05 10:00": None},
    )


@pytest.mark.parametrize("years", [dates.Years(2020, 2026), dates.Years(2021, 2021)])
def test_calendar_days_match_valid_dates_in_range(spark, years):
    expected_dates = [years.first_day + timedelta(n) for n in range(years.n_days)]
    keys_df = spark.range(20_180_000, 20_290_000)
    valid_df = keys_df.filter(dates.is_calendar_day("id", years))
    assert column(valid_df, "id") == [int(f"{day:%Y%m%d}") for day in expected_dates]
    assert (
        column(
            keys_df.withColumn("day", dates.date_from_key("id", years)).dropna(), "day"
        )
        == expected_dates
    )


def test_calendar_uses_iso_week_and_calendar_year(spark):
    assert rows(build_calendar(spark).filter("id IN (20210101, 20241230)")) == [
        (20210101, date(2021, 1, 1), 2021, 1, 1, 53, 5, "Enero", "Viernes"),
        (20241230, date(2024, 12, 30), 2024, 12, 4, 1, 1, "Diciembre", "Lunes"),
    ]


def test_year_range_rejects_reversed_bounds():
    with pytest.raises(ValueError):
        dates.Years(2026, 2020)


def test_month_labels(spark):
    assert_cases(spark, dates.month_number("x"), "int", {20231231: 2023 * 12 + 11})
    assert_cases(spark, dates.period_label("x"), "int", {2023 * 12: "2023-01"})
    assert_cases(
        spark, dates.month_label("x"), "int", {2024 * 12 + 8: "Septiembre 2024"}
    )


def test_run_timestamps_are_stored_as_utc(spark):
    local_noon = datetime(2027, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert_cases(
        spark, dates.utc_literal(local_noon), "int", {0: datetime(2027, 1, 1, 10)}
    )


def test_full_name_trims_whitespace_unless_strip_is_false(spark):
    cases = {"\t\u00a0Ana  Luz\u2003\n": "Ana  Luz", None: "", " " * 50_000 + "a": "a"}
    assert_cases(spark, text.full_name("x", "NULL"), "string", cases)
    assert_cases(
        spark,
        text.full_name("x", "NULL", strip=False),
        "string",
        {"Ana": "Ana ", None: " "},
    )


def test_sentiment_is_derived_from_rating(spark):
    cases = {
        1: "negativo",
        2: "negativo",
        3: "neutro",
        4: "positivo",
        5: "positivo",
        None: None,
    }
    assert_cases(spark, text.sentiment("x"), "int", cases)


def test_external_ids_are_padded_without_truncation(spark):
    assert_cases(
        spark, text.external_id("x"), "bigint", {1: "EXT-00001", 123456: "EXT-123456"}
    )


def test_words_ignore_case_accents_and_punctuation(spark):
    spellings = ["¡El ENVÍO, añejo!", "el envi\u0301o an\u0303ejo"]
    cases = dict.fromkeys(spellings, ["el", "envio", "anejo"])
    assert_cases(spark, text.words("x"), "string", cases | {"?": []})


def test_format_cell_truncates_by_code_point(spark):
    cases = {"🌿" * 36: "🌿" * 36, "🌿" * 37: "🌿" * 34 + "…", None: ""}
    assert_cases(spark, labels.format_cell("x"), "string", cases)


@pytest.mark.parametrize(
    "label, cases",
    [
        (labels.whole_label, {"1234.5": "1,235", "-2.5": "-3", "-0.4": "0"}),
        (labels.money_label, {"1234.505": "$1,234.51", "-1": "$-1.00"}),
        (labels.compact_label, {"999.99": "999", "34500": "35k", "999999": "1000k"}),
        (labels.compact_label, {"1250000": "1.3M", "2e9": "2000.0M"}),
    ],
)
def test_number_labels(spark, label, cases):
    assert_cases(
        spark,
        label("x"),
        "decimal(18,4)",
        {Decimal(n): expected for n, expected in cases.items()},
    )


def test_json_must_be_exactly_one_value(spark):
    valid = ["[]", " {}\n", "7", "null", '"x"', "[[1], {}]"]
    invalid = [
        "",
        "[1",
        "[1] x",
        "[1]]",
        "1, 2",
        "[1,]",
        "['a']",
        "[NaN]",
        "[01]",
        '["\n"]',
        "<p>",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_cases(spark, json_text.is_json("x"), "string", cases)
    assert_cases(
        spark,
        json_text.parse_json_array("x"),
        "string",
        dict.fromkeys([*invalid, *valid[1:5]]),
    )


def test_parse_json_array_does_not_treat_strings_as_objects(spark):
    cases = {
        r'["{\"id\":1}", {"id": "{"}, "\u007b}"]': [None, '{"id":"{"}', None],
        "[]": [],
    }
    assert_cases(spark, json_text.parse_json_array("x"), "string", cases)
