"""Test column expressions against handwritten cases and plain Python equivalents."""

import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from shelfscope.functions import dates, features, labels, numbers, text
from shelfscope.schema import COLUMN_TITLES
from shelfscope.sources.small import create_local_dataframe
from tests.support.tables import SAMPLE_GAMES, create_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, settings):
    """Assert that an expression maps each key of ``cases`` to its value, with ANSI mode on and off."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_cases(expression, input_type: str, cases: dict) -> None:
        input_df = create_local_dataframe(
            spark, [(value,) for value in cases], f"value {input_type}"
        )
        results = [
            row[0] for row in input_df.select(expression(F.col("value"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_release_year_parses_only_the_four_default_formats(check):
    valid = {"2018/1/5": 2018, " 2019-07-04 ": 2019, "jUN 9, 2021": 2021, "2022": 2022}
    valid |= {"0201/1/1": 201, "2000/2/29": 2000, "9999-12-31": 9999}
    invalid = [
        None,
        "",
        "TBA",
        "2020/13/40",
        "2021/2/30",
        "1900/2/29",
        "0000",
        "2020/1-1",
    ]
    invalid += [
        "2019/7",
        "21/3/4",
        "June 9, 2021",
        "Feb 30, 2021",
        "2020\n",
        "2018/5/6 maybe",
    ]
    check(dates.release_year, "string", valid | dict.fromkeys(invalid))


def test_release_year_custom_formats_override_defaults(check):
    cases = {"14.03.2018": 2018, "Oct 2021": 2021, "2018/1/5": None, "31.02.2018": None}
    check(
        lambda value: dates.release_year(value, ["dd.MM.yyyy", "MMM yyyy"]),
        "string",
        cases,
    )


def test_utc_date_ignores_session_time_zone(check, settings):
    settings({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    days = [date(2023, 3, 31), date(1969, 12, 31)]
    cases = {
        datetime(*day.timetuple()[:3], 23, 59, 59, 999, timezone.utc): day
        for day in days
    }
    check(dates.utc_date, "timestamp", cases)


def test_month_index_round_trip_returns_first_day_of_month(check):
    cases = {date(2020, 12, 31): date(2020, 12, 1), date(2021, 1, 15): date(2021, 1, 1)}
    check(lambda day: dates.month_index_to_date(dates.month_index(day)), "date", cases)


@pytest.mark.parametrize(
    ("truncate", "cases"),
    [
        (
            True,
            {"A name longer than twenty": "A name longer tha...", "x" * 20: "x" * 20},
        ),
        (5, {"🎲" * 6: "🎲🎲...", "🎲" * 5: "🎲" * 5, " a\n": " a\n", None: None}),
        (3, {"abcd": "abc"}),
        (False, {"x" * 99: "x" * 99}),
    ],
)
def test_format_cell_truncation(check, truncate, cases):
    check(lambda value: text.format_cell(value, truncate), "string", cases)


def test_genre_and_tag_names_are_deduplicated(check):
    genre_cases = {"A, b ,,a": ["a", "b"], "x: 1": ["x: 1"], "": [], None: None}
    check(text.genre_names, "string", genre_cases)
    check(
        text.tag_names,
        "string",
        {"A: 3, b, a:1:2, : 4": ["a", "b"], "İ: 1": ["İ".lower()]},
    )


def test_numbers_are_parsed_strictly(check):
    invalid_cases = dict.fromkeys(
        [None, "", "free", "+5", " 5", "5\n", "1,204", "٥", "1e3", "nan"]
    )
    check(
        numbers.parse_integer,
        "string",
        invalid_cases | {"-007": -7, "19.99": None, str(2**63): None},
    )
    fraction_cases = {"-12.50": -12.5, "5.": None, "9" * 400: None}
    check(numbers.parse_fraction, "string", invalid_cases | fraction_cases)
    key_cases = {" +0010 ": 10, "-7": -7, "10.0": None, "10\n": None, "9" * 20: None}
    check(numbers.parse_app_key, "string", key_cases)


def test_cents_to_dollars_round_trip_is_lossless(spark):
    cents = F.col("id")
    round_tripped = numbers.dollars_to_cents(numbers.cents_to_dollars(cents))
    assert spark.range(-100, 1_000_001).filter(round_tripped != cents).isEmpty()


def test_grid_arithmetic_is_exact_across_64_bit_range(check):
    values = [-(2**63), -501, -500, -1, 0, 1, 499, 500, 2**53 - 1, 2**62, 2**63 - 1]
    check(
        lambda value: numbers.floor_divide(value, 500),
        "bigint",
        {v: v // 500 for v in values},
    )
    power_cases = {v: 2 ** (v.bit_length() - 1) if v > 0 else 0 for v in values}
    check(numbers.power_of_two_floor, "bigint", power_cases)


def test_float_text_matches_python_str(check):
    values = [
        0.0,
        12.5,
        -25.0,
        1e7,
        123456789.125,
        1e15,
        1e16,
        -1.5e300,
        1e-4,
        0.00012345,
        1e-5,
    ]
    values += [math.nan, math.inf, -math.inf]
    check(
        labels.float_text,
        "double",
        {value: str(value) for value in values} | {None: None},
    )


def test_label_formatting(spark):
    game_df = create_dataframe(spark, "games", SAMPLE_GAMES).filter("appid = 10")
    labels_df = game_df.select(
        labels.default_label(F.col("appid"), F.col("name")),
        labels.row_label(["name", "price"]),
        labels.row_label(["appid", "ccu"], COLUMN_TITLES),
        labels.year_label(F.lit(2020), F.lit(0)),
        labels.cluster_label(F.lit(0)),
    )
    assert list(labels_df.first()) == [
        "AppID: 10\nName: Kappa",
        "name: Kappa\nprice: None\n",
        "App ID: 10\nCCU: None\n",
        "Year: 2020\nGames Published: 0",
        "Cluster 1",
    ]


def test_extracts_feature_from_vector_by_name(spark):
    feature_names = ["negative_reviews", "price"]
    vector = features.to_feature_vector(features.feature_array(feature_names))
    game_df = create_dataframe(spark, "games", SAMPLE_GAMES).filter("appid = 4")
    extracted_cols = [
        features.extract_feature(vector, feature_names, name) for name in feature_names
    ]
    assert game_df.select(*extracted_cols).first() == (50, 1999)
    with pytest.raises(ValueError, match="not one of the features"):
        features.extract_feature(vector, feature_names, "ccu")
