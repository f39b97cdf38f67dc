"""Tests for the release trend, checked against hand-computed values and NumPy."""

from datetime import date

import numpy as np
import pytest

from shelfscope.operators import trend
from shelfscope.plans.shared_sql import PLAUSIBLE_SERIES
from shelfscope.plans.trends import release_forecast, release_trend, release_trend_line
from shelfscope.sources.small import create_local_dataframe
from tests.support.compare import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.support.tables import SAMPLE_GAMES, create_dataframe, make_games_from_dates


def series_of(spark, rows):
    return trend.build_yearly_series(
        trend.parse_release_dates(create_dataframe(spark, "games", rows))
    )


def test_missing_year_is_zero_filled_and_included_in_fit(spark):
    series_df = series_of(spark, SAMPLE_GAMES)
    assert collect_sorted_rows(series_df) == [
        (2018, 2),
        (2019, 2),
        (2020, 0),
        (2021, 3),
        (2022, 4),
    ]
    assert trend.get_year_bounds(series_df).first() == (2018, 2022)
    assert tuple(trend.fit_trend(series_df).first()) == pytest.approx((0.5, -1007.8))


def test_trend_and_trend_line_match_numpy(spark, sample_dir):
    rows = collect_sorted_rows(release_trend(spark, sample_dir))
    years, counts, slopes, intercepts, fitted = np.array(rows).T
    coefficients = np.polyfit(years, counts, deg=1)
    assert (slopes[0], intercepts[0]) == pytest.approx(coefficients)
    assert fitted == pytest.approx(np.polyval(coefficients, years))

    _, x, y = np.array(collect_sorted_rows(release_trend_line(spark, sample_dir))).T
    assert x == pytest.approx(np.linspace(1997, 2023, 100)) and (x[0], x[-1]) == (
        1997,
        2023,
    )
    assert y == pytest.approx(np.polyval(coefficients, x))


@pytest.mark.parametrize("dates", [[], ["TBA", None], ["2020", "2020/5/5"]])
def test_trend_line_is_empty_with_fewer_than_two_years(spark, dates):
    fit_df = trend.fit_trend(series_of(spark, make_games_from_dates(dates)))
    assert collect_sorted_rows(fit_df) == [(None, None)]
    assert trend.generate_trend_line(fit_df).isEmpty()


def test_outlier_year_extends_series_unless_fit_window_is_set(spark):
    games_df = create_dataframe(
        spark, "games", make_games_from_dates(["0201/1/1", "2020", "2021"])
    )
    assert trend.compute_catalog_trend(games_df).count() == 2021 - 201 + 1
    assert trend.compute_catalog_trend(games_df, fit_window=(1996, 2023)).count() == 2


def test_r_squared_is_null_for_constant_counts(spark):
    flat_trend_df = trend.with_trend(
        series_of(spark, make_games_from_dates(["2019", "2020", "2021"]))
    )
    assert set(
        collect_sorted_rows(
            trend.with_goodness_of_fit(flat_trend_df), "residual", "r_squared"
        )
    ) == {(0.0, None)}


@pytest.mark.parametrize(
    ("column_type", "value"),
    [("date", date(2020, 5, 5)), ("int", 2020), ("string", "2020")],
)
def test_parse_release_dates_supports_custom_column_name_and_multiple_types(
    spark, column_type, value
):
    df = create_local_dataframe(spark, [(value,), (None,)], f"launched {column_type}")
    assert collect_sorted_rows(trend.parse_release_dates(df, "launched"), "year") == [
        (2020,)
    ]


def test_forecast_and_standard_error_match_numpy(spark, data_dir):
    series = fetch_sql_rows(data_dir, PLAUSIBLE_SERIES)
    expected = []
    if series:
        years, counts = np.array(series).T
        year_offsets = years - years.max()
        coefficients, covariance = np.polyfit(year_offsets, counts, deg=1, cov=True)
        residual_variance = (
            (counts - np.polyval(coefficients, year_offsets)) ** 2
        ).sum() / (len(years) - 2)
        expected = [
            (
                years.max() + x,
                np.polyval(coefficients, x),
                np.sqrt(residual_variance + [x, 1] @ covariance @ [x, 1]),
            )
            for x in (1, 2, 3)
        ]
    assert_same_rows(collect_sorted_rows(release_forecast(spark, data_dir)), expected)


def test_forecast_requires_two_years_and_standard_error_requires_three(spark):
    def collect_forecast(*dates):
        return collect_sorted_rows(
            trend.forecast_trend(series_of(spark, make_games_from_dates(dates)), 1)
        )

    assert collect_forecast("2020") == []
    assert collect_forecast("2020", "2021", "2021") == [(2022, 3.0, None)]
