"""Release trend and time series jobs. Catalog rows are counted without deduplication."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.functions.dates import VALID_YEAR_RANGE
from shelfscope.operators.breakdowns import (
    compute_genre_series,
    compute_monthly_series,
    fit_trends_over_active_years,
    fit_trends_over_shared_years,
    compute_yearly_metrics,
)
from shelfscope.operators.centres import assign_clusters
from shelfscope.operators.cluster_stats import with_normalized_publisher
from shelfscope.operators.features import fit_feature_pairs
from shelfscope.operators.trend import (
    backtest_trend,
    compute_catalog_trend,
    resolve_year_hovers,
    fit_trend,
    forecast_trend,
    filter_plausible_releases,
    parse_release_dates,
    generate_trend_line,
    with_goodness_of_fit,
    get_year_bounds,
    build_yearly_series,
)
from shelfscope.sources.models import DEFAULT_MODEL, load_preset_model
from shelfscope.sources.tables import read_table


def release_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count releases per year and fit a linear trend to measure the store's growth.

    Returns one row per year from the first to the last, with missing years zero-filled. The fit is
    null if there is only one year. All parseable years are included, so a mistyped year extends the
    series; :func:`release_trend_windowed` excludes such outliers.
    """
    return compute_catalog_trend(read_table(spark, data_dir, "games"))


def release_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 100 points for plotting the :func:`release_trend` line from 1997 to 2023.

    The result is empty if the catalog has fewer than two distinct years.
    """
    return generate_trend_line(fit_trend(_load_yearly_series(spark, data_dir)))


def release_year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum release year, which set the range of the trend plot.

    Returns a single row, with nulls if no date can be parsed. Outlier years are included.
    """
    return get_year_bounds(parse_release_dates(read_table(spark, data_dir, "games")))


def describe_trend_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each hover on the trend plot to its year, release count and label.

    Returns one row per deduplicated hover event whose x axis is ``year``. Hovers that do not
    exactly match a year in the series get nulls.
    """
    hovers = read_table(spark, data_dir, "hover_events")
    return resolve_year_hovers(hovers, _load_yearly_series(spark, data_dir))


def release_trend_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trend over the valid year range only and report goodness of fit.

    Returns one row per year, as in :func:`release_trend`, plus its ``residual`` and the fit's
    ``r_squared``.
    """
    games = read_table(spark, data_dir, "games")
    return with_goodness_of_fit(
        compute_catalog_trend(games, fit_window=VALID_YEAR_RANGE)
    )


def release_trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend by predicting each valid year from the preceding years.

    Returns one row per year, starting from the third. A positive ``error`` means actual releases
    exceeded the forecast.
    """
    return backtest_trend(
        build_yearly_series(_load_plausible_releases(spark, data_dir))
    )


def release_forecast(
    spark: SparkSession, data_dir: str, years_ahead: int = 3
) -> DataFrame:
    """Forecast releases by extrapolating the trend of the valid years, with uncertainty estimates.

    Returns one row for each of the ``years_ahead`` years after the last year with releases.
    """
    return forecast_trend(
        build_yearly_series(_load_plausible_releases(spark, data_dir)), years_ahead
    )


def cluster_release_trends(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Fit a trend per cluster of a preset model to identify growing segments.

    Returns one row per year for each cluster with releases. All clusters span the same range of
    valid years, with missing years zero-filled.
    """
    model = load_preset_model(spark, data_dir, model_name)
    assigned_df = assign_clusters(_load_plausible_releases(spark, data_dir), model)
    return fit_trends_over_shared_years(assigned_df, "prediction")


def publisher_release_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend over each publisher's active years to identify rising or falling output.

    Returns one row per publisher, with names trimmed and lowercased. The fit spans the publisher's
    first to last valid year, and is null if those are equal.
    """
    return fit_trends_over_active_years(
        with_normalized_publisher(_load_plausible_releases(spark, data_dir)),
        "publisher",
    )


def genre_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a yearly release series per genre to track changes in share.

    Returns one row per genre and valid year. A game is counted once for each of its genres, so a
    year's shares can sum to more than 1.
    """
    return compute_genre_series(_load_plausible_releases(spark, data_dir))


def monthly_release_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count releases per month, with metrics that separate seasonality from trend.

    Returns one row per month in the valid year range, from the first to the last with releases.
    ``trailing_mean`` and ``year_before`` are null until enough history is available.
    """
    return compute_monthly_series(_load_plausible_releases(spark, data_dir))


def yearly_price_and_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price and review metrics by release year.

    Returns one row per valid year, including gap years with no releases. The mean and exact median
    price are in dollars and ignore nulls.
    """
    return compute_yearly_metrics(_load_plausible_releases(spark, data_dir))


def feature_pair_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to each pair of plot axes to identify correlated features.

    Returns one row per ordered feature pair, computed over games where both are non-null. The fit
    is null if x is constant, and ``correlation`` is null if either feature is constant.
    """
    return fit_feature_pairs(read_table(spark, data_dir, "games"))


def _load_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_yearly_series(
        parse_release_dates(read_table(spark, data_dir, "games"))
    )


def _load_plausible_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_plausible_releases(read_table(spark, data_dir, "games"))
