"""Release trend analysis: yearly release counts and their linear regression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from shelfscope.functions.dates import VALID_YEAR_RANGE, parse_release_date
from shelfscope.functions.labels import year_label
from shelfscope.functions.planning import compute_once
from shelfscope.operators.series import (
    fill_gaps,
    fit_line,
    generate_line_points,
    with_fitted_line,
)
from shelfscope.operators.skew import lookup_join
from shelfscope.workspace import checkpoint

YearRange = tuple[int, int]

# Default number of points and year range used to plot the trend line.
LINE_POINTS = 100
LINE_YEAR_RANGE = (1997, 2023)

# Upper bound on the length of a yearly series, since years have four digits.
MAX_SERIES_YEARS = 9_999


def parse_release_dates(
    catalog_df: DataFrame, date_col: str = "release_date", formats: Sequence[str] = ()
) -> DataFrame:
    """Add ``release_day`` and ``year`` columns, dropping rows without a parseable release date.

    ``date_col`` may hold dates, timestamps, integer years, or strings in built-in or given formats.
    """
    if isinstance(
        catalog_df.schema[date_col].dataType,
        (DateType, TimestampType, TimestampNTZType),
    ):
        parsed_date = F.to_date(date_col)
    else:
        parsed_date = parse_release_date(F.col(date_col).cast("string"), formats)
    releases_df = catalog_df.withColumn("release_day", compute_once(parsed_date))
    return releases_df.filter(F.col("release_day").isNotNull()).withColumn(
        "year", F.year("release_day")
    )


def filter_by_year_range(
    releases_df: DataFrame, year_range: YearRange | None = VALID_YEAR_RANGE
) -> DataFrame:
    """Keep rows whose ``year`` is in the inclusive range, or all rows if the range is ``None``."""
    return (
        releases_df
        if year_range is None
        else releases_df.filter(F.col("year").between(*year_range))
    )


def filter_plausible_releases(catalog_df: DataFrame) -> DataFrame:
    """Keep rows with a plausible release year, as one outlier could zero-fill centuries."""
    return filter_by_year_range(parse_release_dates(catalog_df))


def get_year_bounds(releases_df: DataFrame) -> DataFrame:
    """Return a single row with ``min_year`` and ``max_year``."""
    return releases_df.agg(
        F.min("year").alias("min_year"), F.max("year").alias("max_year")
    )


def count_by_year(releases_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows as ``published_games``, grouped by ``group_cols`` and year."""
    return releases_df.groupBy(*group_cols, "year").agg(
        F.count("*").alias("published_games")
    )


def fill_missing_years(counts_df: DataFrame) -> DataFrame:
    """Add a zero count for each missing year between the first and last year."""
    return fill_gaps(counts_df, "year", ["published_games"])


def build_yearly_series(releases_df: DataFrame) -> DataFrame:
    """Return ``published_games`` per year, zero-filling gaps between the first and last year."""
    return fill_missing_years(count_by_year(releases_df))


def fit_trend(series_df: DataFrame) -> DataFrame:
    """Fit a line to a yearly series and return one row with its ``slope`` and ``intercept``."""
    return fit_line(series_df, "year", "published_games")


def with_trend(series_df: DataFrame) -> DataFrame:
    """Add ``slope``, ``intercept`` and ``fitted`` columns to a yearly series and sort by year."""
    return with_fitted_line(series_df, "year", "published_games").orderBy("year")


def with_goodness_of_fit(trend_df: DataFrame) -> DataFrame:
    """Add each year's ``residual``, and ``r_squared``, which is null if all counts are equal."""
    count = F.col("published_games")
    global_window = Window.partitionBy()
    has_variance = F.min(count).over(global_window) < F.max(count).over(global_window)
    return trend_df.withColumns(
        {
            "residual": count - F.col("fitted"),
            "r_squared": F.when(
                has_variance, F.regr_r2(count, "year").over(global_window)
            ),
        }
    ).orderBy("year")


def compute_catalog_trend(
    catalog_df: DataFrame,
    date_col: str = "release_date",
    fit_window: YearRange | None = None,
) -> DataFrame:
    """Return a catalog's yearly series and fitted trend, optionally limited to ``fit_window``."""
    return with_trend(
        build_yearly_series(
            filter_by_year_range(parse_release_dates(catalog_df, date_col), fit_window)
        )
    )


def generate_trend_line(
    fit_df: DataFrame,
    year_range: YearRange = LINE_YEAR_RANGE,
    points: int = LINE_POINTS,
) -> DataFrame:
    """Generate the points (``i``, ``x``, ``fitted``) used to plot a fitted trend."""
    return generate_line_points(fit_df, *year_range, points)


def build_trend_plot(series_df: DataFrame) -> DataFrame:
    """Build the trend plot data: a ``point`` row per year, followed by the fitted ``line`` rows.

    Columns: ``kind``, ``i`` (zero-based per kind), ``x`` and ``y``. The series is computed once.
    """
    # The series has only one row per year, so coalesce to one partition to avoid shuffles below.
    series_df = checkpoint(series_df.select("year", "published_games")).coalesce(1)
    points_df = series_df.select(
        F.lit("point").alias("kind"),
        (F.col("year") - F.min("year").over(Window.partitionBy())).alias("i"),
        F.col("year").cast("double").alias("x"),
        F.col("published_games").cast("double").alias("y"),
    )
    line_df = generate_trend_line(fit_trend(series_df)).select(
        F.lit("line"), "i", "x", "fitted"
    )
    return points_df.union(line_df)


def backtest_trend(series_df: DataFrame) -> DataFrame:
    """Forecast each year from a fit on all prior years, skipping years with fewer than two."""
    expanding_window = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_fitted_line(series_df, "year", "published_games", over=expanding_window)
        .filter(F.col("fitted").isNotNull())
        .select(
            "year",
            "published_games",
            F.col("fitted").alias("forecast"),
            (F.col("published_games") - F.col("fitted")).alias("error"),
        )
    )


def forecast_trend(series_df: DataFrame, years_ahead: int) -> DataFrame:
    """Extrapolate the trend, returning a ``forecast`` and ``standard_error`` per future year.

    The error is the least-squares standard error of prediction and requires three years of data.
    """
    if years_ahead < 1:
        raise ValueError("forecast at least one year")
    count = F.col("published_games")
    year = F.col("year")
    num_years = F.col("years")
    fit_df = series_df.agg(
        F.regr_slope(count, year).alias("slope"),
        F.regr_intercept(count, year).alias("intercept"),
        (F.regr_syy(count, year) * (1 - F.regr_r2(count, year))).alias(
            "squared_residuals"
        ),
        F.regr_sxx(count, year).alias("year_spread"),
        F.avg(year).alias("middle_year"),
        F.count("*").alias("years"),
        F.sequence(F.max(year) + 1, F.max(year) + years_ahead).alias("coming"),
    )
    residual_variance = F.try_divide(
        F.greatest("squared_residuals", F.lit(0.0)), num_years - 2
    )
    leverage = 1 / num_years + F.pow(year - F.col("middle_year"), 2) / F.col(
        "year_spread"
    )
    return (
        fit_df.filter(num_years > 1)
        .withColumn("year", F.explode("coming"))
        .select(
            year,
            (F.col("slope") * year + F.col("intercept")).alias("forecast"),
            F.sqrt(residual_variance * (1 + leverage)).alias("standard_error"),
        )
    )


def resolve_year_hovers(hovers_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Look up the year, count and label for each trend plot hover event; null if unmatched."""
    trend_hovers_df = hovers_df.filter(F.col("x_axis") == "year").select(
        "event_id", "x"
    )
    points_df = series_df.withColumn("x", F.col("year").cast("double"))
    joined_df = lookup_join(
        trend_hovers_df.dropDuplicates(["event_id"]),
        points_df,
        ["x"],
        "event_id",
        MAX_SERIES_YEARS,
    )
    label = year_label(F.col("year"), F.col("published_games"))
    return joined_df.select("event_id", "year", "published_games", label.alias("label"))
