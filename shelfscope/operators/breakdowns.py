"""Release breakdowns by cluster, publisher, genre and month, plus yearly metrics.

Every operator expects a ``year`` column, as produced by :func:`trend.parse_release_dates`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.dates import is_year_only, month_index, month_index_to_date
from shelfscope.functions.numbers import cents_to_dollars
from shelfscope.functions.text import genre_names
from shelfscope.operators.quantiles import median, with_cumulative_counts
from shelfscope.operators.series import fill_gaps, build_span_subquery, with_fitted_line
from shelfscope.operators.skew import broadcast_if_small
from shelfscope.operators.trend import MAX_SERIES_YEARS, count_by_year
from shelfscope.workspace import checkpoint


def fit_trends_over_shared_years(releases_df: DataFrame, group_col: str) -> DataFrame:
    """Return a yearly series and linear trend per group, over the same years for comparability."""
    counts_df = checkpoint(count_by_year(releases_df, [group_col]))
    series_df = fill_gaps(
        counts_df,
        "year",
        ["published_games"],
        [group_col],
        build_span_subquery(counts_df, "year"),
    )
    return with_fitted_line(
        series_df, "year", "published_games", Window.partitionBy(group_col)
    ).drop("fitted")


def fit_trends_over_active_years(releases_df: DataFrame, group_col: str) -> DataFrame:
    """Return one row per group with a linear fit of its counts from its first year to its last.

    Missing years count as 0 but need no gap filling: they add nothing to the sums over counts, and
    the squared deviations of n consecutive years from their mean sum to n(n² - 1)/12.
    """
    totals_df = releases_df.groupBy(group_col).agg(
        F.count("*").alias("published_games"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.sum("year").alias("year_sum"),
    )
    game_count = F.col("published_games")
    min_year = F.col("min_year")
    max_year = F.col("max_year")
    num_years = (max_year - min_year + 1).cast("double")
    sum_xy_deviations = (2 * F.col("year_sum") - (min_year + max_year) * game_count) / 2
    return (
        totals_df.withColumn(
            "slope",
            F.try_divide(
                sum_xy_deviations, num_years * (num_years * num_years - 1) / 12
            ),
        )
        .withColumn(
            "intercept",
            game_count / num_years - F.col("slope") * (min_year + max_year) / 2,
        )
        .drop("year_sum")
    )


def compute_genre_series(releases_df: DataFrame) -> DataFrame:
    """Count releases per genre and year, with share, year-over-year change and running total."""
    game_count = F.col("published_games")
    # Many games share a genre list, so pre-aggregate to split each list once per year, not per game.
    genre_lists_df = checkpoint(count_by_year(releases_df, ["genre"]))
    year_totals_df = genre_lists_df.groupBy("year").agg(
        F.sum(game_count).alias("year_total")
    )
    counts_df = (
        genre_lists_df.withColumn("genre", F.explode(genre_names(F.col("genre"))))
        .groupBy("genre", "year")
        .agg(F.sum(game_count).alias("published_games"))
    )
    genre_window = Window.partitionBy("genre").orderBy("year")
    return (
        fill_gaps(
            counts_df,
            "year",
            ["published_games"],
            ["genre"],
            build_span_subquery(genre_lists_df, "year"),
        )
        .join(broadcast_if_small(year_totals_df, MAX_SERIES_YEARS), "year", "left")
        .select(
            "genre",
            "year",
            game_count,
            (game_count / F.col("year_total")).alias("share"),
            (game_count - F.lag(game_count).over(genre_window)).alias("yearly_change"),
            F.sum(game_count).over(genre_window).alias("running_total"),
        )
    )


def compute_monthly_series(releases_df: DataFrame) -> DataFrame:
    """Count releases per month, with a trailing 12-month mean and the count from a year earlier.

    Year-only dates have no month and are excluded.
    """
    game_count = F.col("published_games")
    month_no = F.col("month_no")
    counts_df = (
        releases_df.filter(~is_year_only(F.col("release_date")))
        .groupBy(month_index(F.col("release_day")).alias("month_no"))
        .agg(F.count("*").alias("published_games"))
    )
    month_window = Window.orderBy(month_no)
    trailing_window = month_window.rowsBetween(-11, Window.currentRow)
    has_full_window = F.count("*").over(trailing_window) == 12
    return fill_gaps(counts_df, "month_no", ["published_games"]).select(
        month_index_to_date(month_no).alias("month_start"),
        game_count,
        F.when(has_full_window, F.avg(game_count).over(trailing_window)).alias(
            "trailing_mean"
        ),
        F.lag(game_count, 12).over(month_window).alias("year_before"),
    )


def compute_yearly_metrics(releases_df: DataFrame) -> DataFrame:
    """Compute yearly total and free releases, mean and median dollar price, and review counts."""
    price, game_count = F.col("price"), F.col("games")
    review_sums = [
        F.sum(name).alias(name) for name in ("positive_reviews", "negative_reviews")
    ]
    by_price_df = releases_df.groupBy("year", "price").agg(
        F.count("*").alias("games"), *review_sums
    )
    priced_game_count = F.sum(F.when(price.isNotNull(), game_count))
    cumulative_df = with_cumulative_counts(by_price_df, ["year"], "price", "games")
    metrics_df = cumulative_df.groupBy("year").agg(
        F.sum(game_count).alias("published_games"),
        F.sum(F.when(price == 0, game_count)).alias("free_games"),
        (F.sum(price.cast("double") * game_count) / priced_game_count).alias("mean"),
        median("price").alias("median"),
        *review_sums,
    )
    return fill_gaps(metrics_df, "year", ["published_games", "free_games"]).select(
        "year",
        "published_games",
        "free_games",
        cents_to_dollars(F.col("mean")).alias("mean_dollars"),
        cents_to_dollars(F.col("median")).alias("median_dollars"),
        "positive_reviews",
        "negative_reviews",
    )
