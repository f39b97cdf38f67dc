"""Jobs that read from a CSV path: the trend plot and the end-to-end catalog analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.centres import (
    centre_column_names,
    create_centres_df,
    with_centres,
)
from shelfscope.operators.clustering import cluster_games
from shelfscope.operators.features import validate_axes, validate_features
from shelfscope.operators.kmeans import MIN_K, validate_k
from shelfscope.operators.plots import (
    take_first_per_cluster,
    get_default_axes,
    build_report_table,
    build_scatter_table,
)
from shelfscope.operators.saved_plots import build_plot_index
from shelfscope.operators.trend import (
    YearRange,
    compute_catalog_trend,
    fit_trend,
    generate_trend_line,
    build_trend_plot,
)
from shelfscope.schema import FEATURES
from shelfscope.sources.csv_files import read_games
from shelfscope.sources.results import ResultStore, Version


def plot_trend(
    spark: SparkSession,
    csv_path: str,
    fit_window: YearRange | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Return the yearly counts and fitted trend line of a CSV catalog, without clustering it.

    Rows with unparseable dates are excluded. No line is produced if there is only one year.
    """
    return build_trend_plot(
        compute_catalog_trend(
            read_games(spark, csv_path, delimiter), fit_window=fit_window
        )
    )


def analyze_catalog(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    features: Sequence[str] = FEATURES,
    k: int = MIN_K,
    axes: Sequence[str] | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Analyze a CSV file or directory, save the results and return a one-row summary.

    Writes the ``catalog``, the model's ``centres``, all ``assignments``, the ``report`` of 20 games
    per cluster, their ``scatter`` table and ``point_index`` for hovers, the ``yearly_series`` and
    the ``trend_line``. The tables are committed atomically, so an interrupted run is safe to retry.
    Input containing a malformed record is rejected.
    """
    validate_k(k)
    x, y = axes or get_default_axes(features)
    validate_axes(features, x, y)
    source_df = read_games(spark, csv_path, delimiter)
    validate_features(source_df, features)
    with ResultStore.for_job(spark, "analysis", output_dir).new_version() as version:
        # Parse the CSV once. Later steps read only the columns they need from the saved table.
        catalog_df = version.write("catalog", source_df)

        model, assignments_df = cluster_games(catalog_df, features, k)
        version.notes["model"] = model.to_dict()
        version.write("centres", create_centres_df(spark, model))
        assignments_df = version.write("assignments", assignments_df)
        sample_df = take_first_per_cluster(assignments_df)
        plot_cols = {
            "request_id": F.lit(0).cast("bigint"),
            "x_axis": F.lit(x),
            "y_axis": F.lit(y),
        }
        plot_cols |= dict.fromkeys(
            centre_column_names(FEATURES), F.lit(None).cast("double")
        )
        scatter_df = with_centres(
            build_scatter_table(sample_df, features, x, y).withColumns(plot_cols), model
        )
        scatter_df = version.write("scatter", scatter_df)
        version.write(
            "report", build_report_table(scatter_df.select(*sample_df.columns))
        )
        version.write("point_index", build_plot_index(scatter_df, features))

        series_df = version.write("yearly_series", compute_catalog_trend(catalog_df))
        version.write("trend_line", generate_trend_line(fit_trend(series_df)))
    return summarize_analysis(version)


def summarize_analysis(version: Version) -> DataFrame:
    """Summarize a saved analysis as one row of counts, year bounds and trend coefficients."""
    row_counts = {
        table: version.read(table).groupBy().count().scalar()
        for table in ("catalog", "assignments", "centres")
    }
    trend_df = version.read("yearly_series").agg(
        F.coalesce(F.sum("published_games"), F.lit(0)).alias("dated_rows"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.first("slope").alias("slope"),
        F.first("intercept").alias("intercept"),
    )
    return trend_df.select(
        row_counts["catalog"].alias("catalog_rows"),
        row_counts["assignments"].alias("clustered_rows"),
        row_counts["centres"].cast("int").alias("clusters"),
        *trend_df.columns,
    )
