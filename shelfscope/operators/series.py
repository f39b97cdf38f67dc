"""Gap filling and linear regression for yearly or monthly time series.

A series is already aggregated, so its length is bounded by the date range regardless of data
volume. This makes it safe to hold an entire series in one window partition or map.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def fill_gaps(
    series: DataFrame,
    step_col: str,
    count_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    span: Column | None = None,
) -> DataFrame:
    """Add a row for every missing integer between the minimum and maximum of ``step_col``.

    In added rows, ``count_cols`` are 0 and other measures are null. With ``group_cols``, each group
    is a separate series; pass ``span`` (see :func:`build_span_subquery`) to give all the same steps.
    """
    measure_cols = [
        name for name in series.columns if name not in (step_col, *group_cols)
    ]
    collected = series.groupBy(*group_cols).agg(
        F.map_from_entries(
            F.collect_list(F.struct(step_col, F.struct(*measure_cols)))
        ).alias("_known"),
        _build_step_sequence(step_col).alias("_steps"),
    )
    if span is not None:
        collected = collected.withColumn("_steps", span)
    step_values = F.try_element_at("_known", F.col(step_col))
    return (
        collected.withColumn(step_col, F.explode("_steps"))
        .select(
            *group_cols,
            step_col,
            *[step_values[name].alias(name) for name in measure_cols]
        )
        .fillna(0, list(count_cols))
    )


def build_span_subquery(rows: DataFrame, step_col: str) -> Column:
    """Return a scalar subquery for the array of all steps from the table's minimum to its maximum."""
    return rows.agg(_build_step_sequence(step_col)).scalar()


def fit_line(series: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the least-squares ``slope`` and ``intercept``, null unless x varies."""
    return series.agg(
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept")
    )


def with_fitted_line(
    series: DataFrame, x: str, y: str, over: WindowSpec | None = None
) -> DataFrame:
    """Add ``slope``, ``intercept`` and ``fitted`` from a linear fit over the series or a window."""
    over = Window.partitionBy() if over is None else over
    coefficients = {
        "slope": F.regr_slope(y, x).over(over),
        "intercept": F.regr_intercept(y, x).over(over),
    }
    return series.withColumns(coefficients).withColumn(
        "fitted", _evaluate_line(F.col(x))
    )


def generate_line_points(
    fit: DataFrame, start: float, stop: float, num_points: int
) -> DataFrame:
    """Evaluate a line at evenly spaced ``x``, endpoints included. A null slope yields no rows."""
    if num_points < 2:
        raise ValueError("a line needs at least two points")
    return (
        fit.filter(F.col("slope").isNotNull())
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .withColumn("x", start + F.col("i") * float(stop - start) / (num_points - 1))
        .select("i", "x", _evaluate_line(F.col("x")).alias("fitted"))
    )


def _build_step_sequence(step_col: str) -> Column:
    return F.sequence(F.min(step_col), F.max(step_col))


def _evaluate_line(x: Column) -> Column:
    return F.col("slope") * x + F.col("intercept")
