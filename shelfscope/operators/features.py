"""Validation, scaling and pairwise regression of numeric clustering features."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from shelfscope.functions.features import (
    feature_array,
    extract_feature,
    to_feature_vector,
)
from shelfscope.functions.numbers import is_finite, to_plot_value, signed_log
from shelfscope.schema import FEATURES, IDENTITY_COLUMNS


def validate_features(df: DataFrame, features: Sequence[str]) -> None:
    """Raise ``ValueError`` unless ``features`` are one or more distinct numeric columns."""
    if not features or len(set(features)) < len(features):
        raise ValueError(
            f"features must be one or more different columns, not {list(features)}"
        )
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if invalid := [name for name in features if name not in numeric_cols]:
        raise ValueError(
            f"features {invalid} are unknown or not numeric; choose from {numeric_cols}"
        )


def validate_axes(features: Sequence[str], *axes: str) -> None:
    """Refuse a plot axis that is not one of the features. One feature may be on both axes."""
    if invalid := [axis for axis in axes if axis not in features]:
        raise ValueError(f"axes {invalid} are not among the features {list(features)}")


def short_feature_name(feature: str) -> str:
    """Return the short feature name used in derived columns such as ``centre_positive``."""
    return feature.removesuffix("_reviews")


def has_valid_features(df: DataFrame, features: Sequence[str]) -> Column:
    """Return a predicate that is true when no feature is null, NaN or infinite."""
    validate_features(df, features)
    float_cols = [
        f
        for f in features
        if isinstance(df.schema[f].dataType, (DoubleType, FloatType))
    ]
    not_null_checks = [F.col(name).isNotNull() for name in features]
    return reduce(
        operator.and_, not_null_checks + [is_finite(F.col(name)) for name in float_cols]
    )


def filter_valid_rows(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Keep rows whose features are all non-null and finite, preserving all columns."""
    return df.filter(has_valid_features(df, features))


def prepare_cluster_input(
    catalog: DataFrame,
    features: Sequence[str] = FEATURES,
    identity: Sequence[str] = IDENTITY_COLUMNS,
) -> DataFrame:
    """Filter the catalog to valid rows and select the ``identity`` and feature columns."""
    return filter_valid_rows(catalog, features).select(
        *dict.fromkeys([*identity, *features])
    )


def filter_valid_arrays(df: DataFrame, array_col: str, width: int) -> DataFrame:
    """Keep rows whose array has exactly ``width`` elements, all non-null and finite."""
    return df.filter((F.size(array_col) == width) & F.forall(array_col, is_finite))


def unpivot_features(catalog: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot to one row per valid game and feature, with its ``value`` and ``plotted`` value.

    Values are extracted by name from the same feature vector that would be used for fitting.
    """
    assembled = prepare_cluster_input(catalog, features).withColumn(
        "vector", to_feature_vector(feature_array(features))
    )
    values = F.array(
        *[extract_feature(F.col("vector"), features, name) for name in features]
    )
    entries = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("feature"),
            F.col("values")[position].alias("value"),
            to_plot_value(name, F.col("values")[position]).alias("plotted"),
        )
        for position, name in enumerate(features)
    ]
    extracted = assembled.withColumn("values", values)
    return extracted.select("row_no", "appid", F.inline(F.array(*entries)))


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the valid rows with each feature as a z-score, using the sample standard deviation.

    Constant features become 0.
    """
    valid_df = filter_valid_rows(df, features)
    stats = valid_df.agg(
        *[
            F.struct(
                F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_samp(name))
            )
            for name in features
        ]
    ).first()
    return valid_df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(features, stats)
        }
    )


def log_scale(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Apply :func:`signed_log` to the features of valid rows, so distances reflect ratios."""
    log_cols = {name: signed_log(F.col(name)) for name in features}
    return filter_valid_rows(df, features).withColumns(log_cols)


def fit_feature_pairs(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the least-squares line and correlation for each ordered pair of features.

    Each pair uses the rows where both of its features are valid. A single scan aggregates the
    moments for all pairs, and both orderings of a pair share the same moments.
    """
    if len(features) < 2:
        raise ValueError("fitting pairs takes at least two features")
    moments, fits = [], []
    for i, pair in enumerate(combinations(features, 2)):
        both_valid = has_valid_features(df, pair)
        first, second = (F.when(both_valid, F.col(name)) for name in pair)
        pair_moments = F.struct(
            F.count(first).alias("row_count"),
            F.covar_pop(first, second).alias("covariance"),
            F.array(_axis_moments(first), _axis_moments(second)).alias("axes"),
        )
        moments.append(pair_moments.alias(f"pair_{i}"))
        fits += [
            _regression_line(F.col(f"pair_{i}"), pair, x, y)
            for x, y in ((0, 1), (1, 0))
        ]
    return df.agg(*moments).select(F.inline(F.array(*fits)))


def _axis_moments(value: Column) -> Column:
    # Rounding can give a constant column a tiny non-zero variance; comparing min and max is exact.
    variance = F.when(F.min(value) < F.max(value), F.var_pop(value))
    return F.struct(F.avg(value).alias("mean"), variance.alias("variance"))


def _regression_line(
    moments: Column, names: Sequence[str], x_index: int, y_index: int
) -> Column:
    x = moments["axes"][x_index]
    y = moments["axes"][y_index]
    covariance = moments["covariance"]
    slope = F.try_divide(covariance, x["variance"])
    return F.struct(
        F.lit(names[x_index]).alias("x_axis"),
        F.lit(names[y_index]).alias("y_axis"),
        moments["row_count"].alias("row_count"),
        slope.alias("slope"),
        (y["mean"] - slope * x["mean"]).alias("intercept"),
        F.try_divide(covariance, F.sqrt(x["variance"] * y["variance"])).alias(
            "correlation"
        ),
    )
