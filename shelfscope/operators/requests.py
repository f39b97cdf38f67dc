"""Validate saved clustering requests and fit models for the valid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.kmeans import MIN_K, KMeansConfig, fit_many
from shelfscope.operators.skew import broadcast_if_small
from shelfscope.schema import FEATURES
from shelfscope.sources.small import collect_bounded, create_local_dataframe

# The cluster counts that a user can request.
ALLOWED_K = range(MIN_K, 8)

STATUS_OK = "ok"

# Feature order does not affect a fit, so there is one config per non-empty feature subset and k.
_MAX_CONFIGS = (2 ** len(FEATURES) - 1) * len(ALLOWED_K)

_FIT_SCHEMA = (
    "fitted_features array<string>, k int, rows_used bigint, clusters int, spread double,"
    " cost double, fitted_centres array<array<double>>"
)


def with_validation_status(requests: DataFrame) -> DataFrame:
    """Add a ``status`` column: ``ok``, or the first validation error. Nulls fail validation."""
    features = F.col("features")
    num_valid_features = F.size(_normalize_request_features())
    checks = {
        "bad_features": (num_valid_features > 0)
        & (num_valid_features == F.size(features)),
        "bad_k": F.col("k").isin(*ALLOWED_K),
        "bad_axis": F.array_contains(features, F.col("x_axis"))
        & F.array_contains(features, F.col("y_axis")),
    }
    errors = [
        F.when(~passed.eqNullSafe(True), error_code)
        for error_code, passed in checks.items()
    ]
    return requests.withColumn("status", F.coalesce(*errors, F.lit(STATUS_OK)))


def resolve_request_configs(
    requests: DataFrame,
) -> tuple[DataFrame, list[KMeansConfig]]:
    """Return the requests with their ``status``, and the distinct configs of the valid ones.

    ``k`` and ``fitted_features`` form the join key from a request to its fit. ``fitted_features``
    is null for invalid requests.
    """
    validated = with_validation_status(requests).withColumn(
        "fitted_features",
        F.when(F.col("status") == STATUS_OK, _normalize_request_features()),
    )
    distinct_configs = validated.select("k", "fitted_features").dropna().distinct()
    config_rows = collect_bounded(distinct_configs, _MAX_CONFIGS, "different settings")
    return validated, [KMeansConfig(tuple(features), k) for k, features in config_rows]


def reorder_centre_coordinates(centres: Column) -> Column:
    """Reorder each centre's coordinates from ``fitted_features`` order to ``features`` order."""

    def reorder(centre: Column) -> Column:
        by_feature = F.map_from_arrays("fitted_features", centre)
        return F.transform("features", lambda name: by_feature[name])

    return F.transform(centres, reorder)


def fit_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every request with its ``status`` and, if that is ``ok``, its fit results.

    The results are ``rows_used``, ``clusters``, ``cost``, ``spread`` (the single-cluster cost)
    and ``centres`` in the request's feature order. Requests with the same features and k share
    one fit, so the fitting work does not grow with the number of requests.
    """
    validated, configs = resolve_request_configs(requests)
    fit_rows = [
        (
            features,
            k,
            fit.rows,
            fit.model.k,
            fit.spread,
            fit.cost,
            [*fit.model.centres.values()],
        )
        for (features, k), fit in fit_many(catalog, configs).items()
    ]
    fits = broadcast_if_small(
        create_local_dataframe(requests.sparkSession, fit_rows, _FIT_SCHEMA),
        len(fit_rows),
    )
    return (
        validated.join(fits, ["fitted_features", "k"], "left")
        .withColumn("centres", reorder_centre_coordinates(F.col("fitted_centres")))
        .drop("fitted_features", "fitted_centres")
    )


def _normalize_request_features() -> Column:
    """Return the request's supported features, deduplicated and in canonical order."""
    return F.array_intersect(F.lit(list(FEATURES)), "features")
