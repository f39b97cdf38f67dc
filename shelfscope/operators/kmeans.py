"""K-means with MLlib, over the weighted distinct points of the rows."""

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.features import feature_array, to_feature_vector
from shelfscope.functions.numbers import hash_fraction
from shelfscope.model import ClusterFit, ClusterModel
from shelfscope.operators.features import (
    validate_features,
    filter_valid_arrays,
    filter_valid_rows,
)
from shelfscope.operators.weighted import (
    WEIGHT_COL,
    aggregate_weighted_points,
    evaluate_fit,
)

SEED = 1
MAX_ITERATIONS = 20
MIN_K = 2

# How many fits of a batch share the cluster at a time.
_MAX_PARALLEL_FITS = 8


class KMeansConfig(NamedTuple):
    """What to cluster on, and into how many clusters."""

    features: tuple[str, ...]
    k: int


def validate_k(k: int) -> None:
    """Refuse a number of clusters that is not a whole number of at least two."""
    if not isinstance(k, int) or k < MIN_K:
        raise ValueError(f"k must be a whole number of at least {MIN_K}, not {k!r}")


def fit_kmeans(
    rows: DataFrame, features: Sequence[str], k: int, seed: int = SEED
) -> ClusterModel:
    """Fit ``k`` centres to the usable rows, or one per point if there are fewer points.

    The start is random, so the result can change with the partitioning despite the seed. See
    :func:`lloyd.fit_kmeans_stable` for a fit that cannot.
    """
    validate_k(k)
    points = aggregate_weighted_points(filter_valid_rows(rows, features), features)
    return _fit_weighted_points(points, KMeansConfig(tuple(features), k), seed)


def fit_many(
    rows: DataFrame, settings: Iterable[KMeansConfig], seed: int = SEED
) -> dict[KMeansConfig, ClusterFit]:
    """Fit and measure a model for each setting. The rows are scanned once for all of them."""
    settings = list(dict.fromkeys(settings))
    for features, k in settings:
        validate_k(k)
        validate_features(rows, features)
    if not settings:
        return {}
    choices = list(dict.fromkeys(setting.features for setting in settings))
    columns = list(dict.fromkeys(name for features in choices for name in features))
    all_points = aggregate_weighted_points(rows, columns)

    def points_of(features: Sequence[str]) -> DataFrame:
        usable = filter_valid_rows(all_points, features)
        if len(features) == len(columns):
            return usable
        return aggregate_weighted_points(usable, features, weight=WEIGHT_COL)

    def fit(setting: KMeansConfig, points: DataFrame) -> ClusterFit:
        return evaluate_fit(
            points, _fit_weighted_points(points, setting, seed), WEIGHT_COL
        )

    # One fit waits for its slowest task in every iteration. Side by side, they fill those gaps.
    with ThreadPoolExecutor(_MAX_PARALLEL_FITS) as pool:

        def submit(task, *arguments):
            return pool.submit(
                inheritable_thread_target(rows.sparkSession)(task), *arguments
            )

        reduced = {features: submit(points_of, features) for features in choices}
        fits = {
            each: submit(fit, each, reduced[each.features].result())
            for each in settings
        }
        return {setting: future.result() for setting, future in fits.items()}


def fit_on_sample(
    rows: DataFrame, features: Sequence[str], k: int, fraction: float, seed: int = SEED
) -> tuple[ClusterModel, Column]:
    """Fit to a random share of the rows, or to all of them if none is drawn.

    Returns the model, and the condition that tells which rows it was fitted to.
    """
    drawn = hash_fraction(F.col("row_no"), seed) < fraction
    model = fit_kmeans(rows.filter(drawn), features, k, seed)
    return (
        (model, drawn)
        if model.centres
        else (fit_kmeans(rows, features, k, seed), F.lit(True))
    )


def cluster_arrays(
    rows: DataFrame, array_col: str, width: int, k: int, seed: int = SEED
) -> DataFrame:
    """Cluster rows whose features are one numeric array, and add ``prediction`` to the usable."""
    validate_k(k)
    usable = filter_valid_arrays(rows, array_col, width)
    points = aggregate_weighted_points(usable, [array_col])
    wanted = points.limit(k).count()
    if not wanted:
        return usable.withColumn("prediction", F.lit(None).cast("int"))
    vector = to_feature_vector(F.col(array_col))
    model = _fit_vectors(
        points.select(vector.alias("_vector"), WEIGHT_COL), k, seed, wanted
    )
    return model.transform(usable.withColumn("_vector", vector)).drop("_vector")


def _fit_weighted_points(
    points: DataFrame, setting: KMeansConfig, seed: int
) -> ClusterModel:
    """Fit weighted points. If there are no more than k, each is a centre and there is no fit."""
    features, k = setting
    centres = points.select(*features).take(k + 1)
    if len(centres) > k:
        vectors = points.select(
            to_feature_vector(feature_array(features)).alias("_vector"), WEIGHT_COL
        )
        centres = _fit_vectors(vectors, k, seed, wanted=k).clusterCenters()
    return ClusterModel(features, dict(enumerate(centres)))


def _fit_vectors(vectors: DataFrame, k: int, seed: int, wanted: int) -> KMeansModel:
    """Fit until ``wanted`` clusters have members.

    Each step of MLlib's start draws points by their distance from those drawn so far. A few
    extreme outliers can use up its two default steps and leave too few centres, in which case the
    fit starts again with more steps. The solver is named because the other one, which MLlib
    picks for wide vectors, crashes on too few centres.
    """
    estimator = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, solver="row")
    estimator.setFeaturesCol("_vector").setWeightCol(WEIGHT_COL)
    for start_steps in (2, k + 1, 2 * k + 1, 4 * k + 1):
        model = estimator.setInitSteps(start_steps).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) >= wanted:
            return model
    raise RuntimeError(
        f"no start gave {wanted} clusters with members; try the stable method"
    )
