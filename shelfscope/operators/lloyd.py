"""K-means with explicit initialization: deterministic fits, warm starts and per-group fits.

MLlib's DataFrame API supports none of these, so this module implements Lloyd's algorithm (1982) as
one aggregation per iteration, with farthest-first initialization (Gonzalez, 1985). All groups are
updated in the same pass, and only their centres and totals are collected to the driver.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import islice
from math import frexp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfscope.model import ClusterFit, ClusterModel, Point
from shelfscope.operators.features import filter_valid_rows
from shelfscope.operators.kmeans import MAX_ITERATIONS, validate_k
from shelfscope.operators.weighted import (
    WEIGHT_COL,
    GroupedPoints,
    ModelsByGroup,
    aggregate_weighted_points,
)
from shelfscope.sources.small import collect_bounded
from shelfscope.workspace import cached

# All groups' centres are embedded in the query plan as a literal, so the group count is capped.
MAX_GROUPS = 1_000

_GROUP_COL = "_group"
_SINGLE_GROUP_ID = 0


def fit_kmeans_stable(
    rows: DataFrame, features: Sequence[str], k: int, iterations: int = MAX_ITERATIONS
) -> ClusterModel:
    """Fit up to ``k`` centres deterministically, so the result depends only on the row values.

    Initialization favours outliers, so small clusters of extreme games are likely.
    """
    fits = fit_per_group(rows, F.lit(_SINGLE_GROUP_ID), features, k, iterations)
    return fits[_SINGLE_GROUP_ID].model if fits else ClusterModel(tuple(features), {})


def fit_per_group(
    rows: DataFrame,
    group: Column,
    features: Sequence[str],
    k: int,
    iterations: int = MAX_ITERATIONS,
) -> dict[int, ClusterFit]:
    """Return a deterministic fit, with final totals, for each non-null integer ``group`` value.

    Centre 0 is initialized to the group's row with the lowest ``row_no``. Each subsequent centre
    is the row farthest from those already chosen, with ties broken by lowest ``row_no``.
    Initialization stops early if every row coincides with a centre.
    """
    validate_k(k)
    with _prepare_grouped_points(
        rows, group, features, k, F.min("row_no").alias("row_no")
    ) as grouped:
        steps = _run_lloyd_iterations(grouped, _init_farthest_first(grouped, k))
        return next(islice(steps, iterations, None))


def refine_model(
    rows: DataFrame, model: ClusterModel, iterations: int
) -> Iterator[ClusterFit]:
    """Warm-start from ``model``, yielding each iteration's fit before updating its centres."""
    if not model.centres or iterations < 1:
        return
    with _prepare_grouped_points(
        rows, F.lit(_SINGLE_GROUP_ID), model.features, model.k
    ) as grouped:
        for fits in islice(
            _run_lloyd_iterations(grouped, {_SINGLE_GROUP_ID: model}), iterations
        ):
            yield fits[_SINGLE_GROUP_ID]


@contextmanager
def _prepare_grouped_points(
    rows: DataFrame, group: Column, features: Sequence[str], k: int, *extras: Column
) -> Iterator[GroupedPoints]:
    keyed_df = (
        filter_valid_rows(rows, features)
        .withColumn(_GROUP_COL, group)
        .dropna(subset=[_GROUP_COL])
    )
    with cached(
        aggregate_weighted_points(keyed_df, [_GROUP_COL, *features], *extras)
    ) as points:
        yield GroupedPoints(
            points,
            _GROUP_COL,
            features,
            k,
            *_choose_sum_type_and_scales(points, features),
        )


def _init_farthest_first(grouped: GroupedPoints, k: int) -> ModelsByGroup:
    features = grouped.features

    def select_centres(candidates: DataFrame, sort_key: Column) -> dict[int, Point]:
        centres_df = candidates.groupBy(_GROUP_COL).agg(
            F.min_by(F.struct(*features), sort_key)
        )
        centre_rows = collect_bounded(centres_df, MAX_GROUPS, "groups to cluster")
        return {key: tuple(map(float, point)) for key, point in centre_rows}

    first_centres = select_centres(grouped.points, F.col("row_no"))
    models = {
        key: ClusterModel(features, {0: point}) for key, point in first_centres.items()
    }
    farthest_first_order = F.struct(-F.col("squared_distance"), "row_no")
    for cluster_id in range(1, k):
        for key, point in select_centres(
            grouped.assigned(models), farthest_first_order
        ).items():
            if point not in models[key].centres.values():
                models[key] = ClusterModel(
                    features, {**models[key].centres, cluster_id: point}
                )
        if all(model.k <= cluster_id for model in models.values()):
            break
    return models


def _run_lloyd_iterations(
    grouped: GroupedPoints, initial_models: ModelsByGroup
) -> Iterator[dict[int, ClusterFit]]:
    """Yield all groups' fits for each iteration indefinitely, without recomputing converged ones."""
    fits, active_models = {}, initial_models
    while True:
        if active_models:
            fits = fits | grouped.measure(active_models)
            active_models = {
                key: fit.moved()
                for key, fit in fits.items()
                if fit.moved() != fit.model
            }
        yield fits


def _choose_sum_type_and_scales(
    points: DataFrame, features: Sequence[str]
) -> tuple[str, dict[str, float]]:
    """Choose a type and scale factors that make sums order-independent, unlike sums of doubles.

    Uses ``bigint`` when the sums cannot overflow and otherwise a decimal, which is several times
    slower. Each fractional feature is scaled by a power of two so its largest value has 62 bits.
    """
    abs_values = [F.abs(F.col(name).cast("double")) for name in features]
    bound_exprs = [
        F.array(F.max(value), F.sum(value * F.col(WEIGHT_COL))) for value in abs_values
    ]
    bounds = points.agg(*bound_exprs).first()
    scales = {
        name: 2.0 ** min(62 - frexp(max_abs or 0)[1], 1023)
        for name, (max_abs, _) in zip(features, bounds)
        if not isinstance(points.schema[name].dataType, IntegralType)
    }
    fits_in_bigint = not scales and all((total or 0) < 2**62 for _, total in bounds)
    return "bigint" if fits_in_bigint else "decimal(19,0)", scales
