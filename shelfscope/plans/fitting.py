"""K-means fitting jobs. They use games with valid values for all features, including duplicates."""

from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.numbers import signed_exp
from shelfscope.model import ClusterFit, ClusterTotals
from shelfscope.operators.centres import (
    assign_clusters,
    centre_column_names,
    centre_schema_ddl,
    with_centres,
)
from shelfscope.operators.clustering import DEFAULT_K, cluster_games
from shelfscope.operators.features import (
    prepare_cluster_input,
    unpivot_features,
    log_scale,
    short_feature_name,
    standardize,
)
from shelfscope.operators.kmeans import (
    MAX_ITERATIONS,
    KMeansConfig,
    cluster_arrays,
    fit_many,
    fit_on_sample,
)
from shelfscope.operators.lloyd import fit_per_group, refine_model
from shelfscope.operators.migrations import filter_usable_updates
from shelfscope.operators.requests import ALLOWED_K, STATUS_OK, fit_requests
from shelfscope.operators.trend import filter_plausible_releases
from shelfscope.operators.weighted import evaluate_fit
from shelfscope.schema import FEATURES
from shelfscope.sources.models import load_model, load_preset_model, save_model
from shelfscope.sources.results import ResultStore
from shelfscope.sources.small import create_local_dataframe
from shelfscope.sources.tables import read_table

_CLUSTER_FIELDS = f"members bigint, cost double, {centre_schema_ddl(FEATURES)}"


def cluster_features(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = ("discount", "price", "ccu"),
) -> DataFrame:
    """Unpivot the given numeric features into their model input values and plotted values.

    One row per valid game and feature. ``position`` is the feature's zero-based index.
    """
    return unpivot_features(read_table(spark, data_dir, "games"), features)


def cluster_catalog(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURES,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Cluster games by price and reviews, and return each game with its cluster and centre.

    One row per valid game. Cluster IDs are zero-based and arbitrary.
    """
    model, assignments_df = cluster_games(
        read_table(spark, data_dir, "games"), features, k
    )
    return with_centres(assignments_df, model)


def cluster_catalog_stable(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Cluster games deterministically, so results are reproducible for audits and diffs.

    One row per valid game. See :func:`lloyd.fit_per_group` for the initialization, which also
    determines the cluster IDs.
    """
    model, assignments_df = cluster_games(
        read_table(spark, data_dir, "games"), k=k, method="stable"
    )
    return with_centres(assignments_df, model).drop(*FEATURES)


def cluster_catalog_scaled(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Cluster on standardized features, so review counts do not dominate price.

    The ``z_`` columns and the centres are z-scores.
    """
    scaled_df = standardize(read_table(spark, data_dir, "games"), FEATURES)
    model, assignments_df = cluster_games(scaled_df, k=k)
    z_score_names = {name: f"z_{short_feature_name(name)}" for name in FEATURES}
    return (
        with_centres(assignments_df, model)
        .drop("appid", "name")
        .withColumnsRenamed(z_score_names)
    )


def cluster_catalog_log_scaled(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Cluster on log-scaled features, so a few very popular games do not take up most clusters.

    The centres are converted back to cents and review counts.
    """
    scaled_df = log_scale(read_table(spark, data_dir, "games"), FEATURES)
    model, assignments_df = cluster_games(scaled_df, k=k)
    unscaled_centres = {
        name: signed_exp(F.col(name)) for name in centre_column_names(FEATURES)
    }
    return (
        with_centres(assignments_df, model)
        .drop(*FEATURES)
        .withColumns(unscaled_centres)
    )


def kmeans_fit_on_sample(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, fraction: float = 0.1
) -> DataFrame:
    """Fit on a random sample to reduce training time, then assign all games to clusters.

    One row per valid game. ``in_sample`` flags the rows used for training.
    """
    games_df = prepare_cluster_input(read_table(spark, data_dir, "games"))
    model, in_sample = fit_on_sample(games_df, FEATURES, k, fraction)
    assignments_df = assign_clusters(games_df, model).withColumn("in_sample", in_sample)
    return with_centres(
        assignments_df.select("row_no", "in_sample", "prediction"), model
    )


def cluster_feature_arrays(
    spark: SparkSession, data_dir: str, width: int = 64, k: int = 7
) -> DataFrame:
    """Cluster embeddings, whose features are stored in one array column instead of named columns.

    One row per embedding that has ``width`` finite elements.
    """
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return cluster_arrays(embeddings_df, "embedding", width, k).select(
        "vec_id", "prediction"
    )


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model for every allowed k, to support choosing k with the elbow method.

    One row per k and cluster. ``cost`` is the within-cluster sum of squared distances.
    """
    fits = fit_many(
        read_table(spark, data_dir, "games"),
        [KMeansConfig(FEATURES, k) for k in ALLOWED_K],
    )
    rows = [
        (config.k, *cluster)
        for config, fit in fits.items()
        for cluster in _iter_cluster_rows(fit)
    ]
    return create_local_dataframe(
        spark, rows, f"k int, prediction int, {_CLUSTER_FIELDS}"
    )


def kmeans_feature_subsets(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Fit a model for every feature subset, to show how each feature affects the clusters.

    One row per subset and cluster. Each fit uses all games with valid values for its subset, and
    centre coordinates are null for the excluded features.
    """
    subset_sizes = range(1, len(FEATURES) + 1)
    configs = [
        KMeansConfig(subset, k)
        for size in subset_sizes
        for subset in combinations(FEATURES, size)
    ]
    rows = [
        (",".join(config.features), cluster_id, fit.rows, *stats)
        for config, fit in fit_many(
            read_table(spark, data_dir, "games"), configs
        ).items()
        for cluster_id, *stats in _iter_cluster_rows(fit)
    ]
    schema = f"features string, prediction int, rows_used bigint, {_CLUSTER_FIELDS}"
    return create_local_dataframe(spark, rows, schema)


def kmeans_per_release_year(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Cluster each plausible release year separately, to track how game segments shift over time.

    One row per year and cluster. The fits are deterministic and do not depend on the physical
    layout of the data.
    """
    releases_df = filter_plausible_releases(read_table(spark, data_dir, "games"))
    fits = fit_per_group(releases_df, F.col("year"), FEATURES, k)
    rows = [
        (year, *cluster)
        for year in sorted(fits)
        for cluster in _iter_cluster_rows(fits[year])
    ]
    return create_local_dataframe(
        spark, rows, f"year int, prediction int, {_CLUSTER_FIELDS}"
    ).drop("cost")


def kmeans_warm_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "k7",
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Warm-start k-means from a preset model and return its clusters after every iteration.

    Each iteration is saved on completion, so rerunning with the same ``output_dir`` resumes from
    the last saved one. ``members`` and ``cost`` are measured before the centres are updated.
    """
    store = ResultStore.for_job(spark, "warm_start", output_dir)
    initial_model = load_preset_model(spark, data_dir, model_name)
    history = [
        ClusterFit.from_dict(version.notes["fit"]) for version in store.versions()
    ][::-1]
    if history and history[0].model != initial_model:
        raise ValueError(
            f"{store.folder.path} holds a fit that began from other centres"
        )
    model = history[-1].moved() if history else initial_model
    for fit in refine_model(
        read_table(spark, data_dir, "games"), model, iterations - len(history)
    ):
        store.save_notes(fit=fit.to_dict(), model=fit.moved().to_dict())
        history.append(fit)
    rows = [
        (iteration, *cluster)
        for iteration, fit in enumerate(history[:iterations], start=1)
        for cluster in _iter_cluster_rows(ClusterFit(fit.moved(), fit.totals))
    ]
    return create_local_dataframe(
        spark, rows, f"round_no int, centre_no int, {_CLUSTER_FIELDS}"
    )


def run_cluster_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the saved clustering requests, reporting errors and fitting the valid ones.

    One row per request. Valid requests include the ``cost`` of their fit and, as a baseline, the
    single-cluster cost in ``spread``. Writes a ``models`` table with the features and centres of
    every valid request.
    """
    results_df = fit_requests(
        read_table(spark, data_dir, "cluster_requests"),
        read_table(spark, data_dir, "games"),
    )
    valid_df = results_df.filter(F.col("status") == STATUS_OK)
    with ResultStore.for_job(
        spark, "requested_models", output_dir
    ).new_version() as version:
        version.write("models", valid_df.select("request_id", "features", "centres"))
    return results_df.select(
        "request_id", "status", "rows_used", "clusters", "spread", "cost"
    )


def score_updates_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Fit and save a model, then reload it to score later updates against the catalog baseline.

    Costs are mean squared distances. A much higher cost on the updates indicates model drift.
    """
    store = ResultStore.for_job(spark, "catalog_model", output_dir)
    (catalog_fit,) = fit_many(
        read_table(spark, data_dir, "games"), [KMeansConfig(FEATURES, k)]
    ).values()
    save_model(catalog_fit.model, store)

    model = load_model(store)
    updates_df = filter_usable_updates(
        read_table(spark, data_dir, "game_updates"), model
    ).distinct()
    updates_fit = evaluate_fit(updates_df, model)
    rows = []
    for cluster_id, centre in model.centres.items():
        baseline = catalog_fit.totals[cluster_id]
        current = updates_fit.totals[cluster_id]
        rows.append(
            (
                cluster_id,
                *centre,
                baseline.members,
                current.members,
                _mean_cost(baseline),
                _mean_cost(current),
            )
        )
    metrics_ddl = "catalog_rows bigint, update_rows bigint, catalog_cost double, update_cost double"
    return create_local_dataframe(
        spark, rows, f"prediction int, {centre_schema_ddl(FEATURES)}, {metrics_ddl}"
    )


def _iter_cluster_rows(fit: ClusterFit) -> Iterator[tuple]:
    """Yield each cluster's ID, size, cost and centre, with null for features not in the model."""
    for cluster_id, centre in fit.model.centres.items():
        coordinates = dict(zip(fit.model.features, centre))
        yield cluster_id, fit.totals[cluster_id].members, fit.totals[
            cluster_id
        ].cost, *map(coordinates.get, FEATURES)


def _mean_cost(totals: ClusterTotals) -> float | None:
    return totals.cost / totals.members if totals.members else None
