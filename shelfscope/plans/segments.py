"""Catalog segmentation jobs, where each cluster of a preset model is a store segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.labels import cluster_label
from shelfscope.operators import centres, cluster_stats
from shelfscope.operators.clustering import ClusteringResult
from shelfscope.operators.comparison import compute_model_overlap, evaluate_models
from shelfscope.operators.migrations import count_migrations
from shelfscope.operators.plots import filter_by_cluster
from shelfscope.schema import FEATURES, IDENTITY_COLUMNS
from shelfscope.sources.models import (
    DEFAULT_MODEL,
    models_from_table,
    load_preset_model,
)
from shelfscope.sources.results import ResultStore
from shelfscope.sources.tables import read_table


def preset_clustering(
    spark: SparkSession, data_dir: str, model_name: str
) -> ClusteringResult:
    """Load a preset model and assign each game with complete features to its nearest centre."""
    model = load_preset_model(spark, data_dir, model_name)
    return ClusteringResult(
        model, centres.assign_clusters(read_table(spark, data_dir, "games"), model)
    )


def assign_clusters(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Assign games to the clusters of a preset model without fitting.

    Returns one row per game with complete features, with its Euclidean ``distance`` to the centre.
    Ties go to the lower cluster number.
    """
    _, assigned_df = preset_clustering(spark, data_dir, model_name)
    label = cluster_label(F.col("prediction")).alias("cluster_label")
    return cluster_stats.with_distance(assigned_df).select(
        *IDENTITY_COLUMNS, "prediction", label, "distance"
    )


def cluster_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
    prediction: int = 1,
) -> DataFrame:
    """Write ``members`` partitioned by cluster, so single-cluster reads use partition pruning.

    Returns the saved members of cluster ``prediction``.
    """
    _, assigned_df = preset_clustering(spark, data_dir, model_name)
    members_df = assigned_df.select(*IDENTITY_COLUMNS, *FEATURES, "prediction")
    with ResultStore.for_job(
        spark, "cluster_members", output_dir
    ).new_version() as version:
        saved_df = version.write("members", members_df, partition_by=["prediction"])
    return filter_by_cluster(saved_df, prediction)


def cluster_profiles(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Summarize each cluster's size, prices and reviews to help label it.

    Returns one row per centre; empty clusters have 0 ``members`` and null statistics. Prices are in
    cents, and ``positive_share`` is the fraction of the cluster's reviews that are positive.
    """
    model, assigned_df = preset_clustering(spark, data_dir, model_name)
    return cluster_stats.profile_clusters(assigned_df, model)


def cluster_representatives(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, n: int = 20
) -> DataFrame:
    """Find the games nearest to each centre, as representative examples of the cluster.

    Returns up to ``n`` rows per cluster, with ``position`` ranking them by ascending distance.
    """
    _, assigned_df = preset_clustering(spark, data_dir, model_name)
    representatives_df = cluster_stats.find_representatives(assigned_df, n)
    return representatives_df.select(
        "prediction", "position", *IDENTITY_COLUMNS, "distance"
    )


def cluster_outliers(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    radii: float = 3.0,
) -> DataFrame:
    """Find the outliers in each cluster, such as hits, flops and data errors.

    Returns one row per game whose distance to the centre exceeds ``radii`` times the cluster's
    ``radius``, defined as the root mean square distance of its members.
    """
    model, assigned_df = preset_clustering(spark, data_dir, model_name)
    outliers_df = cluster_stats.find_outliers(assigned_df, model, radii)
    return outliers_df.select(*IDENTITY_COLUMNS, "prediction", "distance", "radius")


def cluster_top_tags(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, n: int = 10
) -> DataFrame:
    """Find each cluster's most frequent tags and their lift relative to the full catalog.

    Returns up to ``n`` rows per cluster, with tags lowercased. ``tagged`` counts games, not votes.
    A ``lift`` of 2 means the tag's share of the cluster is twice its share of the catalog.
    """
    model, assigned_df = preset_clustering(spark, data_dir, model_name)
    return cluster_stats.get_top_tags(assigned_df, model, n)


def publisher_cluster_mix(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Compute each publisher's distribution of games across clusters and flag its main cluster.

    Returns one row per publisher and cluster with at least one game. Publisher names are trimmed
    and lowercased, and games without a publisher are excluded.
    """
    _, assigned_df = preset_clustering(spark, data_dir, model_name)
    return cluster_stats.compute_cluster_distribution(
        cluster_stats.with_normalized_publisher(assigned_df), "publisher"
    )


def cluster_migrations(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Count the apps that stay in, enter, leave or switch clusters after updates are applied.

    Returns one row per state transition. A state is a cluster label, ``unusable`` or ``absent``,
    and each appid is counted in exactly one transition.
    """
    return count_migrations(
        read_table(spark, data_dir, "games"),
        read_table(spark, data_dir, "game_updates"),
        load_preset_model(spark, data_dir, model_name),
    )


def cluster_model_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cluster overlap between each pair of preset models.

    Returns one row per model pair and cluster pair with games in common. ``share_of_a`` is the
    fraction of the first model's cluster that those games represent.
    """
    models = models_from_table(read_table(spark, data_dir, "preset_centres"))
    return compute_model_overlap(read_table(spark, data_dir, "games"), models)


def cluster_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the preset models on cluster cohesion and separation, for model selection.

    Returns one row per model. A lower ``cost`` means tighter clusters. ``silhouette`` ranges from
    -1 to 1 (higher is better) and requires at least two non-empty clusters.
    """
    models = models_from_table(read_table(spark, data_dir, "preset_centres"))
    return evaluate_models(read_table(spark, data_dir, "games"), models)
