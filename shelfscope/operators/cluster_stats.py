"""Cluster statistics. ``assigned_df`` is always the output of :func:`centres.assign_clusters`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.text import normalize_name, tag_names
from shelfscope.model import ClusterModel
from shelfscope.operators.quantiles import median, with_cumulative_counts
from shelfscope.operators.skew import broadcast_if_small, top_n_per_group
from shelfscope.sources.small import create_local_dataframe


def with_distance(assigned_df: DataFrame) -> DataFrame:
    """Add each row's Euclidean ``distance`` to its centre."""
    return assigned_df.withColumn("distance", F.sqrt("squared_distance"))


def compute_cluster_sizes(assigned_df: DataFrame) -> DataFrame:
    """Count the ``members`` of each non-empty cluster."""
    return assigned_df.groupBy("prediction").agg(F.count("*").alias("members"))


def join_cluster_stats(
    df: DataFrame, stats_df: DataFrame, model: ClusterModel
) -> DataFrame:
    """Join ``stats_df``, which has one row per cluster, to ``df`` on ``prediction``."""
    return df.join(broadcast_if_small(stats_df, model.k), "prediction")


def profile_clusters(assigned_df: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute each cluster's size, feature means, price statistics and positive review share.

    Empty clusters are included.
    """
    game_count, price = F.col("games"), F.col("price")
    by_price_df = assigned_df.groupBy("prediction", "price").agg(
        F.count("*").alias("games"),
        F.sum(F.col("positive_reviews").cast("double")).alias("positive"),
        F.sum(F.col("negative_reviews").cast("double")).alias("negative"),
    )
    zero_counts_df = create_local_dataframe(
        assigned_df.sparkSession,
        [(cluster_id, 0) for cluster_id in model.centres],
        "prediction int, games bigint",
    )

    def mean_per_game(total: Column) -> Column:
        return F.try_divide(F.sum(total), F.sum(game_count))

    total_reviews = F.sum("positive") + F.sum("negative")
    cumulative_df = with_cumulative_counts(
        by_price_df, ["prediction"], "price", "games"
    )
    grouped = cumulative_df.unionByName(
        zero_counts_df, allowMissingColumns=True
    ).groupBy("prediction")
    return grouped.agg(
        F.sum(game_count).alias("members"),
        mean_per_game(price.cast("double") * game_count).alias("mean_price"),
        mean_per_game(F.col("positive")).alias("mean_positive"),
        mean_per_game(F.col("negative")).alias("mean_negative"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        median("price").alias("median_price"),
        F.try_divide(F.sum("positive"), total_reviews).alias("positive_share"),
    )


def find_representatives(assigned_df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` rows nearest to each centre, breaking ties by lowest ``row_no``."""
    return with_distance(
        top_n_per_group(assigned_df, ["prediction"], ["squared_distance", "row_no"], n)
    )


def find_outliers(
    assigned_df: DataFrame, model: ClusterModel, radii: float
) -> DataFrame:
    """Return rows that are more than ``radii`` times their cluster's ``radius`` from its centre.

    The radius is the root mean square (RMS) distance of the cluster's members from the centre.
    """
    stats_df = assigned_df.groupBy("prediction").agg(
        F.count("*").alias("members"), F.sum("squared_distance").alias("cost")
    )
    members, cost = F.col("members"), F.col("cost")
    # Avoid sqrt and division so that rounding does not flag rows exactly on the threshold.
    is_outlier = F.col("squared_distance") * members > radii**2 * cost
    outliers_df = join_cluster_stats(assigned_df, stats_df, model).filter(is_outlier)
    return (
        with_distance(outliers_df)
        .withColumn("radius", F.sqrt(cost / members))
        .drop("members", "cost")
    )


def get_top_tags(assigned_df: DataFrame, model: ClusterModel, n: int) -> DataFrame:
    """Return the ``n`` most common tags in each cluster.

    ``lift`` is the tag's share of the cluster's games divided by its share of all games.
    """
    tag_counts_df = (
        assigned_df.select(
            "prediction", F.explode(tag_names(F.col("tags"))).alias("tag")
        )
        .groupBy("prediction", "tag")
        .agg(F.count("*").alias("tagged"))
        .withColumn("all_tagged", F.sum("tagged").over(Window.partitionBy("tag")))
    )
    sizes_df = compute_cluster_sizes(assigned_df).withColumn(
        "all_members", F.sum("members").over(Window.partitionBy())
    )
    top_tags_df = top_n_per_group(
        tag_counts_df, ["prediction"], [F.desc("tagged"), "tag"], n
    )
    lift = (F.col("tagged") / F.col("members")) / (
        F.col("all_tagged") / F.col("all_members")
    )
    return join_cluster_stats(top_tags_df, sizes_df, model).select(
        "prediction", "position", "tag", "tagged", lift.alias("lift")
    )


def with_normalized_publisher(df: DataFrame) -> DataFrame:
    """Drop rows with a null or blank ``publisher``, then trim and lowercase the name."""
    valid_df = df.filter(F.trim("publisher") != "")
    return valid_df.withColumn("publisher", normalize_name(F.col("publisher")))


def compute_cluster_distribution(assigned_df: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's distribution across clusters and flag its most frequent cluster."""
    counts_df = assigned_df.groupBy(group_col, "prediction").agg(
        F.count("*").alias("members")
    )
    group_window = Window.partitionBy(group_col)
    rank_window = group_window.orderBy(F.desc("members"), "prediction")
    return counts_df.withColumns(
        {
            "share": F.col("members") / F.sum("members").over(group_window),
            "is_main": F.row_number().over(rank_window) == 1,
        }
    )
