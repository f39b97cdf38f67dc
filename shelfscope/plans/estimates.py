"""Jobs that tolerate approximate or randomly sampled results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.cluster_stats import compute_cluster_sizes, join_cluster_stats
from shelfscope.operators.kmeans import SEED
from shelfscope.operators.neighbours import nearest_neighbours
from shelfscope.operators.plots import GAMES_PER_CLUSTER, sample_per_cluster
from shelfscope.operators.quantiles import compute_feature_quantiles
from shelfscope.operators.sketches import find_frequent_points, approx_distinct_by_year
from shelfscope.operators.trend import filter_plausible_releases
from shelfscope.plans.segments import preset_clustering
from shelfscope.schema import FEATURES, IDENTITY_COLUMNS
from shelfscope.sources.models import DEFAULT_MODEL
from shelfscope.sources.tables import read_table


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute feature quantiles per cluster, for axis ranges that are robust to outliers.

    One row per cluster, feature and percentile. An approximation would suffice, but counting values
    is cheaper here than building a sketch, so ``value`` is exact.
    """
    model, assignments_df = preset_clustering(spark, data_dir, model_name)
    return compute_feature_quantiles(assignments_df, model.features, percents)


def approx_yearly_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct apps and developers per plausible release year, to track market growth.

    One row per year with releases. ``published_games`` is exact; the distinct counts have a
    standard error of 0.8%.
    """
    return approx_distinct_by_year(
        filter_plausible_releases(read_table(spark, data_dir, "games"))
    )


def approx_crowded_points(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find frequent (price, positive reviews) pairs, where many games overlap on the scatter plot.

    One row per point with at least ``share`` of the games that have both values. Candidates come
    from a sketch, but their counts are exact.
    """
    return find_frequent_points(
        read_table(spark, data_dir, "games"), "price", "positive_reviews", share
    )


def approx_similar_games(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Find each game's nearest neighbours by price and reviews, for browsing similar games.

    ``n`` rows per game with valid features, nearest first. Approximate neighbours would suffice,
    but an exact search costs little more in three dimensions, so the results are exact.
    """
    return nearest_neighbours(read_table(spark, data_dir, "games"), FEATURES, n)


def cluster_random_sample(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    n: int = GAMES_PER_CLUSTER,
    seed: int = SEED,
) -> DataFrame:
    """Randomly sample games from each cluster, so plots are not biased towards the first rows.

    Up to ``n`` rows per cluster, each with the cluster's full size. The sample is deterministic for
    a given input and seed.
    """
    model, assignments_df = preset_clustering(spark, data_dir, model_name)
    sample_df = sample_per_cluster(assignments_df, n, seed)
    sample_with_sizes_df = join_cluster_stats(
        sample_df, compute_cluster_sizes(assignments_df), model
    )
    return sample_with_sizes_df.select(*IDENTITY_COLUMNS, "prediction", "members")
