"""End-to-end clustering of a game catalog."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from shelfscope.model import ClusterModel
from shelfscope.operators.centres import assign_clusters
from shelfscope.operators.features import prepare_cluster_input
from shelfscope.operators.kmeans import fit_kmeans
from shelfscope.operators.lloyd import fit_kmeans_stable
from shelfscope.schema import FEATURES, IDENTITY_COLUMNS

DEFAULT_K = 5

FIT_METHODS = {"mllib": fit_kmeans, "stable": fit_kmeans_stable}


class ClusteringResult(NamedTuple):
    """A fitted model and the valid games with their features and ``prediction``."""

    model: ClusterModel
    assigned: DataFrame


def cluster_games(
    catalog: DataFrame,
    features: Sequence[str] = FEATURES,
    k: int = DEFAULT_K,
    method: Literal["mllib", "stable"] = "mllib",
    identity: Sequence[str] = IDENTITY_COLUMNS,
) -> ClusteringResult:
    """Fit k-means on all games with valid features and assign each to a cluster.

    Features are not scaled, so the one with the widest range dominates. The ``stable`` method
    gives the same clusters regardless of partitioning and requires ``row_no``. The ``identity``
    columns are passed through, so any table with numeric columns can be clustered.
    """
    if method not in FIT_METHODS:
        raise ValueError(f"unknown method {method!r}; choose from {list(FIT_METHODS)}")
    games = prepare_cluster_input(catalog, features, identity)
    model = FIT_METHODS[method](catalog, features, k)
    return ClusteringResult(
        model, assign_clusters(games, model).drop("squared_distance")
    )
