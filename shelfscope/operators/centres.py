"""Assign rows to their nearest cluster centre using a projection, with no join or shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.features import nearest_point
from shelfscope.functions.planning import constant_map
from shelfscope.model import ClusterModel
from shelfscope.operators.features import has_valid_features, short_feature_name
from shelfscope.sources.small import create_local_dataframe


def assign_clusters(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Return valid rows with the ``prediction`` and ``squared_distance`` of their nearest centre.

    Distances are Euclidean and unscaled. Ties go to the lowest cluster ID.
    """
    prediction, squared_distance = nearest_centre(model)
    return df.filter(is_assignable(df, model)).withColumns(
        {"prediction": prediction, "squared_distance": squared_distance}
    )


def nearest_centre(model: ClusterModel) -> tuple[Column, Column]:
    """Return the cluster ID of an assignable row's nearest centre and its squared distance."""
    centre_index, squared_distance = nearest_point(
        model.features, list(model.centres.values())
    )
    cluster_ids = list(model.centres)
    if cluster_ids == list(range(len(cluster_ids))):
        return centre_index, squared_distance
    return F.lit(cluster_ids)[centre_index], squared_distance


def is_assignable(df: DataFrame, model: ClusterModel) -> Column:
    """Return a predicate that is true if a row has valid features and the model has centres."""
    return has_valid_features(df, model.features) & F.lit(bool(model.centres))


def centre_column_names(features: Sequence[str]) -> list[str]:
    """Return the names of the centre coordinate columns."""
    return [f"centre_{short_feature_name(name)}" for name in features]


def centre_schema_ddl(features: Sequence[str]) -> str:
    """Return the DDL schema fragment for the centre coordinate columns."""
    return ", ".join(f"`{name}` double" for name in centre_column_names(features))


def create_centres_df(spark: SparkSession, model: ClusterModel) -> DataFrame:
    """Convert a model to a DataFrame with one row per centre."""
    rows = [(cluster_id, *centre) for cluster_id, centre in model.centres.items()]
    return create_local_dataframe(
        spark, rows, f"prediction int, {centre_schema_ddl(model.features)}"
    )


def with_centres(assigned_df: DataFrame, model: ClusterModel) -> DataFrame:
    """Add the coordinates of each row's centre."""
    centre = constant_map(model.centres, "array<double>")[F.col("prediction")]
    col_names = centre_column_names(model.features)
    return assigned_df.withColumns(
        {name: centre[i] for i, name in enumerate(col_names)}
    )
