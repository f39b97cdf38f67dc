"""Column expressions for feature arrays, feature vectors and distances."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles, unscaled and in the order given."""
    return F.array(*[F.col(name).cast("double") for name in features])


def to_feature_vector(array: Column) -> Column:
    """Convert a numeric array to a dense MLlib vector."""
    return array_to_vector(array)


def extract_feature(vector: Column, features: Sequence[str], name: str) -> Column:
    """Extract the named feature from a vector that was assembled from ``features``."""
    if name not in features:
        raise ValueError(f"{name!r} is not one of the features {list(features)}")
    return vector_to_array(vector)[features.index(name)]


def squared_distance(
    features: Sequence[str], point: Sequence[float | Column]
) -> Column:
    """Return the squared Euclidean distance from each row to a point with double coordinates."""
    diffs = [
        F.col(name) - coordinate
        for name, coordinate in zip(features, point, strict=True)
    ]
    return reduce(operator.add, [diff * diff for diff in diffs])


def nearest_point(
    features: Sequence[str], points: Sequence[Sequence[float | Column]]
) -> tuple[Column, Column]:
    """Return the zero-based index of each row's nearest point and the squared distance to it.

    Ties resolve to the lowest index, and points with null coordinates are skipped.
    """
    infinity = F.lit(float("inf"))
    distances = [squared_distance(features, point) for point in points] or [infinity]
    min_distance = F.least(*distances, infinity)
    # Keep the index non-nullable so joins on it don't add a null filter that would recompute it.
    index = F.greatest(
        F.array_position(F.array(*distances), min_distance) - 1, F.lit(0)
    )
    return index.cast("int"), min_distance


def unflatten_points(
    array_col: str, num_points: int, num_dims: int
) -> list[list[Column]]:
    """Split a flattened array into per-point coordinates. Out-of-bounds elements are null."""
    return [
        [F.get(array_col, i * num_dims + axis) for axis in range(num_dims)]
        for i in range(num_points)
    ]
