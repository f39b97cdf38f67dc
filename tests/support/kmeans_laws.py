"""Brute-force NumPy checks for the invariants of a k-means result."""

from collections.abc import Sequence

import numpy as np

from shelfscope.schema import FEATURES
from tests.support.tables import read_rows

CENTRE_COLUMNS = ("centre_price", "centre_positive", "centre_negative")


def read_games_with_features(
    data_dir: str, features: Sequence[str] = FEATURES
) -> list[dict]:
    """Read the games whose features are all non-null, ordered by ``row_no``."""
    games = [
        g
        for g in read_rows(data_dir, "games")
        if all(g[f] is not None for f in features)
    ]
    return sorted(games, key=lambda game: game["row_no"])


def to_matrix(rows: Sequence, columns: Sequence[str] = FEATURES) -> np.ndarray:
    """Convert the given columns of the rows to a float matrix."""
    values = [[row[name] for name in columns] for row in rows]
    return np.array(values, dtype=float).reshape(-1, len(columns))


def compute_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from every point to every centre."""
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    return (
        compute_squared_distances(points, centres).argmin(axis=1)
        if len(points)
        else np.zeros(0, int)
    )


def assert_converged(points: np.ndarray, centres: np.ndarray, k: int) -> None:
    """Assert as many non-empty clusters as possible, and at most 5% gain from another iteration."""
    assignments = find_nearest_centres(points, centres)
    assert (
        len(centres) == len(set(assignments)) == min(k, len(np.unique(points, axis=0)))
    )
    if len(points):
        means = np.array(
            [
                points[assignments == cluster_id].mean(axis=0)
                for cluster_id in range(len(centres))
            ]
        )
        cost, next_cost = (
            ((points - candidate_centres[assignments]) ** 2).sum()
            for candidate_centres in (centres, means)
        )
        assert next_cost >= 0.95 * cost


def extract_centres(rows: Sequence, cluster_col: str = "prediction") -> np.ndarray:
    """Return the centres from result rows in cluster order, asserting one centre per cluster."""
    distinct_centres = sorted(
        {(row[cluster_col], *(row[name] for name in CENTRE_COLUMNS)) for row in rows}
    )
    assert len(distinct_centres) == len(
        {cluster_id for cluster_id, *_ in distinct_centres}
    )
    return np.array([centre for _, *centre in distinct_centres]).reshape(
        -1, len(CENTRE_COLUMNS)
    )
