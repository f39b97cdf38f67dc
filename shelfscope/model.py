"""Clustering models. Each stores a few numbers per centre, regardless of the dataset size."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

Point = tuple[float, ...]


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centres keyed by cluster ID, with coordinates in the order of ``features``.

    A model fitted on an empty dataset has no centres and assigns no rows.
    """

    features: tuple[str, ...]
    centres: Mapping[int, Point]

    def __post_init__(self) -> None:
        centres = {
            cluster_id: tuple(map(float, centre))
            for cluster_id, centre in sorted(self.centres.items())
        }
        if any(len(centre) != len(self.features) for centre in centres.values()):
            raise ValueError(
                f"every centre needs one coordinate for each of {self.features}"
            )
        object.__setattr__(self, "features", tuple(self.features))
        object.__setattr__(self, "centres", centres)

    @property
    def k(self) -> int:
        """The number of centres."""
        return len(self.centres)

    def project(self, features: Sequence[str]) -> ClusterModel:
        """Return a model with the centres projected onto a subset of the features."""
        indices = [self.features.index(name) for name in features]
        centres = {
            cluster_id: tuple(centre[i] for i in indices)
            for cluster_id, centre in self.centres.items()
        }
        return ClusterModel(tuple(features), centres)

    def to_dict(self) -> dict:
        """Convert the model to a JSON-serializable dict."""
        return {"features": self.features, "centres": dict(self.centres)}

    @classmethod
    def from_dict(cls, data: Mapping) -> ClusterModel:
        """Build a model from the output of :meth:`to_dict`."""
        return cls(
            data["features"],
            {int(cluster_id): centre for cluster_id, centre in data["centres"].items()},
        )


@dataclass(frozen=True)
class ClusterTotals:
    """The member count, cost and per-feature sums of one cluster."""

    members: int
    cost: float
    sums: Point

    @property
    def mean(self) -> Point:
        """The mean feature vector of the cluster's members."""
        return tuple(total / self.members for total in self.sums)

    def __add__(self, other: ClusterTotals) -> ClusterTotals:
        sums = tuple(a + b for a, b in zip(self.sums, other.sums))
        return ClusterTotals(self.members + other.members, self.cost + other.cost, sums)


@dataclass(frozen=True)
class ClusterFit:
    """A model together with the totals of the rows assigned to each centre.

    Cost is the sum of squared distances to the centre. Empty clusters have zero totals.
    """

    model: ClusterModel
    totals: Mapping[int, ClusterTotals]

    def __post_init__(self) -> None:
        zero_totals = ClusterTotals(0, 0.0, (0,) * len(self.model.features))
        totals = {
            cluster_id: self.totals.get(cluster_id, zero_totals)
            for cluster_id in self.model.centres
        }
        object.__setattr__(self, "totals", totals)

    @property
    def rows(self) -> int:
        """The total row count across all clusters."""
        return sum(cluster.members for cluster in self.totals.values())

    @property
    def cost(self) -> float:
        """The total cost across all clusters."""
        return float(sum(cluster.cost for cluster in self.totals.values()))

    @property
    def clusters_used(self) -> int:
        """The number of non-empty clusters."""
        return sum(cluster.members > 0 for cluster in self.totals.values())

    @property
    def spread(self) -> float:
        """The total sum of squares around the global mean, i.e. the cost for k = 1."""
        non_empty = {
            cluster_id: cluster
            for cluster_id, cluster in self.totals.items()
            if cluster.members
        }
        if not non_empty:
            return 0.0
        global_mean = reduce(operator.add, non_empty.values()).mean
        return sum(
            cluster.members
            * (self._variance(cluster_id) + math.dist(cluster.mean, global_mean) ** 2)
            for cluster_id, cluster in non_empty.items()
        )

    def _variance(self, cluster_id: int) -> float:
        """Return a cluster's variance. Accurate for fitted centres, which lie near the mean."""
        cluster = self.totals[cluster_id]
        squared_offset = math.dist(cluster.mean, self.model.centres[cluster_id]) ** 2
        return max(cluster.cost / cluster.members - squared_offset, 0.0)

    def moved(self) -> ClusterModel:
        """Return a model with each centre at its cluster mean. Empty clusters keep their centre."""
        means = {
            cluster_id: cluster.mean
            for cluster_id, cluster in self.totals.items()
            if cluster.members
        }
        return ClusterModel(self.model.features, {**self.model.centres, **means})

    def to_dict(self) -> dict:
        """Convert the fit to a JSON-serializable dict."""
        totals = {
            cluster_id: vars(cluster) for cluster_id, cluster in self.totals.items()
        }
        return {"model": self.model.to_dict(), "totals": totals}

    @classmethod
    def from_dict(cls, data: Mapping) -> ClusterFit:
        """Build a fit from the output of :meth:`to_dict`."""
        totals = {
            int(cluster_id): ClusterTotals(
                cluster["members"], cluster["cost"], tuple(cluster["sums"])
            )
            for cluster_id, cluster in data["totals"].items()
        }
        return cls(ClusterModel.from_dict(data["model"]), totals)
