"""A catalog with one row per app, persisted in a result store and updated incrementally."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfscope.operators.changes import (
    UPDATED_COLUMNS,
    get_latest_updates,
    merge_updates,
    build_initial_snapshot,
)
from shelfscope.sources.results import ResultStore, Version

COMPACTION_INTERVAL = 16


@dataclass(frozen=True)
class StoredCatalog:
    """A merge-on-read table: the latest ``catalog`` snapshot plus subsequent ``updates`` deltas.

    Each batch writes only its latest update per app, so write cost scales with the batch size
    rather than the catalog size. Every ``rewrite_every`` batches, the table is compacted into a
    full snapshot instead, which keeps reads cheap.
    """

    store: ResultStore
    rewrite_every: int = COMPACTION_INTERVAL

    def start(
        self, version: Version, games: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Write and return the initial snapshot, which contains the first row per app."""
        return version.write("catalog", build_initial_snapshot(games, columns))

    def apply(self, version: Version, updates: DataFrame) -> None:
        """Apply a batch of updates. They become visible when the version is committed."""
        *delta_versions, snapshot_version = self.store.versions_since("catalog")
        if len(delta_versions) + 1 < self.rewrite_every:
            update_columns = [
                name
                for name in UPDATED_COLUMNS
                if name in snapshot_version.schema("catalog").names
            ]
            version.write("updates", get_latest_updates(updates, update_columns))
        else:
            version.write("catalog", merge_updates(self.current(), updates))

    def current(self) -> DataFrame:
        """Return the table with all committed batches applied, including soft-deleted apps."""
        *delta_versions, snapshot_version = self.store.versions_since("catalog")
        snapshot_df = snapshot_version.read("catalog")
        if not delta_versions:
            return snapshot_df
        return merge_updates(
            snapshot_df, self.store.read_appended("updates", delta_versions)
        )
