"""Skew-resistant window aggregates over each key's preceding events.

A window partitioned by key alone would send a hot key to a single task. Instead, events are
range-partitioned by (key, time) into slices of similar size, so a hot key can span many slices.
Windows are evaluated within each slice, and one value per slice is carried forward to later ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.skew import broadcast_if_small
from shelfscope.workspace import checkpoint

_SLICE_COL = "_slice"


@dataclass(frozen=True)
class SlicedTimelines:
    """Events range-partitioned into slices. The ``order_by`` columns must be unique within a key."""

    sliced: DataFrame
    key: str
    order_by: tuple[str, ...]
    slices: int

    @classmethod
    def of(
        cls, events: DataFrame, key: str, order_by: Sequence[str]
    ) -> SlicedTimelines:
        """Range-partition the events, checkpointing to keep the sampled boundaries stable."""
        partitioned = events.repartitionByRange(key, *order_by)
        sliced = checkpoint(partitioned.withColumn(_SLICE_COL, F.spark_partition_id()))
        return cls(sliced, key, tuple(order_by), sliced.rdd.getNumPartitions())

    @property
    def events(self) -> DataFrame:
        """The events with any added columns, excluding the internal slice column."""
        return self.sliced.drop(_SLICE_COL)

    def with_max_before(self, name: str, value: Column) -> SlicedTimelines:
        """Add a column with the maximum non-null ``value`` over the same key's preceding events.

        If ``value`` is a struct whose first field is the time, this gives the latest preceding value.
        """
        preceding_window = (
            Window.partitionBy(self.key, _SLICE_COL)
            .orderBy(*self.order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover = broadcast_if_small(self._carried_into_slices(value), self.slices)
        is_first_key = F.col(self.key).eqNullSafe(F.col("_first_key"))
        sliced = (
            self.sliced.withColumn(name, F.max(value).over(preceding_window))
            .join(
                carryover, is_first_key & (F.col(_SLICE_COL) == F.col("_into")), "left"
            )
            .withColumn(name, F.greatest(name, "_carried"))
            .drop(*carryover.columns)
        )
        return replace(self, sliced=sliced)

    def _carried_into_slices(self, value: Column) -> DataFrame:
        """Return each slice's first key and that key's maximum value over the preceding slices.

        Only a slice's last key can continue into the next slice, so only its value is carried forward.
        """
        start_boundary = F.struct(
            F.col(self.key), F.lit(None).alias("value"), F.lit(True).alias("opens")
        )
        end_boundary = F.struct(
            F.col(self.key), value.alias("value"), F.lit(False).alias("opens")
        )
        boundaries = self.sliced.groupBy(_SLICE_COL).agg(
            F.array(F.min(start_boundary), F.max(end_boundary)).alias("edges")
        )
        preceding_slices_window = (
            Window.partitionBy(self.key)
            .orderBy(_SLICE_COL)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return (
            boundaries.select(_SLICE_COL, F.inline("edges"))
            .withColumn("_carried", F.max("value").over(preceding_slices_window))
            .filter("opens")
            .select(self.key, _SLICE_COL, "_carried")
            .toDF("_first_key", "_into", "_carried")
        )
