"""Expressions that optimize Spark query plans without changing results."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def compute_once(value: Column) -> Column:
    """Prevent downstream filters from recomputing an expensive column. Use once per ``select``.

    Predicate pushdown inlines a projected expression into every filter on it, but filters on a
    generator's output stay above the generator. This one emits exactly one row per input row.
    """
    return F.explode(F.array(value))


def constant_map(values: Mapping[int, object], value_type: str) -> Column:
    """Convert a small dictionary to a constant map column.

    Spark inlines numeric literals into generated code, but passes maps by reference. Rerunning a
    plan with a different map therefore reuses the compiled code.
    """
    entries_json = json.dumps(
        [{"key": key, "value": value} for key, value in values.items()]
    )
    entries_schema = f"array<struct<key: bigint, value: {value_type}>>"
    return F.map_from_entries(F.from_json(F.lit(entries_json), entries_schema))
