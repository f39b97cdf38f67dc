"""Look up games by appid. Duplicate appids in the catalog resolve to their first row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.labels import (
    default_label,
    selection_label,
    row_values_as_strings,
)
from shelfscope.functions.numbers import parse_app_key
from shelfscope.functions.planning import compute_once
from shelfscope.operators.browse import resolve_selection
from shelfscope.operators.skew import (
    first_per_key,
    last_per_key,
    lookup_join,
    prefilter,
)
from shelfscope.operators.timelines import SlicedTimelines
from shelfscope.schema import WILDCARD


def deduplicate_by_appid(catalog: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``appid``, ``row_no`` and ``columns`` from the first row of each non-null appid."""
    output_cols = dict.fromkeys(["appid", "row_no", *columns])
    keyed_df = catalog.filter(F.col("appid").isNotNull()).select(*output_cols)
    return first_per_key(keyed_df, ["appid"], ["row_no"])


def lookup_game(
    catalog: DataFrame, app_key: str | int, selection: Sequence[str] = (WILDCARD,)
) -> DataFrame:
    """Return the selected columns of one game, if found. The filter is pushed down to the scan."""
    columns = resolve_selection(catalog, selection)
    matching = catalog.filter(F.col("appid") == parse_app_key(F.lit(str(app_key))))
    return matching.orderBy("row_no").limit(1).select(*columns)


def lookup_many(
    lookups: DataFrame,
    catalog: DataFrame,
    selection: Sequence[str],
    few_keys: bool = False,
) -> DataFrame:
    """Add ``found``, ``row_no``, ``appid`` and the selected columns to every lookup.

    Each lookup has a unique ``lookup_id`` and a string ``app_key``. The game columns are null for
    unmatched keys. Set ``few_keys`` for up to a few million keys to prefilter the catalog, which
    keeps most of it out of the shuffle at the cost of an extra pass over the lookups.
    """
    columns = resolve_selection(catalog, selection)
    requests = lookups.withColumn(
        "appid", compute_once(parse_app_key(F.col("app_key")))
    )
    games = deduplicate_by_appid(
        prefilter(catalog, requests, "appid") if few_keys else catalog, columns
    )
    found = F.col("row_no").isNotNull()
    return lookup_join(requests, games, ["appid"], "lookup_id").withColumns(
        {"found": found, "appid": F.when(found, F.col("appid"))}
    )


def label_lookups(lookups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build each lookup's ``label`` from its own ``selection``, or null if no game is found."""
    results = lookup_many(lookups, catalog, [WILDCARD])
    default = default_label(F.col("appid"), F.col("name"))
    return results.withColumn(
        "texts", F.when(F.col("found"), row_values_as_strings())
    ).select(
        "lookup_id",
        selection_label(F.col("selection"), F.col("texts"), default).alias("label"),
    )


def lookup_at_time(
    lookups: DataFrame, catalog: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the game's ``columns`` as of each lookup's ``asked_at`` (a point-in-time lookup).

    ``source`` gives the origin of the values: ``update``, ``catalog``, ``removed`` or ``none``.

    Joining lookups to updates would produce every lookup-update pair for a hot appid. Instead,
    lookups are unioned with the app's states into one timeline and take the latest preceding state.
    """
    requests = lookups.select(
        compute_once(parse_app_key(F.col("app_key"))).alias("appid"),
        F.col("asked_at").alias("at"),
        "lookup_id",
    )
    # Catalog rows have a null timestamp, so they sort before every update.
    initial_states = deduplicate_by_appid(catalog, columns).select(
        "appid", F.lit("catalog").alias("source"), *columns
    )
    changes = updates.select("appid", "changed_at", "update_id", "removed", *columns)
    updated_states = last_per_key(
        changes, ["appid", "changed_at"], ["update_id"]
    ).select(
        "appid",
        F.col("changed_at").alias("at"),
        F.when(F.col("removed"), "removed").otherwise("update").alias("source"),
        *[F.when(~F.col("removed"), F.col(name)).alias(name) for name in columns],
    )
    states = updated_states.unionByName(
        initial_states, allowMissingColumns=True
    ).select("appid", "at", F.struct("at", "source", *columns).alias("state"))
    events = requests.unionByName(states, allowMissingColumns=True)
    # State rows have a null lookup_id, so they sort before lookups with the same timestamp.
    timelines = SlicedTimelines.of(events, "appid", ["at", "lookup_id"])
    events_with_state = timelines.with_max_before("then", F.col("state")).events
    return events_with_state.filter(F.col("lookup_id").isNotNull()).select(
        "lookup_id",
        F.coalesce("then.source", F.lit("none")).alias("source"),
        *[F.col("then")[name].alias(name) for name in columns],
    )
