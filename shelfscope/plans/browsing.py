"""Catalog exploration jobs: previews, key lookups and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.audits import (
    audit_dates,
    profile_columns,
    find_duplicate_keys,
)
from shelfscope.operators.browse import browse, label_rows, preview, select_columns
from shelfscope.operators.lookups import label_lookups, lookup_at_time, lookup_many
from shelfscope.schema import CATALOG_COLUMNS, FEATURES, WILDCARD
from shelfscope.sources.tables import read_table

OVERVIEW_COLUMNS = ("name", "appid", "price", "release_date", "short_description")


def browse_catalog(
    spark: SparkSession, data_dir: str, selection: Sequence[str] = OVERVIEW_COLUMNS
) -> DataFrame:
    """Preview the selected columns of the first 20 games, truncated for display.

    ``position`` is ordered by ``row_no``. Values are cast to strings of at most 20 code points, and
    nulls are preserved.
    """
    return browse(read_table(spark, data_dir, "games"), selection)


def preview_vertical(spark: SparkSession, data_dir: str, width: int = 30) -> DataFrame:
    """Preview the first 20 games with one value per row, as 22 columns do not fit side by side.

    ``position`` indexes the game and ``column_no`` the column. ``cell`` is truncated to ``width``.
    """
    return preview(read_table(spark, data_dir, "games"), truncate=width, vertical=True)


def select_all_columns(
    spark: SparkSession, data_dir: str, selection: Sequence[str] = ("name", WILDCARD)
) -> DataFrame:
    """Project the catalog onto the selected columns. With the wildcard, each column appears once.

    No rows are dropped and no values are changed.
    """
    return select_columns(read_table(spark, data_dir, "games"), selection)


def catalog_labels(
    spark: SparkSession, data_dir: str, selection: Sequence[str] = OVERVIEW_COLUMNS
) -> DataFrame:
    """Precompute every game's tooltip for a selection, so hovering does not trigger a Spark job.

    One row per catalog row. The ``label`` has a ``column: value`` line for each selected column.
    """
    return label_rows(read_table(spark, data_dir, "games"), selection)


def lookup_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each lookup to a game by its user-entered key, flagging whether one was ``found``.

    One row per lookup. Keys may be padded with spaces or zeros; non-integer keys never match. If an
    appid has duplicates, its first row is used.
    """
    display_cols = ["appid", "name", "developer", "price", "release_date"]
    results_df = lookup_many(
        read_table(spark, data_dir, "game_lookups"),
        read_table(spark, data_dir, "games"),
        display_cols,
    )
    return results_df.select("lookup_id", "found", "row_no", *display_cols)


def lookup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a display label for each lookup from its selected columns.

    One row per lookup. The ``label`` defaults to id and name if there is no valid selection, and
    lists every column with its title for the wildcard. It is null when no game is found.
    """
    return label_lookups(
        read_table(spark, data_dir, "game_lookups"),
        read_table(spark, data_dir, "games"),
    )


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time result of each lookup, as of its request time.

    One row per lookup. Values come from the latest update at or before that time (by event time,
    not arrival time), falling back to the catalog. ``source`` is ``update`` or ``catalog``
    accordingly, ``removed`` if the app had been deleted, or ``none`` if there is no match.
    """
    return lookup_at_time(
        read_table(spark, data_dir, "game_lookups"),
        read_table(spark, data_dir, "games"),
        read_table(spark, data_dir, "game_updates"),
        columns=["name", *FEATURES],
    )


def catalog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every catalog column to find those complete enough to display or cluster on.

    One row per column, with exact counts of null, unusable and distinct values. Numeric columns
    also report their min and max, and string columns their maximum length.
    """
    return profile_columns(read_table(spark, data_dir, "games"), CATALOG_COLUMNS)


def release_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per release date format, including missing, unparseable and out-of-range dates.

    One row per observed ``date_form``. The ``missing`` and ``unreadable`` categories have no year,
    so trends exclude them. ``stray_rows`` counts rows with an implausible year.
    """
    return audit_dates(read_table(spark, data_dir, "games"))


def repeated_app_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate appids, for which lookups return only the first row.

    One row per duplicate appid. ``versions`` is 1 for exact duplicates and greater than 1 when the
    rows conflict.
    """
    return find_duplicate_keys(read_table(spark, data_dir, "games"))
