"""Display labels for games, years and clusters.

Values are formatted as Python prints them: ``None`` for null, and ``12.5``, ``nan`` or ``-inf``.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shelfscope.schema import CATALOG_COLUMNS, CATALOG_SCHEMA, COLUMN_TITLES, WILDCARD

_DOUBLE_COLUMNS = {
    field.name for field in CATALOG_SCHEMA if field.dataType == DoubleType()
}


def cluster_label(prediction: Column) -> Column:
    """Build a one-based cluster label, such as ``Cluster 1`` for cluster 0."""
    return _concat_parts("Cluster ", (prediction + 1).cast("string"))


def year_label(year: Column, published_games: Column) -> Column:
    """Build the label for a point on the trend plot, or null if either input is null."""
    return _concat_parts(
        "Year: ",
        year.cast("string"),
        "\nGames Published: ",
        published_games.cast("string"),
    )


def default_label(appid: Column, name: Column) -> Column:
    """Build the label used for a game when no columns are selected."""
    return _concat_parts(
        "AppID: ",
        _to_string_or_none_literal(appid),
        "\nName: ",
        _to_string_or_none_literal(name),
    )


def row_label(
    columns: Sequence[str], titles: Mapping[str, str] | None = None
) -> Column:
    """Build one ``column: value`` line per column, using its title from ``titles`` if present."""
    display_names = [(titles or {}).get(name, name) for name in columns]
    return _format_label_lines(display_names, map(_format_value, columns))


def row_values_as_strings() -> Column:
    """Return all values of a catalog row as an array of strings, for :func:`selection_label`."""
    return F.array(*map(_format_value, CATALOG_COLUMNS))


def selection_label(selection: Column, row_values: Column, default: Column) -> Column:
    """Build the label for a catalog row from a per-row array of selected column names.

    The wildcard selects every column, shown with its title. Otherwise each valid column name adds
    a line, in order, and the label falls back to ``default`` if there are none. ``row_values``
    comes from :func:`row_values_as_strings`; if it is null, the label is null.
    """

    def format_line(col_name: Column) -> Column:
        index = F.array_position(F.lit(list(CATALOG_COLUMNS)), col_name) - 1
        return _concat_parts(col_name, ": ", F.get(row_values, index), "\n")

    all_lines = _format_label_lines(
        COLUMN_TITLES.values(), (row_values[i] for i in range(len(CATALOG_COLUMNS)))
    )
    selected_lines = F.nullif(
        F.array_join(F.transform(selection, format_line), ""), F.lit("")
    )
    return (
        F.when(row_values.isNull(), None)
        .when(F.array_contains(selection, WILDCARD), all_lines)
        .otherwise(F.coalesce(selected_lines, default))
    )


def float_text(number: Column) -> Column:
    """Format a double like Python, which uses fixed-point notation over a wider range than Spark."""
    text = number.cast("string")
    mantissa = F.regexp_replace(F.substring_index(text, "E", 1), r"\.0$", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    fixed_point = text.try_cast("decimal(38,21)").cast("string")
    return (
        F.when(F.isnan(number), "nan")
        .when(~text.contains("E"), F.replace(text, F.lit("Infinity"), F.lit("inf")))
        .when(
            exponent.between(-4, 15),
            F.regexp_replace(fixed_point, r"(\.[0-9]+?)0*$", "$1"),
        )
        .when(number.isNotNull(), F.format_string("%se%+03d", mantissa, exponent))
    )


def _format_label_lines(
    display_names: Iterable[str], values: Iterable[Column]
) -> Column:
    lines = [(f"{name}: ", value, "\n") for name, value in zip(display_names, values)]
    return _concat_parts(*chain.from_iterable(lines))


def _format_value(name: str) -> Column:
    return _to_string_or_none_literal(
        float_text(F.col(name)) if name in _DOUBLE_COLUMNS else F.col(name)
    )


def _to_string_or_none_literal(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("None"))


def _concat_parts(*parts: str | Column) -> Column:
    return F.concat(*map(F.lit, parts))
