"""Column selection and row previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.labels import default_label, row_label
from shelfscope.functions.text import format_cell
from shelfscope.schema import COLUMN_TITLES, WILDCARD

PREVIEW_ROWS = 20


def resolve_selection(catalog_df: DataFrame, selection: Sequence[str]) -> list[str]:
    """Resolve a selection to a deduplicated list of column names, preserving order.

    The wildcard overrides other entries and expands to all columns but ``row_no``, in schema order.
    """
    if not selection:
        raise ValueError("select at least one column")
    if unknown := [
        name for name in selection if name not in (WILDCARD, *catalog_df.columns)
    ]:
        raise ValueError(f"unknown columns {unknown}; choose from {catalog_df.columns}")
    if WILDCARD in selection:
        return [name for name in catalog_df.columns if name != "row_no"]
    return list(dict.fromkeys(selection))


def select_columns(catalog_df: DataFrame, selection: Sequence[str]) -> DataFrame:
    """Return all rows with only the selected columns."""
    return catalog_df.select(*resolve_selection(catalog_df, selection))


def label_rows(catalog_df: DataFrame, selection: Sequence[str]) -> DataFrame:
    """Return ``row_no``, ``appid`` and a ``label`` built from the same selection for every row."""
    if selection:
        titles = COLUMN_TITLES if WILDCARD in selection else None
        label = row_label(resolve_selection(catalog_df, selection), titles)
    else:
        label = default_label(F.col("appid"), F.col("name"))
    return catalog_df.select("row_no", "appid", label.alias("label"))


def get_first_rows(df: DataFrame, n: int, order_by: str = "row_no") -> DataFrame:
    """Return the ``n`` rows with the lowest non-null ``order_by``, with a 1-based ``position``.

    The cutoff is computed from that column alone and pushed down as a scan filter, so the other
    columns are read only from row groups that may contain a matching row.
    """
    cutoff_df = (
        df.select(order_by).dropna().orderBy(order_by).limit(n).agg(F.max(order_by))
    )
    first_rows_df = (
        df.filter(F.col(order_by) <= cutoff_df.scalar()).orderBy(order_by).limit(n)
    )
    return first_rows_df.withColumn(
        "position", F.row_number().over(Window.orderBy(order_by))
    )


def browse(
    catalog_df: DataFrame,
    selection: Sequence[str],
    n: int = PREVIEW_ROWS,
    truncate: bool | int = True,
    vertical: bool = False,
    order_by: str = "row_no",
) -> DataFrame:
    """Return the selected columns of the first ``n`` rows as strings, truncated per ``truncate``.

    ``vertical`` unpivots to one row per value, with ``position``, ``column_no``, ``column_name``
    and ``cell``.
    """
    cells = {
        name: format_cell(F.col(name), truncate)
        for name in resolve_selection(catalog_df, selection)
    }
    first_rows_df = get_first_rows(catalog_df, n, order_by)
    if not vertical:
        return first_rows_df.select(
            "position", *[cell.alias(name) for name, cell in cells.items()]
        )
    cell_structs = [
        F.struct(
            F.lit(i).alias("column_no"),
            F.lit(name).alias("column_name"),
            cell.alias("cell"),
        )
        for i, (name, cell) in enumerate(cells.items(), start=1)
    ]
    return first_rows_df.select("position", F.inline(F.array(*cell_structs)))


def preview(
    df: DataFrame,
    order_by: str = "row_no",
    n: int = PREVIEW_ROWS,
    truncate: bool | int = True,
    vertical: bool = False,
) -> DataFrame:
    """Call :func:`browse` with all columns selected."""
    return browse(df, [WILDCARD], n, truncate, vertical, order_by)
