"""Data quality checks for a loaded catalog: column profiles, date formats and duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField

from shelfscope.functions.dates import (
    VALID_YEAR_RANGE,
    classify_date_format,
    release_year,
)
from shelfscope.functions.numbers import is_finite

_DIGEST_BYTES = 32


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null, invalid and exact distinct counts and value range.

    Blank strings, NaN and infinity are invalid and reported as ``unusable_count``. Values from all
    columns are counted in one scan and one shuffle. The shuffle is keyed by value, so each column
    is distributed across all tasks. Long strings are shuffled as their length and SHA-256 digest.
    """
    cells = [_typed_cell(i, df.schema[name]) for i, name in enumerate(columns)]
    text = F.col("text")
    is_long = F.octet_length(text) >= _DIGEST_BYTES
    text_cols = {
        "length": F.length(text),
        "filled": F.trim(text) != "",
        "text": F.when(is_long, F.unhex(F.sha2(text, 256))).otherwise(
            text.cast("binary")
        ),
    }
    value_counts_df = (
        df.select(F.inline(F.array(*cells)))
        .withColumns(text_cols)
        .groupBy("column_no", *text_cols, "integer", "fraction")
        .count()
    )
    # Add a zero count per column so that an empty table still produces a profile.
    zero_counts_df = df.sparkSession.range(len(columns), numPartitions=1).select(
        F.col("id").cast("int").alias("column_no"), F.lit(0).alias("count")
    )

    numeric_value = F.coalesce(F.col("integer").cast("double"), "fraction")
    is_valid = F.coalesce("filled", is_finite(numeric_value))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    profile_df = (
        value_counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            count_rows_where(is_valid.isNull()).alias("null_count"),
            count_rows_where(~is_valid).alias("unusable_count"),
            F.count_if(is_valid).alias("distinct_count"),
            F.min(F.when(is_valid, numeric_value)).alias("min_value"),
            F.max(F.when(is_valid, numeric_value)).alias("max_value"),
            F.max(F.when(is_valid, F.col("length"))).alias("max_length"),
        )
    )
    column_name = F.get(F.lit(list(columns)), "column_no").alias("column_name")
    return profile_df.select(column_name, *profile_df.columns[1:])


def audit_dates(
    catalog_df: DataFrame,
    date_col: str = "release_date",
    year_range: tuple[int, int] = VALID_YEAR_RANGE,
) -> DataFrame:
    """Count rows by date format. ``stray_rows`` counts those with a year outside ``year_range``."""
    raw_date = F.col(date_col)
    year = F.col("year")
    count = F.col("count")
    return (
        catalog_df.groupBy(date_col)
        .count()
        .withColumn("year", release_year(raw_date))
        .groupBy(classify_date_format(raw_date, year).alias("date_form"))
        .agg(
            F.sum(count).alias("row_count"),
            F.min(year).alias("min_year"),
            F.max(year).alias("max_year"),
            F.sum(F.when(~year.between(*year_range), count).otherwise(0)).alias(
                "stray_rows"
            ),
        )
    )


def find_duplicate_keys(catalog_df: DataFrame, key: str = "appid") -> DataFrame:
    """Return duplicate keys with their number of distinct row ``versions``, ignoring ``row_no``.

    Rows are compared by a SHA-256 digest of all their values to avoid shuffling text columns.
    """
    value_fields = [field for field in catalog_df.schema if field.name != "row_no"]
    versions_df = (
        catalog_df.filter(F.col(key).isNotNull())
        .groupBy(key, _row_digest(value_fields))
        .agg(
            F.count("*").alias("copies"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
    )
    return (
        versions_df.groupBy(key)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
            F.min("first_row_no").alias("first_row_no"),
            F.max("last_row_no").alias("last_row_no"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_duplicate_rows(catalog_df: DataFrame, key: str = "appid") -> DataFrame:
    """Return the ``row_no`` of all but the first row per key. Reads only those two columns."""
    keys_df = catalog_df.select(key, "row_no").dropna(subset=key)
    first_rows_df = keys_df.groupBy(key).agg(F.min("row_no").alias("row_no"))
    return keys_df.join(first_rows_df, "row_no", "anti").select("row_no")


def flag_key_errors(
    catalog_df: DataFrame, duplicates_df: DataFrame, key: str = "appid"
) -> DataFrame:
    """Add ``key_fault``: null for the first row of each key, otherwise "missing" or "repeated".

    ``duplicates_df`` is the output of :func:`find_duplicate_rows`. If it is materialized, Spark can
    tell whether it is small enough to broadcast and avoid shuffling the wide catalog rows. Those
    rows are never grouped by the key, which may be skewed.
    """
    key_error = F.when(F.col(key).isNull(), "missing").when(
        F.col("_repeated"), "repeated"
    )
    flags_df = duplicates_df.withColumn("_repeated", F.lit(True))
    return catalog_df.join(flags_df, "row_no", "left").select(
        *catalog_df.columns, key_error.alias("key_fault")
    )


def _row_digest(fields: Sequence[StructField]) -> Column:
    # JSON distinguishes null from an empty string. Adding zero normalizes -0.0 to 0.0.
    values = [
        (
            (F.col(field.name) + 0).alias(field.name)
            if isinstance(field.dataType, FractionalType)
            else field.name
        )
        for field in fields
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def _typed_cell(column_index: int, field: StructField) -> Column:
    """Wrap a value in a struct with one field per type, so all columns unpivot without loss."""
    field_types = {"text": "string", "integer": "bigint", "fraction": "double"}
    if isinstance(field.dataType, IntegralType):
        target_field = "integer"
    else:
        target_field = (
            "fraction" if isinstance(field.dataType, FractionalType) else "text"
        )
    return F.struct(
        F.lit(column_index).alias("column_no"),
        *[
            (F.col(field.name) if name == target_field else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in field_types.items()
        ],
    )
