"""Parse raw CSV exports from a table or stream with one record per row.

Spark's CSV parser silently repairs invalid quoting. Imports need to detect malformed records,
so each record is validated against a regex and only valid ones are passed to the parser.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType

from shelfscope.functions.numbers import parse_fraction, parse_integer
from shelfscope.functions.planning import compute_once
from shelfscope.functions.text import is_full_match
from shelfscope.schema import CATALOG_COLUMNS, CATALOG_SCHEMA
from shelfscope.sources.csv_format import (
    FIELD_PATTERN,
    QUOTE_OPTIONS,
    UNCLOSED_FIELD_PATTERN,
)

LOADED = "loaded"
MALFORMED = "malformed"
HEADER = "header"

_RECORD_PATTERN = f"{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(CATALOG_COLUMNS) - 1}}}"
_HEADER_PREFIX_PATTERN = r'(?i)\A(?:appid|"appid"),'

_RAW_FIELDS_SCHEMA = ", ".join(f"{name} string" for name in CATALOG_COLUMNS)


def parse_records(records: DataFrame) -> DataFrame:
    """Add a ``status`` and the typed catalog columns to every record.

    The catalog columns are null unless the status is ``loaded``. Empty fields and unparseable
    numbers also become null, but do not make the record malformed. ``record_text`` is retained
    only for malformed records, so that they can be repaired.
    """
    return _with_fields(records).select(
        "record_id",
        "file_name",
        "status",
        F.when(F.col("status") == MALFORMED, F.col("record_text")).alias("record_text"),
        *cast_fields(F.col("fields")),
    )


def audit_files(records: DataFrame) -> DataFrame:
    """Count each file's records by import status."""
    status = F.col("status")
    price = F.col("fields.price")
    return (
        _with_fields(records)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("records"),
            F.count_if(status == MALFORMED).alias("malformed"),
            F.count_if(status == HEADER).alias("headers"),
            F.count_if(status == LOADED).alias("loaded"),
            (F.count(price) - F.count(parse_integer(price))).alias("unreadable_prices"),
            F.min(F.when(status == MALFORMED, F.col("record_id"))).alias(
                "first_malformed_id"
            ),
        )
    )


def diagnose_records(records: DataFrame) -> DataFrame:
    """Return the malformed records with their ``fault`` and the ``field_no`` where parsing stops.

    The fault is ``empty``, ``field_count``, ``unclosed_quote`` or ``stray_character`` (a quote or
    line break in an unquoted field, or text after a closing quote).
    """
    text = F.col("record_text")
    last_field = F.col("last_field")
    # \G anchors each match to the previous one, so matching stops at the first malformed field.
    valid_field_pattern = F.lit(rf"\G{FIELD_PATTERN},")
    error_type = (
        F.when(text == "", "empty")
        .when(is_full_match(last_field, FIELD_PATTERN), "field_count")
        .when(is_full_match(last_field, UNCLOSED_FIELD_PATTERN), "unclosed_quote")
        .otherwise("stray_character")
    )
    return (
        records.filter(~is_full_match(text, _RECORD_PATTERN))
        .withColumn("last_field", F.regexp_replace(text, valid_field_pattern, ""))
        .select(
            "record_id",
            "file_name",
            error_type.alias("fault"),
            (F.regexp_count(text, valid_field_pattern) + 1).alias("field_no"),
        )
    )


def split_fields(record: Column, delimiter: str = ",") -> Column:
    """Split a valid record into a struct of unquoted string fields."""
    return F.from_csv(record, _RAW_FIELDS_SCHEMA, {**QUOTE_OPTIONS, "sep": delimiter})


def cast_fields(
    fields: Column, parse_double: Callable[[Column], Column] = parse_fraction
) -> list[Column]:
    """Cast string fields to the catalog schema. Unparseable numbers become null."""

    def cast_field(text: Column, data_type: DataType) -> Column:
        if isinstance(data_type, IntegralType):
            return parse_integer(text, data_type)
        return parse_double(text) if isinstance(data_type, DoubleType) else text

    return [
        cast_field(fields[field.name], field.dataType).alias(field.name)
        for field in CATALOG_SCHEMA
    ]


def _with_fields(records: DataFrame) -> DataFrame:
    """Add ``status`` and, for loaded records, the unquoted ``fields``."""
    text = F.col("record_text")
    status_if_valid = F.when(text.rlike(_HEADER_PREFIX_PATTERN), HEADER).otherwise(
        LOADED
    )
    status = F.when(is_full_match(text, _RECORD_PATTERN), status_if_valid).otherwise(
        MALFORMED
    )
    return records.withColumn("status", compute_once(status)).withColumn(
        "fields", F.when(F.col("status") == LOADED, split_fields(text))
    )
