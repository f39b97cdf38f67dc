"""Read and write the catalog as a CSV file or a directory of CSV files.

The same reader and validation rules apply to files of any size, and cover every record:

* Empty records are skipped, as are header rows at any position.
* A record that does not have exactly 22 fields is rejected.
* A record with invalid quoting is rejected along with the rest of its file, because record
  boundaries are ambiguous from that point on.
* A file that does not start with the header is rejected entirely.
* In all other records, empty fields and unparseable numbers become null.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.functions.text import is_full_match
from shelfscope.operators.skew import broadcast_if_small
from shelfscope.schema import CATALOG_COLUMNS
from shelfscope.sources.csv_format import (
    CSV_OPTIONS,
    build_field_pattern,
    escape_regex_char,
)
from shelfscope.sources.csv_records import split_fields, cast_fields
from shelfscope.sources.csv_scan import RUN_KEY_COLUMNS, scan_records
from shelfscope.workspace import checkpoint

_SOUND, _HEADER = "sound", "header"
FIELD_COUNT = "field_count"
NO_HEADER = "no_header"
QUOTING = "quoting"
AFTER_QUOTING = "after_quoting"

# Matches doubles as Spark writes them, including scientific notation, infinity and NaN.
_DOUBLE_PATTERN = r"-?(?:[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|Inf(?:inity)?)|NaN"


class CsvCatalog(NamedTuple):
    """The valid and rejected records read from a CSV path.

    ``games`` has ``row_no``, ``file_name`` and the catalog columns. Rows are numbered consecutively
    from 1, ordered by file name and then by position in the file. ``set_aside`` holds the rejected
    records, with ``file_name``, a sortable ``position``, ``fault`` and ``record_text``.
    """

    games: DataFrame
    set_aside: DataFrame


def load_csv(spark: SparkSession, path: str, delimiter: str = ",") -> CsvCatalog:
    """Validate and parse a CSV file or directory. A corrupt file does not affect the others."""
    if not path:
        raise ValueError("the path of a CSV file or folder is required")
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(f"{delimiter!r} cannot separate fields")
    records, record_counts = scan_records(
        spark, path, delimiter, _classify_record(delimiter), _SOUND
    )
    records = records.fillna(QUOTING, "kind")
    runs = checkpoint(_summarize_runs(record_counts.fillna(QUOTING, "kind")))
    is_valid = F.col("has_header") & F.col("well_formed")
    run_count, valid_run_count = runs.agg(F.count("*"), F.count_if(is_valid)).first()
    runs = broadcast_if_small(runs, run_count)

    reject_reason = (
        F.when(~F.col("has_header"), NO_HEADER)
        .when(F.col("position") > F.col("damaged_at"), AFTER_QUOTING)
        .when(~F.col("kind").isin(_SOUND, _HEADER), F.col("kind"))
    )
    games = (
        records.filter(F.col("kind") == _SOUND)
        .join(runs, list(RUN_KEY_COLUMNS))
        .filter(reject_reason.isNull())
        .withColumn("fields", split_fields(F.col("record_text"), delimiter))
        .select(
            (F.col("serial") + F.col("to_row_no")).alias("row_no"),
            "file_name",
            *cast_fields(F.col("fields"), _parse_double),
        )
    )
    rejected = (
        records.join(runs, list(RUN_KEY_COLUMNS))
        .withColumn("fault", reject_reason)
        .dropna(subset="fault")
    )
    if valid_run_count == run_count:
        # Every run is valid, so avoid rescanning the records for rejects.
        rejected = rejected.limit(0)
    return CsvCatalog(
        games, rejected.select("file_name", "position", "fault", "record_text")
    )


def read_games(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Read ``row_no`` and the catalog columns, raising ``ValueError`` on any rejected record."""
    result = load_csv(spark, path, delimiter)
    if rejected := result.set_aside.orderBy("file_name", "position").first():
        raise ValueError(
            f"{rejected.file_name} is damaged ({rejected.fault}) at {rejected.record_text[:60]!r};"
            " import the path to load the sound records and list the others"
        )
    return result.games.drop("file_name")


def read_catalog(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Read a CSV path like :func:`read_games`, returning only the catalog columns."""
    return read_games(spark, path, delimiter).drop("row_no")


def write_catalog(catalog: DataFrame, path: str, **options: object) -> None:
    """Write a new directory of CSV files that round-trips through :func:`read_catalog`.

    Empty strings are the only exception: they are read back as null.
    """
    catalog.write.options(**{**CSV_OPTIONS, "emptyValue": "", **options}).csv(str(path))


def _classify_record(delimiter: str) -> Column:
    text = F.col("record_text")
    field = build_field_pattern(delimiter)
    sep = escape_regex_char(delimiter)
    header_pattern = sep.join(f'(?:{name}|"{name}")' for name in CATALOG_COLUMNS)
    return (
        F.when(is_full_match(text, f"(?i){header_pattern}"), _HEADER)
        .when(
            is_full_match(
                text, f"{field}(?:{sep}{field}){{{len(CATALOG_COLUMNS) - 1}}}"
            ),
            _SOUND,
        )
        .when(is_full_match(text, f"{field}(?:{sep}{field})*+"), FIELD_COUNT)
    )


def _summarize_runs(record_counts: DataFrame) -> DataFrame:
    """Compute each run's file validation status and its offset from ``serial`` to ``row_no``.

    Also flags whether the whole run is ``well_formed``. Only the aggregated counts are read.
    """
    kind = F.col("kind")
    place = F.col("place")
    serial = F.col("serial")

    def min_for_kind(target_kind: str, value: Column) -> Column:
        return F.min(F.when(kind == target_kind, value))

    rows_before_quote_error = min_for_kind(QUOTING, serial) - F.min(serial)
    valid_count = F.sum(F.when(kind == _SOUND, F.col("records")).otherwise(0))
    run_stats = record_counts.groupBy(*RUN_KEY_COLUMNS).agg(
        min_for_kind(_HEADER, place)
        .eqNullSafe(F.min(place))
        .alias("begins_with_header"),
        min_for_kind(QUOTING, place).alias("misquoted_at"),
        F.bool_and(kind.isin(_SOUND, _HEADER)).alias("well_formed"),
        F.min(serial).alias("first_serial"),
        F.coalesce(rows_before_quote_error, valid_count).alias("rows"),
    )
    file_window = Window.partitionBy("file_path")
    misquoted_at = F.col("misquoted_at")
    error_position = F.when(
        misquoted_at.isNotNull(), F.struct("block", misquoted_at.alias("place"))
    )
    encoded_name = F.replace(
        F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    is_loaded = F.expr(
        "has_header AND (damaged_at IS NULL OR block <= damaged_at.block)"
    )
    rows_before = F.sum("rows").over(
        Window.orderBy("file_name", *RUN_KEY_COLUMNS)
    ) - F.col("rows")
    return (
        run_stats.withColumn(
            "has_header", F.min_by("begins_with_header", "block").over(file_window)
        )
        .withColumn("damaged_at", F.min(error_position).over(file_window))
        .withColumn("file_name", F.url_decode(encoded_name))
        .withColumn("rows", F.when(is_loaded, F.col("rows")))
        .withColumn("to_row_no", rows_before + 1 - F.col("first_serial"))
        .select(
            *RUN_KEY_COLUMNS,
            "file_name",
            "has_header",
            "damaged_at",
            "well_formed",
            "to_row_no",
        )
    )


def _parse_double(text: Column) -> Column:
    return F.when(is_full_match(text, _DOUBLE_PATTERN), text.try_cast("double"))
