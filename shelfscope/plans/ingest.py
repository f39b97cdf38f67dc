"""Catalog ingestion and export jobs: raw CSV exports, CSV directories and the published table."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.dates import release_year
from shelfscope.functions.planning import constant_map
from shelfscope.operators.audits import find_duplicate_rows, flag_key_errors
from shelfscope.operators.skew import get_min_keys_for_balance
from shelfscope.schema import CATALOG_COLUMNS
from shelfscope.sources.csv_files import load_csv, read_catalog, write_catalog
from shelfscope.sources.csv_records import (
    HEADER,
    LOADED,
    audit_files,
    diagnose_records,
    parse_records,
)
from shelfscope.sources.folders import Folder
from shelfscope.sources.results import ResultStore
from shelfscope.sources.tables import read_table
from shelfscope.workspace import resolve_job_folder


def load_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV exports into the typed catalog table, so downstream jobs can skip parsing.

    Writes ``catalog``, and quarantines ``malformed`` records with their file name and raw text.
    Header rows are dropped. Unparseable numbers become null and their rows are retained.
    """
    records = read_table(spark, data_dir, "export_records")
    with ResultStore.for_job(
        spark, "load_catalog", output_dir
    ).new_version() as version:
        version.write_routed(
            parse_records(records).filter(F.col("status") != HEADER),
            route=F.when(F.col("status") == LOADED, "catalog").otherwise("malformed"),
            tables={
                "catalog": ["record_id", *CATALOG_COLUMNS],
                "malformed": ["record_id", "file_name", "record_text"],
            },
        )
    return version.read("catalog")


def import_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Load a possibly corrupt CSV file or directory without silently dropping records.

    Writes and returns ``catalog``, numbered in source order. All other records are quarantined in
    ``set_aside`` with their file, error and raw text. See :mod:`csv_files` for the parsing rules.
    """
    load_result = load_csv(spark, csv_path, delimiter)
    with ResultStore.for_job(spark, "import_csv", output_dir).new_version() as version:
        version.write("set_aside", load_result.set_aside)
        return version.write("catalog", load_result.games)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loadable and rejected records in each export file to identify corrupt exports.

    Returns one row per file, with ``records`` split into ``malformed``, ``headers`` and ``loaded``.
    ``unreadable_prices`` counts loaded records whose price field is populated but is not an integer
    number of cents.
    """
    return audit_files(read_table(spark, data_dir, "export_records"))


def malformed_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse error and its location for each malformed record, so it can be repaired.

    Returns one row per malformed record, with its ``fault`` and the ``field_no`` where parsing
    stopped.
    """
    return diagnose_records(read_table(spark, data_dir, "export_records"))


def catalog_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog to a new directory of CSV files and read it back.

    The round trip is lossless, except that empty strings become null and ``row_no`` is not
    exported. Each run writes to the ``csv`` directory of a new version, so retries are safe.
    """
    with ResultStore.for_job(spark, "catalog_csv", output_dir).new_version() as version:
        csv_dir = version.notes["csv"] = f"{version.folder.path}/csv"
        write_catalog(
            read_table(spark, data_dir, "games").select(*CATALOG_COLUMNS), csv_dir
        )
    return read_catalog(spark, csv_dir)


def publish_catalog_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the first row per app, partitioned by release year to allow partition pruning.

    Each run fully overwrites the table at ``catalog`` in ``output_dir``. The sibling ``_versions``
    store, which Spark readers ignore, holds previous versions of the table and ``set_aside``, the
    rows with a null or duplicate appid. Returns the main columns of the published table.
    """
    games = read_table(spark, data_dir, "games")
    output_folder = Folder(
        spark, resolve_job_folder(spark, "published_catalog", output_dir)
    )
    store = ResultStore(spark, f"{output_folder.path}/_versions")
    has_valid_key = F.col("key_fault").isNull()
    year = F.when(has_valid_key, release_year(F.col("release_date")))
    with store.new_version() as version:
        flagged_df = flag_key_errors(
            games, version.write("repeated_rows", find_duplicate_rows(games))
        )
        salted_df = flagged_df.withColumn("year", year).withColumn(
            "part", _compute_year_salt(games)
        )
        rebalanced_df = salted_df.hint("rebalance", "year", "part").drop("part")
        version.write_routed(
            rebalanced_df,
            route=F.when(has_valid_key, "catalog").otherwise("set_aside"),
            tables={
                "catalog": [*games.columns, "year"],
                "set_aside": [*games.columns, "key_fault"],
            },
            partition_by=["year"],
        )
    main_columns = [
        "appid",
        "row_no",
        "name",
        "publisher",
        "price",
        "release_date",
        "year",
    ]
    return store.publish("catalog", output_folder / "catalog").select(*main_columns)


def _compute_year_salt(games: DataFrame) -> Column:
    """Return a salt column with a bucket count proportional to each ``year``'s share of the rows.

    Small years stay in one file, while skewed years are split. Rows with a null year, including
    quarantined rows, can make up any share of the data, so they always use the full salt range.
    """
    # Years have at most four digits, which bounds the result collected to the driver.
    year_counts = dict(
        games.groupBy(release_year(F.col("release_date"))).count().collect()
    )
    min_keys = get_min_keys_for_balance(games)
    total_rows = sum(year_counts.values())
    buckets_by_year = {
        year: ceil(min_keys * count / total_rows)
        for year, count in year_counts.items()
        if year is not None
    }
    num_buckets = F.try_element_at(
        constant_map(buckets_by_year, "int"), F.col("year").cast("long")
    )
    return F.pmod(F.xxhash64("row_no"), F.coalesce(num_buckets, F.lit(min_keys)))
