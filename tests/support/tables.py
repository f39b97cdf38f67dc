"""Helpers for building input tables from Python rows. Omitted columns default to null."""

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscope.schema import FEATURES
from shelfscope.sources.tables import TABLE_SCHEMAS


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table from rows, using the schema of the named input table."""
    schema = TABLE_SCHEMAS[table_name]
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(rows, to_arrow_schema(struct_type))


def create_dataframe(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from rows, using the schema of the named input table."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def add_file(data_dir: str | Path, table_name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table by writing a hidden file and renaming it."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    file_name = f"{uuid.uuid4().hex}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write all input tables to a data directory. Tables that are not given are written empty."""
    for table_name in TABLE_SCHEMAS:
        for file_index in range(files):
            add_file(
                data_dir, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def make_games_from_points(points: list[tuple]) -> list[dict]:
    """Build one game row for each (price, positive reviews, negative reviews) point."""
    return [
        {
            "row_no": row_no,
            "appid": row_no,
            "name": f"Game {row_no}",
            **dict(zip(FEATURES, point)),
        }
        for row_no, point in enumerate(points, start=1)
    ]


def make_games_from_dates(dates: list[str | None]) -> list[dict]:
    """Build one game row for each release date."""
    return [
        {"row_no": row_no, "release_date": date}
        for row_no, date in enumerate(dates, start=1)
    ]


# Twelve synthetic games, few enough to check by hand: three tight clusters and three incomplete rows.
SAMPLE_GAMES = [
    dict(
        zip(
            ("row_no", "appid", "name", *FEATURES, "release_date"),
            (row_no, row_no, *values),
        )
    )
    for row_no, values in enumerate(
        [
            ("Alpha", 0, 10, 1, "2018/1/5"),
            ("Beta", 0, 10, 2, "2018/11/20"),
            ("Gamma", 99, 13, 0, "2019/3/1"),
            ("Delta", 1999, 500, 50, "2019-07-04"),
            ("Epsilon", 1999, 520, 40, "2021/2/2"),
            ("Zeta", 2098, 480, 60, "Jun 9, 2021"),
            ("Eta", 9900, 90000, 9000, "2021/12/31"),
            ("Theta", 9900, 90010, 8990, "2022/5/5"),
            ("Iota", 9999, 89990, 9010, "TBA"),
            ("Kappa", None, 5, 5, "2022/8/8"),
            ("Lambda", 499, None, 3, "2022/9/9"),
            ("A name longer than twenty", None, None, None, "2022"),
        ],
        start=1,
    )
]
