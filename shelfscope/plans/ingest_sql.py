"""DuckDB reference queries for the jobs in :mod:`ingest`."""

from shelfscope.plans.shared_sql import DEDUPLICATED_GAMES, RELEASE_YEAR
from shelfscope.schema import CATALOG_COLUMNS, CATALOG_SCHEMA

_RECORD_PATTERN = ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * len(CATALOG_COLUMNS))


def _unquote_field_sql(name: str) -> str:
    raw = f"fields.{name}"
    unquoted = f"""replace(substr({raw}, 2, length({raw}) - 2), '""', '"')"""
    return f"""nullif(CASE WHEN starts_with({raw}, '"') THEN {unquoted} ELSE {raw} END, '')"""


def _parse_field_sql(name: str) -> str:
    data_type = CATALOG_SCHEMA[name].dataType.simpleString()
    text_expr = _unquote_field_sql(name)
    if data_type == "string":
        return text_expr
    pattern = r"-?[0-9]+(\.[0-9]+)?" if data_type == "double" else "-?[0-9]+"
    cast_expr = f"try_cast({text_expr} AS {data_type})"
    is_valid = (
        f"regexp_full_match({text_expr}, '{pattern}') AND isfinite({cast_expr}::DOUBLE)"
    )
    return f"CASE WHEN {is_valid} THEN {cast_expr} END"


def _csv_round_trip_sql(name: str) -> str:
    is_string = CATALOG_SCHEMA[name].dataType.simpleString() == "string"
    return f"nullif({name}, '') AS {name}" if is_string else name


PARSED_RECORDS = f"""
SELECT record_id, file_name,
       CASE WHEN fields IS NULL THEN 'malformed'
            WHEN regexp_full_match({_unquote_field_sql("appid")}, '[aA][pP][pP][iI][dD]') THEN 'header'
            ELSE 'loaded' END AS status,
       {_unquote_field_sql("price")} AS price_text,
       {", ".join(f"{_parse_field_sql(name)} AS {name}" for name in CATALOG_COLUMNS)}
FROM (SELECT *, CASE WHEN regexp_full_match(record_text, '{_RECORD_PATTERN}')
                     THEN regexp_extract(record_text, '^{_RECORD_PATTERN}$', {list(CATALOG_COLUMNS)})
                END AS fields
      FROM export_records)
"""

LOADED_CATALOG = f"""
SELECT record_id, {", ".join(CATALOG_COLUMNS)} FROM ({PARSED_RECORDS}) WHERE status = 'loaded'
"""

RECORDS_PER_FILE = f"""
SELECT file_name, count(*) AS records,
       count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status = 'header') AS headers,
       count(*) FILTER (status = 'loaded') AS loaded,
       count(price_text) FILTER (status = 'loaded' AND price IS NULL) AS unreadable_prices,
       min(record_id) FILTER (status = 'malformed') AS first_malformed_id
FROM ({PARSED_RECORDS}) GROUP BY file_name
"""

CATALOG_AFTER_CSV_ROUND_TRIP = (
    f"SELECT {', '.join(map(_csv_round_trip_sql, CATALOG_COLUMNS))} FROM games"
)

PUBLISHED_CATALOG = f"""
SELECT appid, row_no, name, publisher, price, release_date, {RELEASE_YEAR} AS year
FROM ({DEDUPLICATED_GAMES})
"""
