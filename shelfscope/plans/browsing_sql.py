"""DuckDB reference queries for the jobs in :mod:`browsing`."""

from shelfscope.plans.shared_sql import (
    DEDUPLICATED_UPDATES,
    DEDUPLICATED_GAMES,
    KEYED_LOOKUPS,
    RELEASE_YEAR,
    selected_label_sql,
    default_label_sql,
)
from shelfscope.schema import CATALOG_COLUMNS, CATALOG_SCHEMA, FEATURES


def _truncate_cell_sql(name: str, width: int) -> str:
    string_expr = f"{name}::VARCHAR"
    if name == "discount":
        return f"replace(replace({string_expr}, 'nan', 'NaN'), 'inf', 'Infinity')"
    truncated_expr = f"left({string_expr}, {width - 3}) || '...'"
    return f"CASE WHEN length({string_expr}) > {width} THEN {truncated_expr} ELSE {string_expr} END"


def _column_profile_sql(name: str) -> str:
    is_string = CATALOG_SCHEMA[name].dataType.simpleString() == "string"
    is_usable = f"trim({name}, ' ') <> ''" if is_string else f"isfinite({name}::DOUBLE)"
    numeric_expr, length_expr = (
        ("NULL", f"length({name})") if is_string else (name, "NULL")
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
           count(*) FILTER (NOT ({is_usable})) AS unusable_count,
           count(DISTINCT {name}) FILTER ({is_usable}) AS distinct_count,
           min({numeric_expr}::DOUBLE) FILTER ({is_usable}) AS min_value,
           max({numeric_expr}::DOUBLE) FILTER ({is_usable}) AS max_value,
           max({length_expr}::INT) FILTER ({is_usable}) AS max_length
    FROM games
    """


def _as_of_value_sql(name: str) -> str:
    return f"CASE WHEN u.appid IS NULL THEN g.{name} WHEN NOT u.removed THEN u.{name} END AS {name}"


_FIRST_ROWS = """
SELECT *, (row_number() OVER (ORDER BY row_no))::INT AS position FROM games QUALIFY position <= 20
"""

FIRST_ROWS_AS_CELLS = f"""
SELECT position, {_truncate_cell_sql("name", 20)} AS name, {_truncate_cell_sql("appid", 20)} AS appid,
       {_truncate_cell_sql("price", 20)} AS price, {_truncate_cell_sql("release_date", 20)} AS release_date,
       {_truncate_cell_sql("short_description", 20)} AS short_description
FROM ({_FIRST_ROWS})
"""

FIRST_ROWS_UNPIVOTED = " UNION ALL ".join(
    f"SELECT position, {column_no} AS column_no, '{name}' AS column_name, {_truncate_cell_sql(name, 30)} AS cell"
    f" FROM ({_FIRST_ROWS})"
    for column_no, name in enumerate(CATALOG_COLUMNS, start=1)
)

ALL_CATALOG_COLUMNS = "SELECT * EXCLUDE (row_no) FROM games"

ALL_GAME_LABELS = f"""
SELECT row_no, appid, {selected_label_sql("g", default_label_sql("g"))} AS label
FROM (SELECT *, ['name', 'appid', 'price', 'release_date', 'short_description'] AS selection
      FROM games) g
"""

GAMES_BY_KEY = f"""
SELECT lookup_id, row_no IS NOT NULL AS found, row_no, appid, name, developer, price, release_date
FROM ({KEYED_LOOKUPS}) LEFT JOIN ({DEDUPLICATED_GAMES}) ON appid = wanted
"""

LABELS_BY_KEY = f"""
SELECT lookup_id,
       CASE WHEN g.row_no IS NOT NULL THEN {selected_label_sql("g", default_label_sql("g"))} END AS label
FROM ({KEYED_LOOKUPS}) LEFT JOIN ({DEDUPLICATED_GAMES}) g ON g.appid = wanted
"""

GAMES_AS_OF_LOOKUP = f"""
SELECT lookup_id,
       CASE WHEN u.removed THEN 'removed' WHEN NOT u.removed THEN 'update'
            WHEN g.appid IS NOT NULL THEN 'catalog' ELSE 'none' END AS source,
       {", ".join(map(_as_of_value_sql, ("name", *FEATURES)))}
FROM ({KEYED_LOOKUPS})
LEFT JOIN ({DEDUPLICATED_GAMES}) g ON g.appid = wanted
ASOF LEFT JOIN ({DEDUPLICATED_UPDATES}) u ON u.appid = wanted AND u.changed_at <= asked_at
"""

COLUMN_PROFILES = " UNION ALL ".join(map(_column_profile_sql, CATALOG_COLUMNS))

ROWS_PER_DATE_FORMAT = f"""
SELECT CASE WHEN coalesce(trim(release_date, ' '), '') = '' THEN 'missing'
            WHEN year IS NULL THEN 'unreadable'
            WHEN regexp_matches(release_date, '[A-Za-z]') THEN 'month_name'
            WHEN length(trim(release_date)) = 4 THEN 'year_only'
            WHEN trim(release_date)[5] = '/' THEN 'slash'
            ELSE 'dash' END AS date_form,
       count(*) AS row_count, min(year) AS min_year, max(year) AS max_year,
       count(*) FILTER (year < 1996 OR year > 2023) AS stray_rows
FROM (SELECT release_date, {RELEASE_YEAR} AS year FROM games) GROUP BY 1
"""

DUPLICATE_APPIDS = f"""
SELECT appid, count(*) AS row_count, count(DISTINCT ({", ".join(CATALOG_COLUMNS)})) AS versions,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM games WHERE appid IS NOT NULL GROUP BY appid HAVING count(*) > 1
"""
