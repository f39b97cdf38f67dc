"""SQL fragments shared by the DuckDB reference queries. Input tables are views of the same name.

The queries are written to be easy to verify on small datasets and are not tuned for performance.
"""

from shelfscope.schema import CATALOG_COLUMNS, COLUMN_TITLES

HAS_FEATURES = "price IS NOT NULL AND positive_reviews IS NOT NULL AND negative_reviews IS NOT NULL"

FEATURE_NAMES = "('price', 'positive_reviews', 'negative_reviews')"

RELEASE_DAY = """
CASE
    WHEN contains(release_date, '0000') THEN NULL
    WHEN regexp_full_match(release_date, ' *[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} *')
        THEN try_strptime(trim(release_date), '%Y/%m/%d')
    WHEN regexp_full_match(release_date, ' *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *')
        THEN try_strptime(trim(release_date), '%Y-%m-%d')
    WHEN regexp_full_match(release_date, ' *[A-Za-z]{3} [0-9]{1,2}, [0-9]{4} *')
        THEN try_strptime(trim(release_date), '%b %d, %Y')
    WHEN regexp_full_match(release_date, ' *[0-9]{4} *')
        THEN try_strptime(trim(release_date), '%Y')
END::DATE
"""

RELEASE_YEAR = f"year({RELEASE_DAY})::INT"

USABLE_GAMES = f"SELECT * FROM games WHERE {HAS_FEATURES}"

DATED_GAMES = f"SELECT * FROM (SELECT *, {RELEASE_YEAR} AS year FROM games) WHERE year IS NOT NULL"

PLAUSIBLE_GAMES = f"SELECT * FROM ({DATED_GAMES}) WHERE year BETWEEN 1996 AND 2023"

DEDUPLICATED_GAMES = """
SELECT * FROM games WHERE appid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY row_no) = 1
"""

LATEST_UPDATES = """
SELECT * FROM game_updates
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY changed_at DESC, update_id DESC) = 1
"""

DEDUPLICATED_UPDATES = """
SELECT * FROM game_updates
QUALIFY row_number() OVER (PARTITION BY appid, changed_at ORDER BY update_id DESC) = 1
"""

USABLE_UPDATES = (
    f"SELECT DISTINCT * FROM game_updates WHERE NOT removed AND {HAS_FEATURES}"
)

KEYED_LOOKUPS = """
SELECT *, CASE WHEN regexp_full_match(app_key, ' *[+-]?[0-9]+ *')
               THEN try_cast(trim(app_key) AS BIGINT) END AS wanted
FROM game_lookups
"""

SQUARED_DISTANCE = """
(pow(g.price::DOUBLE - c.price, 2) + pow(g.positive_reviews::DOUBLE - c.positive_reviews, 2)
 + pow(g.negative_reviews::DOUBLE - c.negative_reviews, 2))
"""

FEATURE_HOVERS = f"""
SELECT DISTINCT event_id, x_axis, y_axis, selection,
       CASE WHEN x_axis = 'price' THEN round(x * 100, 1) ELSE x END AS x,
       CASE WHEN y_axis = 'price' THEN round(y * 100, 1) ELSE y END AS y
FROM hover_events WHERE x_axis IN {FEATURE_NAMES} AND y_axis IN {FEATURE_NAMES}
"""


def normalize_text_sql(expr: str) -> str:
    """Trim and lowercase ``expr``, preserving the dot of a capital dotted I, which DuckDB drops."""
    return f"lower(replace(trim({expr}, ' '), chr(304), 'i' || chr(775)))"


def year_range_sql(query: str) -> str:
    """Build a query that generates every year from the minimum to the maximum in ``query``."""
    return f"SELECT unnest(generate_series(min(year), max(year)))::INT AS year FROM ({query})"


def yearly_series_sql(query: str) -> str:
    """Build a query that counts the rows of ``query`` per year, zero-filling missing years."""
    return f"""
    SELECT year, count(r.year) AS published_games
    FROM ({year_range_sql(query)}) LEFT JOIN ({query}) r USING (year) GROUP BY year
    """


def linear_fit_sql(window: str) -> str:
    """Build the ``slope`` and ``intercept`` columns of a yearly series' fit over ``window``."""
    return ", ".join(
        f"CASE WHEN count(*) OVER ({window}) > 1"
        f" THEN regr_{coefficient}(published_games, year) OVER ({window}) END AS {coefficient}"
        for coefficient in ("slope", "intercept")
    )


def nearest_preset_centre_sql(query: str, id_column: str) -> str:
    """Build a query that assigns each row to the nearest centre of the ``k5`` preset model."""
    return f"""
    SELECT g.*, c.centre_no::INT AS prediction, {SQUARED_DISTANCE} AS squared_distance
    FROM ({query}) g JOIN preset_centres c ON c.model_name = 'k5'
    QUALIFY row_number() OVER (PARTITION BY g.{id_column} ORDER BY squared_distance, c.centre_no) = 1
    """


def cross_join_axes_sql(query: str) -> str:
    """Build a query that cross joins the rows with every axis pair and adds their coordinates."""
    coord_template = (
        "CASE {} WHEN 'price' THEN price WHEN 'positive_reviews' THEN positive_reviews"
    )
    coord_template += " ELSE negative_reviews END::DOUBLE"
    return f"""
    SELECT *, {coord_template.format("x_axis")} AS x, {coord_template.format("y_axis")} AS y
    FROM (SELECT *, unnest(list_value{FEATURE_NAMES}) AS y_axis
          FROM (SELECT *, unnest(list_value{FEATURE_NAMES}) AS x_axis FROM ({query})))
    """


def default_label_sql(alias: str) -> str:
    """Build the label expression for the game in table ``alias`` when no columns are selected."""
    appid = _display_value_sql(alias, "appid")
    name = _display_value_sql(alias, "name")
    return f"'AppID: ' || {appid} || chr(10) || 'Name: ' || {name}"


def selected_label_sql(alias: str, fallback: str) -> str:
    """Build the label expression for the game in table ``alias`` from the ``selection`` column."""
    all_lines = ", ".join(
        f"'{COLUMN_TITLES[name]}: ', {_display_value_sql(alias, name)}, chr(10)"
        for name in CATALOG_COLUMNS
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {_display_value_sql(alias, name)}"
        for name in CATALOG_COLUMNS
    )
    valid_columns = f"list_filter(selection, lambda entry: entry IN {CATALOG_COLUMNS})"
    return f"""
    CASE WHEN list_contains(selection, '*') THEN concat({all_lines})
         WHEN len({valid_columns}) > 0 THEN array_to_string(list_transform(
             {valid_columns}, lambda entry: entry || ': ' || CASE entry {when_clauses} END || chr(10)), '')
         ELSE {fallback} END
    """


def _display_value_sql(alias: str, column: str) -> str:
    return f"coalesce({alias}.{column}::VARCHAR, 'None')"


ALL_YEARS_SERIES = yearly_series_sql(DATED_GAMES)

PLAUSIBLE_SERIES = yearly_series_sql(PLAUSIBLE_GAMES)

ASSIGNED_GAMES = nearest_preset_centre_sql(USABLE_GAMES, "row_no")

ASSIGNED_UPDATES = nearest_preset_centre_sql(USABLE_UPDATES, "update_id")

PLOTTED_GAMES = f"""
SELECT *, (row_number() OVER (PARTITION BY prediction ORDER BY row_no))::INT AS position,
       count(*) OVER (PARTITION BY prediction) AS members
FROM ({ASSIGNED_GAMES}) QUALIFY position <= 20
"""
