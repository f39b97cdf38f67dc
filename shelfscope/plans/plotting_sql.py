"""DuckDB reference queries for the jobs in :mod:`plotting` that do not fit a model."""

from shelfscope.plans.shared_sql import (
    ASSIGNED_GAMES,
    FEATURE_HOVERS,
    DEDUPLICATED_GAMES,
    PLOTTED_GAMES,
    cross_join_axes_sql,
    selected_label_sql,
    default_label_sql,
)

PLOTTED_GAMES_BY_POINT = f"""
SELECT price::DOUBLE AS x, positive_reviews::DOUBLE AS y,
       (row_number() OVER (point ORDER BY prediction, row_no))::INT AS position,
       count(*) OVER point AS games_at_point, prediction, row_no, appid, name
FROM ({PLOTTED_GAMES}) WINDOW point AS (PARTITION BY price, positive_reviews)
"""

FIRST_GAME_PER_PLOTTED_PRICE = """
WITH assigned AS (
    SELECT g.*, centre_no::INT AS prediction
    FROM games g JOIN preset_centres c ON c.model_name = 'k5' WHERE g.price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY abs(g.price - c.price), centre_no) = 1),
plotted AS (FROM assigned QUALIFY row_number() OVER (PARTITION BY prediction ORDER BY row_no) <= 20)
SELECT price::DOUBLE AS x, price::DOUBLE AS y, prediction,
       count(*) OVER (PARTITION BY price) AS games_at_point, row_no, appid, name
FROM plotted QUALIFY row_number() OVER (PARTITION BY price ORDER BY row_no) = 1
"""

GAMES_PER_GRID_CELL = f"""
SELECT x_from, y_from, prediction, count(*) OVER cell AS members, row_no, appid, name
FROM (SELECT *, (floor(price / 500) * 5)::BIGINT AS x_from,
             coalesce(list_max([1::BIGINT << n FOR n IN range(63)
                                IF 1::BIGINT << n <= positive_reviews]), 0) AS y_from
      FROM ({ASSIGNED_GAMES}))
WINDOW cell AS (PARTITION BY x_from, y_from, prediction)
QUALIFY row_no = min(row_no) OVER cell
"""

HOVERED_PLOTTED_GAMES = f"""
SELECT event_id, selection, prediction, row_no, appid, name
FROM ({FEATURE_HOVERS}) LEFT JOIN ({cross_join_axes_sql(PLOTTED_GAMES)}) USING (x_axis, y_axis, x, y)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY prediction, row_no) = 1
"""

HOVER_LABELS = f"""
SELECT event_id, h.row_no, h.appid,
       CASE WHEN h.row_no IS NOT NULL THEN {selected_label_sql("g", default_label_sql("h"))} END AS label
FROM ({HOVERED_PLOTTED_GAMES}) h
LEFT JOIN ({DEDUPLICATED_GAMES}) f ON f.appid = h.appid
LEFT JOIN games g ON g.row_no = coalesce(f.row_no, h.row_no)
"""

HOVERS_PER_PLOTTED_GAME = f"""
SELECT prediction, row_no, appid, name, count(*) AS hovers
FROM ({HOVERED_PLOTTED_GAMES}) WHERE row_no IS NOT NULL GROUP BY ALL
"""

CATALOG_GAMES_PER_HOVER = f"""
SELECT event_id, coalesce(crowd, 0) AS games_at_point, row_no, appid, name
FROM ({FEATURE_HOVERS})
LEFT JOIN (SELECT x_axis, y_axis, x, y, count(*) AS crowd, min(row_no) AS row_no
           FROM ({cross_join_axes_sql("FROM games")}) GROUP BY ALL) USING (x_axis, y_axis, x, y)
LEFT JOIN games USING (row_no)
"""
