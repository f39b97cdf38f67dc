"""DuckDB reference queries for the streaming jobs' results once all input is processed."""

from shelfscope.plans.ingest_sql import PARSED_RECORDS
from shelfscope.plans.plotting_sql import HOVERED_PLOTTED_GAMES
from shelfscope.plans.shared_sql import (
    ASSIGNED_UPDATES,
    PLOTTED_GAMES,
    default_label_sql,
)
from shelfscope.plans.trends_sql import PLAUSIBLE_TREND
from shelfscope.plans.upkeep_sql import CURRENT_APPS

RECORD_OUTCOMES = f"""
SELECT record_id, file_name, status, appid, name, price, release_date
FROM ({PARSED_RECORDS}) WHERE status <> 'header'
"""

UPSERTED_CATALOG = f"""
SELECT appid, name, price, positive_reviews, negative_reviews, release_date, update_id, changed_at
FROM ({CURRENT_APPS})
"""

CURRENT_TREND = (
    f"SELECT year, published_games, slope, intercept FROM ({PLAUSIBLE_TREND})"
)

CURRENT_PLOT = f"""
SELECT prediction, position, members, row_no, appid, name, price / 100 AS x,
       positive_reviews::DOUBLE AS y
FROM ({PLOTTED_GAMES})
"""

HOVER_RESPONSES = f"""
SELECT event_id, row_no, CASE WHEN row_no IS NOT NULL THEN {default_label_sql("h")} END AS label
FROM ({HOVERED_PLOTTED_GAMES}) h
"""

UPDATES_WITH_CLUSTER = f"""
SELECT update_id, appid, changed_at, prediction, sqrt(squared_distance) AS distance
FROM ({ASSIGNED_UPDATES})
"""

DAILY_ACTIVITY = f"""
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, prediction, count(*) AS updates,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS late_updates,
       avg(price) AS mean_price
FROM ({ASSIGNED_UPDATES}) GROUP BY ALL
"""

CLUSTER_MOVES = f"""
WITH accepted AS (
    FROM ({ASSIGNED_UPDATES})
    QUALIFY changed_at = max(changed_at) OVER (PARTITION BY appid ORDER BY received_at, update_id))
SELECT update_id, appid, changed_at,
       lag(prediction) OVER (PARTITION BY appid ORDER BY received_at, update_id) AS from_prediction,
       prediction AS to_prediction
FROM accepted QUALIFY from_prediction <> to_prediction
"""
