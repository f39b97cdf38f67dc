"""DuckDB SQL reference queries for the jobs in :mod:`upkeep`."""

from shelfscope.plans.shared_sql import (
    DEDUPLICATED_UPDATES,
    DEDUPLICATED_GAMES,
    LATEST_UPDATES,
    RELEASE_YEAR,
)
from shelfscope.schema import FEATURES

_LATEST_VALUE_COLUMNS = ", ".join(
    f"CASE WHEN u.appid IS NULL THEN g.{name} ELSE u.{name} END AS {name}"
    for name in ("name", *FEATURES, "release_date")
)

CURRENT_APPS = f"""
SELECT coalesce(g.appid, u.appid) AS appid, g.publisher, {_LATEST_VALUE_COLUMNS}, update_id, changed_at,
       CASE WHEN u.appid IS NULL THEN 'kept' WHEN g.appid IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM ({DEDUPLICATED_GAMES}) g FULL JOIN ({LATEST_UPDATES}) u ON g.appid = u.appid
WHERE u.removed IS NOT TRUE
"""

MERGED_CATALOG = f"""
SELECT appid, name, publisher, price, positive_reviews, negative_reviews, release_date, update_id,
       outcome
FROM ({CURRENT_APPS})
"""

YEARLY_GAINS_AND_LOSSES = f"""
WITH apps AS (
    SELECT old_year, CASE WHEN u.appid IS NULL THEN old_year
                          WHEN NOT removed THEN updated_year END AS new_year
    FROM (SELECT appid, {RELEASE_YEAR} AS old_year FROM ({DEDUPLICATED_GAMES})) g
    FULL JOIN (SELECT appid, removed, {RELEASE_YEAR} AS updated_year FROM ({LATEST_UPDATES})) u
        ON g.appid = u.appid)
SELECT year, count(*) FILTER (old_year = year) AS apps_before,
       count(*) FILTER (old_year IS DISTINCT FROM year) AS gained,
       count(*) FILTER (new_year IS DISTINCT FROM year) AS lost,
       count(*) FILTER (new_year = year) AS apps_after
FROM (SELECT *, unnest(list_distinct([old_year, new_year])) AS year FROM apps)
WHERE year IS NOT NULL GROUP BY year
"""

PRICE_PERIODS = f"""
WITH counted AS ({DEDUPLICATED_UPDATES}),
marked AS (
    SELECT *, lead(changed_at) OVER timeline AS next_at,
           removed OR lag(removed, 1, true) OVER timeline
               OR price IS DISTINCT FROM lag(price) OVER timeline AS opens
    FROM counted WINDOW timeline AS (PARTITION BY appid ORDER BY changed_at)),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY appid ORDER BY changed_at) AS run FROM marked)
SELECT appid, min(changed_at) AS valid_from, last(next_at ORDER BY changed_at) AS valid_to,
       min(price) AS price, count(*) AS updates
FROM runs WHERE NOT removed GROUP BY appid, run
"""
