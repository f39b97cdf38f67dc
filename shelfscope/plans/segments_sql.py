"""DuckDB reference queries for the jobs in :mod:`segments`."""

from shelfscope.plans.shared_sql import (
    ASSIGNED_GAMES,
    ASSIGNED_UPDATES,
    DEDUPLICATED_GAMES,
    LATEST_UPDATES,
    SQUARED_DISTANCE,
    USABLE_GAMES,
    normalize_text_sql,
)

GAMES_WITH_CLUSTER = f"""
SELECT row_no, appid, name, prediction, 'Cluster ' || (prediction + 1) AS cluster_label,
       sqrt(squared_distance) AS distance
FROM ({ASSIGNED_GAMES})
"""

MEMBERS_OF_ONE_CLUSTER = f"""
SELECT row_no, appid, name, price, positive_reviews, negative_reviews, prediction
FROM ({ASSIGNED_GAMES}) WHERE prediction = 1
"""

CLUSTER_PROFILES = f"""
SELECT c.centre_no::INT AS prediction, count(g.row_no) AS members, avg(g.price) AS mean_price,
       avg(g.positive_reviews) AS mean_positive, avg(g.negative_reviews) AS mean_negative,
       min(g.price) AS min_price, max(g.price) AS max_price,
       median(g.price::DOUBLE) AS median_price,
       sum(g.positive_reviews) / nullif(sum(g.positive_reviews) + sum(g.negative_reviews), 0)
           AS positive_share
FROM preset_centres c LEFT JOIN ({ASSIGNED_GAMES}) g ON g.prediction = c.centre_no
WHERE c.model_name = 'k5' GROUP BY c.centre_no
"""

GAMES_NEAREST_CENTRES = f"""
SELECT prediction,
       (row_number() OVER (PARTITION BY prediction ORDER BY squared_distance, row_no))::INT
           AS position,
       row_no, appid, name, sqrt(squared_distance) AS distance
FROM ({ASSIGNED_GAMES}) QUALIFY position <= 20
"""

CLUSTER_OUTLIERS = f"""
SELECT row_no, appid, name, prediction, sqrt(squared_distance) AS distance,
       sqrt(avg(squared_distance) OVER (PARTITION BY prediction)) AS radius
FROM ({ASSIGNED_GAMES}) QUALIFY distance > 3 * radius
"""

TOP_TAGS_PER_CLUSTER = f"""
WITH assigned AS (
    SELECT *, count(*) OVER (PARTITION BY prediction) AS members, count(*) OVER () AS all_members
    FROM ({ASSIGNED_GAMES})),
listed AS (
    SELECT DISTINCT * EXCLUDE (entry), {normalize_text_sql("split_part(entry, ':', 1)")} AS tag
    FROM (SELECT row_no, prediction, members, all_members, unnest(string_split(tags, ',')) AS entry
          FROM assigned)),
counts AS (
    SELECT prediction, members, all_members, tag, count(*) AS tagged
    FROM listed WHERE tag <> '' GROUP BY ALL)
SELECT prediction,
       (row_number() OVER (PARTITION BY prediction ORDER BY tagged DESC, tag))::INT AS position,
       tag, tagged, tagged / members / (sum(tagged) OVER (PARTITION BY tag) / all_members) AS lift
FROM counts QUALIFY position <= 10
"""

CLUSTERS_PER_PUBLISHER = f"""
SELECT *, members / sum(members) OVER (PARTITION BY publisher) AS share,
       rank() OVER (PARTITION BY publisher ORDER BY members DESC, prediction) = 1 AS is_main
FROM (SELECT {normalize_text_sql("g.publisher")} AS publisher, prediction, count(*) AS members
      FROM ({ASSIGNED_GAMES}) g GROUP BY 1, 2)
WHERE publisher <> ''
"""

APPS_PER_MIGRATION = f"""
WITH before AS (
    SELECT g.appid, coalesce('Cluster ' || (prediction + 1), 'unusable') AS state
    FROM ({DEDUPLICATED_GAMES}) g LEFT JOIN ({ASSIGNED_GAMES}) USING (row_no)),
after AS (
    SELECT u.appid, CASE WHEN u.removed THEN 'absent'
                         ELSE coalesce('Cluster ' || (prediction + 1), 'unusable') END AS state
    FROM ({LATEST_UPDATES}) u LEFT JOIN ({ASSIGNED_UPDATES}) USING (update_id))
SELECT coalesce(before.state, 'absent') AS from_state,
       coalesce(after.state, before.state) AS to_state, count(*) AS apps
FROM before FULL JOIN after USING (appid) GROUP BY ALL
"""

OVERLAP_PER_MODEL_PAIR = f"""
WITH assigned AS (
    SELECT g.row_no, c.model_name,
           first(c.centre_no ORDER BY {SQUARED_DISTANCE}, c.centre_no)::INT AS prediction
    FROM (SELECT *, unnest((SELECT list(DISTINCT model_name) FROM preset_centres)) AS model_name
          FROM ({USABLE_GAMES})) g
    JOIN preset_centres c USING (model_name) GROUP BY g.row_no, c.model_name)
SELECT *, members / sum(members) OVER (PARTITION BY model_a, model_b, prediction_a) AS share_of_a
FROM (SELECT a.model_name AS model_a, b.model_name AS model_b, a.prediction AS prediction_a,
             b.prediction AS prediction_b, count(*) AS members
      FROM assigned a JOIN assigned b ON a.row_no = b.row_no AND a.model_name < b.model_name
      GROUP BY ALL)
"""
