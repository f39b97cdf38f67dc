"""DuckDB reference queries for the jobs in :mod:`fitting` that use no random initialization."""

from shelfscope.plans.shared_sql import HAS_FEATURES, PLAUSIBLE_GAMES, SQUARED_DISTANCE

_ITERATIONS = 20


def _nearest(centres_cte: str) -> str:
    return f"""
    SELECT g.*, c.centre_no, {SQUARED_DISTANCE} AS squared_distance
    FROM points g JOIN {centres_cte} c USING (part)
    QUALIFY row_number() OVER (PARTITION BY g.row_no ORDER BY squared_distance, c.centre_no) = 1
    """


def _farthest_first_sql(k: int) -> str:
    """Build CTEs ending in ``centres_0``, which holds up to k initial centres per ``part``."""
    feature_cols = "price, positive_reviews, negative_reviews"
    ctes = [f"""start_0 AS MATERIALIZED (
        SELECT part, 0 AS centre_no, {feature_cols} FROM points
        QUALIFY row_number() OVER (PARTITION BY part ORDER BY row_no) = 1)"""]
    ctes += [
        f"""start_{i} AS MATERIALIZED (
        FROM start_{i - 1} UNION ALL
        SELECT part, {i}, {feature_cols} FROM ({_nearest(f"start_{i - 1}")}) WHERE squared_distance > 0
        QUALIFY row_number() OVER (PARTITION BY part ORDER BY squared_distance DESC, row_no) = 1)"""
        for i in range(1, k)
    ]
    return ", ".join([*ctes, f"centres_0 AS (FROM start_{k - 1})"])


_ITERATION_CTES = ", ".join(f"""centres_{i + 1} AS MATERIALIZED (
    SELECT {i + 1} AS round_no, part, centre_no, count(row_no) AS members,
           coalesce(sum(squared_distance), 0) AS cost,
           coalesce(sum(m.price) / count(row_no), min(c.price)) AS price,
           coalesce(sum(m.positive_reviews) / count(row_no), min(c.positive_reviews))
               AS positive_reviews,
           coalesce(sum(m.negative_reviews) / count(row_no), min(c.negative_reviews))
               AS negative_reviews
    FROM centres_{i} c LEFT JOIN ({_nearest(f"centres_{i}")}) m USING (part, centre_no)
    GROUP BY part, centre_no)""" for i in range(_ITERATIONS))

_FINAL_CENTRES_CTE = f"centres_{_ITERATIONS}"

_CENTRE_COLUMNS = """
c.price AS centre_price, c.positive_reviews AS centre_positive,
c.negative_reviews AS centre_negative
"""

FEATURE_VALUES = """
SELECT *, CASE WHEN feature = 'price' THEN value / 100 ELSE value END AS plotted
FROM (SELECT row_no, appid, unnest([0, 1, 2]) AS position,
             unnest(['discount', 'price', 'ccu']) AS feature,
             unnest([discount, price, ccu]) AS value
      FROM games WHERE isfinite(discount) AND price IS NOT NULL AND ccu IS NOT NULL)
"""

STABLE_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT 0 AS part, row_no, appid, name, price, positive_reviews, negative_reviews
    FROM games WHERE {HAS_FEATURES}),
{_farthest_first_sql(5)}, {_ITERATION_CTES}
SELECT row_no, appid, name, centre_no AS prediction, {_CENTRE_COLUMNS}
FROM ({_nearest(_FINAL_CENTRES_CTE)}) JOIN {_FINAL_CENTRES_CTE} c USING (centre_no)
"""

CLUSTERS_PER_YEAR = f"""
WITH points AS MATERIALIZED (
    SELECT year AS part, row_no, price, positive_reviews, negative_reviews
    FROM ({PLAUSIBLE_GAMES}) WHERE {HAS_FEATURES}),
{_farthest_first_sql(3)}, {_ITERATION_CTES}
SELECT part AS year, centre_no AS prediction, count(row_no) AS members, {_CENTRE_COLUMNS}
FROM {_FINAL_CENTRES_CTE} c LEFT JOIN ({_nearest(_FINAL_CENTRES_CTE)}) USING (part, centre_no)
GROUP BY part, centre_no, c.price, c.positive_reviews, c.negative_reviews
"""

WARM_START_HISTORY = f"""
WITH points AS MATERIALIZED (
    SELECT 0 AS part, row_no, price, positive_reviews, negative_reviews
    FROM games WHERE {HAS_FEATURES}),
centres_0 AS (SELECT 0 AS part, * FROM preset_centres WHERE model_name = 'k7'), {_ITERATION_CTES}
SELECT round_no, centre_no::INT AS centre_no, members, cost, {_CENTRE_COLUMNS}
FROM ({" UNION ALL ".join(f"FROM centres_{i + 1}" for i in range(_ITERATIONS))}) c
"""
