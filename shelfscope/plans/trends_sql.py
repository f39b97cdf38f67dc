"""DuckDB SQL reference queries for the jobs in :mod:`trends`."""

from itertools import permutations

from shelfscope.plans.shared_sql import (
    ALL_YEARS_SERIES,
    DATED_GAMES,
    HAS_FEATURES,
    PLAUSIBLE_GAMES,
    PLAUSIBLE_SERIES,
    RELEASE_DAY,
    normalize_text_sql,
    linear_fit_sql,
    nearest_preset_centre_sql,
    year_range_sql,
)
from shelfscope.schema import FEATURES

YEARLY_TREND = f"""
SELECT *, slope * year + intercept AS fitted
FROM (SELECT *, {linear_fit_sql("")} FROM ({ALL_YEARS_SERIES}))
"""

TREND_LINE_POINTS = f"""
SELECT i, 1997 + i * 26 / 99 AS x, slope * (1997 + i * 26 / 99) + intercept AS fitted
FROM (SELECT *, unnest(range(100))::INT AS i
      FROM (SELECT * FROM ({YEARLY_TREND}) WHERE slope IS NOT NULL LIMIT 1))
"""

YEAR_BOUNDS = (
    f"SELECT min(year) AS min_year, max(year) AS max_year FROM ({DATED_GAMES})"
)

HOVERED_YEARS = f"""
SELECT event_id, year, published_games,
       'Year: ' || year || chr(10) || 'Games Published: ' || published_games AS label
FROM (SELECT DISTINCT event_id, x FROM hover_events WHERE x_axis = 'year')
LEFT JOIN ({ALL_YEARS_SERIES}) ON x = year
"""

PLAUSIBLE_TREND = f"SELECT *, {linear_fit_sql('')} FROM ({PLAUSIBLE_SERIES})"

TREND_WITH_RESIDUALS = f"""
SELECT *, slope * year + intercept AS fitted,
       published_games - (slope * year + intercept) AS residual,
       CASE WHEN count(DISTINCT published_games) OVER () > 1
            THEN pow(corr(published_games, year) OVER (), 2) END AS r_squared
FROM ({PLAUSIBLE_TREND})
"""

YEARLY_FORECASTS = f"""
WITH series AS ({PLAUSIBLE_SERIES})
SELECT *, published_games - forecast AS error
FROM (SELECT this.year, this.published_games,
             regr_slope(earlier.published_games, earlier.year) * this.year
                 + regr_intercept(earlier.published_games, earlier.year) AS forecast
      FROM series this JOIN series earlier ON earlier.year < this.year
      GROUP BY this.year, this.published_games HAVING count(*) > 1)
"""

TREND_PER_CLUSTER = f"""
WITH kept AS ({nearest_preset_centre_sql(f"SELECT * FROM ({PLAUSIBLE_GAMES}) WHERE {HAS_FEATURES}", "row_no")})
SELECT *, {linear_fit_sql("PARTITION BY prediction")}
FROM (SELECT prediction, year, count(row_no) AS published_games
      FROM (SELECT year, unnest((SELECT list(DISTINCT prediction) FROM kept)) AS prediction
            FROM ({year_range_sql("FROM kept")}))
      LEFT JOIN kept USING (prediction, year) GROUP BY prediction, year)
"""

TREND_PER_PUBLISHER = f"""
WITH used AS (SELECT row_no, year, {normalize_text_sql("publisher")} AS publisher FROM ({PLAUSIBLE_GAMES})),
series AS (
    SELECT publisher, year, count(row_no) AS games
    FROM (SELECT publisher, unnest(generate_series(min(year), max(year)))::INT AS year
          FROM used WHERE publisher <> '' GROUP BY publisher)
    LEFT JOIN used USING (publisher, year) GROUP BY publisher, year)
SELECT publisher, sum(games)::BIGINT AS published_games,
       min(year) AS min_year, max(year) AS max_year,
       CASE WHEN count(*) > 1 THEN regr_slope(games, year) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(games, year) END AS intercept
FROM series GROUP BY publisher
"""

SERIES_PER_GENRE = f"""
WITH listed AS (
    SELECT DISTINCT row_no, year, {normalize_text_sql("entry")} AS genre
    FROM (SELECT row_no, year, unnest(string_split(genre, ',')) AS entry FROM ({PLAUSIBLE_GAMES}))
    WHERE trim(entry, ' ') <> ''),
counts AS (
    SELECT genre, year, year_total, count(row_no) AS published_games
    FROM (SELECT year, published_games AS year_total,
                 unnest((SELECT list(DISTINCT genre) FROM listed)) AS genre
          FROM ({PLAUSIBLE_SERIES}))
    LEFT JOIN listed USING (genre, year) GROUP BY ALL)
SELECT genre, year, published_games, published_games / nullif(year_total, 0) AS share,
       published_games - lag(published_games) OVER so_far AS yearly_change,
       (sum(published_games) OVER so_far)::BIGINT AS running_total
FROM counts WINDOW so_far AS (PARTITION BY genre ORDER BY year)
"""

MONTHLY_SERIES = f"""
WITH used AS (
    SELECT row_no, date_trunc('month', {RELEASE_DAY})::DATE AS month_start
    FROM ({PLAUSIBLE_GAMES}) WHERE length(trim(release_date)) > 4),
counts AS (
    SELECT month_start, count(row_no) AS published_games
    FROM (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
                 AS month_start FROM used)
    LEFT JOIN used USING (month_start) GROUP BY month_start)
SELECT *, CASE WHEN row_number() OVER (ORDER BY month_start) > 11
               THEN avg(published_games) OVER (ORDER BY month_start ROWS 11 PRECEDING)
          END AS trailing_mean,
       lag(published_games, 12) OVER (ORDER BY month_start) AS year_before
FROM counts
"""

YEARLY_PRICES_AND_REVIEWS = f"""
SELECT year, count(row_no) AS published_games, count(*) FILTER (price = 0) AS free_games,
       avg(price) / 100 AS mean_dollars, median(price::DOUBLE) / 100 AS median_dollars,
       sum(positive_reviews)::BIGINT AS positive_reviews,
       sum(negative_reviews)::BIGINT AS negative_reviews
FROM ({year_range_sql(PLAUSIBLE_GAMES)}) LEFT JOIN ({PLAUSIBLE_GAMES}) USING (year) GROUP BY year
"""

LINES_PER_FEATURE_PAIR = " UNION ALL ".join(f"""
    SELECT '{x}' AS x_axis, '{y}' AS y_axis, count(*) AS row_count,
           CASE WHEN count(DISTINCT {x}) > 1 THEN regr_slope({y}, {x}) END AS slope,
           CASE WHEN count(DISTINCT {x}) > 1 THEN regr_intercept({y}, {x}) END AS intercept,
           CASE WHEN count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1
                THEN corr({y}, {x}) END AS correlation
    FROM games WHERE {x} IS NOT NULL AND {y} IS NOT NULL
    """ for x, y in permutations(FEATURES, 2))
