"""DuckDB reference queries for leaderboard changes over time."""

from reeltally.plans import shared_sql as sql
from reeltally.schema import HEADER

_UPDATED_MOVIES = f"""(
    SELECT {HEADER} FROM movies ANTI JOIN movie_feed USING (movie_link)
    UNION ALL
    SELECT {HEADER} FROM {sql.LATEST_READINGS} LEFT JOIN (SELECT movie_link FROM movies) USING (movie_link))"""

LEADERBOARD_MOVEMENT = f"""
    WITH earlier AS {sql.places(length=100)},
         later AS {sql.places(sql.scorecard(sql.cohort(_UPDATED_MOVIES)), length=100)}
    SELECT coalesce(earlier.director_name, later.director_name) AS director_name,
           earlier.place AS place_before, later.place AS place_after
    FROM earlier FULL JOIN later ON earlier.director_name IS NOT DISTINCT FROM later.director_name"""

_WEEK = ("week_start",)

WEEKLY_LEADERBOARD_HISTORY = f"""
    WITH readings AS (
        SELECT *, date_trunc('week', {sql.utc_date("scraped_at")})::DATE AS week
        FROM movie_feed WHERE scraped_at IS NOT NULL AND movie_link IS NOT NULL),
    standing AS (
        FROM readings JOIN (SELECT DISTINCT week AS week_start FROM readings) ON week <= week_start
        QUALIFY row_number() OVER (
            PARTITION BY week_start, movie_link ORDER BY scraped_at DESC, record_id DESC) = 1)
    SELECT week_start, place, director_name, total_score
    FROM {sql.places(sql.scorecard(sql.cohort("standing"), groups=_WEEK), groups=_WEEK)}"""

TRENDING_MOVIES = f"""
    WITH used AS (
        SELECT movie_link, {sql.utc_date("scraped_at")} AS read_on, scraped_at, record_id, movie_facebook_likes AS likes
        FROM movie_feed WHERE movie_link IS NOT NULL AND scraped_at IS NOT NULL AND movie_facebook_likes IS NOT NULL
    ), levels AS (
        SELECT scrape_day, movie_link, last(likes ORDER BY scraped_at, record_id) AS level,
               last(likes ORDER BY scraped_at, record_id) FILTER (read_on <= scrape_day - 7) AS level_before
        FROM (SELECT DISTINCT read_on AS scrape_day FROM used) JOIN used ON read_on <= scrape_day GROUP BY ALL
    )
    SELECT scrape_day,
           (row_number() OVER (PARTITION BY scrape_day ORDER BY level - level_before DESC, movie_link))::INT AS place,
           movie_link, level AS likes, level - level_before AS likes_gained
    FROM levels WHERE level > level_before QUALIFY place <= 10"""
