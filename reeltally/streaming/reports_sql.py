"""DuckDB reference queries for the final results of the streaming reports."""

from reeltally.plans import shared_sql as sql

STREAM_AVG_SCORE_BY_LANGUAGE = f"""
    SELECT language, count(*) AS row_count, avg(imdb_score) AS avg_score FROM {sql.COHORT} GROUP BY ALL"""

STREAM_FACES_BY_COLOR = f"""
    SELECT color, count(*) AS record_count, count(*) - count(faces) AS rejected_count,
           coalesce(sum(faces), 0)::BIGINT AS num_faces
    FROM (SELECT color, {sql.STRICT_FACES} AS faces FROM {sql.fields("headerless_lines")}) GROUP BY ALL"""

STREAM_TOP_DIRECTORS = sql.leaderboard(sql.LATEST_READINGS)

STREAM_DAILY_LANGUAGE_SCORES = f"""
    SELECT scrape_day, language, count(*) AS readings, avg(imdb_score) AS avg_score,
           count(*) FILTER ({sql.utc_date("received_at")} > scrape_day) AS late_readings
    FROM (SELECT DISTINCT *, {sql.utc_date("scraped_at")} AS scrape_day FROM {sql.cohort("movie_feed")})
    WHERE scraped_at IS NOT NULL GROUP BY scrape_day, language"""
