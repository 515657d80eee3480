"""DuckDB reference queries for the final cohort table and cohort changes."""

from reeltally.plans import shared_sql as sql

STREAM_COHORT_INGEST = f"""
    SELECT line_id, director_name, coalesce(language, '') AS language, imdb_score, review_weight, profit_ratio
    FROM {sql.cohort(sql.STRICT_RECORDS)}"""

STREAM_COHORT_CHANGES = f"""
    WITH readings AS (
        SELECT DISTINCT record_id, movie_link, scraped_at, coalesce({sql.IN_COHORT}, false) AS inside
        FROM movie_feed WHERE movie_link IS NOT NULL AND scraped_at IS NOT NULL),
    changes AS (
        FROM readings
        QUALIFY inside != lag(inside, 1, false) OVER (PARTITION BY movie_link ORDER BY scraped_at, record_id))
    SELECT record_id, movie_link, if(inside, 'entered', 'left') AS change_kind,
           row_number() OVER (PARTITION BY movie_link ORDER BY scraped_at, record_id) AS change_no
    FROM changes"""
