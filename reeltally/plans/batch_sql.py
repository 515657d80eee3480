"""DuckDB reference query for the all-reports batch job."""

from reeltally.plans import shared_sql as sql

ALL_REPORTS_BATCH = f"""
    SELECT 'language' AS report, language AS group_name, avg(imdb_score) AS amount
    FROM {sql.COHORT} GROUP BY language
    UNION ALL
    SELECT 'faces', color, sum(facenumber_in_poster)::DOUBLE FROM movies GROUP BY color
    UNION ALL
    SELECT 'directors', director_name, total_score FROM {sql.places()}"""
