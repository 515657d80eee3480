"""DuckDB reference queries for the breakdown jobs."""

from reeltally.plans import shared_sql as sql

LANGUAGE_SCORE_BIAS = f"""
    SELECT language, count(*) AS row_count, count(*) - count(imdb_score) AS missing_scores,
           avg(coalesce(imdb_score, 0)) AS avg_zero_filled, avg(imdb_score) AS avg_known,
           CASE WHEN sum(weight) = 0 THEN 0 ELSE sum(imdb_score * weight) / sum(weight) END AS avg_weighted
    FROM (SELECT *, CASE WHEN imdb_score IS NOT NULL THEN {sql.REVIEW_WEIGHT} END AS weight FROM movies)
    WHERE {sql.IN_COHORT} GROUP BY ALL"""

SCORE_SPREAD_BY_LANGUAGE = f"""
    SELECT language, n AS score_count, scores[1] AS min_score, scores[ceil(n / 4)::INT] AS lower_quartile,
           scores[ceil(n / 2)::INT] AS median_score, scores[ceil(3 * n / 4)::INT] AS upper_quartile,
           scores[n] AS max_score, list_aggregate(scores, 'stddev_pop') AS std_score
    FROM (SELECT language, count(*) AS n, list(imdb_score ORDER BY imdb_score) AS scores
          FROM movies WHERE {sql.IN_COHORT} AND imdb_score IS NOT NULL GROUP BY ALL)"""

FACES_BY_COLOR_AND_LANGUAGE = """
    SELECT ['color_language', 'color', 'language', 'all'][grouping(color, language) + 1] AS grain,
           color, language, count(*) AS row_count, sum(facenumber_in_poster)::BIGINT AS num_faces,
           avg(facenumber_in_poster) AS avg_faces
    FROM movies GROUP BY CUBE (color, language) HAVING count(*) > 0"""

PROFIT_BY_COUNTRY_AND_DECADE = f"""
    SELECT country, floor(title_year / 10)::BIGINT * 10 AS decade_start, count(*) AS row_count,
           avg(profit_ratio) AS avg_profit_ratio, count(*) FILTER (priced) AS priced_rows,
           count(*) FILTER (priced AND gross > budget) AS profitable_rows,
           sum(gross - budget) FILTER (priced) / sum(budget) FILTER (priced) AS pooled_ratio
    FROM (SELECT *, gross IS NOT NULL AND budget > 0 AS priced FROM {sql.COHORT}) GROUP BY ALL"""

DIRECTOR_CAREER_TREND = f"""
    SELECT director_name, title_year, row_count, imdb_score AS year_rating,
           coalesce(sum(imdb_score * total_weight) OVER career / nullif(sum(total_weight) OVER career, 0), 0)
               AS career_rating,
           lag(imdb_score) OVER career AS previous_rating
    FROM {sql.means(keys="director_name, title_year")} WHERE title_year IS NOT NULL
    WINDOW career AS (PARTITION BY director_name ORDER BY title_year)"""

DIRECTOR_ACTOR_PAIRS = f"""
    WITH rated AS (
        SELECT *, avg(imdb_score) OVER (PARTITION BY director_name) AS director_score
        FROM {sql.with_normalised_names("movies")}
        WHERE imdb_score IS NOT NULL AND movie_link IS NOT NULL AND director_name != '')
    SELECT director_name, actor_name, count(DISTINCT movie_link) AS movie_count,
           avg(imdb_score) AS pair_score, any_value(director_score) AS director_score
    FROM (SELECT *, unnest({sql.ACTORS}) AS actor_name FROM rated) GROUP BY ALL HAVING movie_count >= 2"""
