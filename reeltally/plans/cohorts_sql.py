"""DuckDB reference queries for the cohort jobs."""

from itertools import combinations

from reeltally.plans import shared_sql as sql

COHORT_MOVIE_MEASURES = f"""
    SELECT movie_link, director_name, language, imdb_score, review_weight,
           imdb_score * review_weight AS weighted_score, profit_ratio, {", ".join(sql.LIKES)}
    FROM {sql.COHORT}"""

_STAGES = ("all_rows", "color_rows", "cohort_rows", "scored_rows", "complete_rows")
_STAGE_COUNTS = """
    SELECT '{0}' AS stage, count(*) AS row_count, count(DISTINCT movie_link) AS movie_count,
           count(DISTINCT director_name) AS director_count
    FROM {0}"""

COHORT_FUNNEL_VIEWS = f"""
    WITH all_rows AS (FROM movies),
         color_rows AS (FROM all_rows WHERE color = 'Color'),
         cohort_rows AS (FROM color_rows WHERE num_critic_for_reviews > 100),
         scored_rows AS (FROM cohort_rows WHERE imdb_score IS NOT NULL),
         complete_rows AS (FROM scored_rows WHERE gross IS NOT NULL AND budget > 0)
    {sql.format_each(_STAGE_COUNTS, _STAGES, " UNION ALL ")}"""

COHORT_MAXIMA = f"""
    WITH measured AS (
        UNPIVOT (SELECT movie_link, {sql.format_each("{0}::DOUBLE AS {0}", sql.MEASURES)} FROM {sql.COHORT})
        ON {", ".join(sql.MEASURES)} INTO NAME measure VALUE value)
    SELECT measure, max(value) AS max_value, count(*) FILTER (step = 1) AS rows_at_max,
           min(movie_link) FILTER (step = 1) AS movie_link, max(value) FILTER (step = 2) AS next_value
    FROM (SELECT *, dense_rank() OVER (PARTITION BY measure ORDER BY value DESC) AS step FROM measured)
    GROUP BY measure"""

MEASURE_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS row_count,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
        FROM {sql.COHORT}""" for a, b in combinations(sorted(sql.MEASURES), 2)
)
