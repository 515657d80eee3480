"""DuckDB reference queries for the two fixed-iteration jobs, with the iterations unrolled as CTEs."""

from reeltally.plans import shared_sql as sql

_INFLUENCE_STEPS = ", ".join(
    f"""step_{step + 1} AS MATERIALIZED (
        SELECT partner AS person, count(*) AS partners,
               0.15 / (SELECT count(*) FROM step_0) + 0.85 * sum(influence / partners) AS influence
        FROM links JOIN step_{step} USING (person) GROUP BY partner)"""
    for step in range(20)
)

COLLABORATION_INFLUENCE = f"""
    WITH credits AS (
        FROM (SELECT {sql.trimmed("director_name")} AS person, unnest({sql.ACTORS}) AS partner FROM movies)
        WHERE person NOT IN ('', partner)),
    links AS MATERIALIZED (FROM credits UNION SELECT partner, person FROM credits),
    step_0 AS MATERIALIZED (
        SELECT person, count(*) AS partners, 1 / count(*) OVER () AS influence FROM links GROUP BY person),
    {_INFLUENCE_STEPS}
    FROM step_20"""


def _build_refit_sql(group_key: str, join_key: str, effects_table: str) -> str:
    return f"""MATERIALIZED (
        SELECT {group_key}, count(*) AS row_count, any_value(rated.mean) AS mean,
               sum(imdb_score - rated.mean - effect) / (count(*) + 5) AS effect
        FROM rated JOIN {effects_table} USING ({join_key}) GROUP BY {group_key})"""


_EFFECT_STEPS = ", ".join(
    f"""directors_{step + 1} AS {_build_refit_sql("director_name", "actor_1_name", f"actors_{step}")},
        actors_{step + 1} AS {_build_refit_sql("actor_1_name", "director_name", f"directors_{step + 1}")}"""
    for step in range(10)
)

DIRECTOR_ACTOR_EFFECTS = f"""
    WITH rated AS MATERIALIZED (
        SELECT director_name, actor_1_name, imdb_score, avg(imdb_score) OVER () AS mean FROM movies
        WHERE {sql.IN_COHORT} AND imdb_score IS NOT NULL
              AND director_name IS NOT NULL AND actor_1_name IS NOT NULL),
    actors_0 AS (SELECT DISTINCT actor_1_name, 0 AS effect FROM rated),
    {_EFFECT_STEPS}
    SELECT 'director' AS credit, director_name AS person, row_count, mean + effect AS adjusted_score
    FROM directors_10
    UNION ALL SELECT 'actor', actor_1_name, row_count, mean + effect FROM actors_10"""
