"""DuckDB reference query for frequent directors, the only estimate made exact by a verification pass."""

APPROX_FREQUENT_DIRECTORS = """
    SELECT director_name, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM movies WHERE director_name IS NOT NULL GROUP BY director_name
    QUALIFY 200 * approx_rows >= total_rows"""
