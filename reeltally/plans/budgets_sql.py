"""DuckDB reference query for profit outliers. Budget repairs use a fitted model and have no SQL equivalent."""

PROFIT_OUTLIERS = """
    WITH priced AS (SELECT *, ln(gross / budget) AS log_return FROM movies WHERE gross > 0 AND budget > 0),
    quartiles AS (
        SELECT country, sorted[ceil(n / 4)::INT] AS q1, sorted[ceil(3 * n / 4)::INT] AS q3
        FROM (SELECT country, count(*) AS n, list(log_return ORDER BY log_return) AS sorted
              FROM priced GROUP BY ALL))
    SELECT priced.country, movie_link, gross, budget, log_return,
           CASE WHEN log_return < q1 - 1.5 * (q3 - q1) THEN 'low'
                WHEN log_return > q3 + 1.5 * (q3 - q1) THEN 'high' END AS direction,
           count(*) AS row_count
    FROM priced JOIN quartiles ON priced.country IS NOT DISTINCT FROM quartiles.country
    WHERE direction IS NOT NULL GROUP BY ALL"""
