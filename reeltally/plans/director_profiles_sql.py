"""DuckDB reference query for the director Pareto tiers."""

from reeltally.plans import shared_sql as sql

_DOMINATES = f"""
    {sql.format_each("rival.{0} >= own.{0}", sql.MEASURES, " AND ")}
    AND ({sql.format_each("rival.{0} > own.{0}", sql.MEASURES, " OR ")})"""

DIRECTOR_PARETO_TIERS = f"""
    WITH from_1 AS (SELECT director_name, {sql.format_each("round({0}, 9) AS {0}", sql.MEASURES)} FROM {sql.means()}),
         from_2 AS (FROM from_1 own SEMI JOIN from_1 rival ON {_DOMINATES}),
         from_3 AS (FROM from_2 own SEMI JOIN from_2 rival ON {_DOMINATES}),
         from_4 AS (FROM from_3 own SEMI JOIN from_3 rival ON {_DOMINATES})
    SELECT director_name, count(*)::INT AS tier
    FROM (FROM from_1 UNION ALL FROM from_2 UNION ALL FROM from_3 UNION ALL FROM from_4)
    GROUP BY ALL HAVING tier <= 3"""
