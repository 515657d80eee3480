"""DuckDB reference queries for the incremental tables after all input has been ingested."""

from reeltally.plans import shared_sql as sql
from reeltally.schema import HEADER

UPSERT_MOVIES = f"""
    SELECT {HEADER}, record_id,
           if(movie_link IN (SELECT movie_link FROM movies), 'updated', 'inserted') AS change_kind
    FROM {sql.LATEST_READINGS}
    UNION ALL
    SELECT {HEADER}, NULL, 'kept' FROM {sql.MOST_VOTED_ROWS} ANTI JOIN movie_feed USING (movie_link)"""

_VALID_RECORDS = sql.typed_records(
    f"NOT {sql.any_malformed('num_critic_for_reviews', *sql.LIKES)}"
)

INCREMENTAL_LIKE_MEANS = f"""
    SELECT director_name, measure, sum(likes)::DOUBLE AS like_sum, count(*) AS record_count,
           avg(likes) AS avg_likes, count(DISTINCT file_name) AS file_count
    FROM (SELECT *, unnest({list(sql.LIKES)}) AS measure, unnest([{", ".join(sql.LIKES)}]) AS likes
          FROM {sql.cohort(sql.with_normalised_names(_VALID_RECORDS))})
    GROUP BY ALL"""
