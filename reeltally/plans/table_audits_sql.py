"""DuckDB SQL equivalents of the data quality audits for the typed movie table and the feed."""

from reeltally.plans import shared_sql as sql
from reeltally.schema import MOVIE_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS

_COUNTS = "'{0}' AS column_name, count(*) - count({0}) AS null_count, count(DISTINCT {0}) AS distinct_values"

_NUMBER_PROFILE = f"""
    SELECT {_COUNTS}, count(*) FILTER ({{0}} = 0) AS zero_count, min({{0}})::DOUBLE AS min_value,
           max({{0}})::DOUBLE AS max_value, NULL::BIGINT AS padded_count, NULL::INT AS max_length
    FROM movies"""

_TEXT_PROFILE = f"""
    SELECT {_COUNTS}, NULL, NULL, NULL, count(*) FILTER ({{0}} != {sql.trimmed("{0}")}),
           max(length({{0}}))::INT
    FROM movies"""

COLUMN_PROFILE = f"""
    {sql.format_each(_NUMBER_PROFILE, NUMERIC_COLUMNS, " UNION ALL ")}
    UNION ALL {sql.format_each(_TEXT_PROFILE, TEXT_COLUMNS, " UNION ALL ")}"""

DIRECTOR_NAME_VARIANTS = f"""
    SELECT *, (sum(spelling_rows) OVER same_name)::BIGINT AS name_rows, count(*) OVER same_name AS spellings
    FROM (SELECT director_name, {sql.trimmed("director_name")} AS trimmed_name, count(*) AS spelling_rows
          FROM movies WHERE director_name IS NOT NULL GROUP BY ALL)
    WINDOW same_name AS (PARTITION BY trimmed_name) QUALIFY spellings > 1"""

_CONFLICTS = """
    SELECT movie_link, '{0}' AS column_name, count(*) AS row_count, count(*) - count({0}) AS missing_rows,
           min({0})::VARCHAR AS least_value, max({0})::VARCHAR AS greatest_value
    FROM movies WHERE movie_link IS NOT NULL GROUP BY movie_link HAVING count(DISTINCT [{0}]) > 1"""

MOVIE_FIELD_CONFLICTS = sql.format_each(_CONFLICTS, MOVIE_COLUMNS, " UNION ALL ")

FEED_DELIVERY_AUDIT = f"""
    SELECT {sql.utc_date("received_at")} AS received_day, count(DISTINCT record_id) AS readings,
           count(*) - count(DISTINCT record_id) AS redeliveries,
           count(DISTINCT record_id) FILTER (delay >= 3600) AS late_readings,
           count(DISTINCT record_id) FILTER (delay < 0) AS early_readings,
           count(DISTINCT record_id) FILTER (scraped_at IS NULL) AS undated_readings,
           count(DISTINCT record_id) FILTER (movie_link IS NULL) AS unlinked_readings,
           max(delay)::BIGINT AS max_delay_seconds
    FROM (SELECT *, floor(epoch(received_at)) - floor(epoch(scraped_at)) AS delay FROM movie_feed)
    GROUP BY ALL"""
