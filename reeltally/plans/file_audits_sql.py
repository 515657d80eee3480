"""DuckDB reference queries for the CSV file audits."""

from reeltally.plans import shared_sql as sql
from reeltally.schema import MOVIE_COLUMNS, NUMERIC_COLUMNS

_VALUES = f"""(
    SELECT line_id, file_name, line_no, {sql.TEXT_IN_COHORT} AS in_cohort,
           unnest(fields) AS value, unnest(range(28))::INT AS field_position
    FROM {sql.fields("movie_lines")})"""

CSV_SCHEMA_INFERENCE = f"""
    WITH counts AS (
        SELECT field_position, column_name,
               count(*) FILTER ({sql.bare("value")} = '') AS blanks,
               count(*) FILTER ({sql.bare("value")} != '') AS filled,
               count(try_cast({sql.whole("value")} AS INTEGER)) AS ints,
               count({sql.whole("value")}) AS wholes,
               count({sql.parse_decimal("value")}) AS decimals
        FROM (SELECT unnest(range(28))::INT AS field_position, unnest({list(MOVIE_COLUMNS)}) AS column_name)
        LEFT JOIN {_VALUES} USING (field_position) GROUP BY ALL)
    SELECT field_position, column_name,
           CASE filled WHEN 0 THEN 'string' WHEN ints THEN 'int' WHEN wholes THEN 'bigint'
                       WHEN decimals THEN 'double' ELSE 'string' END AS inferred_type,
           blanks AS blank_values, filled - decimals AS text_values
    FROM counts"""

LINE_VALIDATION_ERRORS = f"""
    SELECT line_id, -1 AS field_position, file_name, line_no, 'broken' AS problem, NULL AS field_value
    FROM movie_lines WHERE NOT {sql.HAS_ALL_FIELDS}
    UNION ALL
    SELECT line_id, field_position, file_name, line_no, 'malformed', value FROM {_VALUES}
    WHERE {sql.bare("value")} != '' AND (
        field_position IN (2, 4, 8, 12, 13, 15, 18, 22, 27) AND {sql.whole("value")} IS NULL
        OR field_position = 25 AND {sql.parse_decimal("value")} IS NULL)
    UNION ALL
    SELECT line_id, field_position, file_name, line_no, 'missing_score', value FROM {_VALUES}
    WHERE field_position = 25 AND {sql.bare("value")} = '' AND in_cohort"""

_ALL_LINES = """(
    SELECT 'movie_lines' AS source_table, * FROM movie_lines
    UNION ALL SELECT 'headerless_lines', * FROM headerless_lines)"""

FILE_LOAD_AUDIT = f"""
    SELECT source_table, file_name, count(*) AS line_count,
           count(*) FILTER ({sql.IS_HEADER}) AS headers,
           count(*) FILTER (NOT {sql.HAS_ALL_FIELDS}) AS broken_lines,
           count(*) FILTER (is_record) AS records,
           count(DISTINCT line_text) FILTER (is_record) AS distinct_records,
           count(*) FILTER (is_record AND {sql.any_malformed(*NUMERIC_COLUMNS)}) AS malformed_records,
           count(*) FILTER (is_record AND {sql.TEXT_IN_COHORT}) AS cohort_records
    FROM (SELECT *, {sql.IS_RECORD} AS is_record FROM {sql.fields(_ALL_LINES, "true")}) GROUP BY ALL"""

SOURCE_OVERLAP = f"""
    WITH links AS (
        SELECT 'movies' AS source_table, movie_link FROM movies
        UNION ALL SELECT source_table, movie_link FROM {sql.fields(_ALL_LINES)})
    SELECT {sql.format_each("list_contains(sources, '{0}') AS in_{0}", ("movies", "movie_lines", "headerless_lines"))},
           count(*) AS movie_count, sum(len(sources))::BIGINT AS row_count
    FROM (SELECT list(source_table) AS sources FROM links WHERE movie_link != '' GROUP BY movie_link)
    GROUP BY ALL"""

TABLE_TEXT_RECONCILIATION = f"""
    SELECT director_name, table_total, text_total
    FROM (SELECT coalesce(director_name, '') AS director_name, total_score AS table_total
          FROM {sql.scorecard(sql.cohort(sql.typed_records()))})
    FULL JOIN (SELECT director_name, total_score AS text_total
               FROM {sql.scorecard(sql.cohort(sql.STRICT_RECORDS))}) USING (director_name)"""
