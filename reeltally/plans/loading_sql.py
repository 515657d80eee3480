"""DuckDB SQL equivalents of the load and export jobs."""

from string import ascii_lowercase, ascii_uppercase

from reeltally.plans import shared_sql as sql
from reeltally.schema import MOVIE_COLUMNS, COLUMN_POSITIONS

LOAD_MOVIES_CSV = f"SELECT * EXCLUDE (file_name) FROM {sql.typed_records()}"

_ALL_LINES = """(
    SELECT 'movie_lines' AS source_table, * FROM movie_lines
    UNION ALL SELECT 'headerless_lines', * FROM headerless_lines)"""
_WELL_QUOTED = f"regexp_full_match(line_text, '(?:{sql.FIELD_PATTERN})(?:,(?:{sql.FIELD_PATTERN}))*')"

LOAD_CSV_BY_HEADER = f"""
    WITH split AS MATERIALIZED (
        SELECT source_table, file_name, line_id, line_no, line_text, fields FROM {sql.fields(_ALL_LINES, _WELL_QUOTED)}
    ), headers AS (
        SELECT source_table, file_name, line_text AS header,
               list_transform(fields, lambda f: translate(f, '{ascii_uppercase}', '{ascii_lowercase}')) AS names
        FROM split NATURAL JOIN (SELECT source_table, file_name, min(line_no) AS line_no FROM {_ALL_LINES} GROUP BY ALL)
        WHERE len(list_intersect(names, {list(MOVIE_COLUMNS)})) >= 3
    ), laid_out AS (
        SELECT * REPLACE (coalesce(names, {list(MOVIE_COLUMNS)}) AS names)
        FROM split LEFT JOIN headers USING (source_table, file_name)
    ), records AS (
        SELECT source_table, line_id, header, {sql.format_each("fields[list_position(names, '{0}')] AS {0}", MOVIE_COLUMNS)}
        FROM laid_out WHERE line_text IS DISTINCT FROM header AND len(fields) = len(names)
    )
    SELECT source_table, line_id, header IS NOT NULL AS has_header,
           {", ".join(f"{sql.cast_field(name)} AS {name}" for name in MOVIE_COLUMNS)}
    FROM records"""

LOAD_HEADERLESS_STRINGS = f"""
    SELECT line_id, {", ".join(f"nullif({name}, '') AS _c{position}" for name, position in COLUMN_POSITIONS.items())}
    FROM {sql.fields("headerless_lines", sql.HAS_ALL_FIELDS)}"""

DROP_HEADER_LINES = f"""
    SELECT line_id, file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS new_line_no,
           line_text
    FROM movie_lines WHERE NOT {sql.IS_HEADER}"""

# DuckDB formats very large and very small doubles in scientific notation, so this won't match the job for those values.
EXPORT_MOVIES_CSV = rf"""
    SELECT array_to_string(list_transform(
        [{sql.format_each("coalesce({}::VARCHAR, '')", MOVIE_COLUMNS)}],
        lambda v: CASE WHEN regexp_matches(v, '[,"\r\n]') THEN '"' || replace(v, '"', '""') || '"' ELSE v END
    ), ',') AS line_text
    FROM movies"""
