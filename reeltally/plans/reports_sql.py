"""DuckDB SQL equivalents of the report jobs."""

from reeltally.plans import shared_sql as sql

AVG_SCORE_BY_LANGUAGE = f"""
    SELECT language, avg(imdb_score) AS avg_score FROM {sql.cohort(sql.typed_records())} GROUP BY ALL"""

AVG_SCORE_BY_LANGUAGE_TEXT = f"""
    SELECT coalesce(language, '') AS language, avg(imdb_score) AS avg_score
    FROM {sql.typed_records()} WHERE {sql.IN_COHORT} AND imdb_score IS NOT NULL GROUP BY ALL"""

FACES_BY_COLOR = f"""
    SELECT nullif(color, '') AS color, sum({sql.FACES})::BIGINT AS num_faces
    FROM {sql.fields("headerless_lines", sql.HAS_ALL_FIELDS)} GROUP BY ALL"""

FACES_BY_COLOR_TEXT = f"""
    SELECT color, sum(faces)::BIGINT AS num_faces,
           'Key is: ' || color || ' value is: ' || sum(faces) AS report_line
    FROM (SELECT color, {sql.STRICT_FACES} AS faces FROM {sql.fields("headerless_lines")})
    WHERE faces IS NOT NULL GROUP BY color"""

TOP_DIRECTORS = sql.leaderboard(sql.typed_records())

TOP_DIRECTORS_TEXT = f"""
    SELECT place, director_name, {sql.ROUNDED_TOTAL} AS total_score, {sql.LEADERBOARD_LINE} AS report_line
    FROM {sql.places(sql.scorecard(sql.cohort(sql.STRICT_RECORDS)))}"""
