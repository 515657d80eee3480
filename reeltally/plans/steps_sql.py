"""DuckDB SQL equivalents of the intermediate report steps."""

from reeltally.plans import shared_sql as sql

_RECORDS = sql.fields("movie_lines")
_HEADERLESS_RECORDS = sql.fields("headerless_lines")
_DIRECTOR_COLUMNS = ("color", "director_name", *sql.SCORE_INPUT_COLUMNS)
_FILTERED = "SELECT movie_link, color, num_critic_for_reviews FROM movies"
_FACE_TEXTS = "coalesce(color, 'null'), coalesce(num_faces::VARCHAR, 'null')"


def _cast_strict(name: str) -> str:
    return f"CASE WHEN {sql.bare(name)} = '' THEN 0 ELSE {sql.cast_field(name)} END"


FIRST_LINES = "SELECT file_name, first(line_text ORDER BY line_no) AS line_text FROM movie_lines GROUP BY ALL"

LINE_FIELDS = f"""
    SELECT line_id, fields IS NULL AS is_broken, {", ".join(_DIRECTOR_COLUMNS)}
    FROM (SELECT line_id FROM movie_lines WHERE NOT {sql.IS_HEADER}) LEFT JOIN {_RECORDS} USING (line_id)"""

FIELDS_BY_POSITION = f"""
    SELECT line_id, nullif(fields[1], '') AS key, nullif(fields[16], '') AS value FROM {_HEADERLESS_RECORDS}"""

LENIENT_FACE_COUNTS = f"""
    SELECT line_id, facenumber_in_poster AS written, {sql.FACES} AS faces FROM {_HEADERLESS_RECORDS}"""

STRICT_CRITIC_COUNTS = f"""
    SELECT line_id, num_critic_for_reviews AS written, {_cast_strict("num_critic_for_reviews")} AS critics
    FROM {_RECORDS}"""

REQUIRED_SCORES = f"""
    SELECT line_id, {sql.cast_field("imdb_score")} AS imdb_score,
           CASE WHEN is_broken THEN 'broken'
                WHEN {sql.cast_field("imdb_score")} IS NULL THEN 'invalid imdb_score' END AS problem
    FROM ({LINE_FIELDS})"""

FIELD_AS_DOUBLE = f"SELECT line_id, ({_cast_strict('movie_facebook_likes')})::DOUBLE AS value FROM {_RECORDS}"

REPORT_COLUMNS = (
    f"SELECT {', '.join(_DIRECTOR_COLUMNS)}, language, facenumber_in_poster FROM movies"
)

COLOR_MOVIES = f"{_FILTERED} WHERE color = 'Color'"

MUCH_REVIEWED_MOVIES = f"{_FILTERED} WHERE num_critic_for_reviews > 100"

COHORT_MOVIES = f"{_FILTERED} WHERE {sql.IN_COHORT}"

ZERO_FILLED_MOVIES = """
    SELECT movie_link, coalesce(imdb_score, 0) AS imdb_score, coalesce(gross, 0) AS gross FROM movies"""

DIRECTOR_KEYS = f"""
    SELECT director_name, count(*) AS row_count, coalesce({sql.trimmed("director_name")}, '') AS director_key
    FROM movies GROUP BY director_name"""

REVIEW_WEIGHTS = f"""
    SELECT movie_link, review_weight, imdb_score * review_weight AS weighted_score
    FROM {sql.cohort(where="true")}"""

PROFIT_RATIOS = (
    f"SELECT movie_link, gross, budget, {sql.PROFIT_RATIO} AS profit_ratio FROM movies"
)

FACE_TOTALS = "SELECT color, sum(facenumber_in_poster)::BIGINT AS num_faces FROM movies GROUP BY ALL"

LANGUAGE_MEANS = f"""
    SELECT language, count(*) AS row_count, avg(imdb_score) AS avg_score FROM {sql.COHORT} GROUP BY ALL"""

LANGUAGE_MEANS_IN_SQL = LANGUAGE_MEANS

RATING_STATES = f"""
    SELECT language, title_year, imdb_score AS value_sum, 1::BIGINT AS value_count FROM {sql.COHORT}"""

LANGUAGE_MEANS_FROM_YEARS = f"""
    SELECT language, sum(imdb_score) AS value_sum, count(*) AS value_count,
           count(DISTINCT [title_year]) AS parts, avg(imdb_score) AS mean
    FROM {sql.COHORT} GROUP BY ALL"""

LIKE_STATES = f"""
    SELECT director_name, movie_facebook_likes::DOUBLE AS value_sum, 1::BIGINT AS value_count
    FROM {sql.with_normalised_names(sql.COHORT)}"""

MERGED_LIKE_STATES = f"""
    SELECT director_name, sum(value_sum) AS value_sum, count(*) AS value_count
    FROM ({LIKE_STATES}) GROUP BY ALL"""

LIKE_MEANS = (
    f"SELECT director_name, avg(value_sum) AS mean FROM ({LIKE_STATES}) GROUP BY ALL"
)

DIRECTOR_TALLIES = f"""
    SELECT director_name, count(*) AS row_count, sum(review_weight)::DOUBLE AS total_weight,
           sum(imdb_score * review_weight) AS imdb_score_sum,
           {sql.format_each("sum({0})::DOUBLE AS {0}_sum", sql.MEASURES[1:])},
           {sql.format_each("max({0}) AS {0}_max", sql.MEASURES)}
    FROM {sql.COHORT} GROUP BY ALL"""

DIRECTOR_RATINGS = (
    f"SELECT director_name, imdb_score AS weighted_rating FROM {sql.means()}"
)

DIRECTOR_PROFITS = (
    f"SELECT director_name, profit_ratio AS avg_profit_ratio FROM {sql.means()}"
)

COHORT_SIZES = f"""
    SELECT dimension, value, count(*) AS row_count, sum(review_weight)::BIGINT AS total_weight
    FROM (SELECT review_weight, unnest(['language', 'country', 'content_rating']) AS dimension,
                 unnest([language, country, content_rating]) AS value
          FROM {sql.COHORT})
    GROUP BY ALL"""

OVERALL_MAXIMA = f"SELECT * FROM {sql.maxima()}"

MEANS_BESIDE_MAXIMA = f"""
    SELECT director_name, {sql.format_each("own.{}", sql.MEASURES)}, {sql.format_each("best.{0} AS max_{0}", sql.MEASURES)}
    FROM {sql.means()} own JOIN {sql.maxima()} best ON true"""

RATINGS_ON_FIXED_SCALE = (
    f"SELECT director_name, 10 * imdb_score AS rating_score FROM {sql.means()}"
)

DIRECTOR_COMPONENTS = f"SELECT director_name, {sql.SCORE_COLUMNS} FROM {sql.SCORECARD}"

STACKED_COMPONENTS = f"""
    SELECT director_name, unnest({list(sql.COMPONENTS)}) AS component, unnest([{sql.SCORE_COLUMNS}]) AS score
    FROM {sql.SCORECARD}"""

DIRECTOR_TOTALS = f"SELECT director_name, total_score FROM {sql.SCORECARD}"

SUMMED_COMPONENTS = DIRECTOR_TOTALS

SORTED_TOTALS = f"""
    SELECT total_score, director_name FROM {sql.SCORECARD} ORDER BY total_score DESC, director_name NULLS LAST"""

LEADING_TOTALS = sql.leaderboard("movies")

ROUNDED_TOTALS = (
    f"SELECT *, {sql.ROUNDED_TOTAL} AS rounded_score FROM ({DIRECTOR_TOTALS})"
)

LEADERBOARD_LINES = f"SELECT place, {sql.LEADERBOARD_LINE} AS line FROM {sql.places()}"

FACE_ROW_LINES = f"SELECT printf('[%s,%s]', {_FACE_TEXTS}) AS line FROM ({FACE_TOTALS})"

FACE_PAIR_LINES = f"""
    SELECT printf('(%s,%s)', {_FACE_TEXTS}) AS pair_line,
           printf('Key is: %s value is: %s', {_FACE_TEXTS}) AS key_value_line
    FROM ({FACE_TOTALS})"""

LEADERBOARD_PREVIEW = f"""
    SELECT place, if(length(director_name) > 20, director_name[:17] || '...', director_name) AS director_name,
           total_score
    FROM {sql.places(length=20)}"""
