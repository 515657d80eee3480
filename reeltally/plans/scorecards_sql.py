"""DuckDB SQL equivalents of the scorecard jobs."""

from reeltally.plans import shared_sql as sql

DIRECTOR_MEASURES = f"""
    SELECT director_name, row_count, total_weight::BIGINT AS total_weight, imdb_score AS weighted_rating,
           profit_ratio AS avg_profit_ratio, director_facebook_likes AS avg_director_likes,
           cast_total_facebook_likes AS avg_cast_likes, movie_facebook_likes AS avg_movie_likes
    FROM {sql.means()}"""

DIRECTOR_SCORECARD = (
    f"SELECT director_name, {sql.SCORE_COLUMNS}, total_score FROM {sql.SCORECARD}"
)

DIRECTOR_COMPONENT_ROWS = f"""
    SELECT director_name, unnest({list(sql.COMPONENTS)}) AS component, unnest([{sql.SCORE_COLUMNS}]) AS score,
           total_score
    FROM {sql.scorecard(sql.with_normalised_names(sql.COHORT))}"""

_GENRE_ROWS = (
    f"(SELECT *, unnest({sql.split_distinct('genres')}) AS genre FROM {sql.COHORT})"
)

GENRE_SCORECARD = f"""
    SELECT genre, row_count, {sql.SCORE_COLUMNS}, total_score
    FROM {sql.scorecard(_GENRE_ROWS, "genre", scale=sql.COHORT)}"""

_UNWEIGHTED_CONTRIBUTION = (
    "coalesce(100 * movie.{0} / director.row_count / nullif(best.{0}, 0), 0)"
)

MOVIE_CONTRIBUTIONS = f"""
    SELECT movie.director_name, movie_link, count(*) AS row_count,
           sum(coalesce(100 * movie.imdb_score * review_weight / nullif(total_weight * best.imdb_score, 0), 0)
               + {sql.format_each(_UNWEIGHTED_CONTRIBUTION, sql.MEASURES[1:], " + ")}) AS contribution,
           any_value(total_score) AS total_score
    FROM {sql.COHORT} movie
    JOIN {sql.SCORECARD} director ON movie.director_name IS NOT DISTINCT FROM director.director_name
    JOIN {sql.maxima()} best ON true
    GROUP BY ALL"""

_PERCENTILES = ", ".join(
    f"100 * (rank() OVER (ORDER BY round({measure}, 9)) - 1) / count(*) OVER () AS {component}_pct"
    for measure, component in zip(sql.MEASURES, sql.COMPONENTS)
)

DIRECTOR_PERCENTILE_SCORES = f"""
    SELECT *, {sql.format_each("{}_pct", sql.COMPONENTS, " + ")} AS total_pct
    FROM (SELECT director_name, {_PERCENTILES} FROM {sql.means()})"""

_COMPONENT_SCORE = "coalesce(100 * reading.{0} / nullif(best.{0}, 0), 0)"
_EXCEEDS_MAX = "coalesce(reading.{0} > best.{0}, false)::INT"

SCORE_FEED_ON_FIXED_SCALE = f"""
    SELECT DISTINCT record_id, movie_link, {sql.format_each(_COMPONENT_SCORE, sql.MEASURES, " + ")} AS total_score,
           {sql.format_each(_EXCEEDS_MAX, sql.MEASURES, " + ")} AS maxima_beaten
    FROM {sql.cohort("movie_feed")} reading JOIN {sql.maxima()} best ON true"""
