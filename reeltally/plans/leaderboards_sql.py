"""DuckDB reference queries for the leaderboards."""

from reeltally.plans import shared_sql as sql

DIRECTOR_FULL_RANKING = f"""
    SELECT place::BIGINT AS place, director_name, total_score FROM {sql.places(length=None)}"""

TOP_DIRECTORS_DISTINCT_MOVIES = sql.leaderboard(sql.MOST_VOTED_ROWS)

TOP_DIRECTORS_PER_LANGUAGE = f"""
    SELECT language, place, director_name, total_score
    FROM {sql.places(sql.scorecard(groups=("language",)), groups=("language",))}"""

_SETTING = ("color", "threshold")
_SETTING_ROWS = sql.cohort(
    "(SELECT *, unnest([0, 50, 100, 200, 400]) AS threshold FROM movies)",
    "color IN ('Color', ' Black and White') AND num_critic_for_reviews > threshold",
)

TOP_DIRECTORS_BY_THRESHOLD = f"""
    SELECT color, threshold, place, director_name, total_score
    FROM {sql.places(sql.scorecard(_SETTING_ROWS, groups=_SETTING), groups=_SETTING)}"""

_PARTIAL_SCORES = f"""(
    SELECT director_name, total_score, unnest({list(sql.COMPONENTS)}) AS left_out,
           total_score - unnest([{sql.SCORE_COLUMNS}]) AS partial_score
    FROM {sql.SCORECARD})"""

TOP_DIRECTORS_WITHOUT_COMPONENT = f"""
    SELECT left_out, place, director_name, partial_score, total_score
    FROM {sql.places(_PARTIAL_SCORES, groups=("left_out",), score="partial_score")}"""

TOP_ESTABLISHED_DIRECTORS = f"""
    SELECT place, director_name, total_score, movie_count
    FROM {sql.places(f"(FROM {sql.SCORECARD} WHERE movie_count >= 5)")}"""

_KEYWORD_ROWS = f"(SELECT *, unnest({sql.split_distinct('plot_keywords')}) AS keyword FROM {sql.COHORT})"
_KEYWORDS = f"(FROM {sql.scorecard(_KEYWORD_ROWS, 'keyword', scale=sql.COHORT)} WHERE movie_count >= 5)"

TOP_PLOT_KEYWORDS = f"SELECT place, keyword, total_score, movie_count FROM {sql.places(_KEYWORDS, 'keyword')}"

_ACTOR_ROWS = f"(SELECT *, unnest({sql.ACTORS}) AS actor_name FROM {sql.COHORT})"

TOP_ACTORS = f"""
    SELECT place, actor_name, total_score
    FROM {sql.places(sql.scorecard(_ACTOR_ROWS, "actor_name", scale=sql.COHORT), "actor_name")}"""

_COMPONENT_SCORE = "coalesce(100 * movie.{0} / nullif(best.{0}, 0), 0)"
_MOVIE_SCORES = f"""(
    SELECT title_year, movie_link, max({sql.format_each(_COMPONENT_SCORE, sql.MEASURES, " + ")}) AS total_score
    FROM {sql.COHORT} movie JOIN {sql.maxima()} best ON true
    WHERE title_year IS NOT NULL AND movie_link IS NOT NULL GROUP BY ALL)"""

TOP_MOVIES_PER_YEAR = f"""
    SELECT title_year, place, movie_link, total_score
    FROM {sql.places(_MOVIE_SCORES, "movie_link", ("title_year",))}"""
