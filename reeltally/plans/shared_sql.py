"""DuckDB SQL subqueries and expressions shared by the ``_sql`` modules."""

from collections.abc import Iterable

from reeltally.schema import (
    DECIMAL_COLUMNS,
    HEADER,
    MOVIE_COLUMNS,
    COLUMN_POSITIONS,
    TEXT_COLUMNS,
)

FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'
HAS_ALL_FIELDS = (
    f"regexp_full_match(line_text, '(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN})){{27}}')"
)
IS_HEADER = f"line_text = '{HEADER}'"
IS_RECORD = f"({HAS_ALL_FIELDS} AND NOT {IS_HEADER})"
IN_COHORT = "(color = 'Color' AND num_critic_for_reviews > 100)"

LIKES = ("director_facebook_likes", "cast_total_facebook_likes", "movie_facebook_likes")
MEASURES = ("imdb_score", "profit_ratio", *LIKES)
COMPONENTS = ("rating", "profit", "director_likes", "cast_likes", "movie_likes")
SCORE_COLUMNS = ", ".join(f"{component}_score" for component in COMPONENTS)
REVIEW_COUNTS = ("num_critic_for_reviews", "num_voted_users", "num_user_for_reviews")
SCORE_INPUT_COLUMNS = (*REVIEW_COUNTS, "imdb_score", "gross", "budget", *LIKES)

REVIEW_WEIGHT = "(" + " + ".join(f"coalesce({name}, 0)" for name in REVIEW_COUNTS) + ")"
PROFIT_RATIO = (
    "CASE WHEN budget != 0 THEN (coalesce(gross, 0) - budget) / budget ELSE 0 END"
)
WEIGHTED_RATING = (
    "coalesce(sum(imdb_score * review_weight) / nullif(sum(review_weight), 0), 0)"
)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in names)


def trimmed(name: str) -> str:
    return rf"regexp_replace({name}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def distinct_names(*columns: str) -> str:
    return f"list_filter(list_distinct([{', '.join(map(trimmed, columns))}]), lambda name: name != '')"


ACTORS = distinct_names("actor_1_name", "actor_2_name", "actor_3_name")


def split_distinct(column: str) -> str:
    return f"list_filter(list_distinct(string_split({column}, '|')), lambda piece: piece != '')"


def bare(text: str) -> str:
    return f"trim({text}, ' ' || chr(9))"


def whole(text: str) -> str:
    return f"CASE WHEN regexp_full_match({bare(text)}, '[+-]?[0-9]{{1,18}}') THEN {bare(text)}::BIGINT END"


def parse_decimal(text: str) -> str:
    pattern = "[+-]?[0-9]{1,18}([.][0-9]+)?"
    return f"CASE WHEN regexp_full_match({bare(text)}, '{pattern}') THEN {bare(text)}::DOUBLE END"


def cast_field(name: str) -> str:
    """Build an expression that casts a string field to its column's type."""
    if name in TEXT_COLUMNS:
        return f"nullif({name}, '')"
    return parse_decimal(name) if name in DECIMAL_COLUMNS else whole(name)


def any_malformed(*names: str) -> str:
    return (
        "("
        + " OR ".join(
            f"({bare(name)} != '' AND {cast_field(name)} IS NULL)" for name in names
        )
        + ")"
    )


FACES = f"try_cast({whole('facenumber_in_poster')} AS INTEGER)"
STRICT_FACES = f"CASE WHEN {bare('facenumber_in_poster')} = '' THEN 0 ELSE {FACES} END"
TEXT_IN_COHORT = f"(color = 'Color' AND {whole('num_critic_for_reviews')} > 100)"


def fields(lines: str, where: str = IS_RECORD) -> str:
    """Build a subquery that splits each line into a ``fields`` list and one named string column per field."""
    field_columns = ", ".join(
        f"fields[{position + 1}] AS {name}"
        for name, position in COLUMN_POSITIONS.items()
    )
    return f"""(
        SELECT *, {field_columns} FROM (
            SELECT *, list_transform(
                regexp_extract_all(line_text || ',', '({FIELD_PATTERN}),', 1),
                lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
            ) AS fields
            FROM {lines} WHERE {where}))"""


def typed_records(where: str = "true") -> str:
    """Build a subquery of typed records from movie_lines, applying ``where`` to the string fields before casting."""
    typed_columns = ", ".join(f"{cast_field(name)} AS {name}" for name in MOVIE_COLUMNS)
    return f"(SELECT line_id, file_name, {typed_columns} FROM (FROM {fields('movie_lines')} WHERE {where}))"


def with_normalised_names(movies: str) -> str:
    return f"(SELECT * REPLACE (coalesce({trimmed('director_name')}, '') AS director_name) FROM {movies})"


STRICT_RECORDS = with_normalised_names(
    typed_records(f"NOT {any_malformed(*SCORE_INPUT_COLUMNS)}")
)


def cohort(movies: str = "movies", where: str = IN_COHORT) -> str:
    zero_filled_columns = format_each("coalesce({0}, 0) AS {0}", ("imdb_score", *LIKES))
    return f"""(
        SELECT * REPLACE ({zero_filled_columns}), {REVIEW_WEIGHT} AS review_weight, {PROFIT_RATIO} AS profit_ratio
        FROM {movies} WHERE {where})"""


COHORT = cohort()


def means(source: str = COHORT, keys: str = "director_name") -> str:
    return f"""(
        SELECT {keys}, count(*) AS row_count, count(DISTINCT movie_link) AS movie_count,
               sum(review_weight)::DOUBLE AS total_weight, {WEIGHTED_RATING} AS imdb_score,
               {format_each("avg({0}) AS {0}", MEASURES[1:])}
        FROM {source} GROUP BY ALL)"""


def maxima(source: str = COHORT, groups: tuple[str, ...] = ()) -> str:
    return f"(SELECT {format_each('{}, ', groups, '')}{format_each('max({0}) AS {0}', MEASURES)} FROM {source} GROUP BY ALL)"


def scorecard(
    source: str = COHORT,
    key: str = "director_name",
    groups: tuple[str, ...] = (),
    scale: str | None = None,
) -> str:
    """Build a subquery of component and total scores per key, scaled by group maxima from ``scale`` or ``source``."""
    scores = ", ".join(
        f"coalesce(100 * own.{measure} / nullif(best.{measure}, 0), 0) AS {component}_score"
        for measure, component in zip(MEASURES, COMPONENTS)
    )
    join_condition = (
        format_each("own.{0} IS NOT DISTINCT FROM best.{0}", groups, " AND ") or "true"
    )
    return f"""(
        SELECT *, {SCORE_COLUMNS.replace(",", " +")} AS total_score FROM (
            SELECT own.*, {scores}
            FROM {means(source, ", ".join([*groups, key]))} own
            JOIN {maxima(scale or source, groups)} best ON {join_condition}))"""


SCORECARD = scorecard()


def places(
    source: str = SCORECARD,
    key: str = "director_name",
    groups: tuple[str, ...] = (),
    score: str = "total_score",
    length: int | None = 10,
) -> str:
    partition_clause = f"PARTITION BY {', '.join(groups)}" if groups else ""
    return f"""(
        SELECT *, (row_number() OVER ({partition_clause} ORDER BY round({score}, 6) DESC, {key} NULLS LAST))::INT AS place
        FROM {source} {f"QUALIFY place <= {length}" if length else ""})"""


def leaderboard(movies: str) -> str:
    return f"SELECT place, director_name, total_score FROM {places(scorecard(cohort(movies)))}"


ROUNDED_TOTAL = "floor(total_score * 100 + 0.5) / 100"
LEADERBOARD_LINE = f"'DIRECTOR NAME: ' || coalesce(director_name, 'null') || ', TOTAL SCORE: ' || ({ROUNDED_TOTAL})"

MOST_VOTED_ROWS = f"""(
    FROM movies WHERE movie_link IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY movie_link ORDER BY {format_each("{} DESC NULLS LAST", ("num_voted_users", *MOVIE_COLUMNS))}
    ) = 1)"""

LATEST_READINGS = """(
    FROM movie_feed WHERE movie_link IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY movie_link ORDER BY scraped_at DESC NULLS LAST, record_id DESC
    ) = 1)"""


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"
