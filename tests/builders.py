"""Test data builders. All names, links and malformed lines are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reeltally.schema import (
    FEED_SCHEMA,
    HEADER,
    LINE_SCHEMA,
    MOVIE_COLUMNS,
    MOVIE_SCHEMA,
    NUMERIC_COLUMNS,
    RATE_SCHEMA,
)
from reeltally.sources.outputs import Output

SCHEMAS = {
    "movies": MOVIE_SCHEMA,
    "movie_feed": FEED_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "headerless_lines": LINE_SCHEMA,
    "exchange_rates": RATE_SCHEMA,
}
BASE_TIMESTAMP = datetime(2025, 1, 6, tzinfo=UTC)

EDGE_CASE_NAMES = (
    "",
    " ",
    "Ann ",
    "\tAnn\t",
    "Ann\u00a0",
    "ANN",
    'Bo "B" Ro, Jr.',
    "Žofie",
    "～",
    "\U0001f3ac",
    "a\\b",
)
EDGE_CASE_NUMBERS = (
    *(
        "n/a",
        "1,204",
        "12K",
        "1.5",
        "7.",
        ".5",
        "1e3",
        "NaN",
        "٣",
        "- 3",
        '1"',
        "7\u00a0",
        "1" * 19,
    ),
    *(
        " ",
        "\t",
        " 150\t",
        "+170",
        "-4",
        "007",
        "2147483647",
        "2147483648",
        "-2147483649",
    ),
)


def movie(**overrides: object) -> dict:
    """Build a movie record that passes the cohort filter by default. Other fields are null unless overridden."""
    return {
        **dict.fromkeys(MOVIE_COLUMNS),
        "color": "Color",
        "num_critic_for_reviews": 200,
        **overrides,
    }


def reading(record_id: int, hours: float | None, **overrides: object) -> dict:
    """Build a feed record scraped ``hours`` after ``BASE_TIMESTAMP``, with no ingestion delay."""
    scraped_at = None if hours is None else BASE_TIMESTAMP + timedelta(hours=hours)
    return {
        "record_id": record_id,
        "scraped_at": scraped_at,
        "received_at": scraped_at or BASE_TIMESTAMP,
        **movie(**overrides),
    }


def csv_line(record: Mapping[str, object], quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(
        [record[name] for name in MOVIE_COLUMNS]
    )
    return buffer.getvalue().removesuffix("\r\n")


def build_line_rows(
    files: Mapping[str, Iterable[str]], first_id: int = 1
) -> list[dict]:
    lines = [
        (name, line_number, text)
        for name, texts in files.items()
        for line_number, text in enumerate(texts, 1)
    ]
    return [
        dict(zip(LINE_SCHEMA.names, (line_id, *line)))
        for line_id, line in enumerate(lines, first_id)
    ]


def write_tables(base_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Append one Parquet part file to each of the given tables."""
    for name, rows in tables.items():
        table_dir = base_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name])), part_path
        )
    return str(base_dir)


def write_multi_file_tables(
    base_dir: Path, num_files: int = 3, **tables: Sequence[Mapping]
) -> str:
    """Distribute each table's rows round-robin across files, so that partial results have to be merged."""
    for file_index in range(num_files):
        write_tables(
            base_dir,
            **{name: rows[file_index::num_files] for name, rows in tables.items()},
        )
    return str(base_dir)


def read_rows(base_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(Path(base_dir, f"{table}.parquet")).to_pylist()


def write_files(base_dir: Path, files: Mapping[str, Iterable[str]]) -> str:
    for name, lines in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(base_dir)


def list_published_files(
    spark: SparkSession, output_dir: str | Path, name: str
) -> list[Path]:
    return sorted(
        Path(Output(spark, output_dir).current().folder.path, name).rglob("part-*")
    )


def read_published_lines(
    spark: SparkSession, output_dir: str | Path, name: str = "report"
) -> list[str]:
    files = list_published_files(spark, output_dir, name)
    return [
        line
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build all four tables with nulls, duplicates, negative and huge numbers, unusual strings and one hot key each."""
    rng = random.Random(7)
    movies = [_build_edge_case_movie(rng) for _ in range(330)]
    movies += (
        rng.choices(movies, k=120)
        + [movies[0]] * 40
        + [dict.fromkeys(MOVIE_COLUMNS)] * 2
    )
    movies.append(
        movie(
            director_name="Weightless",
            language="Void",
            num_voted_users=-200,
            imdb_score=5.0,
        )
    )
    movies += [
        movie(director_name=name, language="Tied", imdb_score=7.0)
        for name in (*EDGE_CASE_NAMES, None)
    ]

    feed = [_build_edge_case_feed_record(rng, record_id) for record_id in range(360)]
    feed += rng.choices(feed, k=40)
    rng.shuffle(feed)

    lines = [_build_edge_case_line(rng) for _ in range(560)]
    with_headers = {
        "big.csv": [HEADER, *lines[:200], HEADER, *lines[:60]],
        "a b+c%/d.csv": [f"{HEADER} ", *lines[200:320], HEADER],
        "only header.csv": [HEADER],
    }
    headerless = {"big.csv": [*lines[320:500], HEADER], "rest.csv": lines[480:]}
    return {
        "movies": movies,
        "movie_feed": feed,
        "movie_lines": build_line_rows(with_headers),
        "headerless_lines": build_line_rows(headerless),
    }


def _build_edge_case_movie(rng: random.Random) -> dict:
    def random_person_name(cardinality: int) -> str:
        return (
            rng.choice(EDGE_CASE_NAMES)
            if rng.random() < 0.15
            else f"Person {rng.randrange(cardinality)}"
        )

    record = {
        name: rng.choice((0, -3, *rng.choices(range(90_000), k=6)))
        for name in NUMERIC_COLUMNS
    }
    record |= {
        "color": rng.choice(
            ("Color",) * 12 + (" Black and White",) * 3 + ("color", "Color ", "")
        ),
        "director_name": "Ann" if rng.random() < 0.35 else random_person_name(50),
        "num_critic_for_reviews": rng.choice(
            (0, 50, 100, 101, *rng.choices(range(90, 500), k=8))
        ),
        "actor_1_name": random_person_name(70),
        "actor_2_name": random_person_name(300),
        "actor_3_name": random_person_name(900),
        "genres": "|".join(
            rng.choices(
                ("Drama", "drama", "Sci-Fi", "War ", "", "It's"), k=rng.randrange(4)
            )
        ),
        "plot_keywords": "|".join(
            rng.choices("abcdefghijklmnop", k=rng.choice((0, 2, 3, 3000)))
        ),
        "movie_title": rng.choice(
            ('"', '""', ",", '","', "#1", " x ", "\\", 'say "hi", ok', "映画")
        ),
        "movie_link": rng.choice(("", *(f"film/{n}" for n in range(200)))),
        "language": rng.choice(
            ("English",) * 4 + ("English ", "Greek, Modern", "Türkçe", "")
        ),
        "country": rng.choice(("Avalon",) * 3 + ("Lyonesse", "")),
        "content_rating": rng.choice(("12", "Unrated")),
        "budget": rng.choice(
            (0, -5, 97, 5 * 10**12, *rng.choices(range(1000, 90_000), k=20))
        ),
        "title_year": rng.choice((-7, 1929, 1930, *range(2012, 2022))),
        "imdb_score": rng.randrange(10, 101) / 10,
        "aspect_ratio": rng.choice((1.85, 2.35, 16.0)),
    }
    return {
        name: None if rng.random() < 0.06 else record[name] for name in MOVIE_COLUMNS
    }


def _build_edge_case_feed_record(rng: random.Random, record_id: int) -> dict:
    record = _build_edge_case_movie(rng)
    if record["movie_link"] is not None:
        record["movie_link"] = (
            "film/170" if rng.random() < 0.35 else f"film/{rng.randrange(160, 230)}"
        )
    # Many records fall on midnight or share a timestamp, and the third week is empty.
    hours = rng.choice((0, 1, 3, 4)) * 168 + 12 * rng.randrange(14)
    received_at = BASE_TIMESTAMP + timedelta(
        hours=hours + rng.choice((-1, 0, 0, 1, 12, 240))
    )
    return reading(record_id, None if rng.random() < 0.08 else hours, **record) | {
        "received_at": received_at
    }


def _build_edge_case_line(rng: random.Random) -> str:
    record = _build_edge_case_movie(rng)
    for name in NUMERIC_COLUMNS:
        if rng.random() < (0.2 if name == "facenumber_in_poster" else 0.04):
            record[name] = rng.choice(EDGE_CASE_NUMBERS)
    if rng.random() < 0.3:
        record["cast_total_facebook_likes"] = "9" * 18
    line = csv_line(record, csv.QUOTE_ALL if rng.random() < 0.2 else csv.QUOTE_MINIMAL)
    malformed_lines = (
        "",
        "junk",
        line[: len(line) // 2],
        line + ",",
        line + line,
        f'x"{line}',
        f'"x"y{line}',
        line + '"',
    )
    return rng.choice(malformed_lines) if rng.random() < 0.1 else line
