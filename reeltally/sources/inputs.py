"""Locate and read job inputs, always with an explicit schema.

An input folder has one of these layouts:

* A folder of Parquet tables, each a file or folder named ``NAME.parquet``.
* A folder of CSV or text files (read recursively), or a single such file. If subfolders are named after tables,
  each is read as that table; otherwise all files are read as the job's single input table.
* The output folder of another job, which resolves to its current version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.operators.headers import file_layouts, split_by_header
from reeltally.operators.records import parse_movies
from reeltally.schema import FEED_SCHEMA, LINE_SCHEMA, MOVIE_SCHEMA, RATE_SCHEMA
from reeltally.sources.files import Location
from reeltally.sources.keyed_table import KeyedTable
from reeltally.sources.outputs import (
    TABLE_PREFIX,
    VERSION_NAME_PATTERN,
    Output,
    create_empty_df,
)
from reeltally.sources.text_files import (
    TextFiles,
    with_line_numbers,
    with_null_line_numbers,
)

MOVIES = "movies"
MOVIE_FEED = "movie_feed"
MOVIE_LINES = "movie_lines"
HEADERLESS_LINES = "headerless_lines"
EXCHANGE_RATES = "exchange_rates"
# Fallback table name. Like a folder of text files, it can serve as either MOVIE_LINES or HEADERLESS_LINES.
ANY_LINES = "lines"


class InputFolder:
    """Detects the layout of an input folder and resolves its table locations."""

    def __init__(self, spark: SparkSession, path: str):
        self.location = Location(spark, str(path))
        if not self.location.exists():
            raise FileNotFoundError(f"There is no input at {path}")
        self._names = self.location.names()
        if any(map(VERSION_NAME_PATTERN.fullmatch, self._names)):
            version = Output(spark, path).current()
            if version is None:
                raise FileNotFoundError(f"Nothing has been published in {path}")
            self.location = version.folder
            self._names = version.folder.names()

    @property
    def holds_tables(self) -> bool:
        return any(
            name.endswith(".parquet") or name.startswith(TABLE_PREFIX)
            for name in self._names
        )

    @property
    def is_one_source(self) -> bool:
        """Whether every table name resolves to the same source of lines."""
        return not any(map(self.has, (MOVIES, MOVIE_LINES, HEADERLESS_LINES)))

    def line_sources(self) -> list[str]:
        """Return the names of the tables to read so that each line in the folder is read exactly once."""
        return [
            table for table in (MOVIE_LINES, HEADERLESS_LINES) if self.has(table)
        ] or [MOVIE_LINES]

    def has(self, table: str) -> bool:
        return self._find(table) is not None

    def table(self, table: str) -> Location:
        location = self._find(table) or (
            table in (MOVIE_LINES, HEADERLESS_LINES) and self._find(ANY_LINES)
        )
        if not location:
            raise FileNotFoundError(f"{self.location.path} has no table called {table}")
        return location

    def read_table(self, table: str, schema: StructType) -> DataFrame:
        return self.location.spark.read.schema(schema).parquet(self.table(table).path)

    def text_files(self, table: str) -> TextFiles:
        return TextFiles(self.location if self.is_one_source else self.table(table))

    def _find(self, table: str) -> Location | None:
        candidate_names = (
            (f"{table}.parquet", f"{TABLE_PREFIX}{table}")
            if self.holds_tables
            else (table,)
        )
        matches = [
            self.location / name for name in candidate_names if name in self._names
        ]
        return matches[0] if matches and not self.location.is_file() else None


def read_movies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read typed movies from a plain table or the keyed table merged from the feed, falling back to CSV parsing."""
    folder = InputFolder(spark, input_dir)
    if folder.holds_tables and not folder.has(ANY_LINES):
        return folder.read_table(MOVIES, MOVIE_SCHEMA)
    merged_output = Output(spark, input_dir) / MOVIES
    if merged_output.current():
        return KeyedTable(merged_output, "movie_link", MOVIE_SCHEMA).read()
    return parse_movies(
        read_movie_lines(
            spark, input_dir, MOVIES if folder.has(MOVIES) else MOVIE_LINES
        )
    )


def read_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all feed records, including duplicate deliveries."""
    return InputFolder(spark, input_dir).read_table(MOVIE_FEED, FEED_SCHEMA)


def read_exchange_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the exchange rates by country, or return an empty DataFrame if the table is missing."""
    folder = InputFolder(spark, input_dir)
    if folder.holds_tables and folder.has(EXCHANGE_RATES):
        return folder.read_table(EXCHANGE_RATES, RATE_SCHEMA)
    return create_empty_df(spark, RATE_SCHEMA)


def read_lines(
    spark: SparkSession,
    input_dir: str,
    table: str = MOVIE_LINES,
    numbered: bool = False,
) -> DataFrame:
    """Read lines from a Parquet table, or from text files if the folder has no tables.

    Numbering the lines of text files requires an extra counting pass, so their line_id and line_no are null
    unless ``numbered`` is set.
    """
    folder = InputFolder(spark, input_dir)
    if folder.holds_tables:
        return folder.read_table(table, LINE_SCHEMA)
    scan_df = folder.text_files(table).scan()
    return with_line_numbers(scan_df) if numbered else with_null_line_numbers(scan_df)


def read_first_lines(
    spark: SparkSession, input_dir: str, table: str = MOVIE_LINES
) -> DataFrame:
    """Return ``(file_name, line_text)`` for the first line of each file."""
    folder = InputFolder(spark, input_dir)
    if not folder.holds_tables:
        return folder.text_files(table).first_lines()
    first_line = F.min_by("line_text", "line_no").alias("line_text")
    return folder.read_table(table, LINE_SCHEMA).groupBy("file_name").agg(first_line)


def read_movie_lines(
    spark: SparkSession,
    input_dir: str,
    table: str = MOVIE_LINES,
    numbered: bool = False,
    by_header: bool = False,
) -> DataFrame:
    """Read lines with their fields in movie record order, so they can be accessed by position.

    With ``by_header``, each file's header is used to reorder its fields and is then dropped. Otherwise, a CSV file
    whose header has a different column order raises ``ValueError``.
    """
    if not by_header:
        validate_column_order(InputFolder(spark, input_dir), table)
        return read_lines(spark, input_dir, table, numbered)
    layouts_df = file_layouts(read_first_lines(spark, input_dir, table))
    return split_by_header(
        read_lines(spark, input_dir, table, numbered), layouts_df, ["file_name"]
    )


def validate_column_order(folder: InputFolder, table: str) -> None:
    if folder.holds_tables:
        return
    if (
        mismatch := file_layouts(folder.text_files(table).first_lines())
        .filter("is_reordered")
        .first()
    ):
        raise ValueError(
            f"The header of {mismatch.file_name} has the columns in another order; read it by its header."
        )
