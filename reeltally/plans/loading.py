"""Jobs that load movies from CSV files into tables and export them back to CSV."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import is_blank
from reeltally.functions.text import empty_to_null
from reeltally.operators.headers import file_layouts, split_by_header
from reeltally.operators.joins import join_lookup
from reeltally.operators.records import (
    MALFORMED,
    field,
    has_all_fields,
    is_malformed,
    lenient_field,
    format_csv_record,
    split_lines,
    drop_headers,
)
from reeltally.operators.rejects import fail_on_invalid_line
from reeltally.operators.reuse import union_all
from reeltally.schema import HEADER, MOVIE_COLUMNS, NUMERIC_COLUMNS, COLUMN_POSITIONS
from reeltally.sources.csv_files import count_data_lines, write_csv_lines
from reeltally.sources.inputs import (
    ANY_LINES,
    HEADERLESS_LINES,
    MOVIES,
    InputFolder,
    read_first_lines,
    read_lines,
    read_movie_lines,
    read_movies,
)
from reeltally.sources.outputs import Output, Version
from reeltally.sources.text_files import LINES_PER_BLOCK, write_in_blocks

BROKEN_LINES = "broken_lines"
FILE_LAYOUTS = "file_layouts"
STAGED_FIELDS = "staged_fields"
NUMBERING_SPAN = 16_384


def load_movies_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Load CSV files with headers into the typed table ``movies``, writing malformed lines to ``broken_lines``.

    Blank or malformed numbers become null and the record is kept. The standard header is expected unless
    ``by_header`` is set, in which case each file's own header is used. The output directory is a valid input
    for any job that reads the typed table.
    """
    lines = drop_headers(
        read_movie_lines(spark, input_dir, numbered=True, by_header=by_header)
    )
    with Output(spark, output_dir).publish() as version:
        return _write_records_and_rejects(lines, _parse_typed_fields(), MOVIES, version)


def load_csv_by_header(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    required: Sequence[str] = (),
) -> DataFrame:
    """Load CSV files with different layouts into the typed table ``movies``, mapping columns by header name.

    A file whose first line names fewer than three movie columns is treated as headerless, with all 28 columns in
    schema order. Unknown columns are ignored and missing columns are null; ``file_layouts`` lists each file's unknown,
    missing and duplicate columns. Lines whose field count differs from their header's go to ``broken_lines``.

    With ``strict``, the load fails on a malformed line, a malformed number or a blank in a ``required`` column.
    """
    if required and not (strict and set(required) <= set(MOVIE_COLUMNS)):
        raise ValueError(
            "Only a strict load can require columns, and only those of the movie record."
        )

    def read_all_sources(reader, **options) -> DataFrame:
        sources = InputFolder(spark, input_dir).line_sources()
        return union_all(
            reader(spark, input_dir, s, **options).withColumn("source_table", F.lit(s))
            for s in sources
        )

    with Output(spark, output_dir).publish() as version:
        layouts = version.write_table(
            FILE_LAYOUTS, file_layouts(read_all_sources(read_first_lines))
        )
        lines = split_by_header(
            read_all_sources(read_lines, numbered=True),
            layouts,
            ["source_table", "file_name"],
        )
        if strict:
            reject_reason = F.coalesce(
                F.when(~has_all_fields(), MALFORMED),
                *(
                    F.when(is_malformed(name), f"invalid {name}")
                    for name in NUMERIC_COLUMNS
                ),
                *(F.when(is_blank(field(name)), f"blank {name}") for name in required),
            )
            lines = fail_on_invalid_line(lines.withColumn("problem", reject_reason))
        columns = {"has_header": F.col("has_header"), **_parse_typed_fields()}
        return _write_records_and_rejects(
            lines, columns, MOVIES, version, key=["source_table", "line_id"]
        )


def load_headerless_strings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load headerless files into string columns _c0 to _c27, so that no values are lost to casting."""
    lines = read_lines(spark, input_dir, HEADERLESS_LINES, numbered=True)
    columns = {
        f"_c{position}": empty_to_null(field(name))
        for name, position in COLUMN_POSITIONS.items()
    }
    with Output(spark, output_dir).publish() as version:
        return _write_records_and_rejects(lines, columns, STAGED_FIELDS, version)


def drop_header_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    header: str = HEADER,
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Rewrite files with all header lines removed and the remaining lines renumbered.

    Each file's lines are written in order under ``lines/file_name=NAME/block=NUMBER/``. The accompanying ``lines``
    table also stores the line IDs, so the job is idempotent when rerun on its own output.
    """
    data_lines = _renumber_lines(
        drop_headers(read_lines(spark, input_dir, numbered=True), header)
    )
    with Output(spark, output_dir).publish() as version:
        written_df = version.write_table(ANY_LINES, data_lines)
        write_in_blocks(written_df, version.folder / "lines", lines_per_block)
    return written_df.withColumnRenamed("line_no", "new_line_no")


def export_movies_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the typed table as CSV files that the reports can read, and return the records as CSV lines.

    The files are published only if the record count read back from them matches the table's row count.
    """
    records = read_movies(spark, input_dir).select(
        format_csv_record().alias("line_text")
    )
    metrics = Observation()
    embedded_newlines = F.expr(
        r"sum(octet_length(line_text) - octet_length(replace(line_text, '\n'))) AS inner_breaks"
    )
    with Output(spark, output_dir).publish() as version:
        path = (version.folder / "csv").path
        write_csv_lines(
            records.observe(metrics, F.count("*").alias("rows"), embedded_newlines),
            path,
            HEADER,
        )
        written_count = count_data_lines(spark, path) - (
            metrics.get["inner_breaks"] or 0
        )
        if written_count != metrics.get["rows"]:
            raise RuntimeError(
                f"The files hold {written_count} records, but the table has {metrics.get['rows']} rows"
            )
    return records


def _parse_typed_fields() -> dict[str, Column]:
    return {name: lenient_field(name) for name in MOVIE_COLUMNS}


def _write_records_and_rejects(
    lines: DataFrame,
    columns: Mapping[str, Column],
    table: str,
    version: Version,
    key: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Write records to ``table`` and rejects to ``broken_lines`` in a single pass, both with lineage columns."""
    lineage_columns = [*key, "file_name", "line_no"]
    value_columns = [value.alias(name) for name, value in columns.items()]
    rows = split_lines(lines).select(
        *lineage_columns,
        *value_columns,
        F.when(~has_all_fields(), F.col("line_text")).alias("line_text"),
    )
    return version.write_with_rejects(
        table, rows, BROKEN_LINES, lineage_columns, ["line_text"]
    ).select(*key, *columns)


def _renumber_lines(lines: DataFrame) -> DataFrame:
    """Renumber each file's lines consecutively. Only line numbers are shuffled to find the gaps."""
    bucket_keys = ["file_name", "span"]
    lines = lines.withColumn("span", F.expr(f"line_no DIV {NUMBERING_SPAN}"))
    buckets = lines.groupBy(bucket_keys).agg(F.collect_list("line_no").alias("present"))
    buckets = buckets.selectExpr(
        *bucket_keys,
        "size(present) AS line_count",
        "array_min(present) AS lowest",
        "array_except(sequence(array_min(present), array_max(present)), present) AS gaps",
    )
    preceding_count = F.sum("line_count").over(
        Window.partitionBy("file_name").orderBy("span")
    ) - F.col("line_count")
    offsets = buckets.select(
        *bucket_keys, "gaps", (preceding_count + 1 - F.col("lowest")).alias("shift")
    )
    line_no_expr = (
        "line_no + shift - size(filter(gaps, gap -> gap < line_no)) AS line_no"
    )
    return join_lookup(lines, offsets, bucket_keys).selectExpr(
        "line_id", "file_name", line_no_expr, "line_text"
    )
