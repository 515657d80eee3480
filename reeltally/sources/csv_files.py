"""Read and write well-formed CSV files."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# By default, Spark escapes with a backslash, trims whitespace on write and quotes empty strings.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, in any column order. Schema inference takes an extra pass over the files."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path, header=True, inferSchema=True, recursiveFileLookup=True
    )


def read_csv_headerless(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless CSV files into string columns named _c0, _c1 and so on."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path, header=False, recursiveFileLookup=True
    )


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write CSV files, preserving whitespace. Nulls and empty strings are both written as empty fields."""
    df.write.options(**CSV_OPTIONS).csv(path, header=header, emptyValue="")


def write_csv_lines(lines: DataFrame, path: str, header: str) -> None:
    """Write a column of preformatted CSV records verbatim, with the header at the top of every file."""

    def prepend_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        header_batch = pa.record_batch({"line": [header]})
        yield header_batch
        yield from (batch.cast(header_batch.schema) for batch in batches)

    lines.toDF("line").mapInArrow(prepend_header, "line string").write.option(
        "maxRecordsPerFile", 0
    ).text(path)


def count_data_lines(spark: SparkSession, path: str) -> int:
    """Count non-header lines per input split, so a record with quoted newlines counts as multiple lines."""
    lines = spark.read.text(path, lineSep="\n")
    return lines.count() - len(lines.inputFiles())
