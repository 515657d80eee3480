"""Read and write text files as DataFrames of lines with file names and line numbers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.joins import join_lookup
from reeltally.sources.files import Location

LINES_PER_BLOCK = 250_000
# Matches ``write_in_blocks`` output paths, so the blocks are read back as the original single file.
BLOCK_PATH_PATTERN = r"(?s)\Afile_name=([^/]*)/block=\d+/part-[^/]*\z"
UNBOUNDED_PARTITION_BYTES = 2**50


@dataclass(frozen=True)
class TextFiles:
    """A single text file, or all text files under a folder."""

    location: Location

    def scan(self) -> DataFrame:
        return self.located(
            self.location.spark.read.text(self.location.path, recursiveFileLookup=True)
        )

    def located(self, text_df: DataFrame) -> DataFrame:
        """Select ``(file_name, path, split_start, line_text)`` from a batch or streaming read of these files."""
        if self.location.is_file():
            path = _percent_decode(F.col("_metadata.file_name"))
        else:
            path = _percent_decode(
                F.substr(
                    "_metadata.file_path",
                    F.lit(len(self.location.qualified().rstrip("/")) + 2),
                )
            )
        lines_df = text_df.select(path, "_metadata.file_block_start", "value").toDF(
            "path", "split_start", "line_text"
        )
        return lines_df.select(_extract_file_name(), "*")

    def first_lines(self) -> DataFrame:
        """Return ``(file_name, line_text)`` for the first line of each non-empty file.

        Each file is read by its own task, which stops after the first line regardless of file size.
        """
        first_lines_df = _first_row_per_partition(
            self.located(_scan_one_partition_per_file(self.location))
        )
        return first_lines_df.groupBy(_extract_file_name()).agg(
            F.min_by("line_text", "path").alias("line_text")
        )


def with_null_line_numbers(scan_df: DataFrame) -> DataFrame:
    return scan_df.selectExpr(
        "bigint(NULL) AS line_id", "file_name", "bigint(NULL) AS line_no", "line_text"
    )


def with_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add line numbers and IDs to a text scan. A first pass counts lines per split; only those counts are stored.

    ``line_no`` is the line's position in its split plus the line count of the file's earlier splits. ``line_id`` is
    ``line_no`` plus a 63-bit hash of the file name, so it is stable across runs and independent of other files.
    """
    lines_df = _with_fixed_splits(scan_df).withColumn(
        "place", F.monotonically_increasing_id()
    )
    split_cols = ["path", "split_start"]
    # Join on a hash instead of the path so even a million splits fit in a broadcast and the lines aren't shuffled.
    split_id = F.xxhash64(*split_cols).alias("split_id")
    cumulative_count = F.sum("line_count").over(
        Window.partitionBy("file_name").orderBy(split_cols)
    )
    offsets_df = (
        lines_df.groupBy("file_name", *split_cols)
        .agg(F.count("*").alias("line_count"), F.max("place").alias("last_place"))
        .select(split_id, (cumulative_count - F.col("last_place")).alias("shift"))
    )
    joined_df = join_lookup(lines_df.select("*", split_id), offsets_df, ["split_id"])
    numbered_df = joined_df.withColumn("line_no", F.expr("place + shift"))
    return numbered_df.selectExpr(
        "(xxhash64(file_name) >> 1) + line_no AS line_id",
        "file_name",
        "line_no",
        "line_text",
    )


def write_in_blocks(
    lines_df: DataFrame, folder: Location, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Write each file's lines in order under ``file_name=NAME/block=NUMBER/``, splitting large files across tasks."""
    partition_cols = ["file_name", "block"]
    blocks_df = lines_df.withColumn(
        "block", F.expr(f"lpad(string((line_no - 1) DIV {lines_per_block:d}), 19, '0')")
    )
    sorted_df = blocks_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "line_no"
    )
    sorted_df.select(*partition_cols, "line_text").write.partitionBy(
        partition_cols
    ).text(folder.path)


def _with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin the input splits so every read uses the same partitions. Rows stay in the JVM and are not persisted.

    Spark recomputes split sizes for each query from the available cores, so losing an executor could change them.
    """
    spark = scan_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan_df._jdf.rdd(), scan_df._jdf.schema()),
        spark,
    )


def _scan_one_partition_per_file(location: Location) -> DataFrame:
    """Scan text files without splitting or combining them. The required settings apply only to a cloned session."""
    session = location.spark._jsparkSession.cloneSession()
    for key in ("maxPartitionBytes", "openCostInBytes"):
        session.conf().set(f"spark.sql.files.{key}", str(UNBOUNDED_PARTITION_BYTES))
    session.conf().unset("spark.sql.files.maxPartitionNum")
    return DataFrame(
        session.read().option("recursiveFileLookup", "true").text(location.path),
        location.spark,
    )


def _first_row_per_partition(df: DataFrame) -> DataFrame:
    """Return each partition's first row using Catalyst's ``LocalLimit``, which the DataFrame API doesn't expose."""
    sql = df.sparkSession._jvm.org.apache.spark.sql
    limit_expr = sql.catalyst.expressions.Literal(1, sql.types.DataTypes.IntegerType)
    plan = sql.catalyst.plans.logical.LocalLimit(limit_expr, df._jdf.logicalPlan())
    return _with_fixed_splits(
        DataFrame(
            sql.classic.Dataset.ofRows(df._jdf.sparkSession(), plan), df.sparkSession
        )
    )


def _extract_file_name() -> Column:
    path = F.col("path")
    is_block = path.startswith("file_name=") & path.rlike(BLOCK_PATH_PATTERN)
    return (
        F.when(is_block, _percent_decode(F.regexp_extract(path, BLOCK_PATH_PATTERN, 1)))
        .otherwise(path)
        .alias("file_name")
    )


def _percent_decode(encoded: Column) -> Column:
    return F.when(
        encoded.contains("%"),
        F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))),
    ).otherwise(encoded)
