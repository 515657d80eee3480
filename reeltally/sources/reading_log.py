"""Full history of feed readings, for jobs where late-arriving data changes subsequent results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.functions.dates import utc_week_start
from reeltally.operators.joins import join_lookup
from reeltally.sources.files import Location
from reeltally.sources.keyed_table import BUCKET, compute_bucket_id
from reeltally.sources.outputs import create_empty_df

LINK_BUCKETS = 16


class ReadingLog:
    """An append-only log of readings, partitioned by week and movie link hash. Appends are not deduplicated."""

    def __init__(self, folder: Location, schema: StructType | str):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, readings_df: DataFrame) -> None:
        week = utc_week_start("scraped_at").alias("week")
        bucketed_df = readings_df.select(
            *self.schema.names, week, compute_bucket_id("movie_link", LINK_BUCKETS)
        )
        bucketed_df.hint("rebalance", "week", BUCKET).write.partitionBy(
            "week", BUCKET
        ).parquet(self.folder.path, "append")

    def since(self, starts_df: DataFrame) -> DataFrame:
        """For each ``(movie_link, start)`` row, return that link's readings scraped at or after ``start``.

        Partition pruning skips the weeks before each bucket's earliest start.
        """
        spark = self.folder.spark
        if not self.folder.exists():
            return create_empty_df(spark, self.schema)
        min_weeks_df = starts_df.groupBy(
            compute_bucket_id("movie_link", LINK_BUCKETS)
        ).agg(F.min(utc_week_start("start")))
        partition_filter = F.lit(False)
        for bucket, week in min_weeks_df.collect():
            partition_filter |= (F.col(BUCKET) == bucket) & (F.col("week") >= week)
        log_df = spark.read.schema(
            f"{self.schema.toDDL()}, week date, {BUCKET} int"
        ).parquet(self.folder.path)
        pruned_df = log_df.filter(partition_filter).select(self.schema.names)
        return (
            join_lookup(pruned_df, starts_df, ["movie_link"])
            .filter("scraped_at >= start")
            .select(self.schema.names)
        )
