"""Schemas for the movie record and its input formats."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Movie record fields, in CSV column order.
MOVIE_SCHEMA = StructType(
    [
        StructField("color", StringType()),
        StructField("director_name", StringType()),
        StructField("num_critic_for_reviews", LongType()),
        StructField("duration", LongType()),
        StructField("director_facebook_likes", LongType()),
        StructField("actor_3_facebook_likes", LongType()),
        StructField("actor_2_name", StringType()),
        StructField("actor_1_facebook_likes", LongType()),
        StructField("gross", LongType()),
        StructField("genres", StringType()),
        StructField("actor_1_name", StringType()),
        StructField("movie_title", StringType()),
        StructField("num_voted_users", LongType()),
        StructField("cast_total_facebook_likes", LongType()),
        StructField("actor_3_name", StringType()),
        StructField("facenumber_in_poster", LongType()),
        StructField("plot_keywords", StringType()),
        StructField("movie_link", StringType()),
        StructField("num_user_for_reviews", LongType()),
        StructField("language", StringType()),
        StructField("country", StringType()),
        StructField("content_rating", StringType()),
        StructField("budget", LongType()),
        StructField("title_year", LongType()),
        StructField("actor_2_facebook_likes", LongType()),
        StructField("imdb_score", DoubleType()),
        StructField("aspect_ratio", DoubleType()),
        StructField("movie_facebook_likes", LongType()),
    ]
)

MOVIE_COLUMNS = tuple(MOVIE_SCHEMA.names)
TEXT_COLUMNS = tuple(
    field.name for field in MOVIE_SCHEMA if field.dataType == StringType()
)
DECIMAL_COLUMNS = tuple(
    field.name for field in MOVIE_SCHEMA if field.dataType == DoubleType()
)
NUMERIC_COLUMNS = tuple(name for name in MOVIE_COLUMNS if name not in TEXT_COLUMNS)
ACTOR_COLUMNS = ("actor_1_name", "actor_2_name", "actor_3_name")

COLUMN_POSITIONS = {name: position for position, name in enumerate(MOVIE_COLUMNS)}
HEADER = ",".join(MOVIE_COLUMNS)

# One row per line of a CSV file. Both line_id and (file_name, line_no) are unique keys.
LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

# One row per delivery of a reading (a scrape of a movie's page). Rows with the same record_id are exact duplicates.
FEED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("scraped_at", TimestampType()),
        StructField("received_at", TimestampType()),
        *MOVIE_SCHEMA,
    ]
)

# One row per exchange rate quote for a country, in local currency units per unit of the base currency.
RATE_SCHEMA = StructType(
    [StructField("country", StringType()), StructField("rate", DoubleType())]
)
