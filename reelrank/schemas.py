"""Canonical column layouts used across the package."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

# The 11 columns of the ratings export, by position; every cell is text.
EXPORT_COLUMNS = [
    "username", "anime_id", "my_watched_episodes", "my_start_date", "my_finish_date",
    "my_score", "my_status", "my_rewatching", "my_rewatching_ep", "my_last_updated",
    "my_tags",
]
EXPORT_SCHEMA = StructType([StructField(c, StringType(), True) for c in EXPORT_COLUMNS])

# The two columns of a profile list file.
PROFILE_CSV_COLUMNS = ["anime_id", "my_score"]

RATINGS_SCHEMA = StructType([
    StructField("user_name", StringType()),
    StructField("anime_id", LongType()),
    StructField("score", LongType()),
])

DAILY_SCHEMA = StructType([
    StructField("user_name", StringType()),
    StructField("anime_id", LongType()),
    StructField("score", LongType()),
    StructField("status", IntegerType()),
    StructField("dt", DateType()),
])

SUGGESTIONS_SCHEMA = StructType([
    StructField("anime_id", LongType()),
    StructField("rate", DoubleType()),
])

PROFILE_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("anime_id", LongType()),
    StructField("score", LongType()),
])

# A message as the topic hands it to a consumer.
MESSAGE_SCHEMA = StructType([
    StructField("record_key", StringType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("topic_partition", IntegerType()),
    StructField("topic_offset", LongType()),
    StructField("created_at", TimestampType()),
])

DECODED_SCHEMA = StructType([
    StructField("user_name", StringType()),
    StructField("anime_id", LongType()),
    StructField("score", LongType()),
    StructField("status", IntegerType()),
    StructField("valid", BooleanType()),
])

DEFAULT_TOPIC = "title-events"
COMPLETED = 2
