"""Explicit schemas of every table the jobs read or write.

Reads never infer a schema: a file that does not match fails loudly instead of
silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("display_name", T.StringType()),
])

COURSE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
])

# The review record as the log and the API carry it.
REVIEW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("created", T.TimestampType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("user", USER),
    T.StructField("course", COURSE),
])

# One record of the append-only review log.
REVIEW_LOG = T.StructType([
    T.StructField("record_seq", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("ingest_time", T.TimestampType()),
    *REVIEW.fields,
])

# A review flattened for storage and for the statistic fold.
FLAT_REVIEW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("created", T.TimestampType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("user_title", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_display_name", T.StringType()),
    T.StructField("course_id", T.LongType()),
    T.StructField("course_title", T.StringType()),
    T.StructField("course_url", T.StringType()),
])

# The twelve review fields, in record order, that identify a review version.
REVIEW_FIELDS = [f.name for f in FLAT_REVIEW.fields]

API_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("course_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

COURSES = T.StructType([
    T.StructField("course_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("reported_count", T.LongType()),
    T.StructField("probed_at", T.TimestampType()),
])

# The per-course rating statistic; also the serving-table row.
STATISTIC = T.StructType([
    T.StructField("course_id", T.LongType()),
    T.StructField("course_title", T.StringType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("count_reviews", T.LongType()),
    T.StructField("count_five_stars", T.LongType()),
    T.StructField("count_four_stars", T.LongType()),
    T.StructField("count_three_stars", T.LongType()),
    T.StructField("count_two_stars", T.LongType()),
    T.StructField("count_one_star", T.LongType()),
    T.StructField("count_zero_star", T.LongType()),
    T.StructField("last_review_time", T.TimestampType()),
    T.StructField("sum_rating", T.DoubleType()),
])

STAT_COLUMNS = [f.name for f in STATISTIC.fields]

# The statistic in a form that merges in any order: sums, and where the title comes from.
PARTIAL_STATISTIC = T.StructType([
    T.StructField("course_id", T.LongType()),
    *[f for f in STATISTIC.fields if f.name.startswith("count_")],
    T.StructField("sum_rating", T.DoubleType()),
    T.StructField("max_created", T.TimestampType()),
    T.StructField("title_key", T.StructType([T.StructField("created", T.TimestampType()), T.StructField("id", T.LongType()),
                                             T.StructField("record_seq", T.LongType())])),
    T.StructField("course_title", T.StringType()),
])

STAT_CHANGELOG = T.StructType([
    T.StructField("record_seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("emitted_at", T.TimestampType()),
    *STATISTIC.fields,
])

FRAUD_LABELS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("labelled_at", T.TimestampType()),
])

TABLES = {
    "review_events": REVIEW_LOG,
    "api_pages": API_PAGES,
    "courses": COURSES,
    "stat_changelog": STAT_CHANGELOG,
    "serving_stats": STATISTIC,
    "fraud_labels": FRAUD_LABELS,
}

LIFETIME_TOPIC = "long-term-stats"
RECENT_TOPIC = "recent-stats"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
