"""The append-only review log: typed reads and the flat review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.schemas import REVIEW_FIELDS, REVIEW_LOG, read_table

LOG_COLUMNS = ["record_seq", "log_partition", "ingest_time"]


def read_review_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log from its earliest record, with the fixed log schema."""
    return read_table(spark, tables_dir, "review_events")


def flatten_reviews(log: DataFrame) -> DataFrame:
    """Nested user and course records flattened; log columns kept in front."""
    log_cols = [c for c in LOG_COLUMNS if c in log.columns]
    return log.select(
        *log_cols,
        "id", "title", "content", "rating", "created", "modified",
        F.col("user.title").alias("user_title"),
        F.col("user.name").alias("user_name"),
        F.col("user.display_name").alias("user_display_name"),
        F.col("course.id").alias("course_id"),
        F.col("course.title").alias("course_title"),
        F.col("course.url").alias("course_url"),
    )


def nest_reviews(flat: DataFrame) -> DataFrame:
    """Flat reviews back in the nested review record layout."""
    extra = [c for c in flat.columns if c not in REVIEW_FIELDS]
    return flat.select(
        *extra, "id", "title", "content", "rating", "created", "modified",
        F.struct(F.col("user_title").alias("title"), F.col("user_name").alias("name"),
                 F.col("user_display_name").alias("display_name")).alias("user"),
        F.struct(F.col("course_id").alias("id"), F.col("course_title").alias("title"),
                 F.col("course_url").alias("url")).alias("course"),
    )


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log as flat reviews with record_seq, log_partition and ingest_time."""
    return flatten_reviews(read_review_log(spark, tables_dir))


def load_review_table(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the log as a typed flat review table and return the stored table."""
    flat = flatten_reviews(read_review_log(spark, tables_dir)).drop("ingest_time")
    ordered = ["record_seq", "log_partition", *REVIEW_FIELDS]
    flat.select(*ordered).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(flat.select(*ordered).schema).parquet(out_path)
