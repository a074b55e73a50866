"""Streaming sources: folders of Parquet files landing over time, or Kafka topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.schemas import API_PAGES, REVIEW_LOG, STAT_CHANGELOG


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """Files of a landing folder, oldest first, ``max_files_per_trigger`` per micro-batch."""
    return (spark.readStream.schema(schema)
                 .option("maxFilesPerTrigger", max_files_per_trigger)
                 .option("latestFirst", "false")
                 .parquet(path))


def review_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    return file_stream(spark, path, REVIEW_LOG, max_files_per_trigger)


def page_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    return file_stream(spark, path, API_PAGES, max_files_per_trigger)


def changelog_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    return file_stream(spark, path, STAT_CHANGELOG, max_files_per_trigger)


def kafka_review_stream(spark: SparkSession, servers: str, topic: str,
                        max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Reviews from a Kafka topic of JSON values, from the earliest offset.

    The Kafka partition and offset stand in for the log partition and position.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                   .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    value_schema = T.StructType([f for f in REVIEW_LOG.fields if f.name not in ("record_seq", "log_partition", "ingest_time")])
    parsed = raw.select(F.col("offset").alias("record_seq"), F.col("partition").alias("log_partition"),
                        F.col("timestamp").alias("ingest_time"),
                        F.from_json(F.col("value").cast("string"), value_schema).alias("r"))
    return parsed.select("record_seq", "log_partition", "ingest_time", "r.*")
