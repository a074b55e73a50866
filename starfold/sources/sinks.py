"""Writers and read-back for the jobs' outputs.

* reviews table: range-partitioned by (course, replay rank), so a hot course
  is written by many tasks and every file is in replay order;
* routed outputs: one pass, one folder per route (``partitionBy``);
* quarantine tables with a reason column;
* an append-only review log whose appends are idempotent per batch id;
* Avro files with the review and statistic record schemas;
* a Kafka writer for deployments with a broker.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starfold.sources.serving import committed, read_finished, write_once

# The Avro file source by class name: it resolves whether or not the short
# name "avro" is registered in the deployment.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def _read_back(spark: SparkSession, df_schema, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(df_schema).load(path)


def write_reviews_table(reviews: DataFrame, path: str, chunks: int | None = None) -> DataFrame:
    """Store ingested reviews oldest first per course and return the stored table."""
    n = chunks or int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = reviews.repartitionByRange(n, "course_id", "replay_rank").sortWithinPartitions("course_id", "replay_rank")
    ordered.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return _read_back(reviews.sparkSession, reviews.schema, path)


def write_quarantine(rows: DataFrame, path: str) -> DataFrame:
    """Store quarantined rows (with their reason) and return the stored table."""
    rows.write.mode("errorifexists").parquet(path)
    return _read_back(rows.sparkSession, rows.schema, path)


def write_routed(routed: DataFrame, path: str, route_col: str = "route") -> None:
    """Write every row to the folder of its route in one pass; rows are unchanged."""
    routed.write.mode("errorifexists").partitionBy(route_col).parquet(path)


def read_route(spark: SparkSession, path: str, route: str, schema, route_col: str = "route") -> DataFrame:
    """One routed output, as written; empty when no row took that route."""
    fields = [f for f in schema.fields if f.name != route_col]
    routed = spark.read.schema(StructType([*fields, StructField(route_col, StringType())])).parquet(path)
    return routed.where(F.col(route_col) == route).drop(route_col)


def read_routes(spark: SparkSession, path: str, routes: Sequence[str], schema, route_col: str = "route") -> DataFrame:
    """All routed outputs, each row tagged with the output it was read from."""
    parts = [read_route(spark, path, r, schema, route_col).withColumn(route_col, F.lit(r)) for r in routes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- append-only review log ----------------------------------------------------

def append_to_log(rows: DataFrame, log_path: str, batch_id: str, order: Sequence[str] = (),
                  compression: str = "snappy") -> bool:
    """Append ``rows`` to the log as batch ``batch_id``; returns False when that
    batch was already acknowledged (a rerun after a failure stores nothing twice).

    Records carry no key. ``log_offset`` grows with ``order`` inside the batch.
    """
    spark = rows.sparkSession
    target = f"{log_path.rstrip('/')}/batch={batch_id}"
    if committed(spark, target):  # before the sort of the rows
        return False
    staged = rows
    if order:
        n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        staged = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    staged = staged.withColumn("log_offset", F.monotonically_increasing_id())
    return write_once(staged, target, compression)


def read_log(spark: SparkSession, log_path: str, schema) -> DataFrame:
    """Every acknowledged batch of the log."""
    full = StructType([*schema.fields, StructField("log_offset", LongType()), StructField("batch", StringType())])
    return read_finished(spark, log_path, full, "batch=*")


# --- Avro ----------------------------------------------------------------------

def _nullable(t):
    return ["null", t]


# Avro record schemas of the review and the course statistic. Timestamps are
# millisecond instants; only title and content may be null in a review.
REVIEW_AVRO_SCHEMA = json.dumps({
    "type": "record", "name": "Review", "namespace": "starfold.avro",
    "fields": [
        {"name": "id", "type": "long"},
        {"name": "title", "type": _nullable("string"), "default": None},
        {"name": "content", "type": _nullable("string"), "default": None},
        {"name": "rating", "type": "string"},
        {"name": "created", "type": {"type": "long", "logicalType": "timestamp-millis"}},
        {"name": "modified", "type": {"type": "long", "logicalType": "timestamp-millis"}},
        {"name": "user", "type": {"type": "record", "name": "User", "fields": [
            {"name": "title", "type": "string"}, {"name": "name", "type": "string"},
            {"name": "display_name", "type": "string"}]}},
        {"name": "course", "type": {"type": "record", "name": "Course", "fields": [
            {"name": "id", "type": "long"}, {"name": "title", "type": "string"}, {"name": "url", "type": "string"}]}},
        {"name": "record_seq", "type": _nullable("long"), "default": None},
    ],
})

STATISTIC_AVRO_SCHEMA = json.dumps({
    "type": "record", "name": "CourseStatistic", "namespace": "starfold.avro",
    "fields": [
        {"name": "course_id", "type": "long", "default": -1},
        {"name": "course_title", "type": "string", "default": ""},
        {"name": "average_rating", "type": _nullable("double"), "default": None},
        *[{"name": n, "type": "long", "default": 0} for n in [
            "count_reviews", "count_five_stars", "count_four_stars", "count_three_stars",
            "count_two_stars", "count_one_star", "count_zero_star"]],
        {"name": "last_review_time", "type": {"type": "long", "logicalType": "timestamp-millis"}},
        {"name": "sum_rating", "type": "double", "default": 0.0},
    ],
})


def write_avro(df: DataFrame, path: str, avro_schema: str) -> None:
    df.write.format(AVRO_FORMAT).option("avroSchema", avro_schema).mode("errorifexists").save(path)


def read_avro(spark: SparkSession, path: str, avro_schema: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).option("avroSchema", avro_schema).load(path)


# --- Kafka ---------------------------------------------------------------------

def to_kafka(df: DataFrame, servers: str, topic: str, key: str | None = None, **options: str) -> None:
    """Publish rows as JSON values (optionally keyed) with all-replica acks and
    idempotent, compressed writes. Needs the Spark Kafka connector."""
    cols = [F.to_json(F.struct(*[c for c in df.columns])).alias("value")]
    if key is not None:
        cols.append(F.col(key).cast("string").alias("key"))
    writer = (df.select(*cols).write.format("kafka")
                .option("kafka.bootstrap.servers", servers).option("topic", topic)
                .option("kafka.acks", "all").option("kafka.enable.idempotence", "true")
                .option("kafka.compression.type", "snappy"))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()

