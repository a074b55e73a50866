"""Routing jobs: hash bucket, fraud flag, predicates, samples and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators import routing
from starfold.plans.common import ROUTED_SQL, reviews, routed, valid


def record_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable bucket 0-99 of every logged review."""
    return routing.with_bucket(reviews(spark, tables_dir)).select("record_seq", "id", "bucket")


def fraud_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid or fraud flag of every logged review from its bucket."""
    df = routing.with_bucket(reviews(spark, tables_dir))
    return df.select("record_seq", "id", routing.is_valid("bucket").alias("is_valid"))


def triage_routes() -> list:
    """Routes of the content triage: five-star reviews, then reviews without text."""
    return [
        ("five_star", F.col("rating") == F.lit("5.0")),
        ("no_content", F.col("content").isNull() | (F.trim(F.col("content")) == F.lit(""))),
        ("other", F.lit(True)),
    ]


def branch_by_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First matching triage route of every logged review."""
    return routing.branch(reviews(spark, tables_dir), triage_routes()).select("record_seq", "route")


def key_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews keyed by course id text."""
    return routing.key_by_course(valid(spark, tables_dir)).select("record_seq", "course_key", "course_id")


def hash_sample_reviews(spark: SparkSession, tables_dir: str, pct: int = 10) -> DataFrame:
    """Repeatable 10% sample of the log by hash bucket."""
    return routing.hash_sample(reviews(spark, tables_dir), pct).select("record_seq", "id", "bucket")


def fraud_share_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: logged reviews, those routed fraud, and the fraud share."""
    df = routed(spark, tables_dir)
    agg = df.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("route") == F.lit(routing.FRAUD), 1).otherwise(0)).cast("long").alias("fraud_records"))
    return agg.withColumn("fraud_share", F.col("fraud_records") / F.col("records"))


RECORD_BUCKET_SQL = f"WITH {ROUTED_SQL}\nSELECT record_seq, id, bucket FROM routed"
FRAUD_FLAG_SQL = f"WITH {ROUTED_SQL}\nSELECT record_seq, id, route = 'valid' AS is_valid FROM routed"
BRANCH_BY_PREDICATE_SQL = """SELECT record_seq,
  CASE WHEN coalesce(rating = '5.0', false) THEN 'five_star'
       WHEN content IS NULL OR trim(content) = '' THEN 'no_content'
       ELSE 'other' END AS route
FROM review_events"""
KEY_BY_COURSE_SQL = f"""WITH {ROUTED_SQL}
SELECT record_seq, CAST(course_id AS VARCHAR) AS course_key, course_id FROM valid"""
HASH_SAMPLE_REVIEWS_SQL = f"WITH {ROUTED_SQL}\nSELECT record_seq, id, bucket FROM routed WHERE bucket < 10"
FRAUD_SHARE_BY_COURSE_SQL = f"""WITH {ROUTED_SQL}
SELECT course_id, count(*) AS records,
       CAST(sum(CASE WHEN route = 'fraud' THEN 1 ELSE 0 END) AS BIGINT) AS fraud_records,
       sum(CASE WHEN route = 'fraud' THEN 1 ELSE 0 END) / count(*) AS fraud_share
FROM routed GROUP BY course_id"""
