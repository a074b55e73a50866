"""Settings and inputs shared by the scheduled jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.operators import routing
from starfold.session import ensure_utc
from starfold.sources.review_log import read_reviews

# The reporting instant of the scheduled runs; it stands for the wall clock
# so that reruns give the same answer.
AS_OF = "2026-09-15 12:00:00"
# Lower bound of the incremental run (reviews ingested since this instant).
SINCE = "2026-09-01 00:00:00"
TTL_DAYS = 90
RECENCY_DAYS = 91
PAGE_SIZE = 50


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat reviews of the whole log."""
    ensure_utc(spark)
    return read_reviews(spark, tables_dir)


def routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat reviews with bucket and route."""
    return routing.route_by_bucket(reviews(spark, tables_dir))


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat reviews routed valid."""
    return routing.valid_reviews(reviews(spark, tables_dir))


# ---------------------------------------------------------------------------
# The results stated as DuckDB SQL over views named after the tables, so
# tests can compare the Spark jobs with a second engine.


def _enc(expr: str) -> str:
    return f"CASE WHEN ({expr}) IS NULL THEN '~' ELSE CAST(length({expr}) AS VARCHAR) || ':' || ({expr}) END"


def review_key_sql(fields: list[str]) -> str:
    """Length-prefixed key of the twelve review fields, as in the Spark bucket."""
    return " || '|' || ".join(_enc(f) for f in fields)


NESTED_FIELDS_SQL = [
    "CAST(id AS VARCHAR)", "title", "content", "rating",
    "CAST(epoch_ms(created) AS VARCHAR)", "CAST(epoch_ms(modified) AS VARCHAR)",
    '"user".title', '"user".name', '"user".display_name',
    "CAST(course.id AS VARCHAR)", "course.title", "course.url",
]

BUCKET_SQL = f"CAST(CAST(('0x' || substr(md5({review_key_sql(NESTED_FIELDS_SQL)}), 1, 8)) AS BIGINT) % 100 AS INTEGER)"

NUMBER_SQL = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"

# Every logged review, flattened, with bucket and rating parts.
ROUTED_SQL = f"""routed AS (
  SELECT record_seq, log_partition, ingest_time, id, title, content, rating, created, modified,
         "user".title AS user_title, "user".name AS user_name, "user".display_name AS user_display_name,
         course.id AS course_id, course.title AS course_title, course.url AS course_url,
         {BUCKET_SQL} AS bucket,
         CASE WHEN coalesce(bucket >= 5, false) THEN 'valid' ELSE 'fraud' END AS route,
         CASE WHEN coalesce(contains(rating, '-'), false) THEN -1 ELSE 1 END AS sign,
         replace(rating, '-', '') AS magnitude,
         CASE WHEN regexp_matches(rating, {NUMBER_SQL}) THEN CAST(rating AS DOUBLE) END AS value
  FROM review_events
), valid AS (SELECT * FROM routed WHERE route = 'valid'),
numeric_valid AS (SELECT * FROM valid WHERE value IS NOT NULL AND course_id IS NOT NULL)"""


def stat_select_sql(source: str, keys: str = "course_id",
                    order: str = "created DESC, id DESC, record_seq DESC") -> str:
    """The statistic fold over a relation with sign, magnitude, value columns."""
    def star(texts: list[str]) -> str:
        quoted = ", ".join(f"'{t}'" for t in texts)
        return f"CAST(sum(CASE WHEN magnitude IN ({quoted}) THEN sign ELSE 0 END) AS BIGINT)"
    return f"""SELECT {keys}, first(course_title ORDER BY {order}) AS course_title,
       CASE WHEN sum(sign) <> 0 THEN sum(value) / sum(sign) END AS average_rating,
       CAST(sum(sign) AS BIGINT) AS count_reviews,
       {star(['5.0'])} AS count_five_stars, {star(['4.0', '4.5'])} AS count_four_stars,
       {star(['3.0', '3.5'])} AS count_three_stars, {star(['2.0', '2.5'])} AS count_two_stars,
       {star(['1.0', '1.5'])} AS count_one_star, {star(['0.5'])} AS count_zero_star,
       greatest(max(created), to_timestamp(0)) AS last_review_time,
       CAST(sum(value) AS DOUBLE) AS sum_rating
FROM {source} GROUP BY {keys}"""
