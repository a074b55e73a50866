"""Trailing-period jobs: expiry, admission, retraction and the signed fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.operators import retention
from starfold.operators.scan import materialize
from starfold.plans.common import AS_OF, ROUTED_SQL, reviews, stat_select_sql, valid
from starfold.session import work_path
from starfold.sources.serving import ServingTable


def review_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each logged review leaves the trailing 90 days and whether it has."""
    return retention.review_expiry(reviews(spark, tables_dir), AS_OF).select("record_seq", "expires_at", "expired")


def admitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.dedup_recent(valid(spark, tables_dir))


def dedup_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid review once, on its first copy not expired on arrival."""
    return admitted(spark, tables_dir).select("record_seq", "id", "course_id", "rating", "created")


def expire_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retractions of admitted reviews aged out by the reporting instant."""
    return retention.expire_reviews(admitted(spark, tables_dir), AS_OF).select("id", "course_id", "created", "rating")


def reverse_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged review's retraction rating."""
    return retention.reverse_review(reviews(spark, tables_dir)).select("record_seq", "id", "reversed_rating")


def signed_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions and retractions feeding the trailing statistic, written and read back."""
    a = admitted(spark, tables_dir)
    log = retention.signed_event_log(a, retention.expire_reviews(a, AS_OF))
    return materialize(log.select("id", "kind", "course_id", "created", "rating"), "signed_event_log")


def trailing_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact trailing-90-day statistic per course over admitted reviews, in a serving table of its own."""
    table = ServingTable(spark, work_path(spark, "trailing_stats"))
    table.create_if_missing(retention.trailing_stats(admitted(spark, tables_dir), AS_OF))
    return table.read()


def signed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews folded with retractions of those older than 90 days."""
    return retention.signed_stats(valid(spark, tables_dir), AS_OF)


_AS_OF_SQL = "TIMESTAMPTZ '2026-09-15 12:00:00+00'"

REVIEW_EXPIRY_SQL = f"""SELECT record_seq, created + INTERVAL 90 DAYS AS expires_at,
  coalesce(created + INTERVAL 90 DAYS < {_AS_OF_SQL}, false) AS expired FROM review_events"""

_ADMITTED_SQL = f"""{ROUTED_SQL},
admitted AS (
  SELECT id, arg_min(record_seq, record_seq) AS record_seq,
         arg_min(course_id, record_seq) AS course_id, arg_min(course_title, record_seq) AS course_title,
         arg_min(rating, record_seq) AS rating, arg_min(created, record_seq) AS created
  FROM valid WHERE created + INTERVAL 90 DAYS >= ingest_time GROUP BY id)"""

DEDUP_RECENT_SQL = f"WITH {_ADMITTED_SQL}\nSELECT record_seq, id, course_id, rating, created FROM admitted"

EXPIRE_REVIEWS_SQL = f"""WITH {_ADMITTED_SQL}
SELECT id, course_id, created, '-' || rating AS rating FROM admitted
WHERE created + INTERVAL 90 DAYS < {_AS_OF_SQL}"""

REVERSE_REVIEW_SQL = "SELECT record_seq, id, '-' || rating AS reversed_rating FROM review_events"

SIGNED_EVENT_LOG_SQL = f"""WITH {_ADMITTED_SQL}
SELECT id, 'admit' AS kind, course_id, created, rating FROM admitted
UNION ALL
SELECT id, 'retract' AS kind, course_id, created, '-' || rating FROM admitted
WHERE created + INTERVAL 90 DAYS < {_AS_OF_SQL}"""

TRAILING_STATS_SQL = f"""WITH {_ADMITTED_SQL}, alive AS (
  SELECT *, CASE WHEN coalesce(contains(rating, '-'), false) THEN -1 ELSE 1 END AS sign,
         replace(rating, '-', '') AS magnitude,
         CASE WHEN regexp_matches(rating, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(rating AS DOUBLE) END AS value
  FROM admitted WHERE created + INTERVAL 90 DAYS >= {_AS_OF_SQL})
{stat_select_sql('(SELECT * FROM alive WHERE value IS NOT NULL AND course_id IS NOT NULL)', order='created DESC, id DESC')}"""

SIGNED_STATS_SQL = f"""WITH {ROUTED_SQL}, built AS (
  SELECT course_id, course_title, created, id, record_seq, sign, magnitude, value FROM numeric_valid
  UNION ALL
  SELECT course_id, course_title, created, id, record_seq, -1, magnitude, -value FROM numeric_valid
  WHERE created < {_AS_OF_SQL} - INTERVAL 90 DAYS AND NOT contains(rating, '-'))
{stat_select_sql('built')}"""

