"""Jobs over the statistic changelog: compaction, validation, redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators import changelog
from starfold.operators.scan import materialize
from starfold.schemas import LIFETIME_TOPIC, RECENT_TOPIC, STAT_COLUMNS, read_table
from starfold.session import ensure_utc, work_path
from starfold.sources.sinks import write_quarantine


def read_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "stat_changelog")


def changelog_latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest record per topic and key."""
    return changelog.latest_per_key(read_changelog(spark, tables_dir)).select(
        "topic", "record_key", "record_seq", "emitted_at", "course_id", "count_reviews", "sum_rating",
        "average_rating")


def changelog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistic records flagged before the upsert, with the first failing reason, in a quarantine table."""
    stored = write_quarantine(changelog.validate(read_changelog(spark, tables_dir)), work_path(spark, "changelog_quarantine"))
    return stored.select("record_seq", "topic", "course_id", "reason")


def changelog_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, records delivered more than once in a row."""
    return changelog.redeliveries(read_changelog(spark, tables_dir))


def serving_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of every course's row in both serving tables, written as a table and read back."""
    log = read_changelog(spark, tables_dir).where(F.col("topic").isin(LIFETIME_TOPIC, RECENT_TOPIC)).withColumnRenamed("topic", "stat_table")
    starting = read_table(spark, tables_dir, "serving_stats").withColumn("stat_table", F.lit(LIFETIME_TOPIC))
    return materialize(changelog.serving_history(log, starting), "serving_history")


CHANGELOG_LATEST_PER_KEY_SQL = """SELECT topic, record_key, record_seq, emitted_at, course_id, count_reviews,
  sum_rating, average_rating FROM stat_changelog
QUALIFY row_number() OVER (PARTITION BY topic, record_key ORDER BY record_seq DESC) = 1"""

CHANGELOG_VALIDATION_SQL = """SELECT record_seq, topic, course_id, reason FROM (
  SELECT record_seq, topic, course_id, CASE
    WHEN record_key IS DISTINCT FROM CAST(course_id AS VARCHAR) THEN 'key_mismatch'
    WHEN coalesce(regexp_replace(course_title, '^\\s+|\\s+$', '', 'g'), '') = '' THEN 'empty_title'
    WHEN isnan(average_rating) OR isinf(average_rating) THEN 'non_finite_average'
    WHEN count_reviews < 0 OR count_five_stars < 0 OR count_four_stars < 0 OR count_three_stars < 0
         OR count_two_stars < 0 OR count_one_star < 0 OR count_zero_star < 0 THEN 'negative_count'
    WHEN count_five_stars + count_four_stars + count_three_stars + count_two_stars + count_one_star
         + count_zero_star > count_reviews THEN 'star_overflow'
  END AS reason FROM stat_changelog) WHERE reason IS NOT NULL"""

CHANGELOG_REDELIVERIES_SQL = """WITH s AS (
  SELECT topic, record_key,
    (log_partition, emitted_at, course_id, course_title, average_rating, count_reviews, count_five_stars,
     count_four_stars, count_three_stars, count_two_stars, count_one_star, count_zero_star, last_review_time,
     sum_rating) AS body,
    lag((log_partition, emitted_at, course_id, course_title, average_rating, count_reviews, count_five_stars,
     count_four_stars, count_three_stars, count_two_stars, count_one_star, count_zero_star, last_review_time,
     sum_rating)) OVER (PARTITION BY topic, record_key ORDER BY record_seq) AS prev
  FROM stat_changelog)
SELECT topic, record_key, count(*) AS records,
  CAST(sum(CASE WHEN prev IS NOT DISTINCT FROM body THEN 1 ELSE 0 END) AS BIGINT) AS redeliveries
FROM s GROUP BY topic, record_key HAVING sum(CASE WHEN prev IS NOT DISTINCT FROM body THEN 1 ELSE 0 END) > 0"""

_ROW_SQL = ", ".join(STAT_COLUMNS[1:])
SERVING_TABLE_HISTORY_SQL = f"""WITH r AS (
  SELECT topic AS stat_table, course_id, record_seq, emitted_at, {_ROW_SQL} FROM stat_changelog WHERE topic IN ('long-term-stats', 'recent-stats')
  UNION ALL SELECT 'long-term-stats', course_id, NULL, NULL, {_ROW_SQL} FROM serving_stats),
p AS (SELECT *, row({_ROW_SQL}) AS body, lag(row({_ROW_SQL})) OVER w AS before, row_number() OVER w AS n FROM r
      WINDOW w AS (PARTITION BY stat_table, course_id ORDER BY record_seq NULLS FIRST))
SELECT stat_table, course_id, row_number() OVER w AS version, record_seq, emitted_at AS valid_from, lead(emitted_at) OVER w AS valid_to, {_ROW_SQL}
FROM p WHERE n = 1 OR body IS DISTINCT FROM before
WINDOW w AS (PARTITION BY stat_table, course_id ORDER BY record_seq NULLS FIRST)"""
