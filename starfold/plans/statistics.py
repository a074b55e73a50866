"""Statistic jobs over the review log: lifetime statistic and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators import stats
from starfold.operators.scan import materialize
from starfold.plans.common import ROUTED_SQL, reviews, stat_select_sql, valid
from starfold.session import work_path
from starfold.sources.sinks import write_quarantine


def lifetime_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime statistic per course over valid reviews with a numeric rating; the others go to a quarantine table."""
    rated = _rated(spark, tables_dir)
    write_quarantine(stats.non_numeric(rated), work_path(spark, "rating_quarantine"))
    return stats.fold(stats.numeric_only(rated))


def _rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the statistic needs of each valid review, stored, so that the log is read once."""
    narrow = valid(spark, tables_dir).select("record_seq", "id", "course_id", "course_title", "created", "rating")
    return materialize(stats.with_rating_parts(narrow), "rated_reviews")


def star_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six star counts per course by exact rating text."""
    return stats.star_histogram(valid(spark, tables_dir))


def rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed count, sum and unrounded mean per course."""
    return stats.rating_summary(valid(spark, tables_dir))


def last_review_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid review time per course, never before the epoch."""
    return stats.last_review_time(valid(spark, tables_dir))


def latest_course_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title carried by each course's latest valid review."""
    return stats.latest_course_title(valid(spark, tables_dir))


def rating_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews the statistic leaves out, with the reason, written and read back."""
    bad = stats.non_numeric(stats.with_rating_parts(valid(spark, tables_dir)))
    return write_quarantine(bad.select("record_seq", "id", "course_id", "rating", "reason"), work_path(spark, "rating_quarantine"))


def rating_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign, unsigned text and numeric value of every logged rating."""
    df = stats.with_rating_parts(reviews(spark, tables_dir))
    return df.select("record_seq", "rating", F.col("sign").cast("int").alias("sign"), "magnitude", "value")


LIFETIME_STATS_SQL = f"WITH {ROUTED_SQL}\n{stat_select_sql('numeric_valid')}"
STAR_HISTOGRAM_SQL = f"""WITH {ROUTED_SQL}, s AS ({stat_select_sql('numeric_valid')})
SELECT course_id, count_five_stars, count_four_stars, count_three_stars, count_two_stars,
       count_one_star, count_zero_star FROM s"""
RATING_SUMMARY_SQL = f"""WITH {ROUTED_SQL}, s AS ({stat_select_sql('numeric_valid')})
SELECT course_id, count_reviews, sum_rating, average_rating FROM s"""
LAST_REVIEW_TIME_SQL = f"""WITH {ROUTED_SQL}
SELECT course_id, greatest(max(created), to_timestamp(0)) AS last_review_time
FROM numeric_valid GROUP BY course_id"""
LATEST_COURSE_TITLE_SQL = f"""WITH {ROUTED_SQL}
SELECT course_id, first(course_title ORDER BY created DESC, id DESC, record_seq DESC) AS course_title
FROM numeric_valid GROUP BY course_id"""
RATING_PARTS_SQL = f"""WITH {ROUTED_SQL}
SELECT record_seq, rating, CAST(sign AS INTEGER) AS sign, magnitude, value FROM routed"""
RATING_QUARANTINE_SQL = f"""WITH {ROUTED_SQL}
SELECT record_seq, id, course_id, rating,
  CASE WHEN course_id IS NULL THEN 'missing_course' ELSE 'non_numeric_rating' END AS reason
FROM valid WHERE value IS NULL OR course_id IS NULL"""
