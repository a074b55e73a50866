"""Windowed statistic jobs: recency, panes, hopping, current and recent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.operators import windows
from starfold.plans.common import AS_OF, ROUTED_SQL, stat_select_sql, valid
from starfold.session import work_path
from starfold.sources.serving import ServingTable


def recency_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews written within 91 days before the reporting instant, or later."""
    return windows.recency_filter(valid(spark, tables_dir), AS_OF).select("record_seq", "id", "course_id", "created")


def hopping_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistic per course for every 91-day window hopping daily."""
    return windows.hopping_stats(valid(spark, tables_dir))


def current_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window current at the reporting instant, per course."""
    return windows.current_window(valid(spark, tables_dir), AS_OF)


def daily_rating_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pane per course and UTC day."""
    return windows.daily_panes(valid(spark, tables_dir))


def recent_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent statistic per course with a review in the current window."""
    return windows.recent_stats(valid(spark, tables_dir), AS_OF)


def recent_serving_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent serving table after an upsert of every course's statistic, quiet courses with zero counts."""
    table = ServingTable(spark, work_path(spark, "recent_serving"))
    table.create_if_missing()
    table.upsert(windows.recent_serving_refresh(valid(spark, tables_dir), AS_OF))
    return table.read()


_START, _END = windows.current_window_bounds(AS_OF)
_WINDOW_SQL = (f"created >= TIMESTAMPTZ '{_START.isoformat()}' AND created < TIMESTAMPTZ '{_END.isoformat()}'")

RECENCY_FILTER_SQL = f"""WITH {ROUTED_SQL}
SELECT record_seq, id, course_id, created FROM valid
WHERE created >= TIMESTAMPTZ '2026-09-15 12:00:00+00' - INTERVAL 91 DAYS"""

RECENT_STATS_SQL = f"""WITH {ROUTED_SQL}, w AS (SELECT * FROM numeric_valid WHERE {_WINDOW_SQL})
{stat_select_sql('w')}"""

CURRENT_WINDOW_SQL = f"""WITH {ROUTED_SQL}
SELECT course_id, TIMESTAMPTZ '{_START.isoformat()}' AS window_start, TIMESTAMPTZ '{_END.isoformat()}' AS window_end,
       CAST(sum(sign) AS BIGINT) AS count_reviews, sum(value) AS sum_rating
FROM numeric_valid WHERE {_WINDOW_SQL} GROUP BY course_id"""

DAILY_RATING_PANES_SQL = f"""WITH {ROUTED_SQL}, p AS (
  SELECT *, CAST(to_timestamp(floor(epoch(created) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM numeric_valid)
SELECT course_id, day, CAST(sum(sign) AS BIGINT) AS count_reviews, sum(value) AS sum_rating,
  CAST(sum(CASE WHEN magnitude = '5.0' THEN sign ELSE 0 END) AS BIGINT) AS count_five_stars,
  CAST(sum(CASE WHEN magnitude IN ('4.0', '4.5') THEN sign ELSE 0 END) AS BIGINT) AS count_four_stars,
  CAST(sum(CASE WHEN magnitude IN ('3.0', '3.5') THEN sign ELSE 0 END) AS BIGINT) AS count_three_stars,
  CAST(sum(CASE WHEN magnitude IN ('2.0', '2.5') THEN sign ELSE 0 END) AS BIGINT) AS count_two_stars,
  CAST(sum(CASE WHEN magnitude IN ('1.0', '1.5') THEN sign ELSE 0 END) AS BIGINT) AS count_one_star,
  CAST(sum(CASE WHEN magnitude = '0.5' THEN sign ELSE 0 END) AS BIGINT) AS count_zero_star,
  max(created) AS last_review_time
FROM p GROUP BY course_id, day"""

HOPPING_STATS_SQL = f"""WITH {ROUTED_SQL}, e AS (
  SELECT *, unnest(range(CAST(floor(epoch_ms(created) / 86400000) AS BIGINT) - 90,
                         CAST(floor(epoch_ms(created) / 86400000) AS BIGINT) + 1)) AS slot
  FROM numeric_valid)
SELECT course_id, to_timestamp(slot * 86400) AS window_start, to_timestamp((slot + 91) * 86400) AS window_end,
       CAST(sum(sign) AS BIGINT) AS count_reviews, sum(value) AS sum_rating,
       CASE WHEN sum(sign) <> 0 THEN sum(value) / sum(sign) END AS average_rating,
       CAST(sum(CASE WHEN magnitude = '5.0' THEN sign ELSE 0 END) AS BIGINT) AS count_five_stars,
       greatest(max(created), to_timestamp(0)) AS last_review_time
FROM e GROUP BY course_id, slot"""

RECENT_SERVING_REFRESH_SQL = f"""WITH {ROUTED_SQL}, w AS (SELECT * FROM numeric_valid WHERE {_WINDOW_SQL}),
s AS ({stat_select_sql('w')}),
t AS (SELECT course_id, first(course_title ORDER BY created DESC, id DESC, record_seq DESC) AS course_title
      FROM numeric_valid GROUP BY course_id)
SELECT t.course_id, coalesce(s.course_title, t.course_title) AS course_title, s.average_rating,
  coalesce(s.count_reviews, 0) AS count_reviews, coalesce(s.count_five_stars, 0) AS count_five_stars,
  coalesce(s.count_four_stars, 0) AS count_four_stars, coalesce(s.count_three_stars, 0) AS count_three_stars,
  coalesce(s.count_two_stars, 0) AS count_two_stars, coalesce(s.count_one_star, 0) AS count_one_star,
  coalesce(s.count_zero_star, 0) AS count_zero_star,
  coalesce(s.last_review_time, to_timestamp(0)) AS last_review_time, coalesce(s.sum_rating, 0.0) AS sum_rating
FROM t LEFT JOIN s ON s.course_id = t.course_id"""
