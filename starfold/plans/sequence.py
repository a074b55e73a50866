"""Jobs that follow log or event order: event time, late data, running statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.operators import sequence
from starfold.operators.scan import materialize
from starfold.plans.common import AS_OF, ROUTED_SQL, reviews, valid
from starfold.session import work_path
from starfold.sources.sinks import write_quarantine


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every log record, carrying the previous valid time per partition."""
    return sequence.event_time(reviews(spark, tables_dir), AS_OF).select("record_seq", "log_partition", "event_time")


def late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews that streaming hopping windows would miss; those with a bad clock go to a quarantine table first."""
    rows = materialize(valid(spark, tables_dir).select("record_seq", "log_partition", "id", "course_id", "created", "ingest_time"), "windowed_reviews")
    write_quarantine(rows.where(sequence.bad_clock()), work_path(spark, "bad_clocks"))
    return sequence.late_data(rows).select("record_seq", "stream_time", "dropped")


def bad_clock_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews dated more than a day after they reached the log, written and read back."""
    bad = valid(spark, tables_dir).where(sequence.bad_clock())
    return write_quarantine(bad.select("record_seq", "id", "course_id", "created", "ingest_time"), work_path(spark, "bad_clocks"))


def running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successive statistic versions per course in event order."""
    return sequence.running_stats(valid(spark, tables_dir)).select(
        "record_seq", "course_id", "count_reviews", "sum_rating", "average_rating", "last_review_time")


def stats_changelog_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lifetime statistic changelog keyed by course id text, written and read back."""
    return materialize(sequence.changelog_versions(valid(spark, tables_dir)), "lifetime_changelog")


EVENT_TIME_SQL = """SELECT record_seq, log_partition,
  coalesce(last(CASE WHEN created >= to_timestamp(0) THEN created END IGNORE NULLS)
             OVER (PARTITION BY log_partition ORDER BY record_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           TIMESTAMPTZ '2026-09-15 12:00:00+00') AS event_time
FROM review_events"""

LATE_DATA_SQL = f"""WITH {ROUTED_SQL}, v AS (
  SELECT *, coalesce(created > ingest_time + INTERVAL 1 DAY, false) AS bad_clock FROM valid),
s AS (SELECT *, max(CASE WHEN NOT bad_clock THEN created END)
        OVER (PARTITION BY log_partition ORDER BY record_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
      FROM v)
SELECT record_seq, stream_time,
  bad_clock OR coalesce(stream_time >= to_timestamp(floor(epoch(created) / 86400) * 86400) + INTERVAL 91 DAYS, false) AS dropped
FROM s"""

_RUNNING_SQL = f"""{ROUTED_SQL}, r AS (
  SELECT *,
    count(*) OVER w AS version,
    sum(sign) OVER w AS cnt, sum(value) OVER w AS total, max(created) OVER w AS mx,
    sum(CASE WHEN magnitude = '5.0' THEN sign ELSE 0 END) OVER w AS s5,
    sum(CASE WHEN magnitude IN ('4.0', '4.5') THEN sign ELSE 0 END) OVER w AS s4,
    sum(CASE WHEN magnitude IN ('3.0', '3.5') THEN sign ELSE 0 END) OVER w AS s3,
    sum(CASE WHEN magnitude IN ('2.0', '2.5') THEN sign ELSE 0 END) OVER w AS s2,
    sum(CASE WHEN magnitude IN ('1.0', '1.5') THEN sign ELSE 0 END) OVER w AS s1,
    sum(CASE WHEN magnitude = '0.5' THEN sign ELSE 0 END) OVER w AS s0
  FROM numeric_valid
  WINDOW w AS (PARTITION BY course_id ORDER BY created, id, record_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

RUNNING_STATS_SQL = f"""WITH {_RUNNING_SQL}
SELECT record_seq, course_id, CAST(cnt AS BIGINT) AS count_reviews, total AS sum_rating,
  CASE WHEN cnt <> 0 THEN total / cnt END AS average_rating, greatest(mx, to_timestamp(0)) AS last_review_time
FROM r"""

STATS_CHANGELOG_PUBLISH_SQL = f"""WITH {_RUNNING_SQL}
SELECT CAST(course_id AS VARCHAR) AS record_key, CAST(version AS BIGINT) AS version, course_id, course_title,
  CASE WHEN cnt <> 0 THEN total / cnt END AS average_rating, CAST(cnt AS BIGINT) AS count_reviews,
  CAST(s5 AS BIGINT) AS count_five_stars, CAST(s4 AS BIGINT) AS count_four_stars,
  CAST(s3 AS BIGINT) AS count_three_stars, CAST(s2 AS BIGINT) AS count_two_stars,
  CAST(s1 AS BIGINT) AS count_one_star, CAST(s0 AS BIGINT) AS count_zero_star,
  greatest(mx, to_timestamp(0)) AS last_review_time, total AS sum_rating
FROM r"""

BAD_CLOCK_QUARANTINE_SQL = f"""WITH {ROUTED_SQL}
SELECT record_seq, id, course_id, created, ingest_time FROM valid
WHERE coalesce(created > ingest_time + INTERVAL 1 DAY, false)"""
