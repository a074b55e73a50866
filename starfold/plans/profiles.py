"""Profile jobs: title history, coverage, lag, drift and the incremental merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.functions.timestamps import instant
from starfold.operators import profiles, stats
from starfold.operators.scan import materialize
from starfold.plans.common import ROUTED_SQL, SINCE, reviews, routed, stat_select_sql, valid
from starfold.schemas import PARTIAL_STATISTIC, read_table
from starfold.session import work_path
from starfold.sources.serving import ServingTable


def course_title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title each course carried in the log, with first and last sight."""
    return profiles.course_title_history(reviews(spark, tables_dir))


def review_coverage_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog counts against distinct logged and valid reviews."""
    return profiles.review_coverage(read_table(spark, tables_dir, "courses"), routed(spark, tables_dir))


def review_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late reviews reach the log, per course."""
    return profiles.review_lag_profile(reviews(spark, tables_dir))


def serving_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses whose stored lifetime statistic differs from a recomputation."""
    stored = read_table(spark, tables_dir, "serving_stats")
    return profiles.serving_drift(stored, stats.lifetime_stats(valid(spark, tables_dir)))


def incremental_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge reviews ingested since the last run into the stored statistics.

    The merged state is stored in a form that the next run merges with its own
    reviews, however they are split over runs.
    """
    prior = stats.as_partial(read_table(spark, tables_dir, "serving_stats"))
    delta = stats.partial_statistics(valid(spark, tables_dir).where(F.col("ingest_time") >= instant(SINCE)))
    state = ServingTable(spark, work_path(spark, "incremental_stats"), PARTIAL_STATISTIC)
    state.create_if_missing(stats.merge_partials(prior, delta))
    return stats.finish(state.read())


def rating_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each course's rating changed most over its life, and from what average to what."""
    return profiles.rating_turning_points(valid(spark, tables_dir))


def copied_review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of reviews with the same text on one course; those without a label are written as a list for moderators."""
    labels = read_table(spark, tables_dir, "fraud_labels").select(F.col("review_id").alias("id"), "is_fraud")
    copies = materialize(profiles.copied_bursts(reviews(spark, tables_dir)), "copied_reviews")
    judged = materialize(copies.groupBy("burst", "course_id", "id").agg(F.min("created").alias("first"), F.max("created").alias("last"))
                         .join(labels.withColumn("labelled", F.lit(True)), "id", "left"), "judged_copies")
    judged.where("labelled IS NULL").select("burst", "course_id", "id").write.parquet(work_path(spark, "reviews_to_judge"))
    return judged.groupBy(F.col("burst").alias("first_seq"), "course_id").agg(
        F.count("*").alias("reviews"), F.min("first").alias("first_created"), F.max("last").alias("last_created"),
        F.count_if(F.col("is_fraud") == 1).alias("labelled_fraud"), F.count_if(F.col("labelled").isNull()).alias("unlabelled"))


COURSE_TITLE_HISTORY_SQL = """SELECT course.id AS course_id, course.title AS course_title,
  min(created) AS first_created, max(created) AS last_created, count(*) AS records
FROM review_events GROUP BY course.id, course.title"""

REVIEW_COVERAGE_BY_COURSE_SQL = f"""WITH {ROUTED_SQL},
c AS (SELECT course_id, count(DISTINCT id) AS logged, count(DISTINCT CASE WHEN route = 'valid' THEN id END) AS valid_ids
      FROM routed GROUP BY course_id)
SELECT k.course_id, k.reported_count, coalesce(c.logged, 0) AS logged_reviews,
  coalesce(c.valid_ids, 0) AS valid_reviews, k.reported_count - coalesce(c.logged, 0) AS gap
FROM courses k LEFT JOIN c ON c.course_id = k.course_id"""

REVIEW_LAG_PROFILE_SQL = """WITH l AS (
  SELECT course.id AS course_id,
    CAST(floor((epoch_us(ingest_time) - epoch_us(created)) / 1000000) AS BIGINT) AS lag
  FROM review_events WHERE created <= ingest_time)
SELECT course_id, count(*) AS records, max(lag) AS max_lag_seconds,
  CAST(sum(CASE WHEN lag > 86400 THEN 1 ELSE 0 END) AS BIGINT) AS late_records,
  CAST(sum(CASE WHEN lag > 30 * 86400 THEN 1 ELSE 0 END) AS BIGINT) AS backfill_records
FROM l GROUP BY course_id"""

SERVING_DRIFT_SQL = f"""WITH {ROUTED_SQL}, f AS ({stat_select_sql('numeric_valid')})
SELECT coalesce(s.course_id, f.course_id) AS course_id, s.course_id IS NOT NULL AS in_serving,
  f.course_id IS NOT NULL AS in_fresh,
  CAST(coalesce(f.count_reviews, 0) - coalesce(s.count_reviews, 0) AS BIGINT) AS count_diff,
  coalesce(f.sum_rating, 0.0) - coalesce(s.sum_rating, 0.0) AS sum_diff
FROM serving_stats s FULL OUTER JOIN f ON s.course_id = f.course_id
WHERE NOT (s.course_id IS NOT NULL AND f.course_id IS NOT NULL
           AND s.count_reviews = f.count_reviews AND s.sum_rating = f.sum_rating)"""

INCREMENTAL_STATS_SQL = f"""WITH {ROUTED_SQL},
d AS ({stat_select_sql("(SELECT * FROM numeric_valid WHERE ingest_time >= TIMESTAMPTZ '2026-09-01 00:00:00+00')")}),
m AS (
  SELECT coalesce(p.course_id, d.course_id) AS course_id,
    CASE WHEN d.course_id IS NOT NULL THEN d.course_title ELSE p.course_title END AS course_title,
    coalesce(p.count_reviews, 0) + coalesce(d.count_reviews, 0) AS count_reviews,
    coalesce(p.count_five_stars, 0) + coalesce(d.count_five_stars, 0) AS count_five_stars,
    coalesce(p.count_four_stars, 0) + coalesce(d.count_four_stars, 0) AS count_four_stars,
    coalesce(p.count_three_stars, 0) + coalesce(d.count_three_stars, 0) AS count_three_stars,
    coalesce(p.count_two_stars, 0) + coalesce(d.count_two_stars, 0) AS count_two_stars,
    coalesce(p.count_one_star, 0) + coalesce(d.count_one_star, 0) AS count_one_star,
    coalesce(p.count_zero_star, 0) + coalesce(d.count_zero_star, 0) AS count_zero_star,
    greatest(coalesce(greatest(p.last_review_time, d.last_review_time), p.last_review_time, d.last_review_time),
             to_timestamp(0)) AS last_review_time,
    CAST(coalesce(p.sum_rating, 0) + coalesce(d.sum_rating, 0) AS DOUBLE) AS sum_rating
  FROM serving_stats p FULL OUTER JOIN d ON p.course_id = d.course_id)
SELECT course_id, course_title, CASE WHEN count_reviews <> 0 THEN sum_rating / count_reviews END AS average_rating,
  CAST(count_reviews AS BIGINT) AS count_reviews, CAST(count_five_stars AS BIGINT) AS count_five_stars,
  CAST(count_four_stars AS BIGINT) AS count_four_stars, CAST(count_three_stars AS BIGINT) AS count_three_stars,
  CAST(count_two_stars AS BIGINT) AS count_two_stars, CAST(count_one_star AS BIGINT) AS count_one_star,
  CAST(count_zero_star AS BIGINT) AS count_zero_star, last_review_time, sum_rating
FROM m"""

RATING_TURNING_POINTS_SQL = f"""WITH {ROUTED_SQL},
r AS (SELECT course_id, created, value, row_number() OVER w AS k, sum(value) OVER w AS so_far, lead(created) OVER w AS changed_at FROM numeric_valid
      WINDOW w AS (PARTITION BY course_id ORDER BY created, id, record_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
t AS (SELECT course_id, count(*) AS n, sum(value) AS total, stddev_pop(value) AS spread FROM numeric_valid GROUP BY course_id),
g AS (SELECT *, abs(n * so_far - k * total) AS gap FROM r JOIN t USING (course_id) WHERE k < n)
SELECT course_id, changed_at, k AS reviews_before, n - k AS reviews_after, so_far / k AS average_before, (total - so_far) / (n - k) AS average_after,
  gap / (n * sqrt(n) * spread) AS strength
FROM g WHERE gap > 0 QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY gap DESC, k) = 1"""

COPIED_REVIEW_BURSTS_SQL = """WITH t AS (
  SELECT record_seq, id, course.id AS course_id, created, regexp_replace(lower(content), '[ \t\n\r]', '', 'g') AS text FROM review_events),
b AS (SELECT *, coalesce(created > lag(created) OVER w + INTERVAL 24 HOURS, true) AS opens FROM t WHERE text <> ''
      WINDOW w AS (PARTITION BY course_id, text ORDER BY created, record_seq)),
s AS (SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY course_id, text ORDER BY created, record_seq ROWS UNBOUNDED PRECEDING) AS run FROM b)
SELECT min(record_seq) AS first_seq, course_id, count(DISTINCT id) AS reviews, min(created) AS first_created, max(created) AS last_created,
  count(DISTINCT CASE WHEN is_fraud = 1 THEN id END) AS labelled_fraud, count(DISTINCT CASE WHEN review_id IS NULL THEN id END) AS unlabelled
FROM s LEFT JOIN fraud_labels ON review_id = id GROUP BY course_id, text, run HAVING count(DISTINCT id) > 1"""
