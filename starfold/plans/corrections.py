"""Jobs that correct published statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.operators import corrections
from starfold.operators.scan import materialize
from starfold.plans.common import ROUTED_SQL, reviews, stat_select_sql
from starfold.schemas import LIFETIME_TOPIC, STAT_COLUMNS, read_table
from starfold.session import work_path
from starfold.sources.serving import ServingTable


def moderation_corrections_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Take published fraud out of the lifetime statistics and put back genuine reviews that were held out.

    The reviews concerned are written to ``<root>/corrections``, and the courses they belong to are
    upserted into the lifetime serving table in ``<root>/serving``. Applying the same labels again
    changes nothing. ``root`` is a new folder by default.
    """
    root = root or work_path(spark, "moderation")
    judged = materialize(corrections.judged_reviews(reviews(spark, tables_dir), read_table(spark, tables_dir, "fraud_labels")), "judged_reviews")
    log = judged.where("correction IS NOT NULL").select("record_seq", "id", "course_id", "created", "rating", "correction")
    ServingTable(spark, f"{root}/corrections", log.schema, ["record_seq"]).replace(log)
    corrected = materialize(corrections.corrected_statistics(judged), "corrected_courses")
    table = ServingTable(spark, f"{root}/serving/{LIFETIME_TOPIC}")
    table.create_if_missing(read_table(spark, tables_dir, "serving_stats"))
    table.upsert(corrected)
    return corrected


MODERATION_CORRECTIONS_JOB_SQL = f"""WITH {ROUTED_SQL},
judged AS (SELECT r.*, CASE WHEN route = 'valid' AND is_fraud = 1 THEN 'retracted' WHEN route = 'fraud' AND is_fraud = 0 THEN 'added' END AS correction
           FROM routed r LEFT JOIN fraud_labels l ON l.review_id = r.id WHERE value IS NOT NULL AND course_id IS NOT NULL),
changes AS (SELECT course_id, count(*) FILTER (WHERE correction = 'retracted') AS retracted, count(*) FILTER (WHERE correction = 'added') AS added
            FROM judged WHERE correction IS NOT NULL GROUP BY course_id),
s AS ({stat_select_sql("(SELECT * FROM judged WHERE correction = 'added' OR (correction IS NULL AND route = 'valid'))")})
SELECT course_id, retracted, added, coalesce(course_title, '') AS course_title, average_rating,
  {', '.join(f'coalesce({c}, 0) AS {c}' for c in STAT_COLUMNS if c.startswith('count_'))},
  coalesce(last_review_time, to_timestamp(0)) AS last_review_time, coalesce(sum_rating, 0) AS sum_rating
FROM changes LEFT JOIN s USING (course_id)"""
