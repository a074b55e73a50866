"""Jobs over repeated reviews: duplicate report, latest versions, deduplicated statistic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.operators import stats, versions
from starfold.plans.common import ROUTED_SQL, reviews, stat_select_sql


def duplicate_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews logged more than once, with copy and version counts."""
    return versions.duplicate_review_report(reviews(spark, tables_dir))


def latest_review_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-edited version of every review."""
    columns = ["id", "record_seq", "rating", "modified", "course_id"]
    return versions.latest_review_version(reviews(spark, tables_dir).select(*columns)).select(*columns)


def lifetime_stats_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime statistic counting each review once, in its latest version, when valid."""
    latest = versions.latest_review_version(versions.counted_versions(reviews(spark, tables_dir)))
    return stats.lifetime_stats(latest.where("counts"))


DUPLICATE_REVIEW_REPORT_SQL = """SELECT id, count(*) AS copies,
  count(DISTINCT struct_pack(title := title, content := content, rating := rating, created := created, modified := modified)) AS versions,
  min(record_seq) AS first_seq, max(record_seq) AS last_seq
FROM review_events GROUP BY id HAVING count(*) >= 2"""

LATEST_REVIEW_VERSION_SQL = """SELECT id, arg_max(record_seq, (modified, record_seq)) AS record_seq,
  arg_max(rating, (modified, record_seq)) AS rating, max(modified) AS modified,
  arg_max(course.id, (modified, record_seq)) AS course_id
FROM review_events GROUP BY id"""

LIFETIME_STATS_DEDUPLICATED_SQL = f"""WITH latest AS (
  SELECT * FROM review_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified DESC, record_seq DESC) = 1),
{ROUTED_SQL.replace('FROM review_events', 'FROM latest')}
{stat_select_sql('numeric_valid')}"""

