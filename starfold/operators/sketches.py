"""Approximate per-course aggregates: distinct reviewers and rating quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.functions.hashing import record_key

REVIEWER_RSD = 0.02
EXACT_BELOW = 100
# An estimate under this many reviewers is replaced by the exact count: far
# enough above EXACT_BELOW that a true count below it never estimates above.
EXACT_CHECK_BELOW = 400


def reviewer_key(name: str = "user_name", display: str = "user_display_name"):
    """Exact, null-safe key of a reviewer: the (name, display name) pair."""
    return record_key([(F.col(name), T.StringType()), (F.col(display), T.StringType())])


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = REVIEWER_RSD,
                              exact_below: int = EXACT_CHECK_BELOW) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per course (relative standard
    deviation ``rsd``), exact for courses whose estimate is small.

    The exact pass only touches rows of small courses and de-duplicates
    (course, reviewer) map-side, so it stays cheap next to the sketch.
    """
    keyed = reviews.select("course_id", reviewer_key().alias("reviewer"))
    est = keyed.groupBy("course_id").agg(F.approx_count_distinct("reviewer", rsd).alias("estimate"))
    small = est.where(F.col("estimate") < F.lit(exact_below)).select("course_id")
    exact = (keyed.join(small, on="course_id", how="left_semi")
                  .groupBy("course_id").agg(F.count_distinct("reviewer").alias("exact")))
    joined = est.join(exact, on="course_id", how="left")
    return joined.select("course_id",
                         F.coalesce(F.col("exact"), F.col("estimate")).cast("double").alias("reviewers_estimate"))


def approx_rating_quantiles(prepared: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile rating per course; rank error at most n / accuracy."""
    plain = prepared.where(F.col("sign") == F.lit(1))
    q = plain.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"))
    return q.select("course_id", "n", F.col("q")[0].cast("double").alias("median_rating"),
                    F.col("q")[1].cast("double").alias("p90_rating"))
