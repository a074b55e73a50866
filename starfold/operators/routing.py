"""Routing reviews: hash bucket, fraud flag, ordered predicates, re-keying.

All routing is a per-row column expression, so a split runs inside one
stage with no shuffle and no state; the outputs are disjoint and complete
because every row takes exactly one ``route`` value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.functions.hashing import record_bucket
from starfold.schemas import FLAT_REVIEW, REVIEW_FIELDS

VALID = "valid"
FRAUD = "fraud"
FRAUD_PCT = 5


def review_bucket(df: DataFrame) -> Column:
    """Bucket 0-99 of each flat review from all twelve review fields."""
    return record_bucket([(F.col(n), FLAT_REVIEW[n].dataType) for n in REVIEW_FIELDS])


# The same twelve fields inside the nested log record.
NESTED_FIELDS = ["id", "title", "content", "rating", "created", "modified", "user.title", "user.name",
                 "user.display_name", "course.id", "course.title", "course.url"]


def nested_review_bucket() -> Column:
    """Bucket of each nested log record; equal to ``review_bucket`` of its flat form."""
    types = [FLAT_REVIEW[n].dataType for n in REVIEW_FIELDS]
    return record_bucket([(F.col(n), t) for n, t in zip(NESTED_FIELDS, types)])


def with_bucket(reviews: DataFrame, name: str = "bucket") -> DataFrame:
    return reviews.withColumn(name, review_bucket(reviews))


def is_valid(bucket: str | Column = "bucket", fraud_pct: int = FRAUD_PCT) -> Column:
    """Valid when the bucket is at least ``fraud_pct``; no bucket means not valid."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return F.coalesce(b >= F.lit(fraud_pct), F.lit(False))


def route_expr(routes: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first route whose condition holds; the last route always matches.

    A null condition counts as false.
    """
    if not routes:
        raise ValueError("at least one route is required")
    *checked, (last_name, _) = routes
    expr = None
    for name, cond in checked:
        hit = F.coalesce(cond, F.lit(False))
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return F.lit(last_name) if expr is None else expr.otherwise(F.lit(last_name))


def branch(df: DataFrame, routes: Sequence[tuple[str, Column]], name: str = "route") -> DataFrame:
    """Tag each row with its route (see ``route_expr``)."""
    return df.withColumn(name, route_expr(routes))


def fraud_routes(fraud_pct: int = FRAUD_PCT, bucket: str = "bucket") -> list[tuple[str, Column]]:
    """The hash split: valid when the bucket passes, fraud otherwise."""
    return [(VALID, is_valid(bucket, fraud_pct)), (FRAUD, F.lit(True))]


def route_by_bucket(reviews: DataFrame, fraud_pct: int = FRAUD_PCT) -> DataFrame:
    """Add ``bucket`` and ``route`` ("valid" / "fraud") to flat reviews."""
    return branch(with_bucket(reviews), fraud_routes(fraud_pct))


def route_by_score(scored: DataFrame, threshold: float, score: str = "fraud_score") -> DataFrame:
    """Route by a model score: fraud at or above ``threshold``; a missing score is fraud."""
    return branch(scored, [(VALID, F.col(score) < F.lit(threshold)), (FRAUD, F.lit(True))])


def valid_reviews(reviews: DataFrame, fraud_pct: int = FRAUD_PCT) -> DataFrame:
    return with_bucket(reviews).where(is_valid("bucket", fraud_pct))


def key_by_course(df: DataFrame) -> DataFrame:
    """Course id as decimal text, the key used to partition by course."""
    return df.withColumn("course_key", F.col("course_id").cast("string"))


def hash_sample(reviews: DataFrame, pct: int) -> DataFrame:
    """Repeatable sample: rows whose bucket is below ``pct``; nested as pct grows."""
    return with_bucket(reviews).where(F.col("bucket") < F.lit(pct))
