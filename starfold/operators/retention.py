"""The exact trailing period: admission once per review, expiry and retraction.

A review is admitted once, on its first copy that had not yet expired when
it reached the log; later copies and edits are ignored. When it ages out of
the trailing ``ttl`` it is retracted by a copy whose rating carries a minus,
so folding admissions and retractions with signed sums gives the statistic
of the reviews still inside the period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions.ratings import reversed_rating
from starfold.functions.timestamps import add_days, instant
from starfold.operators import stats

TTL_DAYS = 90
ADMIT = "admit"
RETRACT = "retract"


def review_expiry(reviews: DataFrame, as_of: str | dt.datetime, ttl_days: int = TTL_DAYS) -> DataFrame:
    """``expires_at = created + ttl`` and whether it is strictly before ``as_of``."""
    expires = add_days(F.col("created"), ttl_days)
    return (reviews.withColumn("expires_at", expires)
                   .withColumn("expired", F.coalesce(F.col("expires_at") < instant(as_of), F.lit(False))))


def dedup_recent(valid: DataFrame, ttl_days: int = TTL_DAYS) -> DataFrame:
    """Admitted reviews: per id, the copy with the least log position among
    those not yet expired on arrival (``created + ttl >= ingest_time``).

    A ``min_by`` aggregation per id, combined map-side, so an id with very
    many copies still costs one partial row per task.
    """
    candidates = valid.where(add_days(F.col("created"), ttl_days) >= F.col("ingest_time"))
    fields = ["record_seq", "course_id", "course_title", "rating", "created"]
    picked = candidates.groupBy("id").agg(
        F.min_by(F.struct(*fields), F.col("record_seq")).alias("r"))
    return picked.select("r.record_seq", "id", "r.course_id", "r.course_title", "r.rating", "r.created")


def expire_reviews(admitted: DataFrame, as_of: str | dt.datetime, ttl_days: int = TTL_DAYS) -> DataFrame:
    """A retraction for every admitted review that aged out by ``as_of``."""
    gone = admitted.where(add_days(F.col("created"), ttl_days) < instant(as_of))
    return gone.select("id", "course_id", "course_title", "created", reversed_rating("rating").alias("rating"))


def reverse_review(reviews: DataFrame) -> DataFrame:
    """A review's own retraction: a minus in front of its stored rating."""
    return reviews.withColumn("reversed_rating", reversed_rating("rating"))


def signed_event_log(admitted: DataFrame, retractions: DataFrame) -> DataFrame:
    """Admissions and retractions as one log, one row per (id, kind)."""
    cols = ["id", "kind", "course_id", "course_title", "created", "rating"]
    a = admitted.withColumn("kind", F.lit(ADMIT)).select(*cols)
    r = retractions.withColumn("kind", F.lit(RETRACT)).select(*cols)
    return a.unionByName(r)


def trailing_stats(admitted: DataFrame, as_of: str | dt.datetime, ttl_days: int = TTL_DAYS) -> DataFrame:
    """Statistic per course over admitted reviews still inside the trailing period."""
    alive = admitted.where(add_days(F.col("created"), ttl_days) >= instant(as_of))
    return stats.fold(stats.prepare(alive), order=("created", "id"))


def fold_signed_log(log: DataFrame) -> DataFrame:
    """The signed fold of an admission/retraction log (retractions subtract)."""
    return stats.fold(stats.prepare(log), order=("created", "id", "kind"))


def signed_stats(reviews: DataFrame, as_of: str | dt.datetime, ttl_days: int = TTL_DAYS) -> DataFrame:
    """Fold reviews together with a retraction of each one older than the period.

    The retraction copies are generated in the same stage (``explode``) rather
    than by a second scan and a union.
    """
    old = F.coalesce(F.col("created") < add_days(instant(as_of), -ttl_days), F.lit(False))
    built = reviews.withColumn(
        "rating",
        F.explode(F.when(old, F.array(F.col("rating"), reversed_rating("rating")))
                   .otherwise(F.array(F.col("rating")))))
    return stats.fold(stats.prepare(built))
