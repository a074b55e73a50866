"""Repeated reviews in the at-least-once log: redeliveries and edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions.ratings import reversed_rating
from starfold.operators import routing, stats
from starfold.operators.scan import Running, prefix_scan
from starfold.schemas import REVIEW_FIELDS

VERSION_FIELDS = ["title", "content", "rating", "created", "modified"]


def duplicate_review_report(reviews: DataFrame) -> DataFrame:
    """Ids logged more than once: copies, distinct versions, first and last position.

    Versions compare the editable fields exactly; nulls equal each other.
    """
    agg = reviews.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*VERSION_FIELDS)).alias("versions"),
        F.min("record_seq").alias("first_seq"),
        F.max("record_seq").alias("last_seq"),
    )
    return agg.where(F.col("copies") >= 2)


def latest_review_version(reviews: DataFrame) -> DataFrame:
    """The current version of every review: greatest modified, then greatest position."""
    cols = ["record_seq", "log_partition", "ingest_time", *[c for c in REVIEW_FIELDS if c != "id"], "counts"]
    cols = [c for c in cols if c in reviews.columns]
    picked = reviews.groupBy("id").agg(
        F.max_by(F.struct(*cols), F.struct("modified", "record_seq")).alias("r"))
    return picked.select("id", *[F.col(f"r.{c}").alias(c) for c in cols])


def counted_versions(reviews: DataFrame, fraud_pct: int = routing.FRAUD_PCT) -> DataFrame:
    """Every copy of a review in the columns that the statistic needs, with whether it counts: valid and with a numeric rating."""
    rated = stats.with_rating_parts(routing.route_by_bucket(reviews, fraud_pct))
    counts = (F.col("route") == routing.VALID) & F.col("value").isNotNull() & F.col("course_id").isNotNull()
    return rated.select("record_seq", "id", "modified", "course_id", "course_title", "created", "rating", counts.alias("counts"))


def version_changes(copies: DataFrame, current: DataFrame) -> DataFrame:
    """Copies that become their review's current version, the one edited last, each with the version ``before``.

    ``current`` holds the current version of earlier copies; both are in the form of ``counted_versions``.
    """
    known = current.join(copies.select("id"), "id", "left_semi").withColumn("is_new", F.lit(False))
    rows = copies.withColumn("is_new", F.lit(True)).unionByName(known)
    version = F.struct("modified", "record_seq", "course_id", "rating", "counts")
    seen = prefix_scan(rows, ["id"], ["record_seq"], [Running("before", version, "max", include_current=False)])
    newer = F.col("before").isNull() | (F.struct("modified", "record_seq") > F.struct("before.modified", "before.record_seq"))
    return seen.where(F.col("is_new") & newer).drop("is_new")


def signed_corrections(changes: DataFrame) -> DataFrame:
    """What each change of version takes from the statistic and adds to it: ``retract`` and ``add`` rows."""
    before = F.coalesce(F.col("before.counts"), F.lit(False))
    same = before & F.col("counts") & F.col("course_id").eqNullSafe(F.col("before.course_id")) & F.col("rating").eqNullSafe(F.col("before.rating"))
    retract = F.struct(F.lit("retract").alias("kind"), F.col("before.course_id").alias("course_id"), reversed_rating("before.rating").alias("rating"))
    add = F.struct(F.lit("add").alias("kind"), "course_id", "rating")
    rows = changes.where(~same).select("record_seq", "id", F.explode(F.array(F.when(before, retract), F.when(F.col("counts"), add))).alias("c"))
    return rows.where("c IS NOT NULL").select("record_seq", "c.kind", "id", "c.course_id", "c.rating")
