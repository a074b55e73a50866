"""Corrections of published statistics once moderators have judged reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.operators import routing, stats
from starfold.schemas import STAT_COLUMNS

RETRACTED = "retracted"
ADDED = "added"


def judged_reviews(reviews: DataFrame, labels: DataFrame, fraud_pct: int = routing.FRAUD_PCT) -> DataFrame:
    """Every review that is or should be counted, in the columns the statistic needs, with its ``correction``.

    A published review that is labelled fraud is ``retracted``, and one held out as fraud that is
    labelled genuine is ``added``; the correction of all other published reviews is null.
    """
    routed = routing.route_by_bucket(reviews, fraud_pct).select("record_seq", "id", "course_id", "course_title", "created", "rating", "route")
    joined = stats.prepare(routed).join(labels.select(F.col("review_id").alias("id"), "is_fraud"), "id", "left")
    published = F.col("route") == routing.VALID
    change = F.when(published & (F.col("is_fraud") == 1), RETRACTED).when(~published & (F.col("is_fraud") == 0), ADDED)
    return joined.withColumn("correction", change).where(published | F.col("correction").isNotNull()).drop("is_fraud", "route")


def corrected_statistics(judged: DataFrame) -> DataFrame:
    """The statistic of each course with a correction, from its reviews, with the number of corrections.

    The latest time and the title cannot be taken back from a statistic, so affected courses are folded
    again; the others are not read further. ``judged`` is stored, as it is read several times.
    """
    changes = judged.where("correction IS NOT NULL").groupBy("course_id").agg(
        *[F.count_if(F.col("correction") == c).alias(c) for c in (RETRACTED, ADDED)])
    left = judged.join(changes.select("course_id"), "course_id", "left_semi").where(F.coalesce(F.col("correction"), F.lit("")) != RETRACTED)
    folded = stats.fold(left).join(changes, "course_id")
    empty = changes.join(left.select("course_id"), "course_id", "left_anti")
    zero = stats.zero_statistic(empty.withColumn("course_title", F.lit(""))).join(changes, "course_id")
    return folded.unionByName(zero).select("course_id", RETRACTED, ADDED, *STAT_COLUMNS[1:])
