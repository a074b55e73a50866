"""Operational profiles of the log: titles, coverage, lateness and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.operators import routing, stats
from starfold.operators.scan import Running, materialize, prefix_scan

DAY_SECONDS = 86_400


def course_title_history(reviews: DataFrame) -> DataFrame:
    """Each exact title a course carried, first and last seen, and how often."""
    return reviews.groupBy("course_id", "course_title").agg(
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
        F.count(F.lit(1)).alias("records"))


def review_coverage(courses: DataFrame, routed: DataFrame) -> DataFrame:
    """Catalog courses against distinct logged and valid review ids."""
    per_review = (routed.groupBy("course_id", "id")
                        .agg(F.max((F.col("route") == F.lit(routing.VALID)).cast("int")).alias("any_valid")))
    counts = per_review.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("logged_reviews"),
        F.sum("any_valid").cast("long").alias("valid_reviews"))
    joined = courses.select("course_id", "reported_count").join(counts, on="course_id", how="left")
    return joined.select(
        "course_id", "reported_count",
        F.coalesce(F.col("logged_reviews"), F.lit(0)).cast("long").alias("logged_reviews"),
        F.coalesce(F.col("valid_reviews"), F.lit(0)).cast("long").alias("valid_reviews"),
        (F.col("reported_count") - F.coalesce(F.col("logged_reviews"), F.lit(0))).cast("long").alias("gap"))


def review_lag_profile(reviews: DataFrame, late_days: int = 1, backfill_days: int = 30) -> DataFrame:
    """Per course: how late reviews reach the log, in whole seconds."""
    on_time = reviews.where(F.col("created") <= F.col("ingest_time"))
    lag = F.floor((F.unix_micros("ingest_time") - F.unix_micros("created")) / F.lit(1_000_000)).cast("long")
    with_lag = on_time.withColumn("lag", lag)
    return with_lag.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("lag").alias("max_lag_seconds"),
        F.sum((F.col("lag") > F.lit(late_days * DAY_SECONDS)).cast("long")).alias("late_records"),
        F.sum((F.col("lag") > F.lit(backfill_days * DAY_SECONDS)).cast("long")).alias("backfill_records"))


def serving_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Courses whose stored count or sum differs from a fresh recomputation."""
    s = stored.select("course_id", F.col("count_reviews").alias("s_count"), F.col("sum_rating").alias("s_sum"),
                      F.lit(True).alias("in_serving"))
    f = fresh.select("course_id", F.col("count_reviews").alias("f_count"), F.col("sum_rating").alias("f_sum"),
                     F.lit(True).alias("in_fresh"))
    j = s.join(f, on="course_id", how="full_outer")
    both = F.col("in_serving").isNotNull() & F.col("in_fresh").isNotNull()
    same = both & F.col("s_count").eqNullSafe(F.col("f_count")) & F.col("s_sum").eqNullSafe(F.col("f_sum"))
    return j.where(~same).select(
        "course_id",
        F.coalesce(F.col("in_serving"), F.lit(False)).alias("in_serving"),
        F.coalesce(F.col("in_fresh"), F.lit(False)).alias("in_fresh"),
        (F.coalesce(F.col("f_count"), F.lit(0)) - F.coalesce(F.col("s_count"), F.lit(0))).cast("long").alias("count_diff"),
        (F.coalesce(F.col("f_sum"), F.lit(0.0)) - F.coalesce(F.col("s_sum"), F.lit(0.0))).alias("sum_diff"))



def rating_turning_points(valid: DataFrame, order=stats.DEFAULT_ORDER, chunks: int | None = None) -> DataFrame:
    """Per course, where the average rating before and after differ most for their lengths.

    For each place the sum so far is compared with what the overall average would give; the
    greatest gap marks the turn. ``strength`` relates it to chance. Courses whose ratings are all equal have none.
    """
    rated = stats.prepare(valid.select("course_id", "rating", *order)).select("course_id", "value", *order)
    runs = materialize(prefix_scan(rated, ["course_id"], list(order), [Running("k", F.lit(1).cast("long")), Running("so_far", F.col("value"))], chunks)
                       .select("course_id", "k", "so_far", "created"), "rating_runs")
    totals = rated.groupBy("course_id").agg(F.count("*").alias("n"), F.sum("value").alias("total"), F.stddev_pop("value").alias("spread"))
    gap = F.abs(F.col("n") * F.col("so_far") - F.col("k") * F.col("total"))
    best = runs.join(totals, "course_id").where("k < n").groupBy("course_id").agg(
        F.max(F.struct(gap.alias("gap"), (-F.col("k")).alias("back"), "so_far")).alias("turn")).where("turn.gap > 0")
    turns = best.join(totals, "course_id").withColumn("before", -F.col("turn.back"))
    following = runs.select("course_id", (F.col("k") - 1).alias("before"), F.col("created").alias("changed_at"))
    after = F.col("n") - F.col("before")
    return turns.join(following, ["course_id", "before"]).select(
        "course_id", "changed_at", F.col("before").alias("reviews_before"), after.alias("reviews_after"),
        (F.col("turn.so_far") / F.col("before")).alias("average_before"), ((F.col("total") - F.col("turn.so_far")) / after).alias("average_after"),
        (F.col("turn.gap") / (F.col("n") * F.sqrt("n") * F.col("spread"))).alias("strength"))


def copied_bursts(reviews: DataFrame, hours: int = 24, chunks: int | None = None) -> DataFrame:
    """``record_seq``, ``id``, ``course_id``, ``created`` and ``burst`` of reviews that share their text with another review of the course.

    Case, spaces, tabs and line ends do not matter. Reviews of one text belong to one burst while no more than
    ``hours`` pass between one and the next; ``burst`` is the least place in the log among them.
    """
    text = F.regexp_replace(F.lower("content"), "[ \t\n\r]", "")
    rows = reviews.select("record_seq", "id", "course_id", "created", text.alias("text")).where("text <> ''").withColumn("text", F.sha2("text", 256))
    copied = rows.groupBy("course_id", "text").agg((F.min("id") < F.max("id")).alias("copied")).where("copied").drop("copied")
    keys, order = ["course_id", "text"], ["created", "record_seq"]
    shared = prefix_scan(rows.join(copied, keys), keys, order, [Running("before", F.col("created"), "last", include_current=False)], chunks)
    opens = F.coalesce(F.col("created") > F.col("before") + F.expr(f"INTERVAL {int(hours)} HOURS"), F.lit(True)).cast("long")
    numbered = materialize(prefix_scan(shared, keys, order, [Running("run", opens)], chunks), "bursts")
    runs = numbered.groupBy(*keys, "run").agg(F.min("record_seq").alias("burst"), F.min("id").alias("_least"), F.max("id").alias("_most")).where("_least < _most")
    return numbered.join(runs, [*keys, "run"]).select("record_seq", "id", "course_id", "created", "burst")
