"""The per-course rating statistic.

One fold serves every path (lifetime, windows, trailing, streaming). Per
review ``sign`` is -1 when the rating contains a minus (a retraction), else
+1; ``magnitude`` is the rating without minus signs; ``value`` the rating as
a number.

* ``count_reviews``  = sum of sign
* ``sum_rating``     = sum of value
* ``average_rating`` = sum_rating / count_reviews, null at count 0
* star counts        = sum of sign over exact magnitude texts (half stars
  round down; "5", "4", "4.25" and "0.0" fall in no bucket)
* ``last_review_time`` = greatest created, never before the epoch
* ``course_title``   = title of the latest review by the tie-break order

Every aggregate is algebraic, so Spark combines partial aggregates on the
map side before the shuffle by course: a course holding a large share of
the rows costs one partial row per task, not one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.functions.ratings import rating_magnitude, rating_sign, rating_value
from starfold.functions.timestamps import epoch_instant
from starfold.operators.scan import materialize
from starfold.schemas import PARTIAL_STATISTIC, STAT_COLUMNS

# Star bucket columns and the exact magnitude texts each one counts.
STAR_BUCKETS = [
    ("count_five_stars", ["5.0"]),
    ("count_four_stars", ["4.0", "4.5"]),
    ("count_three_stars", ["3.0", "3.5"]),
    ("count_two_stars", ["2.0", "2.5"]),
    ("count_one_star", ["1.0", "1.5"]),
    ("count_zero_star", ["0.5"]),
]
STAR_COLUMNS = [name for name, _ in STAR_BUCKETS]
COUNT_COLUMNS = ["count_reviews", *STAR_COLUMNS]
ADDITIVE_COLUMNS = [*COUNT_COLUMNS, "sum_rating"]

DEFAULT_ORDER = ("created", "id", "record_seq")


def with_rating_parts(df: DataFrame, rating: str = "rating") -> DataFrame:
    """Add ``sign``, ``magnitude`` and ``value`` for a rating text column."""
    return (df.withColumn("sign", rating_sign(rating))
              .withColumn("magnitude", rating_magnitude(rating))
              .withColumn("value", rating_value(rating)))


def numeric_only(df: DataFrame) -> DataFrame:
    """Rows the fold takes: a numeric rating and a known course."""
    return df.where(F.col("value").isNotNull() & F.col("course_id").isNotNull())


def non_numeric(df: DataFrame) -> DataFrame:
    """Rows the fold quarantines, with a reason."""
    return (df.where(F.col("value").isNull() | F.col("course_id").isNull())
              .withColumn("reason", F.when(F.col("course_id").isNull(), F.lit("missing_course"))
                                     .otherwise(F.lit("non_numeric_rating"))))


def prepare(reviews: DataFrame, rating: str = "rating") -> DataFrame:
    """Rating parts added and non-numeric rows removed."""
    return numeric_only(with_rating_parts(reviews, rating))


def order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def stat_aggregates(order: Sequence[str] = DEFAULT_ORDER) -> list[Column]:
    """Aggregates of the fold over prepared rows (see ``prepare``)."""
    aggs = [
        F.max_by("course_title", order_struct(order)).alias("course_title"),
        F.sum("sign").cast("long").alias("count_reviews"),
        F.sum("value").alias("sum_rating"),
        F.max("created").alias("max_created"),
    ]
    for name, texts in STAR_BUCKETS:
        term = F.when(F.col("magnitude").isin(texts), F.col("sign")).otherwise(F.lit(0))
        aggs.append(F.sum(term).cast("long").alias(name))
    return aggs


def average(sum_col: str | Column = "sum_rating", count_col: str | Column = "count_reviews") -> Column:
    s = F.col(sum_col) if isinstance(sum_col, str) else sum_col
    c = F.col(count_col) if isinstance(count_col, str) else count_col
    return F.when(c != F.lit(0), s / c.cast("double"))


def not_before_epoch(ts: Column) -> Column:
    return F.greatest(ts, epoch_instant())


def finish(agg: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Derived columns of the statistic, in the serving-table column order, after ``extra`` ones."""
    return (agg.withColumn("average_rating", average())
               .withColumn("last_review_time", not_before_epoch(F.col("max_created")))
               .select(*extra, *STAT_COLUMNS))


def _additive_aggregates() -> list[Column]:
    aggs = [F.sum("sign").cast("long").alias("count_reviews"), F.sum("value").alias("sum_rating")]
    for name, texts in STAR_BUCKETS:
        term = F.when(F.col("magnitude").isin(texts), F.col("sign")).otherwise(F.lit(0))
        aggs.append(F.sum(term).cast("long").alias(name))
    return aggs


def title_pick(part: DataFrame, keys: Sequence[str], top: str, prefix: str) -> DataFrame:
    """Per key, the title whose greatest leading order value ``top`` is the key's
    greatest, from a small per-(key, title) table. ``<prefix>_titles`` counts
    the titles at that value (more than one is a tie to settle exactly)."""
    best = part.groupBy(*keys).agg(F.max(top).alias(f"{prefix}_best"))
    at_best = part.join(best, on=keys).where(F.col(top).eqNullSafe(F.col(f"{prefix}_best")) &
                                             F.col(f"{prefix}_has"))
    return at_best.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{prefix}_titles"),
                                      F.first("course_title").alias(f"{prefix}_title"),
                                      F.first(f"{prefix}_best").alias(f"{prefix}_best"))


def settle_ties(prepared: DataFrame, picks: DataFrame, keys: Sequence[str], order: Sequence[str],
                prefix: str, condition: Column | None = None) -> DataFrame:
    """Exact title for keys whose pick is a tie: ``max_by`` over the few rows at
    the tied instant. Returns an empty frame when there is no tie, without
    reading ``prepared``."""
    ties = picks.where(F.col(f"{prefix}_titles") > 1).select(*keys, f"{prefix}_best")
    if ties.isEmpty():
        return ties.select(*keys, F.lit(None).cast("string").alias(f"{prefix}_exact")).limit(0)
    rows = prepared if condition is None else prepared.where(condition)
    # AQE broadcasts the tie list when it measures it small; a large one joins by shuffle.
    return (rows.join(ties, on=list(keys), how="inner")
                .where(F.col(order[0]).eqNullSafe(F.col(f"{prefix}_best")))
                .groupBy(*keys).agg(F.max_by("course_title", order_struct(order)).alias(f"{prefix}_exact")))


def fold(prepared: DataFrame, keys: Sequence[str] = ("course_id",),
         order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """The statistic per key over prepared rows; extra keys lead the output.

    Only fixed-width buffers enter the large aggregation, so Spark keeps it a
    hash aggregate with map-side combining (a ``max_by`` over a text value
    would force a sort of every input row):

    1. per (key, title): counts, sums, latest ``created`` and the greatest
       leading order value - a few rows per key, written once to the shared
       checkpoint folder so the steps below never read the input again;
    2. per key, on that small table: totals, and the title whose greatest
       order value is the key's greatest;
    3. only keys where two titles share that value are settled exactly from
       their rows at that instant (usually there are none, and the input is
       not read again).
    """
    keys = list(keys)
    part = (prepared.groupBy(*keys, "course_title")
                    .agg(*_additive_aggregates(), F.max("created").alias("max_created"),
                         F.max(order[0]).alias("_top"))
                    .withColumn("t_has", F.lit(True)))
    part = materialize(part, "fold")
    totals = part.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ADDITIVE_COLUMNS],
                                     F.max("max_created").alias("max_created"))
    picks = title_pick(part, keys, "_top", "t")
    exact = settle_ties(prepared, picks, keys, order, "t")
    out = (totals.join(picks, on=keys, how="left").join(exact, on=keys, how="left")
                 .withColumn("course_title", F.when(F.col("t_titles") == 1, F.col("t_title"))
                                              .otherwise(F.col("t_exact"))))
    for c in COUNT_COLUMNS:
        out = out.withColumn(c, F.col(c).cast("long"))
    out = out.withColumn("sum_rating", F.col("sum_rating").cast("double"))
    return finish(out, [k for k in keys if k != "course_id"])


def lifetime_stats(reviews: DataFrame, order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """One statistic per course over flat reviews, every copy counted."""
    return fold(prepare(reviews), order=order)


def star_histogram(reviews: DataFrame) -> DataFrame:
    return lifetime_stats(reviews).select("course_id", *STAR_COLUMNS)


def rating_summary(reviews: DataFrame) -> DataFrame:
    return lifetime_stats(reviews).select("course_id", "count_reviews", "sum_rating", "average_rating")


def last_review_time(reviews: DataFrame) -> DataFrame:
    prepared = prepare(reviews)
    return (prepared.groupBy("course_id")
                    .agg(not_before_epoch(F.max("created")).alias("last_review_time")))


def latest_course_title(reviews: DataFrame, order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    prepared = prepare(reviews)
    return prepared.groupBy("course_id").agg(
        F.max_by("course_title", order_struct(order)).alias("course_title"))


def partial_statistics(reviews: DataFrame) -> DataFrame:
    """The mergeable form of the statistic: sums, latest time, and the title with the place of its review."""
    key = order_struct(DEFAULT_ORDER)
    return prepare(reviews).groupBy("course_id").agg(
        *_additive_aggregates(), F.max("created").alias("max_created"), F.max(key).alias("title_key"),
        F.max_by("course_title", key).alias("course_title")).select(*PARTIAL_STATISTIC.names)


def as_partial(statistics: DataFrame) -> DataFrame:
    """Stored statistics in mergeable form; any review's title replaces theirs."""
    return statistics.select("course_id", *ADDITIVE_COLUMNS, F.col("last_review_time").alias("max_created"),
                             F.lit(None).cast(PARTIAL_STATISTIC["title_key"].dataType).alias("title_key"), "course_title")


def merge_partials(*parts: DataFrame) -> DataFrame:
    """One mergeable statistic per course, the same in whatever order and grouping parts are merged."""
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("course_id").agg(
        *[F.sum(c).alias(c) for c in ADDITIVE_COLUMNS], F.max("max_created").alias("max_created"),
        F.max("title_key").alias("title_key"), F.max_by("course_title", F.struct("title_key")).alias("course_title"))


def zero_statistic(courses: DataFrame) -> DataFrame:
    """The empty statistic for each course row (course_id, course_title)."""
    cols = [F.col("course_id"), F.col("course_title"), F.lit(None).cast("double").alias("average_rating")]
    cols += [F.lit(0).cast("long").alias(c) for c in COUNT_COLUMNS]
    cols += [F.timestamp_micros(F.lit(0)).alias("last_review_time"), F.lit(0.0).alias("sum_rating")]
    return courses.select(*cols).select(*STAT_COLUMNS)
