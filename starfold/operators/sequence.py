"""Per-partition log order: event time, stream time and late reviews, running statistics.

All of these follow records in log or event order per key; they run on
``prefix_scan`` so a hot key never lands in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.functions.timestamps import add_days, epoch_instant, instant, utc_day_start
from starfold.operators import stats
from starfold.operators.scan import Running, prefix_scan

WINDOW_DAYS = 91
CLOCK_SKEW_DAYS = 1


def _dated() -> Column:
    return F.when(F.col("created") >= epoch_instant(), F.col("created"))


def event_time(log: DataFrame, as_of: str | dt.datetime, chunks: int | None = None, carried: DataFrame | None = None) -> DataFrame:
    """``record_seq``, ``log_partition`` and event time of each record: its ``created`` when not before
    the epoch, else the previous record's event time in its log partition, else ``as_of``.

    ``carried`` holds the last event time of each log partition before these records, see ``last_times``.
    """
    narrow = log.select("record_seq", "log_partition", "created")
    scanned = prefix_scan(narrow, ["log_partition"], ["record_seq"], [Running("event_time", _dated(), "last")], chunks)
    if carried is not None:
        scanned = scanned.join(carried.select("log_partition", "last_time"), "log_partition", "left").withColumn(
            "event_time", F.coalesce("event_time", "last_time"))
    return scanned.select("record_seq", "log_partition", F.coalesce(F.col("event_time"), instant(as_of)).alias("event_time"))


def last_times(log: DataFrame) -> DataFrame:
    """Per log partition, the ``created`` of its last record that has a valid one."""
    return (log.where(_dated().isNotNull()).groupBy("log_partition")
            .agg(F.max_by("created", "record_seq").alias("last_time")))


def bad_clock(skew_days: int = CLOCK_SKEW_DAYS):
    """A review dated more than a day after it reached the log."""
    return F.coalesce(F.col("created") > add_days(F.col("ingest_time"), skew_days), F.lit(False))


def with_stream_time(rows: DataFrame, chunks: int | None = None, carried: DataFrame | None = None) -> DataFrame:
    """Add ``stream_time``, the greatest ``created`` among earlier records of the same log partition
    whose ``bad_clock`` is false.

    ``carried`` holds it as ``last_time`` for the records before these.
    """
    scanned = prefix_scan(rows, ["log_partition"], ["record_seq"],
                          [Running("stream_time", F.when(~F.col("bad_clock"), F.col("created")), "max",
                                   include_current=False)], chunks)
    if carried is None:
        return scanned
    return (scanned.join(carried.select("log_partition", "last_time"), "log_partition", "left")
            .withColumn("stream_time", F.greatest("stream_time", "last_time")).drop("last_time"))


def late_data(valid: DataFrame, window_days: int = WINDOW_DAYS, chunks: int | None = None) -> DataFrame:
    """Whether streaming hopping windows miss each valid review.

    Stream time is the greatest ``created`` among earlier records of the same
    log partition, bad clocks excluded. A review is dropped when stream time
    has reached the end of its last window (its UTC day + ``window_days``),
    and bad-clock rows are reported as dropped.
    """
    narrow = valid.select("record_seq", "log_partition", "created", bad_clock().alias("bad_clock"))
    scanned = with_stream_time(narrow, chunks)
    last_end = add_days(utc_day_start(F.col("created")), window_days)
    dropped = F.col("bad_clock") | F.coalesce(F.col("stream_time") >= last_end, F.lit(False))
    return scanned.withColumn("dropped", dropped)


def running_stats(valid: DataFrame, order=stats.DEFAULT_ORDER, chunks: int | None = None) -> DataFrame:
    """Successive statistic versions per course, one after each review in event order."""
    prepared = stats.prepare(valid.select("course_id", "course_title", "rating", *order))
    specs = [Running("version", F.lit(1).cast("long")),
             Running("count_reviews", F.col("sign").cast("long")),
             Running("sum_rating", F.col("value")),
             Running("max_created", F.col("created"), "max")]
    for name, texts in stats.STAR_BUCKETS:
        specs.append(Running(name, F.when(F.col("magnitude").isin(texts), F.col("sign")).otherwise(0).cast("long")))
    scanned = prefix_scan(prepared, ["course_id"], list(order), specs, chunks)
    # Rows arrive in the tie-break order, so the latest title so far is the row's own.
    return (scanned.withColumn("average_rating", stats.average())
                   .withColumn("last_review_time", stats.not_before_epoch(F.col("max_created"))))


def changelog_versions(valid: DataFrame, order=stats.DEFAULT_ORDER, chunks: int | None = None) -> DataFrame:
    """The lifetime statistic changelog: one keyed record per change."""
    runs = running_stats(valid, order, chunks)
    return runs.select(F.col("course_id").cast("string").alias("record_key"), "version", *stats.STAT_COLUMNS)
