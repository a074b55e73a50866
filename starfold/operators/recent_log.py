"""The recent statistic after every review, as a changelog.

Each review makes a record of its course's statistic over the reviews that reached the log no
later than it and were written in *its own* window, which moves with the day of its arrival. So a
record follows two orders at once, and latest time and title cannot be taken back by subtraction.

Reviews are therefore summed to cells of one course, day written and day of arrival. The cells that
reached the log before the first record of a (course, arrival day) are merged once for all its
records. Only the others, as a rule the reviews of that same day, are followed one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.functions.timestamps import utc_date
from starfold.operators import sequence, stats
from starfold.operators.scan import Running, materialize, prefix_scan
from starfold.schemas import STAT_COLUMNS

WINDOW_DAYS = 91
TOP = "struct<created: timestamp, id: bigint, record_seq: bigint, course_title: string>"
#: Reviews of one course, day written (``day``) and day of arrival, with their range in the log.
CELL = (f"course_id bigint, day date, arrived date, first_seq bigint, last_seq bigint, {', '.join(f'{c} bigint' for c in stats.COUNT_COLUMNS)}, "
        f"sum_rating double, max_created timestamp, top {TOP}")


def narrow(valid: DataFrame) -> DataFrame:
    """What the statistic needs of each valid review with a good clock and a numeric rating."""
    rows = stats.prepare(valid.where(~sequence.bad_clock()))
    stars = [F.when(F.col("magnitude").isin(texts), F.col("sign")).otherwise(0).cast("long").alias(name) for name, texts in stats.STAR_BUCKETS]
    return rows.select("record_seq", "course_id", utc_date(F.col("created")).alias("day"), utc_date(F.col("ingest_time")).alias("arrived"),
                       F.col("sign").cast("long").alias("count_reviews"), *stars, F.col("value").alias("sum_rating"), F.col("created").alias("max_created"),
                       F.struct("created", "id", "record_seq", "course_title").alias("top"))


def _merged() -> list[Column]:
    return [*[F.sum(c).alias(c) for c in stats.ADDITIVE_COLUMNS], F.max("max_created").alias("max_created"), F.max("top").alias("top")]


def cells(rows: DataFrame) -> DataFrame:
    return rows.groupBy("course_id", "day", "arrived").agg(
        F.min("record_seq").alias("first_seq"), F.max("record_seq").alias("last_seq"), *_merged())


def _in_window(day: str, end: str, days: int) -> Column:
    return F.col(day).between(F.date_sub(F.col(end), days - 1), F.col(end))


def changelog(rows: DataFrame, earlier: DataFrame | None = None, days: int = WINDOW_DAYS) -> DataFrame:
    """One record per review written in its own window: ``record_seq``, ``record_key`` and the statistic.

    ``rows`` are the stored result of ``narrow``; ``earlier`` holds the cells of all reviews before them.
    """
    own = materialize(cells(rows), "recent_cells")
    known = own if earlier is None else own.unionByName(earlier)
    ends = rows.where(_in_window("day", "arrived", days)).groupBy("course_id", F.col("arrived").alias("end")).agg(
        F.min("record_seq").alias("from_seq"), F.max("record_seq").alias("to_seq"))
    # joined on course and period, so a course with many reviews is spread over time; a window touches two periods
    period = lambda day: F.floor(F.unix_date(day) / F.lit(days))
    wanted = ends.withColumn("period", F.explode(F.array_distinct(F.array(period(F.date_sub("end", days - 1)), period(F.col("end"))))))

    def met(cells: DataFrame) -> DataFrame:
        return (cells.withColumn("period", period(F.col("day"))).join(wanted, ["course_id", "period"])
                .where(_in_window("day", "end", days) & (F.col("first_seq") <= F.col("to_seq"))))

    before = met(known).where("last_seq < from_seq").groupBy("course_id", "end").agg(*_merged())
    current = met(own.select("course_id", "day", "arrived", "first_seq", "last_seq")).where("last_seq >= from_seq")

    followed = rows.join(current.select("course_id", "day", "arrived", "end"), ["course_id", "day", "arrived"])
    specs = [*[Running(f"run_{c}", F.col(c)) for c in stats.ADDITIVE_COLUMNS], Running("run_max_created", F.col("max_created"), "max"), Running("run_top", F.col("top"), "max")]
    runs = prefix_scan(followed, ["course_id", "end"], ["record_seq"], specs).where("arrived = end")
    out = runs.select("record_seq", "course_id", "end", *[s.name for s in specs]).join(before, ["course_id", "end"], "left")
    total = [(F.col(f"run_{c}") + F.coalesce(F.col(c), F.lit(0))).alias(c) for c in stats.ADDITIVE_COLUMNS]
    joined = out.select("record_seq", "course_id", *total, F.greatest("run_max_created", "max_created").alias("max_created"),
                        F.greatest("run_top", "top")["course_title"].alias("course_title"))
    return stats.finish(joined, ["record_seq"]).select("record_seq", F.col("course_id").cast("string").alias("record_key"), *STAT_COLUMNS)
