"""The statistic fold, windows, retention and the skew-safe scan on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starfold.operators import retention, scan, sequence, stats
from starfold.schemas import STAT_COLUMNS

AS_OF = "2001-07-15 12:00:00"
SCHEMA = "record_seq long, id long, course_id long, course_title string, rating string, created timestamp"


def _rows(ratings, course=1, start=dt.datetime(2001, 1, 1)):
    return [(i, i, course, f"T{i}", r, start + dt.timedelta(hours=i)) for i, r in enumerate(ratings)]


def _stat(spark, ratings):
    return stats.lifetime_stats(spark.createDataFrame(_rows(ratings), SCHEMA)).first()


CASES = [
    (["0.5", "1.0", "1.5", "2.0", "2.5", "3.0", "3.5", "4.0", "4.5", "5.0"], 10, 27.5, 2.75, (1, 2, 2, 2, 2, 1)),
    (["5", "4.25", "0.0"], 3, 9.25, 9.25 / 3, (0, 0, 0, 0, 0, 0)),
    (["4.0", "5.0", "-4.0"], 1, 5.0, 5.0, (1, 0, 0, 0, 0, 0)),
    (["4.0", "-4.0"], 0, 0.0, None, (0, 0, 0, 0, 0, 0)),
    (["5.0", "-4.0"], 0, 1.0, None, (1, -1, 0, 0, 0, 0)),
    (["-4.0"], -1, -4.0, 4.0, (0, -1, 0, 0, 0, 0)),
]


@pytest.mark.parametrize("ratings,count,total,mean,stars", CASES)
def test_fold_cases(spark, ratings, count, total, mean, stars):
    r = _stat(spark, ratings)
    assert r.count_reviews == count and r.sum_rating == total
    assert (r.average_rating is None and mean is None) or abs(r.average_rating - mean) < 1e-12
    assert (r.count_five_stars, r.count_four_stars, r.count_three_stars, r.count_two_stars,
            r.count_one_star, r.count_zero_star) == stars


def test_non_numeric_quarantined_and_epoch_floor(spark):
    rows = [(1, 1, 7, "A", "N/A", dt.datetime(2001, 1, 1)), (2, 2, 7, "B", "4.0", dt.datetime(1965, 1, 1))]
    df = spark.createDataFrame(rows, SCHEMA)
    r = stats.lifetime_stats(df).first()
    assert r.count_reviews == 1 and r.last_review_time == dt.datetime(1970, 1, 1)
    q = stats.non_numeric(stats.with_rating_parts(df)).collect()
    assert [x.reason for x in q] == ["non_numeric_rating"]


def test_title_is_latest_by_created_id_seq(spark):
    t = dt.datetime(2001, 1, 1)
    rows = [(1, 5, 1, "old", "4.0", t), (2, 9, 1, "new", "4.0", t), (3, 9, 1, "newest", "4.0", t),
            (4, 1, 1, "early", "4.0", t - dt.timedelta(days=1))]
    assert stats.lifetime_stats(spark.createDataFrame(rows, SCHEMA)).first().course_title == "newest"


BOUNDARIES = [
    (dt.datetime(2001, 4, 15, 11, 59, 59, 999000), False, False, False),
    (dt.datetime(2001, 4, 15, 12, 0, 0), True, False, False),
    (dt.datetime(2001, 4, 16, 0, 0, 0), True, True, False),
    (dt.datetime(2001, 4, 16, 12, 0, 0), True, True, True),
    (dt.datetime(2001, 7, 15, 23, 59, 59, 999000), True, True, True),
    (dt.datetime(2001, 7, 16, 0, 0, 0), True, False, True),
]


def _random_reviews(spark, n=400, courses=4, seed=3):
    rnd = random.Random(seed)
    ratings = ["0.5", "1.0", "1.5", "2.0", "2.5", "3.0", "3.5", "4.0", "4.5", "5.0", "5", "4.25"]
    rows = []
    for i in range(n):
        c = 0 if rnd.random() < 0.6 else rnd.randrange(1, courses)
        created = dt.datetime(2001, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 300))
        rows.append((i, rnd.randrange(0, n // 2), c, f"T{rnd.randrange(3)}", rnd.choice(ratings), created))
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_in_any_split_equals_whole(spark):
    df = _random_reviews(spark)
    whole = sorted(stats.lifetime_stats(df).collect())
    for cut in (50, 399):
        parts = [stats.partial_statistics(df.where(c)) for c in (F.col("record_seq") < cut, F.col("record_seq") >= cut)]
        assert sorted(stats.finish(stats.merge_partials(*parts)).collect()) == whole


def test_signed_stats_law(spark):
    df = _random_reviews(spark)
    as_of = "2001-08-01 00:00:00"
    signed = retention.signed_stats(df, as_of).select("course_id", "count_reviews", "sum_rating", "count_five_stars")
    alive = df.where(F.col("created") >= F.lit(dt.datetime(2001, 8, 1) - dt.timedelta(days=90)))
    direct = stats.lifetime_stats(alive).select("course_id", "count_reviews", "sum_rating", "count_five_stars")
    direct_map = {r.course_id: r for r in direct.collect()}
    for r in signed.collect():
        d = direct_map.get(r.course_id)
        if d is None:
            assert r.count_reviews == 0 and r.sum_rating == 0 and r.count_five_stars == 0
        else:
            assert (r.count_reviews, r.sum_rating, r.count_five_stars) == tuple(d[1:])


def test_review_and_reversal_net_to_zero(spark):
    df = _random_reviews(spark, n=60)
    both = df.unionByName(retention.reverse_review(df).drop("rating").withColumnRenamed("reversed_rating", "rating"))
    for r in stats.lifetime_stats(both).collect():
        assert r.count_reviews == 0 and r.sum_rating == 0 and r.average_rating is None


def test_prefix_scan_matches_single_window_under_skew(spark):
    df = _random_reviews(spark, n=600)
    got = scan.prefix_scan(df, ["course_id"], ["created", "id", "record_seq"],
                           [scan.Running("n", F.lit(1).cast("long")),
                            scan.Running("mx", F.col("record_seq"), "max", include_current=False),
                            scan.Running("last_title", F.col("course_title"), "last")], chunks=16)
    w = Window.partitionBy("course_id").orderBy("created", "id", "record_seq")
    ref = df.select("record_seq",
                    F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
                    F.max("record_seq").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"),
                    F.last("course_title", True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("last_title"))
    assert sorted(got.select("record_seq", "n", "mx", "last_title").collect()) == sorted(ref.collect())


def test_running_stats_end_at_lifetime(spark):
    df = _random_reviews(spark)
    runs = sequence.running_stats(df, chunks=8)
    last = runs.groupBy("course_id").agg(F.max_by(F.struct("count_reviews", "sum_rating"), "version").alias("r"))
    got = sorted((r.course_id, r.r.count_reviews, r.r.sum_rating) for r in last.collect())
    ref = sorted((r.course_id, r.count_reviews, r.sum_rating) for r in stats.lifetime_stats(df).collect())
    assert got == ref


def test_event_time_fallbacks(spark):
    rows = [(1, 0, dt.datetime(1969, 12, 31, 23, 59, 59, 999000)), (2, 0, dt.datetime(1970, 1, 1, 0, 0, 1)),
            (3, 0, dt.datetime(1969, 12, 31, 23, 59, 59, 995000)), (4, 1, dt.datetime(2001, 1, 1))]
    df = spark.createDataFrame(rows, "record_seq long, log_partition int, created timestamp")
    got = {r.record_seq: r.event_time for r in sequence.event_time(df, AS_OF, chunks=3).collect()}
    assert got[1] == dt.datetime(2001, 7, 15, 12)
    assert got[2] == got[3] == dt.datetime(1970, 1, 1, 0, 0, 1)
    assert got[4] == dt.datetime(2001, 1, 1)


def test_dedup_first_copy_wins_and_expiry(spark):
    t = dt.datetime(2001, 1, 1)
    rows = [(1, 10, 1, "A", "4.0", t, t), (2, 10, 1, "A", "5.0", t, t + dt.timedelta(days=1)),
            (3, 11, 1, "A", "3.0", t, t + dt.timedelta(days=100)), (4, 11, 1, "A", "2.0", t, t + dt.timedelta(days=200))]
    df = spark.createDataFrame(rows, SCHEMA + ", ingest_time timestamp")
    admitted = retention.dedup_recent(df).collect()
    assert [(r.id, r.record_seq, r.rating) for r in admitted] == [(10, 1, "4.0")]
    gone = retention.expire_reviews(retention.dedup_recent(df), "2001-06-01 00:00:00").collect()
    assert [(r.id, r.rating) for r in gone] == [(10, "-4.0")]


def test_stat_columns_order(spark):
    assert _random_reviews(spark).transform(stats.lifetime_stats).columns == STAT_COLUMNS


def test_signed_event_log_folds_to_trailing_stats(spark):
    t = dt.datetime(2001, 1, 1)
    rows = []
    for i in range(120):
        created = t + dt.timedelta(days=i * 2)
        rows.append((i, i % 40, i % 3, f"T{i % 2}", ["4.0", "5.0", "2.5", "5"][i % 4], created,
                     created + dt.timedelta(hours=i % 5)))
    df = spark.createDataFrame(rows, SCHEMA + ", ingest_time timestamp")
    as_of = "2001-09-01 00:00:00"
    admitted = retention.dedup_recent(df)
    log = retention.signed_event_log(admitted, retention.expire_reviews(admitted, as_of))
    folded = retention.fold_signed_log(log).where(F.col("count_reviews") != 0)
    trailing = retention.trailing_stats(admitted, as_of)
    cols = ["course_id", "count_reviews", "sum_rating", "count_five_stars", "count_four_stars"]
    assert sorted(folded.select(*cols).collect()) == sorted(trailing.select(*cols).collect())
