"""Serving tables: create, upsert by key, idempotent replays and batch logs."""

from __future__ import annotations

import datetime as dt

from starfold.schemas import STATISTIC
from starfold.session import work_path
from starfold.sources.serving import BatchLog, ServingTable


def _stat(course, count, title="T"):
    return (course, title, float("nan") if count == 0 else 4.0, count, count, 0, 0, 0, 0, 0,
            dt.datetime(2020, 1, 1), 4.0 * count)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    table = ServingTable(spark, work_path(spark, "t_serving"))
    table.create_if_missing(spark.createDataFrame([_stat(1, 1), _stat(2, 2)], STATISTIC))
    updates = spark.createDataFrame([_stat(2, 5, "new"), _stat(3, 0)], STATISTIC)
    table.upsert(updates)
    first = sorted(table.read().collect(), key=lambda r: r.course_id)
    table.upsert(updates)
    again = sorted(table.read().collect(), key=lambda r: r.course_id)
    assert [(r.course_id, r.count_reviews, r.course_title) for r in first] == [(1, 1, "T"), (2, 5, "new"), (3, 0, "T")]
    assert [(r.course_id, r.count_reviews) for r in again] == [(1, 1), (2, 5), (3, 0)]
    assert str(first[2].average_rating) == "nan"


def test_two_versions_then_the_second_again(spark):
    table = ServingTable(spark, work_path(spark, "t_versions"))
    table.create_if_missing()
    table.upsert(spark.createDataFrame([_stat(7, 1, "v1")], STATISTIC), version=1)
    table.upsert(spark.createDataFrame([_stat(7, 2, "v2")], STATISTIC), version=2)
    table.upsert(spark.createDataFrame([_stat(7, 2, "v2")], STATISTIC), version=2)
    rows = table.read().collect()
    assert [(r.course_id, r.course_title) for r in rows] == [(7, "v2")]


def test_batch_log_latest(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    log = BatchLog(spark, work_path(spark, "t_batchlog"), schema, ["k"])
    log.write(spark.createDataFrame([(1, 10), (2, 20)], schema), 0)
    log.write(spark.createDataFrame([(1, 11)], schema), 1)
    log.write(spark.createDataFrame([(1, 11)], schema), 1)
    assert sorted(tuple(r) for r in log.latest().collect()) == [(1, 11), (2, 20)]


def test_log_append_is_stored_once(spark):
    from starfold.sources import sinks
    schema = "course_id long, replay_rank long, id long, rating string"
    rows = spark.createDataFrame([(1, 1, 10, "4.0"), (1, 2, 11, "5"), (2, 1, 12, None)], schema)
    log_path = work_path(spark, "t_log")
    assert sinks.append_to_log(rows, log_path, "b1", order=("course_id", "replay_rank"))
    assert not sinks.append_to_log(rows, log_path, "b1", order=("course_id", "replay_rank"))
    back = sinks.read_log(spark, log_path, rows.schema)
    assert sorted((r.course_id, r.replay_rank, r.id, r.rating) for r in back.collect()) == sorted(
        tuple(r) for r in rows.collect())


def test_avro_round_trip_keeps_nulls_text_and_millis(spark):
    from starfold.sources import sinks
    from starfold.schemas import REVIEW_LOG
    t = dt.datetime(2020, 1, 1, 1, 2, 3, 456000)
    review = (7, 0, t, 5, None, "héllo 👍  \n", "4.5", t, t, ("T", "N", "D"), (3, "C", "/c/"))
    df = spark.createDataFrame([review], REVIEW_LOG).drop("log_partition", "ingest_time")
    path = work_path(spark, "t_avro")
    sinks.write_avro(df, path, sinks.REVIEW_AVRO_SCHEMA)
    back = sinks.read_avro(spark, path, sinks.REVIEW_AVRO_SCHEMA).first()
    assert (back.id, back.title, back.content, back.rating, back.created) == (5, None, "héllo 👍  \n", "4.5", t)
    assert (back.user.name, back.course.id, back.record_seq) == ("N", 3, 7)
    stat = spark.createDataFrame([_stat(1, 0), _stat(2, 3)], STATISTIC)
    spath = work_path(spark, "t_avro_stat")
    sinks.write_avro(stat, spath, sinks.STATISTIC_AVRO_SCHEMA)
    got = sorted(sinks.read_avro(spark, spath, sinks.STATISTIC_AVRO_SCHEMA).collect(), key=lambda r: r.course_id)
    assert [(r.course_id, r.count_reviews, r.last_review_time) for r in got] == [
        (1, 0, dt.datetime(2020, 1, 1)), (2, 3, dt.datetime(2020, 1, 1))]


def test_files_of_a_failed_attempt_are_not_read(spark):
    rows = spark.createDataFrame([_stat(i, 1) for i in range(5)], STATISTIC)
    table = ServingTable(spark, work_path(spark, "t_failed"))
    rows.write.parquet(f"{table.path}/v=1/attempt-lost")  # all files landed, but the writer was lost before it said so
    assert not table.exists()
    table.upsert(rows, version=1, writers=3)
    assert table.read().count() == 5 and table.read().rdd.getNumPartitions() <= 3
    log = BatchLog(spark, work_path(spark, "t_failed_log"), STATISTIC, ["course_id"])
    rows.write.parquet(f"{log.path}/batch=7/attempt-lost")
    log.write(rows, 7), log.write(rows, 7), log.write(rows, 8)
    assert sorted(r.batch for r in log.read_all().collect()) == [7] * 5 + [8] * 5


def test_statistics_merge_in_any_order(spark):
    from starfold.operators import stats
    day = lambda n: dt.datetime(2020, 1, n)
    rows = [(1, "old", "4.0", day(1), 5, 1), (1, "new", "5.0", day(9), 6, 2), (1, "mid", "x", day(10), 7, 3), (1, "mid", "2.5", day(5), 8, 4), (2, "b", "3.0", day(2), 9, 5)]
    df = spark.createDataFrame(rows, "course_id long, course_title string, rating string, created timestamp, id long, record_seq long")
    prior = stats.as_partial(spark.createDataFrame([_stat(1, 3, "prior"), _stat(3, 1, "kept")], STATISTIC))
    part = lambda *seqs: stats.partial_statistics(df.where(df.record_seq.isin(*seqs)))
    results = [stats.merge_partials(prior, part(1, 2, 3, 4, 5)), stats.merge_partials(stats.merge_partials(prior, part(2, 5)), part(1, 3, 4)),
               stats.merge_partials(part(4), stats.merge_partials(part(1), prior), part(2, 3, 5))]
    first, *others = [sorted(map(str, stats.finish(r).collect())) for r in results]
    assert others == [first, first]
    assert {r.course_id: (r.course_title, r.count_reviews) for r in stats.finish(results[1]).collect()} == {1: ("new", 6), 2: ("b", 1), 3: ("kept", 1)}


def test_fold_with_more_keys(spark):
    from starfold.operators import stats
    rows = [(1, "a", "4.0", dt.datetime(2020, 1, 1), 5, 1, "x"), (1, "b", "5.0", dt.datetime(2020, 1, 1), 6, 2, "x"), (1, "c", "1.0", dt.datetime(2020, 1, 3), 7, 3, "y")]
    df = spark.createDataFrame(rows, "course_id long, course_title string, rating string, created timestamp, id long, record_seq long, country string")
    got = stats.fold(stats.prepare(df), keys=("country", "course_id")).collect()
    assert sorted((r.country, r.course_id, r.course_title, r.count_reviews) for r in got) == [("x", 1, "b", 2), ("y", 1, "c", 1)]
