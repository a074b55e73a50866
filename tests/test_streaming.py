"""Streams end equal to their batch jobs, across batch boundaries and a restart."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.operators import recent_log, retention, routing, sequence, stats, versions
from starfold.operators.scan import materialize
from starfold.schemas import REVIEW_LOG, read_table
from starfold.session import work_path
from starfold.sources.review_log import flatten_reviews
from starfold.sources.serving import BatchLog, ServingTable
from starfold.streaming import jobs as sj
from starfold.streaming import sources as ss


def _land(spark, tables_dir, n_files=4):
    root = work_path(spark, "t_stream")
    log = read_table(spark, tables_dir, "review_events")
    lo, hi = log.agg(F.min("record_seq"), F.max("record_seq")).first()
    width = (hi - lo + 1) / n_files
    for i in range(n_files):
        part = log.where(F.floor((F.col("record_seq") - lo) / width) == i)
        part.coalesce(1).write.mode("append").parquet(f"{root}/landing")
    return root, log


def test_lifetime_stream_with_restart_equals_batch(spark, small):
    root, log = _land(spark, small)
    from starfold.sources.serving import BatchLog

    table = ServingTable(spark, f"{root}/serving")
    table.create_if_missing()
    changes = BatchLog(spark, f"{root}/changelog", sj.CHANGELOG_RECORD, ["record_key"])

    def start():
        return sj.lifetime_stats_query(ss.review_stream(spark, f"{root}/landing"), table, f"{root}/ck",
                                       changelog=changes).start()

    sj.run_query(start, stop_after_batches=1)
    sj.run_query(start)
    batch = stats.lifetime_stats(routing.valid_reviews(flatten_reviews(log)))
    assert sorted(table.read().collect()) == sorted(batch.collect())
    compacted = changes.latest().drop("record_key").select(*batch.columns)
    assert sorted(compacted.collect()) == sorted(batch.collect())


def test_event_time_and_dedup_streams_equal_batch(spark, small):
    root, log = _land(spark, small)
    as_of = "2026-09-15 12:00:00"
    out = BatchLog(spark, f"{root}/et", sj.EVENT_TIME_OUT, ["record_seq"])
    carried = BatchLog(spark, f"{root}/carried", sj.LAST_TIMES, ["log_partition"])
    sj.run_query(lambda: sj.event_time_query(ss.review_stream(spark, f"{root}/landing"), out, carried, f"{root}/ck_et", as_of).start())
    assert sorted(out.read_all().drop("batch").collect()) == sorted(sequence.event_time(log, as_of).collect())
    admitted = BatchLog(spark, f"{root}/adm", sj.ADMITTED, ["id"])
    start = lambda: sj.admissions_query(ss.review_stream(spark, f"{root}/landing"), admitted, f"{root}/ck_adm").start()
    sj.run_query(start, stop_after_batches=1)
    sj.run_query(start)
    batch = retention.dedup_recent(routing.valid_reviews(flatten_reviews(log)))
    assert sorted(admitted.read_all().select("record_seq", "id").collect()) == sorted(batch.select("record_seq", "id").collect())

    retracted = BatchLog(spark, f"{root}/ret", sj.RETRACTED, ["id"])
    table = ServingTable(spark, f"{root}/trailing")
    for run, at in ((0, "2024-01-01 00:00:00"), (1, as_of), (1, as_of), (2, as_of)):
        sj.retract_expired(admitted, retracted, at, run)
    ids = [r.id for r in retracted.read_all().collect()]
    assert len(ids) == len(set(ids)) == retention.expire_reviews(batch, as_of).count()
    sj.refresh_trailing(admitted, retracted, table)
    assert sorted(map(str, table.read().collect())) == sorted(map(str, retention.trailing_stats(batch, as_of).collect()))


def test_split_stream_exactly_once_across_restart(spark, small):
    root, log = _land(spark, small, n_files=5)

    def start():
        return sj.split_query(ss.review_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ck").start()

    sj.run_query(start, stop_after_batches=2)
    q = start()
    q.awaitTermination(600)
    taps = sj.observed(q, "route_counts")
    assert taps and all(t["records"] == t["valid"] + t["fraud"] for t in taps)
    out = spark.read.parquet(f"{root}/out")
    assert out.count() == log.count()
    assert out.select("record_seq").distinct().count() == log.count()


def test_hopping_stream_counts_reviews_in_open_windows_only(spark, small):
    root, log = _land(spark, small)
    sums = BatchLog(spark, f"{root}/windows", sj.WINDOW_SUMS, ["course_id", "window_start"])
    carried = BatchLog(spark, f"{root}/carried", sj.LAST_TIMES, ["log_partition"])
    start = lambda: sj.hopping_windows_query(ss.review_stream(spark, f"{root}/landing"), sums, carried, f"{root}/ck").start()
    sj.run_query(start, stop_after_batches=2)
    sj.run_query(start)
    valid = routing.valid_reviews(flatten_reviews(log)).where(~sequence.bad_clock())
    newest, expected = {}, {}
    rows = stats.prepare(valid).select("record_seq", "sign").collect()
    signs = {r.record_seq: r.sign for r in rows}
    micros = lambda name: F.unix_micros(name).alias(name)
    for r in valid.select("record_seq", "log_partition", "course_id", micros("created")).orderBy("record_seq").collect():
        day = r.created // 86_400_000_000
        for first in range(day - 90, day + 1):
            if r.record_seq in signs and newest.get(r.log_partition, -1 << 62) < (first + 91) * 86_400_000_000:
                expected[r.course_id, first] = expected.get((r.course_id, first), 0) + signs[r.record_seq]
        newest[r.log_partition] = max(newest.get(r.log_partition, r.created), r.created)
    got = sj.hopping_windows(sums).select("course_id", micros("window_start"), "count_reviews").collect()
    assert {(r.course_id, r.window_start // 86_400_000_000): r.count_reviews for r in got} == expected


def _review(seq, partition, arrived, review_id, created, rating="4.0", course=(1, "C", "/c/")):
    """A made-up log record."""
    return (seq, partition, arrived, review_id, None, None, rating, created, created, ("T", "N", "D"), course)


def test_a_partition_that_lags_a_day_loses_nothing(spark, tmp_path):
    day = lambda d, h=0: dt.datetime(2020, 1, 1) + dt.timedelta(days=d, hours=h)
    fast = [_review(i, 0, day(10 + i), i, day(10 + i)) for i in range(4)]
    slow = [_review(10 + i, 1, day(9 + i), 10 + i, day(9 + i), course=None if i == 1 else (2, "D", "/d/")) for i in range(3)] + [_review(20, 1, day(12), 0, day(12))]
    landing = f"{tmp_path}/landing"
    for rows in (fast, slow):
        spark.createDataFrame(rows, REVIEW_LOG).coalesce(1).write.mode("append").parquet(landing)
    admitted = BatchLog(spark, f"{tmp_path}/admitted", sj.ADMITTED, ["id"])
    sj.run_query(lambda: sj.admissions_query(ss.review_stream(spark, landing), admitted, f"{tmp_path}/ck", fraud_pct=0).start())
    assert sorted(r.id for r in admitted.read_all().collect()) == [0, 1, 2, 3, 10, 11, 12]


def _recent_records(rows):
    """The recent changelog, row by row."""
    good = [r for r in rows if r[7] <= r[2] + dt.timedelta(days=1) and r[6] != "N/A"]
    out = {}
    for r in good:
        start = r[2].replace(hour=0, minute=0) - dt.timedelta(days=90)
        inside = lambda s: start <= s[7] < start + dt.timedelta(days=91)
        if inside(r):
            held = [s for s in good if s[0] <= r[0] and s[10][0] == r[10][0] and inside(s)]
            out[r[0]] = (str(r[10][0]), len(held), sum(float(s[6]) for s in held), sum(s[6] == "5.0" for s in held), max(s[7] for s in held),
                         max(held, key=lambda s: (s[7], s[3], s[0]))[10][1])
    return out


def test_recent_changelog_equals_a_row_by_row_version(spark, tmp_path):
    rng = random.Random(21)
    rows = []
    for seq in range(240):
        # arrival days move on, at times back, and reviews come up to 200 days late
        arrived = dt.datetime(2020, 1, 1) + dt.timedelta(days=seq // 2 + rng.choice([0, 0, 0, -3, 40]), hours=rng.randrange(24))
        created = arrived - dt.timedelta(days=rng.choice([0, 0, 1, 60, 90, 91, 200, -1, -5]), hours=rng.randrange(20))
        course = rng.choice([1, 1, 1, 2])
        rows.append(_review(seq, 0, arrived, rng.randrange(200), created, rng.choice(["5.0", "4.5", "3.0", "N/A"]), (course, f"title {rng.randrange(5)}", "/")))
    want = _recent_records(rows)
    for name, cuts in (("one", [0, 240]), ("three", [0, 7, 130, 240])):
        root = f"{tmp_path}/{name}"
        for a, b in zip(cuts, cuts[1:]):
            spark.createDataFrame(rows[a:b], REVIEW_LOG).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        out = BatchLog(spark, f"{root}/out", sj.RECENT_RECORD, ["record_seq"])
        cells = BatchLog(spark, f"{root}/cells", T._parse_datatype_string(recent_log.CELL), ["course_id", "day", "arrived"])
        held = BatchLog(spark, f"{root}/quarantine", sj.BAD_CLOCK, ["record_seq"])
        start = lambda: sj.recent_changelog_query(ss.review_stream(spark, f"{root}/landing"), out, cells, held, f"{root}/ck", fraud_pct=0).start()
        sj.run_query(start, stop_after_batches=1)
        sj.run_query(start)
        got = out.read_all().collect()
        assert {r.record_seq: (r.record_key, r.count_reviews, r.sum_rating, r.count_five_stars, r.last_review_time, r.course_title) for r in got} == want
        assert len(got) == len(want)
        assert held.read_all().count() == sum(r[7] > r[2] + dt.timedelta(days=1) for r in rows)


def test_a_stream_that_has_not_caught_up_raises(spark, small):
    root, log = _land(spark, small)
    admitted = BatchLog(spark, f"{root}/out", sj.ADMITTED, ["id"])
    with pytest.raises(TimeoutError):
        sj.run_query(lambda: sj.admissions_query(ss.review_stream(spark, f"{root}/landing"), admitted, f"{root}/ck").start(), timeout_s=0)


def test_edit_corrections_add_up_to_latest_versions(spark, tmp_path):
    rng = random.Random(9)
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    rows = []
    for seq in range(300):
        if rows and rng.random() < 0.1:
            rows.append((seq, *rng.choice(rows)[1:]))  # a redelivery
            continue
        review = list(_review(seq, 0, day(seq), rng.randrange(90), day(rng.randrange(9)), rng.choice(["5.0", "4.5", "N/A"]), (rng.randrange(4), f"t{seq}", "/")))
        review[8] = day(rng.randrange(20))
        rows.append(tuple(review))
    for a, b in ((0, 11), (11, 200), (200, 300)):
        spark.createDataFrame(rows[a:b], REVIEW_LOG).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    out = BatchLog(spark, f"{tmp_path}/out", sj.CORRECTION, ["record_seq", "kind"])
    current = BatchLog(spark, f"{tmp_path}/current", sj.VERSION, ["id"])
    table = ServingTable(spark, f"{tmp_path}/serving")
    start = lambda: sj.edit_corrections_query(ss.review_stream(spark, f"{tmp_path}/landing"), out, current, table, f"{tmp_path}/ck", fraud_pct=50).start()
    sj.run_query(start, stop_after_batches=1)
    sj.run_query(start)
    latest = routing.valid_reviews(versions.latest_review_version(flatten_reviews(spark.createDataFrame(rows, REVIEW_LOG))), 50)
    want = stats.lifetime_stats(latest)
    assert sorted(map(str, table.read().collect())) == sorted(map(str, want.collect()))
    signed = out.read_all().drop("batch").collect()
    assert len({(r.record_seq, r.kind) for r in signed}) == len(signed) and {r.kind for r in signed} == {"add", "retract"}
    for r in want.collect():
        own = [x for x in signed if x.course_id == r.course_id]
        assert sum(1 if x.kind == "add" else -1 for x in own) == r.count_reviews
        assert sum(float(x.rating) for x in own) == r.sum_rating


def test_recent_changelog_stores_no_more_than_its_reviews(spark, monkeypatch):
    stored = []

    def counted(df, name):
        stored.append((name, (table := materialize(df, name)).count()))
        return table

    monkeypatch.setattr(recent_log, "materialize", counted)
    # one made-up review a day, so each stands in the windows of many days
    reviews = spark.range(60).selectExpr("id AS record_seq", "id", "1L AS course_id", "'t' AS course_title", "timestamp_seconds(86400 * id) AS created",
                                         "timestamp_seconds(86400 * id) AS ingest_time", "'5.0' AS rating")
    records = recent_log.changelog(materialize(recent_log.narrow(reviews), "rows"))
    assert sorted(r.count_reviews for r in records.collect()) == list(range(1, 61))
    assert stored and all(n <= 60 for _, n in stored)


@pytest.mark.parametrize("name", ["panes", "changelog", "edits", "hopping"])
def test_a_batch_is_computed_once(spark, tmp_path, name):
    # made-up reviews of 40 days, in two files
    rows = [_review(i, 0, dt.datetime(2020, 1, 1) + dt.timedelta(days=i), i, dt.datetime(2020, 1, 1) + dt.timedelta(days=i)) for i in range(40)]
    for part in (rows[:20], rows[20:]):
        spark.createDataFrame(part, REVIEW_LOG).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    read = spark.sparkContext.accumulator(0)

    def seen(rating):
        read.add(1)
        return rating

    reviews = ss.review_stream(spark, f"{tmp_path}/landing").withColumn("rating", F.udf(seen, "string").asNondeterministic()("rating"))
    log = lambda folder, schema, *key: BatchLog(spark, f"{tmp_path}/{folder}", schema, key)
    bad, checkpoint = log("bad", sj.BAD_CLOCK, "record_seq"), f"{tmp_path}/ck"
    query = {
        "panes": lambda: sj.recent_panes_query(reviews, log("panes", sj.PANE_DELTA, "course_id", "day"), bad, checkpoint),
        "changelog": lambda: sj.recent_changelog_query(reviews, log("out", sj.RECENT_RECORD, "record_seq"),
                                                       log("cells", T._parse_datatype_string(recent_log.CELL), "course_id", "day", "arrived"), bad, checkpoint),
        "edits": lambda: sj.edit_corrections_query(reviews, log("out", sj.CORRECTION, "record_seq", "kind"), log("current", sj.VERSION, "id"),
                                                   ServingTable(spark, f"{tmp_path}/serving"), checkpoint),
        "hopping": lambda: sj.hopping_windows_query(reviews, log("sums", sj.WINDOW_SUMS, "course_id", "first", "last"),
                                                    log("carried", sj.LAST_TIMES, "log_partition"), checkpoint),
    }[name]
    sj.run_query(lambda: query().start())
    assert read.value == 40
