"""Serving history, refetch plan, moderation corrections and resumed splits on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from starfold.operators import changelog
from starfold.plans import corrections
from starfold.plans.changelog import serving_table_history
from starfold.schemas import API_PAGES, STAT_COLUMNS, STATISTIC
from starfold.sources import api_pages

DAY = dt.datetime(2020, 1, 1)


def _page(fetch_id, course, page, count, n, size=50, body=None):
    """A made-up response with ``n`` of ``count`` reviews."""
    return (fetch_id, course, page, size, 1, DAY, 200, body or json.dumps({"count": count, "next": None, "previous": None, "results": [{}] * n}))


def _plan(spark, rows):
    return {(r.course_id, r.page): (r.missing_places, r.fetch_order) for r in api_pages.refetch_plan(spark.createDataFrame(rows, API_PAGES)).collect()}


def test_refetch_finds_reviews_that_slipped_past(spark):
    assert _plan(spark, [_page(1, 7, 2, 100, 50), _page(2, 7, 1, 103, 50)]) == {(7, 2): (3, 1)}


def test_refetch_equals_a_place_by_place_version(spark):
    rng = random.Random(5)
    rows, want, fetch_id = [], {}, 0
    for course in range(60):
        count, held, latest = rng.randrange(0, 400), {}, None
        for page in rng.sample(range(1, 9), rng.randrange(0, 9)) + [1]:
            count = max(0, count + rng.choice([0, 0, 1, 7, 60, -5]))
            fetch_id += 1
            broken = rng.random() < 0.1
            n = max(0, min(50, count - 50 * (page - 1)) - rng.choice([0, 0, 0, 4]))
            rows.append(_page(fetch_id, course, page, count, n, body="{" if broken else None))
            if not broken:
                held[page], latest = (count, n), count
        if latest is None:
            continue
        covered = {50 * (p - 1) + latest - c + i for p, (c, n) in held.items() for i in range(1, n + 1)}
        missing = {}
        for place in set(range(1, latest + 1)) - covered:
            missing[(place - 1) // 50 + 1] = missing.get((place - 1) // 50 + 1, 0) + 1
        want |= {(course, p): (missing[p], i + 1) for i, p in enumerate(sorted(missing, reverse=True))}
    assert _plan(spark, rows) == want and len(want) > 50


def _stat(course, title, average, count):
    return (course, title, average, count, count, 0, 0, 0, 0, 0, DAY, 4.0 * count)


def test_serving_history(spark):
    nan = float("nan")
    starting = spark.createDataFrame([("a", *_stat(1, "x", nan, 0)), ("a", *_stat(3, "z", 4.0, 1))], f"stat_table string, {STATISTIC.simpleString()[7:-1].replace(':', ' ')}")
    records = [(5, _stat(1, "x", nan, 0)), (6, _stat(1, "x", 4.0, 1)), (7, _stat(2, "y", None, 0)), (8, _stat(1, "x", 4.0, 1)), (9, _stat(1, "X", 4.0, 1)), (10, _stat(1, "x", 4.0, 1))]
    log = spark.createDataFrame([("a", seq, DAY + dt.timedelta(days=seq), *row) for seq, row in records],
                                f"stat_table string, record_seq long, emitted_at timestamp, {STATISTIC.simpleString()[7:-1].replace(':', ' ')}")
    day = lambda seq: None if seq is None else DAY + dt.timedelta(days=seq)
    got = {(r.course_id, r.version): (r.record_seq, r.valid_from, r.valid_to, r.course_title) for r in changelog.serving_history(log, starting).collect()}
    assert got == {(1, 1): (None, None, day(6), "x"), (1, 2): (6, day(6), day(9), "x"), (1, 3): (9, day(9), day(10), "X"), (1, 4): (10, day(10), None, "x"),
                   (2, 1): (7, day(7), None, "y"), (3, 1): (None, None, None, "z")}
