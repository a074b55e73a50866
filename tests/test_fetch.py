"""The paged fetch: retries on failure, one usable response per page, stop at an empty page."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from starfold.sources import api_pages
from starfold.sources.fetch import fetch_pages


def fake_api(row: dict) -> tuple[int, str | None]:
    """A made-up API for the test: course 1 has 3 pages, page 2 fails on its first try;
    course 2 plans 3 pages but its second page in fetch order comes back empty."""
    course, page, attempt = row["course_id"], row["page"], row["attempt"]
    if course == 1 and page == 2 and attempt == 1:
        return 503, None
    empty = course == 2 and page == 2
    results = [] if empty else [{"id": course * 100 + page}]
    return 200, json.dumps({"count": 3, "next": None, "previous": None, "results": results})


def test_fetch_retries_and_stops_at_empty_page(spark):
    courses = spark.createDataFrame([(1, 150), (2, 150), (3, 0)], "course_id long, reported_count long")
    plan = api_pages.page_plan(courses)
    got = fetch_pages(plan, fake_api, max_attempts=3, pause_s=0.0, tasks=4)
    rows = sorted((r.course_id, r.page, r.attempt, r.status) for r in got.collect())
    assert rows == [(1, 1, 1, 200), (1, 2, 1, 503), (1, 2, 2, 200), (1, 3, 1, 200),
                    (2, 2, 1, 200), (2, 3, 1, 200)]
    ids = [r.fetch_id for r in got.orderBy("course_id", "fetch_order", "attempt").collect()]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)
    resolved = api_pages.resolve_pages(got.withColumn("fetched_at", F.current_timestamp()))
    assert resolved.where(F.col("resolved")).count() == 5


def test_each_attempt_is_one_request(spark, tmp_path):
    def counted(row):
        with open(tmp_path / "requests", "a") as f:
            f.write(f"{row['course_id']} {row['page']} {row['attempt']}\n")
        return fake_api(row)

    courses = spark.createDataFrame([(1, 150), (2, 150)], "course_id long, reported_count long")
    fetch_pages(api_pages.page_plan(courses), counted, max_attempts=3, pause_s=0.0, tasks=4).collect()
    requests = (tmp_path / "requests").read_text().splitlines()
    # page 1 of course 2 lies behind its stop
    assert len(set(requests)) == len(requests) and "2 1 1" not in requests and len(requests) == 6


def test_page_that_keeps_failing_raises(spark):
    plan = api_pages.page_plan(spark.createDataFrame([(1, 150)], "course_id long, reported_count long"))
    with pytest.raises(RuntimeError, match="page 2 of course 1"):
        fetch_pages(plan, fake_api, max_attempts=1, pause_s=0.0, tasks=2)
    kept = fetch_pages(plan, fake_api, max_attempts=1, pause_s=0.0, tasks=2, keep_failed=True)
    assert sorted((r.page, r.status) for r in kept.collect()) == [(1, 200), (2, 503), (3, 200)]


def test_a_stopped_course_is_not_asked_again(spark, tmp_path):
    def api(row):  # made up: the third page in fetch order of course 1 is empty; course 2 has 40 full pages
        with open(tmp_path / "requests", "a") as f:
            f.write(f"{row['course_id']} {row['fetch_order']}\n")
        return 200, json.dumps({"count": 9, "next": None, "previous": None, "results": [] if row["course_id"] == 1 and row["fetch_order"] == 3 else [{}]})

    courses = spark.createDataFrame([(1, 2000), (2, 2000)], "course_id long, reported_count long")
    got = fetch_pages(api_pages.page_plan(courses), api, pause_s=0.0, tasks=4).collect()
    asked = [tuple(map(int, line.split())) for line in (tmp_path / "requests").read_text().splitlines()]
    # waves end at places 2, 6, 14, 30 and 62
    assert sorted(asked) == [(1, i) for i in range(1, 7)] + [(2, i) for i in range(1, 41)]
    assert sorted((r.course_id, r.fetch_order) for r in got) == [(1, 1), (1, 2), (1, 3)] + [(2, i) for i in range(1, 41)]


def test_page_without_a_status_raises(spark):
    plan = api_pages.page_plan(spark.createDataFrame([(1, 50)], "course_id long, reported_count long"))
    with pytest.raises(RuntimeError, match="page 1 of course 1"):
        fetch_pages(plan, lambda row: (None, None), max_attempts=2, pause_s=0.0, tasks=1)
