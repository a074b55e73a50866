"""Ingest of API pages: planning, parsing, quarantine reasons, rating text and replay order."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from starfold.schemas import API_PAGES
from starfold.sources import api_pages as ap

# A made-up review element in the API's shape (names and ids are invented).
REVIEW = {"id": 5120, "title": "Clear examples", "content": "The second half moves fast.", "rating": 4.0,
          "created": "2021-06-04T07:08:09Z", "modified": "2021-07-01T10:11:12Z", "extra": [1],
          "user": {"title": "Ada Reader", "name": "Ada", "display_name": "Ada R.", "extra": None},
          "course": {"id": 42, "title": "Bread Baking", "url": "/bread-baking/"}}


def _page(fetch_id, results, course=42, page=1, size=50, status=200, raw=None, count=None):
    body = raw if raw is not None else json.dumps({"count": count if count is not None else len(results),
                                                   "next": None, "previous": "p", "results": results})
    return (fetch_id, course, page, size, 1, dt.datetime(2020, 1, 1), status, body)


def _review(i, created, **kw):
    r = json.loads(json.dumps(REVIEW))
    r.update({"id": i, "created": created, "modified": created}, **kw)
    return r


def test_page_plan(spark):
    courses = spark.createDataFrame([(1, 0), (2, 1), (3, 100), (4, 101), (5, None)],
                                    "course_id long, reported_count long")
    plan = ap.page_plan(courses).collect()
    got = {}
    for r in plan:
        got.setdefault(r.course_id, []).append((r.fetch_order, r.page))
    assert {k: [p for _, p in sorted(v)] for k, v in got.items()} == {2: [1], 3: [2, 1], 4: [3, 2, 1]}


def test_parse_review_user_course(spark):
    text = json.dumps({"count": 1, "next": None, "previous": None, "results": [REVIEW]})
    pages = spark.createDataFrame([_page(1, [], raw=text)], API_PAGES)
    fields = ap.with_element_fields(ap.explode_results(ap.with_parsed_body(pages))).first()
    assert (fields.id, fields.title, fields.content, fields.rating) == (5120, "Clear examples", "The second half moves fast.", "4.0")
    assert fields.created == dt.datetime(2021, 6, 4, 7, 8, 9)
    assert fields.modified == dt.datetime(2021, 7, 1, 10, 11, 12)
    assert (fields.user_title, fields.user_name, fields.user_display_name) == ("Ada Reader", "Ada", "Ada R.")
    assert (fields.course_id, fields.course_title, fields.course_url) == (42, "Bread Baking", "/bread-baking/")
    assert fields.reason is None


def test_title_from_content(spark):
    r = _review(1, "2017-03-30T20:13:54Z", title="a", content="b")
    pages = spark.createDataFrame([_page(1, [r])], API_PAGES)
    fields = ap.with_element_fields(ap.explode_results(ap.with_parsed_body(pages)))
    assert ap.reviews_from_elements(fields).first().title == "a"
    assert ap.reviews_from_elements(fields, title_from_content=True).first().title == "b"


def test_rating_text_forms(spark):
    raw = ('{"count": 5, "results": [' + ", ".join(
        json.dumps(_review(i, "2017-03-30T20:13:54Z")).replace('"rating": 4.0', f'"rating": {v}')
        for i, v in enumerate(["4.0", "4.5", "4.50", "5", '"4.5"'])) + "]}")
    pages = spark.createDataFrame([_page(1, [], raw=raw)], API_PAGES)
    got = [r.rating for r in ap.with_element_fields(ap.explode_results(ap.with_parsed_body(pages)))
           .orderBy("position").collect()]
    assert got == ["4.0", "4.5", "4.5", "5", None]


def test_quarantine_reasons(spark):
    # Deliberately malformed elements and bodies, made up for the test.
    good = _review(1, "2017-03-30T20:13:54Z")
    no_course = {k: v for k, v in _review(2, "2017-03-30T20:13:54Z").items() if k != "course"}
    bad_user = _review(3, "2017-03-30T20:13:54Z", user={"title": "x", "name": 5, "display_name": "y"})
    bad_id = _review(4, "2017-03-30T20:13:54Z", id="4")
    bad_date = _review(5, "2015-02-30T01:00:00Z")
    bad_mod = _review(6, "2017-03-30T20:13:54Z", modified="yesterday")
    null_text = _review(7, "2017-03-30T20:13:54Z", title=None, content=None)
    rows = [_page(1, [good, no_course, bad_user, bad_id, bad_date, bad_mod, null_text]),
            _page(2, [], raw='{"count": 3, "results": [{"id": 1, "rat'),
            _page(3, [], raw="<html><body>Bad Gateway</body></html>"),
            _page(4, [], status=503, raw=None)]
    pages = spark.createDataFrame(rows, API_PAGES)
    got = sorted((r.fetch_id, r.position, r.reason) for r in ap.reject_malformed(pages).collect())
    assert got == [(1, 1, "missing_course"), (1, 2, "missing_user"), (1, 3, "bad_id"), (1, 4, "bad_created"),
                   (1, 5, "bad_modified"), (2, None, "unparseable_body"), (3, None, "unparseable_body")]


def test_page_order_and_resolution(spark):
    # 70 reviews served newest first in pages of 30: pages 3, 2, 1 hold 10, 30, 30 rows.
    base = dt.datetime(2016, 1, 1)
    newest_first = [_review(i, (base + dt.timedelta(days=i)).strftime("%Y-%m-%dT%H:%M:%SZ"))
                    for i in range(69, -1, -1)]
    pages = [newest_first[0:30], newest_first[30:60], newest_first[60:70]]
    rows = [_page(10 + p, pages[p - 1], page=p, size=30, count=70) for p in (3, 2, 1)]
    rows.append(_page(9, [], page=2, size=30, status=500, raw=None))
    rows.append(_page(20, pages[1], page=2, size=30, count=70))
    df = spark.createDataFrame(rows, API_PAGES)
    reviews, bad = ap.ingest(df, page_size=30, chunks=3)
    got = [r.id for r in reviews.orderBy("replay_rank").collect()]
    assert got == list(range(70)) and bad.count() == 0
    res = {r.page: r for r in ap.resolve_pages(df).collect()}
    assert res[2].attempts == 3 and res[2].failed_attempts == 1 and res[2].chosen_fetch_id == 20
    assert res[2].refetched and res[3].resolved and not res[3].refetched


def test_parse_page_links(spark):
    body = json.dumps({"count": 9, "next": "n", "previous": None, "results": [REVIEW], "extra": 1})
    pages = spark.createDataFrame([_page(1, [], raw=body), _page(2, [], raw='{"results": []}')], API_PAGES)
    got = {r.fetch_id: r for r in ap.parse_page(pages).collect()}
    assert (got[1].parse_ok, got[1]["count"], got[1].next, got[1].previous, got[1].n_results) == (True, 9, "n", "", 1)
    assert not got[2].parse_ok and got[2]["count"] is None


def test_odd_pages_ingest(spark, odd):
    from starfold.schemas import read_table
    pages = read_table(spark, odd, "api_pages")
    reviews, bad = ap.ingest(pages)
    n = reviews.count()
    assert n > 0
    assert reviews.where(F.col("created").isNull() | F.col("rating").isNull()).count() == 0
    assert bad.select("reason").distinct().count() >= 1


def test_white_space_around_a_body_is_allowed(spark):
    text = json.dumps({"count": 1, "next": None, "previous": None, "results": [REVIEW]})
    pages = spark.createDataFrame([_page(i, [], raw=raw) for i, raw in enumerate([f"\r\n\t{text} \n", f"[{text}]", text[:-1]])], API_PAGES)
    assert [r.parse_ok for r in ap.with_parsed_body(pages).orderBy("fetch_id").collect()] == [True, False, False]


def test_newest_complete_answer_of_each_page_counts(spark):
    whole, cut = json.dumps({"count": 1, "results": [REVIEW]}), '{"count": 1, "resu'
    rows = [_page(1, [], page=1, raw=whole), _page(2, [], page=1, raw=whole), _page(3, [], page=1, raw=cut), _page(4, [], page=1, status=500, raw=whole),
            _page(5, [], page=2, raw='{"count": 1}'), _page(6, [], page=3, raw=cut), _page(7, [], page=4, raw='{"count": 1, "results": []}')]
    pages = spark.createDataFrame(rows, API_PAGES)
    assert sorted(r.fetch_id for r in ap.chosen_responses(pages).collect()) == [2, 5, 7]
    reviews, bad = ap.ingest(pages)
    assert [(r.page, r.position, r.id) for r in reviews.collect()] == [(1, 0, REVIEW["id"])]
    assert [tuple(r) for r in bad.collect()] == [(5, None, ap.UNPARSEABLE_BODY)]
