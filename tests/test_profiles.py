"""Turning points and copied reviews on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from starfold.operators import profiles

DAY = dt.datetime(2020, 1, 1)


def test_turning_point(spark):
    ratings = [(1, "4.0"), (1, "4.0"), (1, "2.0"), (1, "2.0"), (2, "3.0"), (3, "5.0"), (3, "5.0"), (4, "x"), (4, "1.0"), (4, "5.0"), (4, "1.0")]
    df = spark.createDataFrame([(c, r, DAY + dt.timedelta(days=i), i, i) for i, (c, r) in enumerate(ratings)],
                               "course_id long, rating string, created timestamp, id long, record_seq long")
    got = {r.course_id: r for r in profiles.rating_turning_points(df).collect()}
    assert set(got) == {1, 4}
    one = got[1]
    assert (one.changed_at, one.reviews_before, one.reviews_after, one.average_before, one.average_after) == (DAY + dt.timedelta(days=2), 2, 2, 4.0, 2.0)
    assert one.strength == pytest.approx(1.0)
    assert got[4].reviews_before == 1  # of two equal gaps the first


def test_copied_bursts(spark):
    hours = [(1, 7, "Great  Course", 0), (2, 7, "great\tcourse", 24), (2, 7, "great course", 25), (3, 7, "greatcourse", 48), (4, 7, "great course", 73),
             (5, 7, "great course", 74), (6, 8, "great course", 1), (7, 7, None, 1), (8, 7, " ", 1), (9, 7, "", 1), (10, 8, "mine", 1), (10, 8, "mine", 2)]
    df = spark.createDataFrame([(i, r, c, DAY + dt.timedelta(hours=h), text) for i, (r, c, text, h) in enumerate(hours)],
                               "record_seq long, id long, course_id long, created timestamp, content string")
    got = {}
    for r in profiles.copied_bursts(df).collect():
        got.setdefault(r.burst, set()).add(r.id)
    assert got == {0: {1, 2, 3}, 4: {4, 5}}
