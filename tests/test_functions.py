"""Column functions: rating parts, bucket key, ISO-8601 parsing, instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starfold.functions.hashing import bucket_of
from starfold.functions.timestamps import instant, iso_instant, utc_day_start
from starfold.operators.stats import with_rating_parts


def test_rating_parts(spark):
    df = spark.createDataFrame([(r,) for r in ["4.5", "-4.0", "5", "N/A", "", "4.25", None, "--5.0", " 4.0"]],
                               "rating string")
    got = {r.rating: (r.sign, r.magnitude, r.value) for r in with_rating_parts(df).collect()}
    assert got["4.5"] == (1, "4.5", 4.5)
    assert got["-4.0"] == (-1, "4.0", -4.0)
    assert got["5"] == (1, "5", 5.0)
    assert got["N/A"] == (1, "N/A", None)
    assert got[""] == (1, "", None)
    assert got["4.25"] == (1, "4.25", 4.25)
    assert got[None] == (1, None, None)
    assert got["--5.0"] == (-1, "5.0", None)
    assert got[" 4.0"][1] == " 4.0" and got[" 4.0"][2] is None


def test_bucket_of_known_key(spark):
    # Key of order 0 of the shared tables as a stand-in review; its bucket is 83.
    key = ("1:0|8:Review 0|~|3:5.0|12:907372800000|12:907372800000|8:User 899|4:U899|8:User 899|2:49|"
           "9:Course 49|11:/course-49/")
    assert spark.range(1).select(bucket_of(F.lit(key)).alias("b")).first().b == 83


def test_iso_instants(spark):
    texts = ["2021-06-04T07:08:09Z", "2019-11-12T13:14:15.160Z", "2015-01-08T20:13:59+05:30",
             "2015-02-30T01:00:00Z", "2015-01-01T25:00:00Z", "2015-01-01", "not a date",
             "2015-01-01T10:00:00.1239Z", "2015-01-01T10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", iso_instant(F.col("t")).alias("ts"))
    got = {r.t: r.ts for r in df.collect()}
    assert got["2021-06-04T07:08:09Z"] == dt.datetime(2021, 6, 4, 7, 8, 9)
    assert got["2019-11-12T13:14:15.160Z"] == dt.datetime(2019, 11, 12, 13, 14, 15, 160000)
    assert got["2015-01-08T20:13:59+05:30"] == dt.datetime(2015, 1, 8, 14, 43, 59)
    assert got["2015-02-30T01:00:00Z"] is None
    assert got["2015-01-01T25:00:00Z"] is None
    assert got["2015-01-01"] is None
    assert got["not a date"] is None
    assert got["2015-01-01T10:00:00.1239Z"] == dt.datetime(2015, 1, 1, 10, 0, 0, 123000)
    assert got["2015-01-01T10:00:00"] == dt.datetime(2015, 1, 1, 10, 0, 0)


def test_review_json_case_millis(spark):
    df = spark.range(1).select(F.unix_millis(iso_instant(F.lit("2021-06-04T07:08:09Z"))).alias("c"),
                               F.unix_millis(iso_instant(F.lit("2021-07-01T10:11:12Z"))).alias("m"))
    r = df.first()
    assert (r.c, r.m) == (1622790489000, 1625134272000)


def test_instant_and_day_start(spark):
    r = spark.range(1).select(utc_day_start(instant("2026-09-15 12:00:00")).alias("d"),
                              instant("2001-07-15T00:00:00Z").alias("m")).first()
    assert r.d == dt.datetime(2026, 9, 15)
    assert r.m == dt.datetime(2001, 7, 15)
