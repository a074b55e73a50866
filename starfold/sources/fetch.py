"""Fetching planned pages from a paged review API, on the executors.

A course stops at its first empty page in fetch order, so its later pages need
not be asked for. Pages are fetched in waves: two pages of every course, then the
next four, the next eight and so on, and only of courses that have not stopped. The
pages of a wave are fetched in parallel, spread over tasks by course and page
rather than one course per task. Each request is retried on a transport
error or a non-200 status, up to ``max_attempts``, with a pause between
tries. Every attempt is stored once as a raw response row before anything is
derived from it, so no page is requested again. Responses of the stopping wave
that lie behind the stop are dropped.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.request
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.operators.scan import materialize
from starfold.session import ship_package

# Fields requested from the API for each review.
REVIEW_FIELDS_PARAM = "title,content,rating,created,modified,user_modified,user,course"
RETRY_PAUSE_S = 0.7
MAX_ATTEMPTS = 5

RESPONSES = T.StructType([
    T.StructField("course_id", T.LongType()), T.StructField("page", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()), T.StructField("fetch_order", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
])

Fetch = Callable[[dict], tuple[int | None, str | None]]


def http_fetch(url_template: str, timeout_s: float = 30.0) -> Fetch:
    """A fetch function for an HTTP API; ``url_template`` takes course_id, page,
    page_size and fields, e.g. ``https://host/courses/{course_id}/reviews?page={page}&page_size={page_size}&fields={fields}``."""
    def fetch(row: dict) -> tuple[int, str | None]:
        url = url_template.format(fields=REVIEW_FIELDS_PARAM, **row)
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, None
        except OSError:
            return 0, None
    return fetch


def _fetch_partition(fetch: Fetch, max_attempts: int, pause_s: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for plan in batches:
            for row in plan.to_dict("records"):
                out = []
                for attempt in range(1, max_attempts + 1):
                    status, body = fetch({**row, "attempt": attempt})
                    out.append({"course_id": row["course_id"], "page": row["page"], "page_size": row["page_size"],
                                "fetch_order": row["fetch_order"], "attempt": attempt,
                                "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                                "status": status, "body": body})
                    if status == 200:
                        break
                    if attempt < max_attempts and pause_s > 0:
                        time.sleep(pause_s)
                # one page at a time, so a task never holds many bodies
                yield pd.DataFrame(out, columns=RESPONSES.names)
    return run


def _is_empty(body: F.Column) -> F.Column:
    results = F.try_variant_get(F.try_parse_json(body), "$.results", "array<variant>")
    return F.coalesce(F.size(results) == 0, F.lit(False))


def fetch_pages(plan: DataFrame, fetch: Fetch, max_attempts: int = MAX_ATTEMPTS,
                pause_s: float = RETRY_PAUSE_S, tasks: int | None = None, keep_failed: bool = False) -> DataFrame:
    """Raw responses (one row per attempt) of every planned page, with ``fetch_id``
    growing with course, fetch order and attempt. Store the result once: ids
    are assigned when it is computed.

    The requests are made by this call. It raises when a page before its course's
    stop has no good response after ``max_attempts``; with ``keep_failed`` such
    pages stay in the result for a later fetch instead.
    """
    ship_package(plan.sparkSession)
    n = tasks or int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    good = F.coalesce(F.col("status") == 200, F.lit(False))  # no status when the connection broke
    furthest = plan.agg(F.max("fetch_order")).first()[0] or 0
    waves, stops, first = [], [], 1
    while not waves or first <= furthest:
        wave = plan.where(F.col("fetch_order").between(first, 2 * first))
        if stops:
            wave = wave.join(reduce(DataFrame.unionByName, stops), "course_id", "left_anti")
        waves.append(materialize(wave.repartition(n, "course_id", "page").mapInPandas(_fetch_partition(fetch, max_attempts, pause_s), RESPONSES), "responses"))
        stops.append(waves[-1].where(good & _is_empty(F.col("body"))).select("course_id"))
        first = 2 * first + 1
    raw = reduce(DataFrame.unionByName, waves)
    stop = raw.where(good & _is_empty(F.col("body"))).groupBy("course_id").agg(F.min("fetch_order").alias("stop_order"))
    kept = (raw.join(stop, on="course_id", how="left")
               .where(F.col("stop_order").isNull() | (F.col("fetch_order") <= F.col("stop_order")))
               .drop("stop_order"))
    if not keep_failed:
        failed = kept.groupBy("course_id", "page").agg(F.max(good).alias("good")).where("NOT good")
        if (pages := failed.count()):
            example = failed.first()
            raise RuntimeError(f"{pages} pages failed {max_attempts} times, among them page {example.page} of course {example.course_id}")
    # Range partitions in request order, so the generated ids grow with it.
    ordered = kept.repartitionByRange(n, "course_id", "fetch_order", "attempt").sortWithinPartitions(
        "course_id", "fetch_order", "attempt")
    return ordered.withColumn("fetch_id", F.monotonically_increasing_id())
