"""Structured Streaming forms of the jobs.

Every query keeps its progress (and its state, where it has any) in a
checkpoint folder, so it can stop at any point and resume where it left off:

* the split writes through the file sink, whose commit log makes each record
  land exactly once, however often a batch is retried;
* foreachBatch sinks write per-batch versions named by the batch id, so a
  batch replayed after a restart rewrites the same version instead of
  adding to it;
* what later batches need of earlier ones (the last event time of a log
  partition, the reviews admitted so far) is stored the same way, and a batch
  reads only what batches before it wrote. It is joined with Spark's own
  operators, so no key is ever followed by one Python call.

Functions named ``*_query`` return a ``DataStreamWriter`` ready to start;
``run_query`` starts one, optionally stopping it after some batches.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starfold.functions.timestamps import utc_date
from starfold.operators import recent_log, retention, routing, sequence, stats, versions, windows
from starfold.operators.scan import materialize
from starfold.schemas import STAT_COLUMNS, STATISTIC
from starfold.sources import api_pages
from starfold.sources.review_log import flatten_reviews
from starfold.sources.serving import BatchLog, ServingTable

TTL_DAYS = 90


# --- running queries -------------------------------------------------------------

def observed(query: StreamingQuery, name: str) -> list[dict]:
    """The observed metrics ``name`` of each completed micro-batch of a query."""
    return [p["observedMetrics"][name] for p in query.recentProgress if name in p.get("observedMetrics", {})]


def run_query(start: Callable[[], StreamingQuery], stop_after_batches: int | None = None,
              timeout_s: float | None = None) -> None:
    """Start a query and wait until it has caught up (``availableNow``), or stop it
    once ``stop_after_batches`` micro-batches have completed.

    With ``timeout_s``, a query that needs longer is stopped and raises TimeoutError:
    what it has written by then is only part of the input.
    """
    q = start()
    deadline = None if timeout_s is None else time.time() + timeout_s
    first = None
    try:
        while q.isActive:
            q.awaitTermination(0.1)
            last = q.lastProgress
            if last is not None and stop_after_batches is not None:
                first = last["batchId"] if first is None else first
                if last["batchId"] - first + 1 >= stop_after_batches:
                    break
            if deadline is not None and time.time() > deadline and q.isActive:
                raise TimeoutError(f"the stream has not caught up within {timeout_s} s")
        if q.exception() is not None:
            raise q.exception()
    finally:
        if q.isActive:
            q.stop()


def _writer(df: DataFrame, checkpoint: str, mode: str = "append") -> DataStreamWriter:
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))


def _stored_batches(df: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """Call ``write`` with every micro-batch, stored first.

    Each use of a batch reads its source and computes its columns again, the hash of the whole review
    among them. So select the needed columns, and a batch costs that once, however often it is used.
    """
    return _writer(df, checkpoint).foreachBatch(lambda batch, batch_id: write(materialize(batch, "micro_batch"), batch_id))


# --- split -----------------------------------------------------------------------

def routed_stream(reviews: DataFrame, fraud_pct: int = routing.FRAUD_PCT) -> DataFrame:
    """The log stream with bucket and route, records otherwise unchanged."""
    return routing.branch(reviews.withColumn("bucket", routing.nested_review_bucket()),
                          routing.fraud_routes(fraud_pct))


def split_query(reviews: DataFrame, out_path: str, checkpoint: str,
                fraud_pct: int = routing.FRAUD_PCT) -> DataStreamWriter:
    """Write valid and fraud records to their route folders through the file sink.

    Per-route record counts of every micro-batch are published as the
    observed metrics ``route_counts`` of the query's progress, without
    touching the outputs.
    """
    routed = routed_stream(reviews, fraud_pct).observe(
        "route_counts", F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("route") == F.lit(r)).alias(r) for r in (routing.VALID, routing.FRAUD)])
    return _writer(routed, checkpoint).format("parquet").partitionBy("route").option("path", out_path)


def fraud_counts_query(reviews: DataFrame, table: ServingTable, checkpoint: str,
                       fraud_pct: int = routing.FRAUD_PCT) -> DataStreamWriter:
    """Running valid and fraud record counts per course, upserted each batch."""
    routed = routed_stream(reviews, fraud_pct)
    counts = routed.groupBy(F.col("course.id").alias("course_id")).agg(
        F.count_if(F.col("route") == F.lit(routing.VALID)).alias("valid_records"),
        F.count_if(F.col("route") == F.lit(routing.FRAUD)).alias("fraud_records"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, version=batch_id + 1)

    return _writer(counts, checkpoint, "update").foreachBatch(upsert)


FRAUD_COUNTS = T.StructType([T.StructField("course_id", T.LongType()),
                             T.StructField("valid_records", T.LongType()),
                             T.StructField("fraud_records", T.LongType())])


# --- lifetime statistic --------------------------------------------------------------

CHANGELOG_RECORD = T.StructType([T.StructField("record_key", T.StringType()),
                                 *STATISTIC.fields])


def lifetime_stats_query(reviews: DataFrame, table: ServingTable, checkpoint: str,
                         fraud_pct: int = routing.FRAUD_PCT, changelog: BatchLog | None = None) -> DataStreamWriter:
    """Fold valid reviews into per-course state; each batch upserts the courses it changed.

    With ``changelog``, the changed statistics are also published each batch,
    keyed by course id text and tagged with the batch id (one record per change).
    """
    valid = routing.valid_reviews(flatten_reviews(reviews), fraud_pct)
    agg = stats.prepare(valid).groupBy("course_id").agg(*stats.stat_aggregates())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = stats.finish(batch)
        if changelog is not None:
            changelog.write(changed.withColumn("record_key", F.col("course_id").cast("string")), batch_id)
        table.upsert(changed, version=batch_id + 1)

    return _writer(agg, checkpoint, "update").foreachBatch(upsert)


def changelog_upsert_query(changelog: DataFrame, table: ServingTable, checkpoint: str,
                           topic: str = "long-term-stats") -> DataStreamWriter:
    """Apply each batch's newest record per course of ``topic`` to a serving table."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("topic") == F.lit(topic))
        table.upsert(rows.select(*STAT_COLUMNS, "record_seq"), order="record_seq", version=batch_id + 1)

    return _writer(changelog, checkpoint).foreachBatch(upsert)


# --- event time ----------------------------------------------------------------------

EVENT_TIME_OUT = T.StructType([T.StructField("record_seq", T.LongType()),
                               T.StructField("log_partition", T.IntegerType()),
                               T.StructField("event_time", T.TimestampType())])
LAST_TIMES = T.StructType([T.StructField("log_partition", T.IntegerType()), T.StructField("last_time", T.TimestampType())])


def event_time_query(reviews: DataFrame, out: BatchLog, carried: BatchLog, checkpoint: str, as_of: str) -> DataStreamWriter:
    """Event time of every record; ``carried`` keeps the last valid time per log partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out.write(sequence.event_time(batch, as_of, carried=carried.latest(before=batch_id)), batch_id)
        carried.write(sequence.last_times(batch), batch_id)

    return _writer(reviews, checkpoint).foreachBatch(write)


# --- admission, expiry and the trailing statistic --------------------------------------

ADMITTED = T.StructType([T.StructField("id", T.LongType()), T.StructField("record_seq", T.LongType()), T.StructField("course_id", T.LongType()),
                         T.StructField("course_title", T.StringType()), T.StructField("created", T.TimestampType()),
                         T.StructField("rating", T.StringType())])
RETRACTED = T.StructType([f for f in ADMITTED if f.name != "record_seq"])


def admissions_query(reviews: DataFrame, admitted: BatchLog, checkpoint: str, ttl_days: int = TTL_DAYS,
                     fraud_pct: int = routing.FRAUD_PCT) -> DataStreamWriter:
    """Admit each valid review once, on its first copy not expired on arrival.

    A copy is judged by its own arrival, and admissions are kept, so nothing depends on
    how far a log partition lags behind the others.
    """
    valid = routing.valid_reviews(flatten_reviews(reviews), fraud_pct)
    narrow = valid.select("id", "record_seq", "course_id", "course_title", "created", "ingest_time", "rating")

    def write(batch: DataFrame, batch_id: int) -> None:
        known = admitted.read_all(before=batch_id).select("id")
        admitted.write(retention.dedup_recent(batch, ttl_days).join(known, "id", "left_anti"), batch_id)

    return _writer(narrow, checkpoint).foreachBatch(write)


def retract_expired(admitted: BatchLog, retracted: BatchLog, as_of: str, run: int, ttl_days: int = TTL_DAYS) -> None:
    """Retract every admitted review that has left the trailing period at ``as_of`` and was not retracted before.

    Run it on a schedule, with a ``run`` number that grows; repeating a run changes nothing.
    """
    gone = retention.expire_reviews(admitted.read_all(), as_of, ttl_days)
    retracted.write(gone.join(retracted.read_all(before=run).select("id"), "id", "left_anti"), run)


def refresh_trailing(admitted: BatchLog, retracted: BatchLog, table: ServingTable) -> None:
    """Store the statistic of all admitted reviews that are not retracted."""
    left = admitted.read_all().join(retracted.read_all().select("id"), "id", "left_anti")
    table.replace(stats.fold(stats.prepare(left), order=("created", "id")))


# --- corrections for edited reviews -------------------------------------------------------

CORRECTION = T.StructType([T.StructField("record_seq", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("id", T.LongType()),
                           T.StructField("course_id", T.LongType()), T.StructField("rating", T.StringType())])
VERSION = T.StructType([T.StructField("id", T.LongType()), T.StructField("record_seq", T.LongType()), T.StructField("modified", T.TimestampType()),
                        T.StructField("course_id", T.LongType()), T.StructField("course_title", T.StringType()),
                        T.StructField("created", T.TimestampType()), T.StructField("rating", T.StringType()), T.StructField("counts", T.BooleanType())])


def edit_corrections_query(reviews: DataFrame, out: BatchLog, current: BatchLog, table: ServingTable, checkpoint: str,
                           fraud_pct: int = routing.FRAUD_PCT) -> DataStreamWriter:
    """Publish signed corrections so that each review counts once, in its latest version, and keep ``table`` at that statistic.

    ``current`` keeps the current version of every review. Only courses with a new version are folded again.
    """
    copies = versions.counted_versions(flatten_reviews(reviews), fraud_pct)

    def write(batch: DataFrame, batch_id: int) -> None:
        known = materialize(current.latest(before=batch_id).join(batch.select("id"), "id", "left_semi"), "known_versions")
        changes = materialize(versions.version_changes(batch, known), "version_changes")
        out.write(versions.signed_corrections(changes), batch_id)
        current.write(versions.latest_review_version(changes), batch_id)
        courses = changes.select(F.explode(F.array("course_id", "before.course_id")).alias("course_id")).where("course_id IS NOT NULL").distinct()
        counted = current.latest(before=batch_id + 1).where("counts").join(courses, "course_id", "left_semi")
        table.upsert(stats.fold(stats.prepare(counted)), version=batch_id + 1, drop=courses)

    return _stored_batches(copies, checkpoint, write)


# --- recent statistic from daily panes --------------------------------------------------

PANE_DELTA = T.StructType([
    T.StructField("course_id", T.LongType()), T.StructField("day", T.DateType()),
    *[T.StructField(c, T.LongType()) for c in stats.COUNT_COLUMNS],
    T.StructField("sum_rating", T.DoubleType()), T.StructField("max_created", T.TimestampType()),
    T.StructField("title_key", T.StructType([T.StructField("created", T.TimestampType()),
                                             T.StructField("id", T.LongType()),
                                             T.StructField("record_seq", T.LongType())])),
    T.StructField("course_title", T.StringType()),
])


def pane_deltas(valid_flat: DataFrame) -> DataFrame:
    """Partial daily panes of a batch of valid reviews (counts, sum, latest review and title)."""
    prepared = stats.prepare(valid_flat).withColumn("day", utc_date(F.col("created")))
    key = stats.order_struct(stats.DEFAULT_ORDER)
    aggs = [F.sum("sign").cast("long").alias("count_reviews")]
    for name, texts in stats.STAR_BUCKETS:
        aggs.append(F.sum(F.when(F.col("magnitude").isin(texts), F.col("sign")).otherwise(0)).cast("long").alias(name))
    aggs += [F.sum("value").alias("sum_rating"), F.max("created").alias("max_created"),
             F.max(key).alias("title_key"), F.max_by("course_title", key).alias("course_title")]
    return prepared.groupBy("course_id", "day").agg(*aggs).select(*PANE_DELTA.names)


def recent_panes_query(reviews: DataFrame, panes: BatchLog, quarantine: BatchLog, checkpoint: str,
                       fraud_pct: int = routing.FRAUD_PCT) -> DataStreamWriter:
    """Append each batch's pane deltas; bad-clock rows go to the quarantine.

    Panes are summed across batches when read, so a review arriving months
    late still lands in its day: nothing in the window is lost to lateness.
    A replayed batch overwrites its own delta folder.
    """
    valid = routing.valid_reviews(flatten_reviews(reviews), fraud_pct).select(
        "record_seq", "id", "course_id", "course_title", "created", "ingest_time", "rating")

    def write(batch: DataFrame, batch_id: int) -> None:
        bad = sequence.bad_clock()
        quarantine.write(batch.where(bad).select(*quarantine.schema.names), batch_id)
        panes.write(pane_deltas(batch.where(~bad)), batch_id)

    return _stored_batches(valid, checkpoint, write)


def merged_panes(panes: BatchLog) -> DataFrame:
    """Daily panes summed over every batch delta."""
    rows = panes.read_all()
    sums = [F.sum(c).cast("long").alias(c) for c in stats.COUNT_COLUMNS]
    return rows.groupBy("course_id", "day").agg(
        *sums, F.sum("sum_rating").alias("sum_rating"), F.max("max_created").alias("max_created"),
        F.max("title_key").alias("title_key"), F.max_by("course_title", "title_key").alias("course_title"))


def refresh_recent(panes: BatchLog, table: ServingTable, as_of: str, version: int | None = None) -> None:
    """Recompute the recent statistic of every known course at ``as_of`` from the
    panes and upsert it; run on a schedule so quiet courses roll over at midnight."""
    merged = merged_panes(panes)
    start, end = windows.current_window_bounds(as_of)
    in_w = (F.col("day") >= F.lit(start.date())) & (F.col("day") < F.lit(end.date()))
    sums = [F.sum(F.when(in_w, F.col(c)).otherwise(0)).cast("long").alias(c) for c in stats.COUNT_COLUMNS]
    agg = merged.groupBy("course_id").agg(
        *sums,
        F.coalesce(F.sum(F.when(in_w, F.col("sum_rating"))), F.lit(0.0)).alias("sum_rating"),
        F.max(F.when(in_w, F.col("max_created"))).alias("max_created"),
        F.max(in_w.cast("int")).alias("has_window"),
        F.max_by("course_title", F.when(in_w, F.col("title_key"))).alias("window_title"),
        F.max_by("course_title", "title_key").alias("lifetime_title"))
    has = F.col("has_window") == F.lit(1)
    refreshed = (agg.withColumn("course_title", F.when(has, F.col("window_title")).otherwise(F.col("lifetime_title")))
                    .withColumn("max_created", F.coalesce(F.col("max_created"), F.timestamp_micros(F.lit(0))))
                    .transform(stats.finish))
    table.upsert(refreshed, version=version)


# --- the recent statistic after every review -------------------------------------------------

RECENT_RECORD = T.StructType([T.StructField("record_seq", T.LongType()), *CHANGELOG_RECORD])
BAD_CLOCK = T.StructType([T.StructField("record_seq", T.LongType()), T.StructField("id", T.LongType()), T.StructField("course_id", T.LongType()),
                          T.StructField("created", T.TimestampType()), T.StructField("ingest_time", T.TimestampType())])


def recent_changelog_query(reviews: DataFrame, out: BatchLog, cells: BatchLog, quarantine: BatchLog, checkpoint: str,
                           fraud_pct: int = routing.FRAUD_PCT) -> DataStreamWriter:
    """Publish the recent statistic of a review's course after each review, keyed by course id text.

    ``cells`` keeps sums of what earlier batches brought. Reviews with a bad clock go to the quarantine.
    """
    valid = routing.valid_reviews(flatten_reviews(reviews), fraud_pct).select(
        "record_seq", "id", "course_id", "course_title", "created", "ingest_time", "rating")

    def write(batch: DataFrame, batch_id: int) -> None:
        quarantine.write(batch.where(sequence.bad_clock()), batch_id)
        rows = materialize(recent_log.narrow(batch), "recent_rows")
        out.write(recent_log.changelog(rows, cells.read_all(before=batch_id).drop("batch")), batch_id)
        cells.write(recent_log.cells(rows), batch_id)

    return _stored_batches(valid, checkpoint, write)


# --- hopping windows ---------------------------------------------------------------------

WINDOW_SUMS = T.StructType([
    T.StructField("course_id", T.LongType()), T.StructField("first", T.LongType()), T.StructField("last", T.LongType()), T.StructField("count_reviews", T.LongType()),
    T.StructField("sum_rating", T.DoubleType()), T.StructField("count_five_stars", T.LongType()), T.StructField("max_created", T.TimestampType()),
])


def hopping_windows_query(reviews: DataFrame, sums: BatchLog, carried: BatchLog, checkpoint: str,
                          size_days: int = windows.WINDOW_DAYS, fraud_pct: int = routing.FRAUD_PCT) -> DataStreamWriter:
    """All daily hopping windows per course, updated as reviews arrive, with no grace.

    A window closes once an earlier record of the same log partition is as new as its end; a late
    review still counts in its other windows. Reviews with a bad clock are left out, so that one
    future date cannot close every window. Each batch adds its ``sums``, which
    ``hopping_windows`` reads; ``carried`` keeps the newest time per log partition.
    """
    valid = routing.valid_reviews(flatten_reviews(reviews), fraud_pct).select(
        "record_seq", "log_partition", "course_id", "created", "rating", sequence.bad_clock().alias("bad_clock"))

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = carried.read_all(before=batch_id).groupBy("log_partition").agg(F.max("last_time").alias("last_time"))
        good = sequence.with_stream_time(batch, carried=newest).where("NOT bad_clock")
        sums.write(windows.open_window_sums(good, size_days), batch_id)
        carried.write(batch.where("NOT bad_clock").groupBy("log_partition").agg(F.max("created").alias("last_time")), batch_id)

    return _stored_batches(valid, checkpoint, write)


def hopping_windows(sums: BatchLog, size_days: int = windows.WINDOW_DAYS) -> DataFrame:
    """Statistic of every window over all batches so far."""
    return windows.summed_windows(sums.read_all(), size_days)


# --- page ingest -----------------------------------------------------------------------

INGESTED = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("request_course_id", T.LongType()),
    T.StructField("page", T.IntegerType()), T.StructField("page_size", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("id", T.LongType()), T.StructField("title", T.StringType()), T.StructField("content", T.StringType()),
    T.StructField("rating", T.StringType()), T.StructField("created", T.TimestampType()),
    T.StructField("modified", T.TimestampType()), T.StructField("user_title", T.StringType()),
    T.StructField("user_name", T.StringType()), T.StructField("user_display_name", T.StringType()),
    T.StructField("course_id", T.LongType()), T.StructField("course_title", T.StringType()),
    T.StructField("course_url", T.StringType()), T.StructField("reason", T.StringType()),
])
CHOSEN = T.StructType([T.StructField("course_id", T.LongType()), T.StructField("page", T.IntegerType()),
                       T.StructField("page_size", T.IntegerType()), T.StructField("fetch_id", T.LongType())])


def page_ingest_query(pages: DataFrame, elements: BatchLog, chosen: BatchLog, checkpoint: str,
                      page_size: int = api_pages.PAGE_SIZE) -> DataStreamWriter:
    """Per batch: the newest usable response of each page and its parsed elements
    (well-formed or with a quarantine reason). A page's later response wins when read."""
    def write(batch: DataFrame, batch_id: int) -> None:
        picked = api_pages.chosen_responses(batch, page_size)
        chosen.write(picked.select(*CHOSEN.names), batch_id)
        fields = api_pages.with_element_fields(api_pages.explode_results(picked))
        bodies = picked.where(~F.col("has_results")).select(
            "fetch_id", F.col("course_id").alias("request_course_id"), "page", "page_size",
            F.lit(None).cast("int").alias("position"), F.lit(api_pages.UNPARSEABLE_BODY).alias("reason"))
        rows = fields.select("fetch_id", "request_course_id", "page", "page_size",
                             F.col("position").cast("int").alias("position"), *api_pages.REVIEW_COLUMNS, "reason")
        elements.write(rows.unionByName(bodies, allowMissingColumns=True), batch_id)

    return _writer(pages, checkpoint).foreachBatch(write)


def ingested_reviews(elements: BatchLog, chosen: BatchLog) -> tuple[DataFrame, DataFrame]:
    """Reviews and quarantine of the newest chosen response of every page so far."""
    newest = chosen.latest().select("fetch_id")
    rows = elements.read_all().join(newest, on="fetch_id", how="left_semi")
    good = rows.where(F.col("reason").isNull())
    bad = rows.where(F.col("reason").isNotNull()).select("fetch_id", "position", "reason")
    return good, bad

