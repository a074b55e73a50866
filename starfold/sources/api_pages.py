"""Raw responses of the paged review API -> typed reviews and a quarantine.

Each course is read by first asking for one review (the probe reports the
total count), then pages of ``page_size`` from the last page to the first.
Pages can fail (non-200), be retried, be fetched twice, be cut off, and hold
malformed elements; none of that may stop the ingest.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps JSON types, so an element can be checked field by field (an integer
id, a numeric rating, text fields) without one bad element failing its
whole page. JSON numbers keep enough of their form to rebuild the rating
text: an integer stays bare ("5"), a decimal keeps at least one decimal
("4.0", "4.5"), and trailing zeros beyond the first decimal go ("4.50" ->
"4.5").
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.functions.timestamps import iso_instant
from starfold.operators.scan import Running, materialize, prefix_scan

PAGE_SIZE = 50
PROBE_SIZE = 1

UNPARSEABLE_BODY = "unparseable_body"
MISSING_COURSE = "missing_course"
MISSING_USER = "missing_user"
BAD_ID = "bad_id"
BAD_RATING = "bad_rating"
BAD_CREATED = "bad_created"
BAD_MODIFIED = "bad_modified"

REVIEW_COLUMNS = ["id", "title", "content", "rating", "created", "modified", "user_title", "user_name",
                  "user_display_name", "course_id", "course_title", "course_url"]


# --- planning -----------------------------------------------------------------

def page_plan(courses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages to request per course, last page first; none for a zero or unknown count."""
    c = F.col("reported_count")
    pages = F.ceil(c / F.lit(page_size)).cast("int")
    planned = courses.where(c.isNotNull() & (c > 0)).select("course_id", pages.alias("pages"))
    return planned.select(
        "course_id",
        F.posexplode(F.sequence(F.col("pages"), F.lit(1), F.lit(-1))).alias("fetch_index", "page"),
    ).select("course_id", "page", F.lit(page_size).alias("page_size"),
             (F.col("fetch_index") + 1).cast("int").alias("fetch_order"))


# --- bodies -------------------------------------------------------------------

def _type(v: Column, path: str) -> Column:
    """JSON type name of a path inside a variant (BIGINT, DECIMAL(p,s), STRING, VOID, OBJECT<..>)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_object(parsed: Column) -> Column:
    body = F.btrim(F.col("body"), F.lit(" \t\r\n"))  # JSON allows white space around a value
    return F.coalesce(parsed.isNotNull() & body.startswith("{") & body.endswith("}"), F.lit(False))


def with_parsed_body(pages: DataFrame) -> DataFrame:
    """Add the parsed body and its checks.

    ``body_object``  the body is one complete JSON object;
    ``has_results``  it holds a results array;
    ``parse_ok``     it also holds an integer count.
    """
    parsed = pages.withColumn("_v", F.try_parse_json(F.col("body")))
    results = F.try_variant_get(F.col("_v"), "$.results", "array<variant>")
    return (parsed.withColumn("body_object", _is_object(F.col("_v")))
                  .withColumn("_results", F.when(F.col("body_object"), results))
                  .withColumn("has_results", F.col("_results").isNotNull())
                  .withColumn("parse_ok", F.col("has_results") & F.coalesce(_type(F.col("_v"), "$.count") == F.lit("BIGINT"), F.lit(False))))


def parse_page(pages: DataFrame) -> DataFrame:
    """Count, links and result count of every successful response."""
    ok = with_parsed_body(pages.where(F.col("status") == 200))
    good = F.col("parse_ok")
    link = lambda name: F.when(good, F.coalesce(F.try_variant_get(F.col("_v"), f"$.{name}", "string"), F.lit("")))
    return ok.select(
        "fetch_id", "parse_ok",
        F.when(good, F.try_variant_get(F.col("_v"), "$.count", "int")).alias("count"),
        link("next").alias("next"), link("previous").alias("previous"),
        F.when(good, F.size("_results")).cast("int").alias("n_results"))


def resolve_pages(pages: DataFrame) -> DataFrame:
    """Per requested page: attempts, failures and the one usable response.

    The usable response is the status-200 complete JSON object with the
    greatest fetch id; a page fetched twice counts once.
    """
    parsed = with_parsed_body(pages)
    usable = (F.col("status") == 200) & F.col("body_object")
    return parsed.groupBy("course_id", "page", "page_size").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum((~F.col("status").eqNullSafe(200)).cast("long")).alias("failed_attempts"),
        F.max(F.when(usable, F.col("fetch_id"))).alias("chosen_fetch_id"),
        F.sum((F.col("status") == 200).cast("long")).alias("_ok"),
    ).select("course_id", "page", "page_size", "attempts", "failed_attempts", "chosen_fetch_id",
             F.col("chosen_fetch_id").isNotNull().alias("resolved"),
             (F.col("_ok") > 1).alias("refetched"))


def chosen_responses(pages: DataFrame, page_size: int | None = PAGE_SIZE) -> DataFrame:
    """Only the usable response of each page (optionally of one page size).

    Most pages answer once, and their bodies stay where they are read. Only those of pages that
    answered several times are compared.
    """
    if page_size is not None:
        pages = pages.where(F.col("page_size") == page_size)
    answered = pages.where(F.col("status") == 200)
    keys = ["course_id", "page", "page_size"]
    again = answered.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    once = answered.join(again, same, "left_anti")
    # an aggregate that combines map-side, so a page fetched very many times is never one task
    rest = [c for c in pages.columns if c not in keys]
    newest = (answered.join(again, same, "left_semi").where(_is_object(F.try_parse_json("body")))
              .groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("fetch_id")).alias("_r"))
              .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]))
    return with_parsed_body(once.unionByName(newest)).where(F.col("body_object"))


# --- elements -----------------------------------------------------------------

def explode_results(parsed: DataFrame) -> DataFrame:
    """One row per result element of parsed successful responses, with its position."""
    rows = parsed.where((F.col("status") == 200) & F.col("has_results"))
    return rows.select("fetch_id", F.col("course_id").alias("request_course_id"), "page", "page_size",
                       F.posexplode("_results").alias("position", "_e"))


def _text(path: str) -> Column:
    return F.try_variant_get(F.col("_e"), path, "string")


def rating_text(e: Column) -> Column:
    """The JSON number at ``$.rating`` as plain decimal text; null when not a number."""
    t = _type(e, "$.rating")
    s = F.try_variant_get(e, "$.rating", "string")
    precision = F.regexp_extract(t, r"^DECIMAL\((\d+),(\d+)\)$", 1)
    scale = F.regexp_extract(t, r"^DECIMAL\((\d+),(\d+)\)$", 2)
    as_double = F.try_variant_get(e, "$.rating", "decimal(38,10)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(as_double, r"0+$", ""), r"\.$", ".0")
    return (F.when(t == F.lit("BIGINT"), s)
             .when((scale == F.lit("0")) & (precision.cast("int") <= 18), F.concat(s, F.lit(".0")))
             .when(t.startswith("DECIMAL"), s)
             .when(t.isin("DOUBLE", "FLOAT"), trimmed))


def with_element_fields(elements: DataFrame) -> DataFrame:
    """Typed fields of each element and the first failing check, if any."""
    e = F.col("_e")
    is_text = lambda path: F.coalesce(_type(e, path) == F.lit("STRING"), F.lit(False))
    course_ok = (F.coalesce(_type(e, "$.course.id") == F.lit("BIGINT"), F.lit(False))
                 & is_text("$.course.title") & is_text("$.course.url"))
    user_ok = is_text("$.user.title") & is_text("$.user.name") & is_text("$.user.display_name")
    id_ok = F.coalesce(_type(e, "$.id") == F.lit("BIGINT"), F.lit(False))
    df = (elements
          .withColumn("id", F.when(id_ok, F.try_variant_get(e, "$.id", "bigint")))
          .withColumn("title", _text("$.title"))
          .withColumn("content", _text("$.content"))
          .withColumn("rating", rating_text(e))
          .withColumn("created_text", _text("$.created"))
          .withColumn("modified_text", _text("$.modified"))
          .withColumn("created", iso_instant(F.col("created_text")))
          .withColumn("modified", iso_instant(F.col("modified_text")))
          .withColumn("user_title", F.when(user_ok, _text("$.user.title")))
          .withColumn("user_name", F.when(user_ok, _text("$.user.name")))
          .withColumn("user_display_name", F.when(user_ok, _text("$.user.display_name")))
          .withColumn("course_id", F.when(course_ok, F.try_variant_get(e, "$.course.id", "bigint")))
          .withColumn("course_title", F.when(course_ok, _text("$.course.title")))
          .withColumn("course_url", F.when(course_ok, _text("$.course.url"))))
    reason = (F.when(~course_ok, F.lit(MISSING_COURSE))
               .when(~user_ok, F.lit(MISSING_USER))
               .when(~id_ok, F.lit(BAD_ID))
               .when(F.col("rating").isNull(), F.lit(BAD_RATING))
               .when(F.col("created").isNull(), F.lit(BAD_CREATED))
               .when(F.col("modified").isNull(), F.lit(BAD_MODIFIED)))
    return df.withColumn("reason", reason)


def reviews_from_elements(fields: DataFrame, title_from_content: bool = False) -> DataFrame:
    """Well-formed elements as typed reviews (with fetch id, page and position)."""
    good = fields.where(F.col("reason").isNull())
    if title_from_content:
        good = good.withColumn("title", F.col("content"))
    return good.select("fetch_id", "page", "position", *REVIEW_COLUMNS)


def reject_malformed(pages: DataFrame) -> DataFrame:
    """Quarantine of successful responses: unreadable bodies and failing elements."""
    parsed = with_parsed_body(pages.where(F.col("status") == 200))
    bodies = parsed.where(~F.col("has_results")).select(
        "fetch_id", F.lit(None).cast("int").alias("position"), F.lit(UNPARSEABLE_BODY).alias("reason"))
    elements = with_element_fields(explode_results(parsed)).where(F.col("reason").isNotNull())
    return bodies.unionByName(elements.select("fetch_id", F.col("position").cast("int"), "reason"))


# --- ingest -------------------------------------------------------------------

def replay_order(reviews: DataFrame, chunks: int | None = None) -> DataFrame:
    """Number each course's reviews 1, 2, ... for replay: page descending, then
    created, then position. With pages fetched last page first and each page
    newest first, this replays a course oldest first.
    """
    keyed = reviews.withColumn("_neg_page", -F.col("page"))
    ranked = prefix_scan(keyed, ["course_id"], ["_neg_page", "created", "position"],
                         [Running("replay_rank", F.lit(1).cast("long"))], chunks)
    return ranked.drop("_neg_page")


def ingest(pages: DataFrame, page_size: int = PAGE_SIZE, title_from_content: bool = False,
           chunks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed reviews of the chosen response of each page, and the quarantine.

    Bodies are parsed once, into a table of their elements that both results read.
    """
    # a body without results has one element, null
    elements = chosen_responses(pages, page_size).select(
        "fetch_id", "page", F.posexplode_outer(F.when(F.col("has_results"), F.col("_results"))).alias("position", "_e"), "has_results")
    fields = with_element_fields(elements.where(F.col("position").isNotNull() | ~F.col("has_results"))).select(
        "fetch_id", "page", F.col("position").cast("int").alias("position"), *REVIEW_COLUMNS,
        F.when(F.col("has_results"), F.col("reason")).otherwise(UNPARSEABLE_BODY).alias("reason"))
    fields = materialize(fields, "page_elements")
    reviews = reviews_from_elements(fields, title_from_content)
    ordered = replay_order(reviews, chunks).select(*REVIEW_COLUMNS, "page", "position", "replay_rank")
    return ordered, fields.where(F.col("reason").isNotNull()).select("fetch_id", "position", "reason")


def refetch_plan(pages: DataFrame, page_size: int = PAGE_SIZE, chunks: int | None = None) -> DataFrame:
    """Pages to request again, with the number of reviews still missing on each, last page first.

    Reviews are listed newest first and new ones push the others back: what stood at a place
    when the API counted c reviews stands ``latest count - c`` places further back now. The
    places that the chosen responses cover are united per course, and each gap between them is
    dealt to the pages it lies on.
    """
    read = parse_page(pages).where("parse_ok").join(pages.select("fetch_id", "course_id"), "fetch_id")
    latest = read.groupBy("course_id").agg(F.max_by("count", "fetch_id").cast("long").alias("latest"))
    chosen = resolve_pages(pages.where(F.col("page_size") == page_size)).where("resolved").select("page", F.col("chosen_fetch_id").alias("fetch_id"))
    start = (F.col("page").cast("long") - 1) * page_size + F.col("latest") - F.col("count") + 1
    covered = read.join(chosen, "fetch_id").join(latest, "course_id").where("n_results > 0").select(
        "course_id", start.alias("first"), (start + F.col("n_results") - 1).alias("last"))
    # one place behind the last closes the final gap
    ends = latest.select("course_id", (F.col("latest") + 1).alias("first"), (F.col("latest") + 1).alias("last"))
    united = prefix_scan(covered.unionByName(ends), ["course_id"], ["first", "last"],
                         [Running("reached", F.col("last"), "max", include_current=False)], chunks)
    page_of = lambda place: F.floor((place - 1) / page_size) + 1
    gaps = (united.join(latest, "course_id")
            .withColumn("gap_first", F.greatest(F.coalesce(F.col("reached"), F.lit(0)) + 1, F.lit(1)))
            .withColumn("gap_last", F.least(F.col("first") - 1, F.col("latest"))).where("gap_first <= gap_last")
            .withColumn("page", F.explode(F.sequence(page_of(F.col("gap_first")), page_of(F.col("gap_last"))))))
    inside = F.least(F.col("gap_last"), F.col("page") * page_size) - F.greatest(F.col("gap_first"), (F.col("page") - 1) * page_size + 1) + 1
    missing = gaps.groupBy("course_id", "page").agg(F.sum(inside).cast("int").alias("missing_places"))
    ordered = prefix_scan(missing.withColumn("_back", -F.col("page")), ["course_id"], ["_back"], [Running("fetch_order", F.lit(1).cast("long"))], chunks)
    return ordered.select("course_id", F.col("page").cast("int").alias("page"), "missing_places", F.col("fetch_order").cast("int").alias("fetch_order"))


def ingest_completeness(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per requested course: reported count, pages expected and resolved, rows fetched and repeated."""
    probes = parse_page(pages.where((F.col("page_size") == PROBE_SIZE) & (F.col("page") == 1))
                        ).where(F.col("parse_ok"))
    probe_meta = pages.select("fetch_id", "course_id")
    reported = (probes.join(probe_meta, on="fetch_id")
                      .groupBy("course_id")
                      .agg(F.max_by("count", "fetch_id").cast("long").alias("reported_count")))
    chosen = chosen_responses(pages, page_size)
    resolved = chosen.groupBy("course_id").agg(F.count(F.lit(1)).alias("pages_resolved"))
    elements = explode_results(chosen)
    ids = elements.withColumn("_id", F.when(_type(F.col("_e"), "$.id") == F.lit("BIGINT"),
                                            F.try_variant_get(F.col("_e"), "$.id", "bigint")))
    per_id = ids.groupBy(F.col("request_course_id").alias("course_id"), "_id").agg(F.count(F.lit(1)).alias("n"))
    rows = per_id.groupBy("course_id").agg(
        F.sum("n").alias("rows_fetched"),
        F.count("_id").alias("distinct_ids"),
        F.sum(F.when(F.col("_id").isNotNull(), F.col("n"))).alias("id_rows"))
    courses = pages.select("course_id").distinct()
    out = (courses.join(reported, "course_id", "left").join(resolved, "course_id", "left")
                  .join(rows, "course_id", "left"))
    return out.select(
        "course_id", "reported_count",
        F.ceil(F.col("reported_count") / F.lit(page_size)).cast("long").alias("pages_expected"),
        F.coalesce(F.col("pages_resolved"), F.lit(0)).cast("long").alias("pages_resolved"),
        F.coalesce(F.col("rows_fetched"), F.lit(0)).cast("long").alias("rows_fetched"),
        F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("long").alias("distinct_ids"),
        (F.coalesce(F.col("id_rows"), F.lit(0)) - F.coalesce(F.col("distinct_ids"), F.lit(0))).cast("long")
        .alias("repeated_rows"))
