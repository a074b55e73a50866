"""The statistic changelog: compaction, validation and redelivery counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.operators import stats
from starfold.operators.scan import Running, materialize, prefix_scan
from starfold.schemas import STAT_COLUMNS

KEY_MISMATCH = "key_mismatch"
EMPTY_TITLE = "empty_title"
NON_FINITE_AVERAGE = "non_finite_average"
NEGATIVE_COUNT = "negative_count"
STAR_OVERFLOW = "star_overflow"


def latest_per_key(changelog: DataFrame, keys=("topic", "record_key"), seq: str = "record_seq") -> DataFrame:
    """The newest record per key by log position, as log compaction keeps it."""
    rest = [c for c in changelog.columns if c not in keys]
    picked = changelog.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(seq)).alias("r"))
    return picked.select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest])


def topic_updates(changelog: DataFrame, topic: str) -> DataFrame:
    """Per course, the statistic of the newest record of one topic."""
    latest = latest_per_key(changelog.where(F.col("topic") == F.lit(topic)), keys=("course_id",))
    return latest.select(*STAT_COLUMNS)


def _blank(c) -> F.Column:
    return F.coalesce(F.regexp_replace(c, r"^\s+|\s+$", ""), F.lit("")) == F.lit("")


def validation_reason(df: DataFrame) -> F.Column:
    """First failing check of a statistic record, or null when it passes."""
    avg = F.col("average_rating")
    stars = [F.col(c) for c in stats.STAR_COLUMNS]
    star_sum = stars[0]
    for s in stars[1:]:
        star_sum = star_sum + s
    negative = F.col("count_reviews") < 0
    for s in stars:
        negative = negative | (s < 0)
    return (F.when(~F.col("record_key").eqNullSafe(F.col("course_id").cast("string")), F.lit(KEY_MISMATCH))
             .when(_blank(F.col("course_title")), F.lit(EMPTY_TITLE))
             .when(F.isnan(avg) | avg.isin(float("inf"), float("-inf")), F.lit(NON_FINITE_AVERAGE))
             .when(F.coalesce(negative, F.lit(False)), F.lit(NEGATIVE_COUNT))
             .when(F.coalesce(star_sum > F.col("count_reviews"), F.lit(False)), F.lit(STAR_OVERFLOW)))


def validate(changelog: DataFrame) -> DataFrame:
    """Records a serving table should not take as they are, with the first reason."""
    return (changelog.withColumn("reason", validation_reason(changelog))
                     .where(F.col("reason").isNotNull()))


def redeliveries(changelog: DataFrame, keys=("topic", "record_key"), seq: str = "record_seq",
                 chunks: int | None = None) -> DataFrame:
    """Per key, records and redeliveries: records equal in every column but the
    log position to the key's previous record."""
    body = [c for c in changelog.columns if c != seq]
    scanned = prefix_scan(changelog.select(*keys, seq, F.struct(*body).alias("_body")), list(keys), [seq],
                          [Running("_prev", F.col("_body"), "last", include_current=False)], chunks)
    flagged = scanned.withColumn("_again", F.coalesce(F.col("_prev").eqNullSafe(F.col("_body")), F.lit(False)))
    agg = flagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"),
                                     F.sum(F.col("_again").cast("long")).alias("redeliveries"))
    return agg.where(F.col("redeliveries") > 0)


def serving_history(changelog: DataFrame, starting: DataFrame, chunks: int | None = None) -> DataFrame:
    """The versions that each course's row in a serving table goes through as a changelog is upserted.

    ``changelog`` has ``stat_table``, ``record_seq``, ``emitted_at`` and the statistic; ``starting`` has
    ``stat_table`` and the rows the tables begin with. Records that change nothing make no version
    (NaN equals NaN). A version is valid from its record's time until the next version's.
    """
    keys = ["stat_table", "course_id"]
    first = starting.select(*keys, F.lit(None).cast("long").alias("record_seq"), F.lit(None).cast("timestamp").alias("emitted_at"), *STAT_COLUMNS[1:])
    rows = changelog.select(*first.columns).unionByName(first).withColumn("_row", F.struct(*STAT_COLUMNS))
    # a starting row has no position and comes before all records
    known = prefix_scan(rows, keys, ["record_seq"], [Running("_before", F.col("_row"), "last", include_current=False)], chunks)
    changed = known.where(~F.col("_row").eqNullSafe(F.col("_before"))).drop("_row", "_before")
    numbered = materialize(prefix_scan(changed, keys, ["record_seq"], [Running("version", F.lit(1).cast("long"))], chunks), "versions")
    following = numbered.select(*keys, (F.col("version") - 1).alias("version"), F.col("emitted_at").alias("valid_to"))
    return numbered.join(following, [*keys, "version"], "left").select(
        *keys, "version", "record_seq", F.col("emitted_at").alias("valid_from"), "valid_to", *STAT_COLUMNS[1:])
