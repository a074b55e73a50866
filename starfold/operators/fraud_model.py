"""A learned fraud score to replace the hash sample in the split.

Features come from the review's own fields and from aggregates over other
rows sharing its content, reviewer or course (all DataFrame aggregations
joined back on the key), never from arrival time, so identical copies of a
review always get the same score. The classifier is Spark ML's gradient
boosted trees; training, scoring and evaluation run on executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions.ratings import rating_value
from starfold.functions.timestamps import DAY_MS
from starfold.operators.sketches import reviewer_key

FEATURES = [
    "content_len", "content_words", "title_len", "no_content", "no_title", "rating_value", "five_star",
    "low_star", "non_numeric", "edited", "edit_days", "content_copies", "content_reviewers",
    "reviewer_reviews", "reviewer_courses", "reviewer_day_reviews", "reviewer_mean_rating",
    "reviewer_five_share", "course_reviews", "private_reviewer",
]
SHARED_REVIEWER = "Private Learner"


def review_features(reviews: DataFrame) -> DataFrame:
    """Feature columns for every flat review (all rows kept, in no particular order)."""
    content_key = F.xxhash64(F.coalesce(F.col("content"), F.lit("\u0000null")))
    value = rating_value("rating")
    base = (reviews
            .withColumn("_content_key", content_key)
            .withColumn("_reviewer", reviewer_key())
            .withColumn("_day", F.floor(F.unix_millis("created") / F.lit(DAY_MS)))
            .withColumn("rating_value", F.coalesce(value, F.lit(-1.0)))
            .withColumn("content_len", F.coalesce(F.length("content"), F.lit(0)).cast("double"))
            .withColumn("content_words", F.coalesce(F.size(F.split(F.trim(F.col("content")), r"\s+")), F.lit(0))
                        .cast("double"))
            .withColumn("title_len", F.coalesce(F.length("title"), F.lit(0)).cast("double"))
            .withColumn("no_content", (F.coalesce(F.trim(F.col("content")), F.lit("")) == "").cast("double"))
            .withColumn("no_title", (F.coalesce(F.trim(F.col("title")), F.lit("")) == "").cast("double"))
            .withColumn("five_star", F.col("rating").isin("5.0", "5").cast("double"))
            .withColumn("low_star", (F.coalesce(value, F.lit(3.0)) <= 1.0).cast("double"))
            .withColumn("non_numeric", value.isNull().cast("double"))
            .withColumn("edited", (F.col("modified") > F.col("created")).cast("double"))
            .withColumn("edit_days", ((F.unix_millis("modified") - F.unix_millis("created")) / F.lit(DAY_MS))
                        .cast("double"))
            .withColumn("private_reviewer", (F.col("user_display_name") == SHARED_REVIEWER).cast("double")))
    by_content = base.groupBy("_content_key").agg(
        F.count(F.lit(1)).cast("double").alias("content_copies"),
        F.approx_count_distinct("_reviewer").cast("double").alias("content_reviewers"))
    by_reviewer = base.groupBy("_reviewer").agg(
        F.count(F.lit(1)).cast("double").alias("reviewer_reviews"),
        F.approx_count_distinct("course_id").cast("double").alias("reviewer_courses"),
        F.avg(F.col("rating_value")).alias("reviewer_mean_rating"),
        F.avg(F.col("five_star")).alias("reviewer_five_share"))
    by_reviewer_day = base.groupBy("_reviewer", "_day").agg(
        F.count(F.lit(1)).cast("double").alias("reviewer_day_reviews"))
    by_course = base.groupBy("course_id").agg(F.count(F.lit(1)).cast("double").alias("course_reviews"))
    joined = (base.join(by_content, "_content_key", "left")
                  .join(by_reviewer, "_reviewer", "left")
                  .join(by_reviewer_day, ["_reviewer", "_day"], "left")
                  .join(by_course, "course_id", "left"))
    return joined.fillna(0.0, subset=FEATURES)


def labelled(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of labelled reviews (every copy shares its review's label)."""
    lab = labels.select(F.col("review_id").alias("id"), F.col("is_fraud").cast("double").alias("label"))
    return features.join(lab, on="id", how="inner")


def is_holdout(id_col: str = "id", modulus: int = 5):
    """Labelled ids kept out of training: id % 5 = 0."""
    return (F.col(id_col) % F.lit(modulus)) == F.lit(0)


def train(training: DataFrame, seed: int = 11, max_iter: int = 40, max_depth: int = 5) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                        seed=seed, stepSize=0.1, subsamplingRate=0.8)
    return Pipeline(stages=[assembler, gbt]).fit(training)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Features plus ``fraud_score``, the model's probability of fraud."""
    out = model.transform(features)
    return out.withColumn("fraud_score", vector_to_array("probability")[1].cast("double")).drop(
        "features", "rawPrediction", "probability", "prediction")


def roc_auc(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="fraud_score",
                                              metricName="areaUnderROC")
    return float(evaluator.evaluate(scored))


def choose_threshold(scored_training: DataFrame, buckets: int = 200) -> float:
    """The score threshold with the best F1 on training labels.

    Scores are bucketed and counted on the executors; only ``buckets`` rows of
    counts reach the driver.
    """
    b = F.least(F.floor(F.col("fraud_score") * buckets), F.lit(buckets - 1)).cast("int")
    counts = (scored_training.groupBy(b.alias("b"))
                             .agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n"))
                             .collect())
    by_bucket = {r["b"]: (float(r["pos"]), float(r["n"])) for r in counts}
    total_pos = sum(p for p, _ in by_bucket.values())
    best, best_f1 = 0.5, -1.0
    tp = flagged = 0.0
    for k in range(buckets - 1, -1, -1):
        p, n = by_bucket.get(k, (0.0, 0.0))
        tp += p
        flagged += n
        if flagged == 0 or total_pos == 0:
            continue
        precision, recall = tp / flagged, tp / total_pos
        f1 = 0.0 if tp == 0 else 2 * precision * recall / (precision + recall)
        if f1 > best_f1:
            best, best_f1 = k / buckets, f1
    return best
