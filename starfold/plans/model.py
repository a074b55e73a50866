"""Learned fraud scoring and the split that uses it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.operators import fraud_model as fm
from starfold.operators import routing
from starfold.operators.scan import materialize
from starfold.plans.common import reviews
from starfold.schemas import read_table
from starfold.session import work_path
from starfold.sources import sinks
from starfold.sources.review_log import read_review_log


def trained_scores(spark: SparkSession, tables_dir: str, model_path: str) -> tuple[DataFrame, DataFrame]:
    """Scores of every log row and of the training rows; the model is stored at ``model_path``."""
    features = materialize(fm.review_features(reviews(spark, tables_dir)).select("record_seq", "id", *fm.FEATURES), "review_features")
    labels = read_table(spark, tables_dir, "fraud_labels")
    training = fm.labelled(features, labels).where(~fm.is_holdout())
    model = fm.train(training)
    model.write().save(model_path)
    return fm.score(model, features), fm.score(model, training)


def fraud_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud probability of every logged review from a model trained on moderation labels."""
    scored, _ = trained_scores(spark, tables_dir, work_path(spark, "fraud_model"))
    return scored.select("record_seq", "fraud_score")


def fraud_model_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split routed by the learned score, threshold chosen on training labels."""
    root = work_path(spark, "fraud_model_split")
    scored, training = trained_scores(spark, tables_dir, f"{root}/model")
    threshold = fm.choose_threshold(training)
    log_df = read_review_log(spark, tables_dir)
    routed = log_df.join(scored.select("record_seq", "fraud_score"), on="record_seq", how="left")
    routed = routing.route_by_score(routed, threshold)
    sinks.write_routed(routed, f"{root}/split")
    back = sinks.read_routes(spark, f"{root}/split", [routing.VALID, routing.FRAUD], routed.schema)
    return back.select("record_seq", "route")


