"""Learned fraud score quality, and approximate aggregates against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starfold.operators import fraud_model as fm
from starfold.operators import sketches, stats
from starfold.plans import approx, model
from starfold.plans.common import reviews, valid
from starfold.schemas import read_table
from starfold.session import work_path


def test_model_held_out_quality_and_split(spark, medium):
    scored, training = model.trained_scores(spark, medium, work_path(spark, "t_model"))
    held = fm.labelled(scored, read_table(spark, medium, "fraud_labels")).where(fm.is_holdout())
    assert fm.roc_auc(held) >= 0.80
    threshold = fm.choose_threshold(training)
    r = held.agg(F.sum(((F.col("fraud_score") >= threshold) & (F.col("label") == 1)).cast("int")).alias("tp"),
                 F.sum((F.col("fraud_score") >= threshold).cast("int")).alias("flagged"),
                 F.sum("label").alias("pos")).first()
    assert r.tp / r.pos >= 0.6 and r.tp / r.flagged >= 0.6
    share = scored.agg(F.avg((F.col("fraud_score") >= threshold).cast("double"))).first()[0]
    assert 0.02 <= share <= 0.10
    # identical copies share a score
    spread = scored.select("record_seq", "fraud_score").join(reviews(spark, medium), "record_seq").groupBy("id", "title", "content", "rating", "created", "modified").agg(
        F.countDistinct("fraud_score").alias("k"))
    assert spread.where(F.col("k") > 1).count() == 0


def test_approx_distinct_reviewers_bounds(spark, medium):
    est = {r.course_id: r.reviewers_estimate for r in approx.approx_distinct_reviewers(spark, medium).collect()}
    v = valid(spark, medium)
    exact = {r.course_id: r.n for r in v.groupBy("course_id").agg(
        F.count_distinct(sketches.reviewer_key()).alias("n")).collect()}
    assert est.keys() == exact.keys()
    errs = [abs(est[c] - exact[c]) / exact[c] for c in exact]
    assert all(est[c] == exact[c] for c in exact if exact[c] < 100)
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_quantiles_rank_error(spark, medium):
    got = {r.course_id: r for r in approx.approx_rating_quantiles(spark, medium).collect()}
    prepared = stats.prepare(valid(spark, medium)).where(F.col("sign") == 1)
    values = {r.course_id: sorted(r.v) for r in prepared.groupBy("course_id").agg(F.collect_list("value").alias("v"))
              .collect()}
    for c, vs in values.items():
        n = len(vs)
        tol = math.ceil(0.01 * n)
        for q, target in ((got[c].median_rating, math.ceil(0.5 * n)), (got[c].p90_rating, math.ceil(0.9 * n))):
            ranks = [i + 1 for i, x in enumerate(vs) if x == q]
            assert ranks and any(abs(rk - target) <= tol for rk in ranks)
        assert got[c].n == n
