"""Approximate per-course profiles of valid reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.operators import sketches, stats
from starfold.plans.common import valid


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per course."""
    return sketches.approx_distinct_reviewers(valid(spark, tables_dir))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile rating per course."""
    return sketches.approx_rating_quantiles(stats.prepare(valid(spark, tables_dir)))
