"""Stored intermediate tables."""

import time

from pyspark.sql import functions as F

from starfold.operators.scan import materialize


def test_a_stored_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {f for f in disk.getAllFiles().mkString(",").split(",") if "/shuffle_" in f}
    before = shuffles()
    stored = materialize(spark.range(1000).repartition(3).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    for _ in range(50):  # files go in the background
        if not shuffles() - before:
            break
        time.sleep(0.1)
    assert not shuffles() - before
    assert stored.count() == 10
