"""starfold: rating and review analytics on Spark.

The library turns paged review-API responses and an append-only review log
into typed tables, routes each review to a valid or fraud output, folds
valid reviews into per-course rating statistics (lifetime, hopping windows,
the current recent window and an exact trailing period with expiry) and
upserts the statistics into serving tables keyed by course.

Layout:

* ``functions``  - column expressions (rating parts, record hash bucket,
  ISO-8601 parsing, instants).
* ``operators``  - DataFrame -> DataFrame building blocks (routing, the
  statistic fold, windows, retention, versions, changelogs, profiles).
* ``sources``    - readers and writers (review log, API pages, Avro files,
  routed outputs, serving tables).
* ``streaming``  - Structured Streaming forms of the jobs.
* ``plans``      - the jobs as scheduled, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
