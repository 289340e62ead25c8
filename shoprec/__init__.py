"""Clickstream analytics and product recommendation for an online shop, on Spark.

Layout:

- `sources`: declared-schema readers of the raw tables, written-table helpers,
  and the JSON documents that carry models to serving.
- `functions`: column expressions (category cast, seeded hashes, request
  parsing, weighted rating).
- `operators`: DataFrame -> DataFrame building blocks (curation, popularity,
  profiling, statistics, ranking, splits, evaluation, segments, factors,
  clustering, serving).
- `plans`: jobs of the form `job(spark, data_dir, ...)` that read a folder of
  tables, compose operators, write what they persist and return a DataFrame.
- `streaming`: Structured Streaming jobs with checkpoints and idempotent sinks.
"""
