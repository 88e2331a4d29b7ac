"""Batch and streaming analytics for film and television catalogue data on Apache Spark.

The library loads title, rating, credit and people tables, merges titles with
ratings into a nested catalogue, and computes yearly summaries, same-genre
recommendations, leaderboards, actor profiles, collaboration-graph statistics
and rating-feed ingestion.  Every job is a DataFrame plan built from
``pyspark.sql.functions``; ties are always broken on ids so results are
deterministic.

Layout:

* ``reelspark.sources``   readers and writers (Parquet tables, TSV, JSON lines, text)
* ``reelspark.functions`` column expressions shared by the jobs
* ``reelspark.operators`` reusable joins, rankings, aggregations and graph loops
* ``reelspark.plans``     the analytical queries, DataFrame in and DataFrame out
* ``reelspark.streaming`` Structured Streaming jobs over the rating feed
* ``reelspark.jobs``      runnable entry points taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
