"""The rating history: every rating and vote count a title has had, and when it held.

A title starts with its row in the ratings table and takes the value of each
business day on which the feed names it.  Equal values on successive days form
one period, from ``valid_from`` (null: since before the feed) until
``valid_to``, the start of the next period (null: still valid).  Periods of one
title leave no gap and never overlap.

The stored history is updated, not rebuilt.  The store keeps the value of every
title and day, because a late file can split a period, join two or move their
border, and periods alone do not say which days confirmed them.  An update adds
the new files' values and writes anew only the periods of titles they name;
every ``WHOLE_EVERY`` versions all periods are written, so that a reader never
has to look through many versions.  A version counts once its log entry is
written: a stopped run leaves the history as it was, and its files are applied
by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.plans import feed as fq

WHOLE_EVERY = 10


def update_rating_periods(spark: SparkSession, ratings: DataFrame, feed: DataFrame, store_dir: str) -> DataFrame:
    """Apply the feed files not yet applied to the history in ``store_dir`` and return its periods.

    The first call starts the history from ``ratings``; later ones ignore it.
    """
    store = fq.FeedStore(spark, store_dir)
    last = store.version()
    valid, rejects, files = fq.pending_lines(store, feed)
    new = valid.select("tconst", "business_date", "line_no", "averageRating", "numVotes")
    if last is None:
        start = ratings.select("tconst", F.lit(None).cast("date").alias("business_date"), F.lit(0).alias("line_no"),
                               "averageRating", "numVotes")
        new = start.unionByName(new)
        # An entry without a file, so that the first version counts even if no file has arrived yet.
        files = files.unionByName(spark.createDataFrame([(None, None)], fq.LOG_SCHEMA))
    elif files.isEmpty():
        return stored_periods(spark, store_dir)
    version = 0 if last is None else last + 1
    _last_of_day(new).write.mode("overwrite").parquet(f"{store.root}/values/v={version}")
    values = spark.read.parquet(f"{store.root}/values").where(F.col("v") <= version)
    if version % WHOLE_EVERY:
        values = values.join(values.where(F.col("v") == version).select("tconst").distinct(), "tconst", "left_semi")
    store.commit(version, periods(_last_of_day(values)), files, rejects)
    return stored_periods(spark, store_dir)


def stored_periods(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(tconst, valid_from, valid_to, averageRating, numVotes)`` of the history in ``store_dir``."""
    store = fq.FeedStore(spark, store_dir)
    last = store.version()
    if last is None:
        raise ValueError(f"no rating history in {store_dir}")
    kept = spark.read.parquet(f"{store.root}/state").where(F.col("v").between(last - last % WHOLE_EVERY, last))
    # A title's periods are written together, so its newest version has all of them.
    newest = F.max("v").over(Window.partitionBy("tconst"))
    return (kept.withColumn("_newest", newest).where(F.col("v") == F.col("_newest"))
            .select("tconst", "valid_from", "valid_to", "averageRating", "numVotes"))


def ratings_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The rating and votes of every title as they stood on ``day``."""
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(day))
    lasts = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))
    return history.where(began & lasts).select("tconst", "averageRating", "numVotes")


def periods(values: DataFrame) -> DataFrame:
    """Periods of equal values from one value per title and day (``business_date`` null: before the feed)."""
    # A title has at most one row per business day.
    days = Window.partitionBy("tconst").orderBy(F.col("business_date").asc_nulls_first())
    value = F.struct("averageRating", "numVotes")
    begins = values.withColumn("_before", F.lag(value).over(days)).where(F.col("_before").isNull() | (F.col("_before") != value))
    return begins.select("tconst", F.col("business_date").alias("valid_from"), F.lead("business_date").over(days).alias("valid_to"),
                         "averageRating", "numVotes")


def _last_of_day(values: DataFrame) -> DataFrame:
    value = F.struct("line_no", "averageRating", "numVotes")
    return values.groupBy("tconst", "business_date").agg(F.max(value).alias("_v")).select("tconst", "business_date", "_v.*")


# Reference SQL (DuckDB dialect, over the input tables as views).

RATING_PERIODS_SQL = fq.DAILY_VALUES_SQL + r""",
a AS (SELECT tconst, business_date, averageRating, numVotes FROM d
      UNION ALL SELECT tconst, NULL, averageRating, numVotes FROM title_ratings),
b AS (SELECT *, row_number() OVER w AS n, lag(averageRating) OVER w AS r0, lag(numVotes) OVER w AS v0 FROM a
      WINDOW w AS (PARTITION BY tconst ORDER BY business_date NULLS FIRST))
SELECT tconst, business_date AS valid_from,
       lead(business_date) OVER (PARTITION BY tconst ORDER BY business_date NULLS FIRST) AS valid_to,
       averageRating, numVotes
FROM b WHERE n = 1 OR averageRating <> r0 OR numVotes <> v0
"""
