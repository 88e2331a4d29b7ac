"""Daily movie charts from the rating feed.

A movie's value holds from the day of its feed line until its next one, so it is
kept as a stretch of days and never repeated for each of them.  The mean rating
of a day comes from running totals of what changes on it.  Only stretches that
can reach a chart are then laid out by day: those that could, with the most
favourable mean of any day, beat the ``k``-th best of the movies that have a
value on every day at their least favourable score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.operators.ranking import top_k_per_group
from reelspark.plans import feed as fq
from reelspark.session import materialize


def movie_chart_daily(basics: DataFrame, ratings: DataFrame, feed: DataFrame, k: int = 250, m: int = 25_000) -> DataFrame:
    """Per business day, the ``k`` best movies: ``(business_date, rank, tconst, score, previous_rank)``.

    ``score`` pulls a movie's rating towards the mean of all movies, as if
    ``m`` more voters had given that.  Equal scores rank the smaller ``tconst``
    first; ``previous_rank`` is null for movies not on the chart before.
    """
    values = fq.daily_values(fq.parse_feed(feed, dedupe=False))
    # One row per business day.
    days = materialize(values.select("business_date").distinct()
                       .withColumn("day", F.row_number().over(Window.orderBy("business_date"))))
    movies = basics.where("titleType = 'movie'").select("tconst")
    dated = values.join(days, "business_date").select("tconst", "day", "averageRating", "numVotes")
    known = ratings.select("tconst", F.lit(0).alias("day"), "averageRating", "numVotes").unionByName(dated).join(movies, "tconst")
    # Day 0 is the time before the first file; a movie has at most one value a day.
    until = F.lead("day").over(Window.partitionBy("tconst").orderBy("day"))
    held = materialize(known.select("tconst", F.greatest("day", F.lit(1)).alias("first"), until.alias("until"), "averageRating", "numVotes")
                       .where("until is null or until > first"))

    means = materialize(_daily_means(held, days))
    low, high = means.agg(F.min("mean"), F.max("mean")).first()
    if low is None:
        return _with_places(means.select("business_date", F.lit("").alias("tconst"), F.lit(0.0).alias("score"), "day").limit(0), k)
    # Movies whose first stretch begins on day 1 have a value on every day.
    steady = (held.withColumn("least", _score(F.lit(low), m)).groupBy("tconst")
              .agg(F.min("least").alias("least"), F.min("first").alias("first")).where("first = 1"))
    bar = steady.orderBy(F.desc("least")).limit(k).agg(F.count("least"), F.min("least")).first()
    able = held if bar[0] < k else held.where(_score(F.lit(high), m) >= bar[1])
    shown = (able.join(F.broadcast(means), (F.col("day") >= F.col("first")) & (F.col("until").isNull() | (F.col("day") < F.col("until"))))
             .select("business_date", "day", "tconst", _score(F.col("mean"), m).alias("score")))
    return _with_places(shown, k)


def _score(mean: Column, m: int) -> Column:
    votes = F.col("numVotes").cast("double")
    return F.round((votes * F.col("averageRating").cast("double") + m * mean) / (votes + m), 9)


def _daily_means(held: DataFrame, days: DataFrame) -> DataFrame:
    """``(business_date, day, mean)``: the plain mean rating of all movies with a value on each day."""
    begin = held.select(F.col("first").alias("day"), "averageRating", F.lit(1).alias("n"))
    end = held.where("until is not null").select(F.col("until").alias("day"), (-F.col("averageRating")).alias("averageRating"), F.lit(-1).alias("n"))
    changes = begin.unionByName(end).groupBy("day").agg(F.sum("averageRating").alias("rating"), F.sum("n").alias("n"))
    # One row per business day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.join(changes, "day", "left")
            .select("business_date", "day", F.sum("rating").over(so_far).alias("rating"), F.sum("n").over(so_far).alias("n"))
            .where("n > 0").select("business_date", "day", (F.col("rating").cast("double") / F.col("n")).alias("mean")))


def _with_places(shown: DataFrame, k: int) -> DataFrame:
    chart = materialize(top_k_per_group(shown, ["business_date"], [("score", True), ("tconst", False)], k))
    before = chart.select((F.col("day") + 1).alias("day"), "tconst", F.col("rank").cast("int").alias("previous_rank"))
    return (chart.join(before, ["day", "tconst"], "left")
            .select("business_date", F.col("rank").cast("int").alias("rank"), "tconst", "score", "previous_rank"))


# Reference SQL (DuckDB dialect, over the input tables as views).

MOVIE_CHART_DAILY_SQL = fq.DAILY_VALUES_SQL + r""",
days AS (SELECT DISTINCT business_date AS day FROM d),
known AS (SELECT tconst, business_date, averageRating, numVotes FROM d
          UNION ALL SELECT tconst, DATE '0001-01-01', averageRating, numVotes FROM title_ratings),
held AS (SELECT day, tconst, arg_max(averageRating, business_date) AS r, arg_max(numVotes, business_date) AS v
         FROM days JOIN known ON business_date <= day JOIN title_basics USING (tconst) WHERE titleType = 'movie'
         GROUP BY day, tconst),
means AS (SELECT day, CAST(sum(r) AS DOUBLE) / count(*) AS c FROM held GROUP BY day),
scored AS (SELECT day, tconst, round((CAST(v AS DOUBLE) * CAST(r AS DOUBLE) + 25000 * c) / (CAST(v AS DOUBLE) + 25000), 9) AS score
           FROM held JOIN means USING (day)),
chart AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, tconst) AS rank FROM scored QUALIFY rank <= 250)
SELECT c.day AS business_date, CAST(c.rank AS INTEGER) AS rank, c.tconst, c.score, CAST(p.rank AS INTEGER) AS previous_rank
FROM chart c LEFT JOIN chart p ON p.tconst = c.tconst AND p.day = (SELECT max(day) FROM days WHERE day < c.day)
"""
