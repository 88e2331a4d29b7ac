"""Title-level reports: genres, years, types, ratings, runtimes and duplicates.

Genre lists are exploded with generators (no shuffle); every report then
aggregates with map-side combining, so the few very large genre and decade
groups never reach a single task whole.  Per-group rankings use the
window-with-limit operator from :mod:`reelspark.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.functions import decade, decimal_mean, genre_list
from reelspark.functions.text import normalised
from reelspark.operators.ranking import best_per_group, top_k_global, top_k_per_group, value_mode


def title_genres(basics: DataFrame) -> DataFrame:
    """One row per title and listed genre, with its 1-based list position."""
    return basics.select("tconst", F.posexplode(genre_list("genres")).alias("position", "genre")) \
        .select("tconst", (F.col("position") + 1).cast("int").alias("position"), "genre")


def _genre_rows(df: DataFrame, *cols: str) -> DataFrame:
    """``df``'s columns with one row per distinct genre of each title."""
    return df.select(*cols, F.explode(F.array_distinct(genre_list("genres"))).alias("genre"))


def _rated(basics: DataFrame, ratings: DataFrame, *cols: str) -> DataFrame:
    return basics.select("tconst", *cols).join(
        ratings.select("tconst", "averageRating", "numVotes"), "tconst")


def top_genre_by_decade(basics: DataFrame) -> DataFrame:
    """Per decade, the genre listed on the most dated titles; ties to the smaller genre."""
    dated = basics.where(F.col("startYear").isNotNull()).withColumn("decade", decade("startYear"))
    rows = _genre_rows(dated, "decade")
    return value_mode(rows, ["decade"], "genre", "n_titles").select("decade", "genre", "n_titles")


def best_title_by_year(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per year, the best-rated title of any type, named by its original title."""
    rated = _rated(basics.where(F.col("startYear").isNotNull() & F.col("originalTitle").isNotNull()),
                   ratings, "startYear", "originalTitle")
    best = best_per_group(rated, ["startYear"], [("averageRating", True), ("tconst", False)],
                          ["tconst", "originalTitle", "averageRating"])
    return best.select(F.col("startYear").alias("year"), "tconst",
                       F.col("originalTitle").alias("title"), F.col("averageRating").alias("rating"))


def genre_title_counts(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: titles and movies listing it, how many are rated and their mean rating."""
    joined = basics.select("tconst", "titleType", "genres").join(
        ratings.select("tconst", "averageRating"), "tconst", "left")
    rows = _genre_rows(joined, "tconst", "titleType", "averageRating")
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.count_if(F.col("titleType") == "movie").alias("n_movies"),
        F.count("averageRating").alias("n_rated"),
        decimal_mean("averageRating").alias("mean_rating"))


def genre_decade_histogram(basics: DataFrame) -> DataFrame:
    """How many dated titles of each decade list each genre."""
    dated = basics.where(F.col("startYear").isNotNull()).withColumn("decade", decade("startYear"))
    return _genre_rows(dated, "decade").groupBy("decade", "genre").agg(
        F.count(F.lit(1)).alias("n_titles"))


def titles_per_year_type(basics: DataFrame) -> DataFrame:
    """Titles per start year (null its own group) and type, and how many are adult."""
    return basics.groupBy("startYear", "titleType").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.count_if(F.col("isAdult") == 1).alias("n_adult"))


def most_voted_titles(basics: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rated titles with the most votes."""
    rated = _rated(basics, ratings, "primaryTitle", "titleType")
    top = top_k_global(rated, [("numVotes", True), ("tconst", False)], k)
    return top.select(F.col("rank").cast("int"), "tconst", "primaryTitle", "titleType",
                      "averageRating", "numVotes")


def top_rated_per_genre(basics: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Per genre, the ``k`` best-rated titles that list it."""
    rows = _genre_rows(_rated(basics, ratings, "primaryTitle", "genres"),
                       "tconst", "primaryTitle", "averageRating")
    top = top_k_per_group(rows, ["genre"], [("averageRating", True), ("tconst", False)], k)
    return top.select("genre", F.col("rank").cast("int"), "tconst", "primaryTitle", "averageRating")


def best_title_by_year_genre(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per year and genre, the best-rated title (by primary title)."""
    rated = _rated(basics.where(F.col("startYear").isNotNull()), ratings,
                   "startYear", "primaryTitle", "genres")
    rows = _genre_rows(rated, "tconst", "startYear", "primaryTitle", "averageRating")
    best = best_per_group(rows, ["startYear", "genre"], [("averageRating", True), ("tconst", False)],
                          ["tconst", "primaryTitle", "averageRating"])
    return best.select(F.col("startYear").alias("year"), "genre", "tconst",
                       F.col("primaryTitle").alias("title"), "averageRating")


def genre_pair_counts(basics: DataFrame) -> DataFrame:
    """How many titles list each unordered pair of two different genres."""
    g = F.array_sort(F.array_distinct(genre_list("genres")))
    pairs = F.filter(F.flatten(F.transform(g, lambda a: F.transform(
        g, lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))))),
        lambda p: p["genre_a"] < p["genre_b"])
    rows = basics.select(F.explode(pairs).alias("p")).select("p.genre_a", "p.genre_b")
    return rows.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("n_titles"))


def weighted_rating_by_genre(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre, total votes and the vote-weighted mean rating of its rated titles (null without votes)."""
    rows = _genre_rows(_rated(basics, ratings, "genres"), "averageRating", "numVotes")
    return rows.groupBy("genre").agg(
        F.sum(F.col("numVotes").cast("long")).alias("votes"),
        F.try_divide(F.sum(F.col("averageRating") * F.col("numVotes")).cast("double"),
                     F.sum(F.col("numVotes").cast("long"))).alias("weighted_rating"))


def rating_summary_by_year(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per start year: rated titles, their mean rating and total votes."""
    rated = _rated(basics.where(F.col("startYear").isNotNull()), ratings, "startYear")
    return rated.groupBy(F.col("startYear").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rated"),
        decimal_mean("averageRating").alias("mean_rating"),
        F.sum(F.col("numVotes").cast("long")).alias("votes"))


def runtime_trend_by_genre(basics: DataFrame) -> DataFrame:
    """Mean runtime of each genre's dated titles per decade."""
    timed = basics.where(F.col("startYear").isNotNull() & F.col("runtimeMinutes").isNotNull()) \
        .withColumn("decade", decade("startYear"))
    return _genre_rows(timed, "decade", "runtimeMinutes").groupBy("decade", "genre").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.avg(F.col("runtimeMinutes").cast("double")).alias("mean_runtime"))


def series_longevity(basics: DataFrame) -> DataFrame:
    """Per start decade and series type: series, ended series and mean run in years."""
    series = basics.where(F.col("titleType").isin("tvSeries", "tvMiniSeries")
                          & F.col("startYear").isNotNull())
    years = F.col("endYear") - F.col("startYear") + 1
    return series.groupBy(decade("startYear").alias("decade"), "titleType").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.count("endYear").alias("n_ended"),
        F.avg(years.cast("double")).alias("mean_years"))


# Relative accuracy of the quantile sketches: 1/ACCURACY of the group size,
# well inside one percent.
QUANTILE_ACCURACY = 10_000


def rating_quantiles_by_genre(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: rated titles (exact) and approximate median and 90th-percentile rating."""
    rows = _genre_rows(_rated(basics, ratings, "genres"), "averageRating")
    q = F.percentile_approx("averageRating", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("genre").agg(F.count(F.lit(1)).alias("n_rated"), q.alias("_q")).select(
        "genre", "n_rated", F.col("_q")[0].cast("decimal(3,1)").alias("p50"),
        F.col("_q")[1].cast("decimal(3,1)").alias("p90"))


def runtime_quantiles_by_type(basics: DataFrame) -> DataFrame:
    """Per title type: timed titles (exact) and approximate runtime quartiles."""
    timed = basics.where(F.col("runtimeMinutes").isNotNull())
    q = F.percentile_approx("runtimeMinutes", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return timed.groupBy("titleType").agg(F.count(F.lit(1)).alias("n_titles"), q.alias("_q")).select(
        "titleType", "n_titles", *[F.col("_q")[i].cast("int").alias(n)
                                   for i, n in enumerate(["p25", "p50", "p75"])])


def duplicate_title_candidates(basics: DataFrame) -> DataFrame:
    """Groups of dated titles sharing a normalised primary title, year and type.

    The key ignores case, composed versus decomposed accents and extra white
    space, and keeps all other punctuation.
    """
    keyed = basics.where(F.col("startYear").isNotNull()).select(
        normalised("primaryTitle").alias("norm_title"), "startYear", "titleType", "tconst")
    groups = keyed.groupBy("norm_title", "startYear", "titleType").agg(
        F.count(F.lit(1)).alias("n_titles"), F.array_sort(F.collect_list("tconst")).alias("tconsts"))
    return groups.where(F.col("n_titles") >= 2)


# Reference SQL (DuckDB dialect, over the input tables as views).

_GENRES = r"string_split(coalesce(genres, '\N'), ',')"

TITLE_GENRES_SQL = rf"""
SELECT tconst, CAST(p AS INTEGER) AS position, {_GENRES}[p] AS genre
FROM title_basics, range(1, len({_GENRES}) + 1) t(p)
"""

TOP_GENRE_BY_DECADE_SQL = rf"""
WITH g AS (SELECT DISTINCT tconst, startYear - startYear % 10 AS decade, unnest({_GENRES}) AS genre
           FROM title_basics WHERE startYear IS NOT NULL),
c AS (SELECT decade, genre, count(*) AS n FROM g GROUP BY decade, genre)
SELECT CAST(decade AS INTEGER) AS decade, first(genre ORDER BY n DESC, genre) AS genre, max(n) AS n_titles
FROM c GROUP BY decade
"""

BEST_TITLE_BY_YEAR_SQL = r"""
SELECT b.startYear AS year,
       first(b.tconst ORDER BY r.averageRating DESC, b.tconst) AS tconst,
       first(b.originalTitle ORDER BY r.averageRating DESC, b.tconst) AS title,
       max(r.averageRating) AS rating
FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst
WHERE b.startYear IS NOT NULL AND b.originalTitle IS NOT NULL
GROUP BY b.startYear
"""

GENRE_TITLE_COUNTS_SQL = rf"""
WITH g AS (SELECT DISTINCT b.tconst, b.titleType, r.averageRating, unnest({_GENRES}) AS genre
           FROM title_basics b LEFT JOIN title_ratings r ON r.tconst = b.tconst)
SELECT genre, count(*) AS n_titles, count(*) FILTER (WHERE titleType = 'movie') AS n_movies,
       count(averageRating) AS n_rated, avg(averageRating) AS mean_rating
FROM g GROUP BY genre
"""

GENRE_DECADE_HISTOGRAM_SQL = rf"""
WITH g AS (SELECT DISTINCT tconst, startYear - startYear % 10 AS decade, unnest({_GENRES}) AS genre
           FROM title_basics WHERE startYear IS NOT NULL)
SELECT CAST(decade AS INTEGER) AS decade, genre, count(*) AS n_titles FROM g GROUP BY decade, genre
"""

TITLES_PER_YEAR_TYPE_SQL = r"""
SELECT startYear, titleType, count(*) AS n_titles, count(*) FILTER (WHERE isAdult = 1) AS n_adult
FROM title_basics GROUP BY startYear, titleType
"""

MOST_VOTED_TITLES_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY r.numVotes DESC, b.tconst) AS INTEGER) AS rank,
       b.tconst, b.primaryTitle, b.titleType, r.averageRating, r.numVotes
FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst
ORDER BY r.numVotes DESC, b.tconst LIMIT 10
"""

TOP_RATED_PER_GENRE_SQL = rf"""
WITH g AS (SELECT DISTINCT b.tconst, b.primaryTitle, r.averageRating, unnest({_GENRES}) AS genre
           FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst),
ranked AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY averageRating DESC, tconst) AS rank
           FROM g)
SELECT genre, CAST(rank AS INTEGER) AS rank, tconst, primaryTitle, averageRating
FROM ranked WHERE rank <= 10
"""

BEST_TITLE_BY_YEAR_GENRE_SQL = rf"""
WITH g AS (SELECT DISTINCT b.tconst, b.startYear, b.primaryTitle, r.averageRating, unnest({_GENRES}) AS genre
           FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst
           WHERE b.startYear IS NOT NULL)
SELECT startYear AS year, genre,
       first(tconst ORDER BY averageRating DESC, tconst) AS tconst,
       first(primaryTitle ORDER BY averageRating DESC, tconst) AS title,
       max(averageRating) AS averageRating
FROM g GROUP BY startYear, genre
"""

GENRE_PAIR_COUNTS_SQL = rf"""
WITH g AS (SELECT DISTINCT tconst, unnest({_GENRES}) AS genre FROM title_basics)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_titles
FROM g a JOIN g b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY a.genre, b.genre
"""

WEIGHTED_RATING_BY_GENRE_SQL = rf"""
WITH g AS (SELECT DISTINCT b.tconst, r.averageRating, r.numVotes, unnest({_GENRES}) AS genre
           FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst)
SELECT genre, CAST(sum(numVotes) AS BIGINT) AS votes,
       CAST(sum(averageRating * numVotes) AS DOUBLE) / sum(numVotes) AS weighted_rating
FROM g GROUP BY genre
"""

RATING_SUMMARY_BY_YEAR_SQL = r"""
SELECT b.startYear AS year, count(*) AS n_rated, avg(r.averageRating) AS mean_rating,
       CAST(sum(r.numVotes) AS BIGINT) AS votes
FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst
WHERE b.startYear IS NOT NULL GROUP BY b.startYear
"""

RUNTIME_TREND_BY_GENRE_SQL = rf"""
WITH g AS (SELECT DISTINCT tconst, startYear - startYear % 10 AS decade, runtimeMinutes,
                  unnest({_GENRES}) AS genre
           FROM title_basics WHERE startYear IS NOT NULL AND runtimeMinutes IS NOT NULL)
SELECT CAST(decade AS INTEGER) AS decade, genre, count(*) AS n_titles,
       avg(runtimeMinutes) AS mean_runtime
FROM g GROUP BY decade, genre
"""

SERIES_LONGEVITY_SQL = r"""
SELECT CAST(startYear - startYear % 10 AS INTEGER) AS decade, titleType, count(*) AS n_series,
       count(endYear) AS n_ended, avg(endYear - startYear + 1) AS mean_years
FROM title_basics
WHERE titleType IN ('tvSeries', 'tvMiniSeries') AND startYear IS NOT NULL
GROUP BY 1, 2
"""
