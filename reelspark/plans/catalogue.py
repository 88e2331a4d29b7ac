"""The nested title catalogue and the two jobs that read it.

``title_catalogue`` merges every title with its rating into one nested record.
``movies_by_year`` summarises the catalogue's movies per release year and
``recommend_by_genre`` pairs every movie with the best-rated other movie of
its first genre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.functions import first_element, genre_list
from reelspark.operators.joins import join_left_defaults
from reelspark.operators.ranking import best_other_in_group, ordered_list, top_k_per_group
from reelspark.schemas import CATALOGUE, YEARLY_SUMMARY, conform


def title_catalogue(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """One nested record per title, with its rating or 0.0 and 0 votes when unrated.

    Ratings without a title are dropped.  The join is a left join on ``tconst``;
    Spark broadcasts the ratings when they are small and otherwise shuffles
    both sides once on the id (ratings grow with the catalogue, so no broadcast
    is forced).
    """
    rated = ratings.select("tconst", F.col("averageRating").cast("float").alias("averageRating"),
                           "numVotes")
    merged = join_left_defaults(basics, rated, "tconst", {"averageRating": 0.0, "numVotes": 0})
    out = merged.select(
        "tconst",
        F.array(F.struct(F.col("titleType").alias("type"), F.col("primaryTitle").alias("primary"),
                         F.col("originalTitle").alias("original"))).alias("titles"),
        "isAdult", "startYear", "endYear", "runtimeMinutes",
        genre_list("genres").alias("genres"), "averageRating", "numVotes",
    )
    return conform(out, CATALOGUE)


def catalogue_movies(catalogue: DataFrame) -> DataFrame:
    """The catalogue's titles of type exactly ``movie``, flattened."""
    title = first_element("titles")
    return (catalogue
            .select("tconst", title["type"].alias("titleType"), title["primary"].alias("primaryTitle"),
                    title["original"].alias("originalTitle"), "startYear",
                    first_element("genres").alias("genre"), "averageRating", "numVotes")
            .where(F.col("titleType") == "movie"))


def movies_by_year(catalogue: DataFrame, k: int = 10) -> DataFrame:
    """Per release year: the movie count, the most-voted movie and the ``k`` best rated.

    Adult and unrated movies count; undated ones are left out.  Movies are
    named by their original title.  The count and most-voted movie come from
    one map-side-combined aggregate; the ranking is a top-``k`` window whose
    per-task limit keeps a large year from ever reaching one task whole.
    """
    movies = catalogue_movies(catalogue).where(F.col("startYear").isNotNull())
    summary = movies.groupBy("startYear").agg(
        F.count(F.lit(1)).cast("int").alias("numFilms"),
        F.min_by(F.struct(F.col("originalTitle").alias("movie"), F.col("numVotes").alias("votes")),
                 F.struct(-F.col("numVotes"), F.col("tconst"))).alias("_best"))
    ranked = top_k_per_group(movies, ["startYear"], [("averageRating", True), ("tconst", False)], k)
    ranked = ranked.select("startYear", "rank", F.col("originalTitle").alias("name"),
                           F.col("averageRating").alias("rating"))
    lists = ordered_list(ranked, ["startYear"], "rank", ["rank", "name", "rating"], "_rank")
    out = summary.join(lists, "startYear").select(
        F.col("startYear").cast("string").alias("year"),
        "numFilms",
        F.array(F.col("_best")).alias("bestMovies"),
        F.transform("_rank", lambda x: F.struct(x["rank"].cast("string").alias("position"),
                                                x["name"].alias("name"),
                                                x["rating"].alias("rating"))).alias("filmRank"))
    return conform(out, YEARLY_SUMMARY)


def recommend_by_genre(catalogue: DataFrame) -> DataFrame:
    """For every movie, the best-rated other movie sharing its first genre.

    Within a genre movies rank by rating descending, then ``tconst``.  Each
    movie is paired with the genre's leader, and the leader with the runner-up;
    a genre's only movie gets nulls.  Only the top two per genre are computed
    (with the per-task window limit) and joined back by a size-checked
    broadcast, so movie rows are never shuffled by genre, whose groups are few
    and very large.
    """
    movies = catalogue_movies(catalogue).select(
        "tconst", "genre", F.col("primaryTitle").alias("title"),
        F.col("averageRating").cast("decimal(3,1)").alias("rating"))
    recs = best_other_in_group(movies, ["genre"], [("rating", True), ("tconst", False)], "tconst",
                               ["title"], prefix="_rec_")
    return recs.select("tconst", "genre", "title", "rating",
                       F.col("_rec_tconst").alias("recommended_tconst"),
                       F.col("_rec_title").alias("recommended"))


def recommendation_lines(recommendations: DataFrame) -> DataFrame:
    """The text form: ``genre title<TAB>recommended`` (``\\N`` for none).

    Sorted globally by genre, rating descending and ``tconst``: a range
    partitioned sort, so each genre's lines stay together and best first while
    a large genre spreads over several tasks and files.
    """
    line = F.concat(F.col("genre"), F.lit(" "), F.col("title"), F.lit("\t"),
                    F.coalesce(F.col("recommended"), F.lit("\\N")))
    return (recommendations
            .orderBy(F.col("genre").asc(), F.col("rating").desc(), F.col("tconst").asc())
            .select(line.alias("value")))


# Reference SQL (DuckDB dialect, over the input tables as views) stating what
# each query returns; the tests compare the DataFrame plans against it.

TITLE_CATALOGUE_SQL = r"""
SELECT b.tconst,
       [{'type': b.titleType, 'primary': b.primaryTitle, 'original': b.originalTitle}] AS titles,
       b.isAdult, b.startYear, b.endYear, b.runtimeMinutes,
       string_split(coalesce(b.genres, '\N'), ',') AS genres,
       CAST(coalesce(r.averageRating, 0) AS FLOAT) AS averageRating,
       CAST(coalesce(r.numVotes, 0) AS INTEGER) AS numVotes
FROM title_basics b LEFT JOIN title_ratings r ON r.tconst = b.tconst
"""

MOVIES_BY_YEAR_SQL = r"""
WITH movies AS (
  SELECT b.tconst, b.originalTitle, b.startYear,
         CAST(coalesce(r.averageRating, 0) AS FLOAT) AS rating, coalesce(r.numVotes, 0) AS votes
  FROM title_basics b LEFT JOIN title_ratings r ON r.tconst = b.tconst
  WHERE b.titleType = 'movie' AND b.startYear IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY startYear ORDER BY rating DESC, tconst) AS pos
  FROM movies)
SELECT CAST(startYear AS VARCHAR) AS year,
       CAST(count(*) AS INTEGER) AS numFilms,
       [{'movie': first(originalTitle ORDER BY votes DESC, tconst),
         'votes': CAST(first(votes ORDER BY votes DESC, tconst) AS INTEGER)}] AS bestMovies,
       list({'position': CAST(pos AS VARCHAR), 'name': originalTitle, 'rating': rating} ORDER BY pos)
         FILTER (WHERE pos <= 10) AS filmRank
FROM ranked GROUP BY startYear
"""

RECOMMEND_BY_GENRE_SQL = r"""
WITH movies AS (
  SELECT b.tconst, string_split(coalesce(b.genres, '\N'), ',')[1] AS genre, b.primaryTitle AS title,
         CAST(coalesce(r.averageRating, 0) AS DECIMAL(3,1)) AS rating
  FROM title_basics b LEFT JOIN title_ratings r ON r.tconst = b.tconst
  WHERE b.titleType = 'movie'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating DESC, tconst) AS pos FROM movies)
SELECT m.tconst, m.genre, m.title, m.rating,
       CASE WHEN m.pos = 1 THEN s.tconst ELSE f.tconst END AS recommended_tconst,
       CASE WHEN m.pos = 1 THEN s.title ELSE f.title END AS recommended
FROM ranked m
LEFT JOIN ranked f ON f.genre = m.genre AND f.pos = 1
LEFT JOIN ranked s ON s.genre = m.genre AND s.pos = 2
"""
