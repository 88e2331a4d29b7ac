"""Declared schemas of the input tables and of the stored outputs."""

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
RATING = T.DecimalType(3, 1)

# One row per title.
TITLE_BASICS = T.StructType([
    T.StructField("tconst", S, False),
    T.StructField("titleType", S),
    T.StructField("primaryTitle", S),
    T.StructField("originalTitle", S),
    T.StructField("isAdult", I),
    T.StructField("startYear", I),
    T.StructField("endYear", I),
    T.StructField("runtimeMinutes", I),
    T.StructField("genres", S),
])

# At most one row per title.
TITLE_RATINGS = T.StructType([
    T.StructField("tconst", S, False),
    T.StructField("averageRating", RATING),
    T.StructField("numVotes", I),
])

# One row per credit; the largest table.
TITLE_PRINCIPALS = T.StructType([
    T.StructField("tconst", S, False),
    T.StructField("ordering", I),
    T.StructField("nconst", S),
    T.StructField("category", S),
    T.StructField("job", S),
    T.StructField("characters", S),
])

# One row per person.
NAME_BASICS = T.StructType([
    T.StructField("nconst", S, False),
    T.StructField("primaryName", S),
    T.StructField("birthYear", I),
    T.StructField("deathYear", I),
    T.StructField("primaryProfession", S),
    T.StructField("knownForTitles", S),
])

# Raw lines of the daily rating delivery files.
RATINGS_FEED = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("file_name", S),
    T.StructField("line_no", I),
    T.StructField("line", S),
    T.StructField("received_at", T.TimestampType()),
])

INPUT_SCHEMAS = {
    "title_basics": TITLE_BASICS,
    "title_ratings": TITLE_RATINGS,
    "title_principals": TITLE_PRINCIPALS,
    "name_basics": NAME_BASICS,
    "ratings_feed": RATINGS_FEED,
}

TITLE_NAMES = T.StructType([
    T.StructField("type", S),
    T.StructField("primary", S),
    T.StructField("original", S),
])

# The merged catalogue record: titles is always a one-element list.
CATALOGUE = T.StructType([
    T.StructField("tconst", S),
    T.StructField("titles", T.ArrayType(TITLE_NAMES)),
    T.StructField("isAdult", I),
    T.StructField("startYear", I),
    T.StructField("endYear", I),
    T.StructField("runtimeMinutes", I),
    T.StructField("genres", T.ArrayType(S)),
    T.StructField("averageRating", T.FloatType()),
    T.StructField("numVotes", I),
])

# The yearly movie summary: year and position are text by declaration.
YEARLY_SUMMARY = T.StructType([
    T.StructField("year", S),
    T.StructField("numFilms", I),
    T.StructField("bestMovies", T.ArrayType(T.StructType([
        T.StructField("movie", S), T.StructField("votes", I)]))),
    T.StructField("filmRank", T.ArrayType(T.StructType([
        T.StructField("position", S), T.StructField("name", S),
        T.StructField("rating", T.FloatType())]))),
])

# One stored profile per actor.
ACTOR_PROFILE = T.StructType([
    T.StructField("nconst", S),
    T.StructField("primaryName", S),
    T.StructField("n_titles", T.LongType()),
    T.StructField("first", I),
    T.StructField("last", I),
    T.StructField("averageRating", T.DoubleType()),
    T.StructField("age", I),
    T.StructField("generation", T.ArrayType(S)),
    T.StructField("hits", T.ArrayType(S)),
    T.StructField("friends", T.ArrayType(S)),
])


def conform(df, schema: T.StructType):
    """Select and cast ``df``'s columns to exactly ``schema`` (names, order, types)."""
    from pyspark.sql import functions as F
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
