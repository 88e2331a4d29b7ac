"""Data-quality reports over the catalogue tables.

``catalogue_quality_report`` counts rows breaking basic plausibility rules
(one scan and one aggregate per table) and can write the offending rows, with
their rule, to a quarantine folder.  ``referential_integrity_report`` counts
references that point nowhere, with anti-joins.  Every rule or check always
has a row, with a count of 0 when nothing breaks it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions import comma_list
from reelspark.plans.people import by_title

# Genre names the catalogue is expected to use.
KNOWN_GENRES = (
    "Action", "Adult", "Adventure", "Animation", "Biography", "Comedy", "Crime", "Documentary",
    "Drama", "Family", "Fantasy", "Film-Noir", "Game-Show", "History", "Horror", "Music", "Musical",
    "Mystery", "News", "Reality-TV", "Romance", "Sci-Fi", "Short", "Sport", "Talk-Show", "Thriller",
    "War", "Western",
)

# Unicode white space: the control characters tab to carriage return, U+0085,
# and every separator (category Z).
WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
UNTRIMMED = rf"\A{WHITE_SPACE}|{WHITE_SPACE}\z"


def _untrimmed(c: str) -> Column:
    return F.coalesce(F.col(c).rlike(UNTRIMMED), F.lit(False))


def _title_rules() -> dict[str, Column]:
    genres = F.split(F.col("genres"), ",", -1)
    unknown = F.exists(genres, lambda g: ~g.isin(*KNOWN_GENRES))
    return {
        "end_before_start": F.coalesce(F.col("endYear") < F.col("startYear"), F.lit(False)),
        "runtime_out_of_range": F.coalesce((F.col("runtimeMinutes") < 1) | (F.col("runtimeMinutes") > 1000),
                                           F.lit(False)),
        "untrimmed_title": _untrimmed("primaryTitle") | _untrimmed("originalTitle"),
        "unknown_genre": F.coalesce(unknown, F.lit(False)),
    }


def _name_rules() -> dict[str, Column]:
    return {
        "death_before_birth": F.coalesce(F.col("deathYear") < F.col("birthYear"), F.lit(False)),
        "untrimmed_name": _untrimmed("primaryName"),
    }


def _rating_rules() -> dict[str, Column]:
    return {
        "rating_out_of_range": F.coalesce((F.col("averageRating") < 1) | (F.col("averageRating") > 10),
                                          F.lit(False)),
        "low_votes": F.coalesce(F.col("numVotes") < 5, F.lit(False)),
    }


def _counts(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    agg = df.agg(*[F.count_if(rule).alias(name) for name, rule in rules.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return agg.selectExpr(f"stack({len(rules)}, {stack}) as (rule, n_rows)").select(
        F.lit(table).alias("table_name"), "rule", F.col("n_rows").cast("long"))


def catalogue_quality_report(basics: DataFrame, ratings: DataFrame, principals: DataFrame,
                             names: DataFrame) -> DataFrame:
    """``(table_name, rule, n_rows)`` for every rule, zero counts included."""
    copies = by_title(principals).groupBy(*principals.columns).agg(F.count(F.lit(1)).alias("_n"))
    credit_counts = copies.agg(
        F.sum(F.col("_n") - 1).alias("repeated_row"),
        F.sum(F.when(F.col("nconst").isNull(), F.col("_n")).otherwise(0)).alias("null_person"),
    ).selectExpr("stack(2, 'repeated_row', repeated_row, 'null_person', null_person) as (rule, n_rows)") \
        .select(F.lit("title_principals").alias("table_name"), "rule",
                F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"))
    return (_counts(basics, "title_basics", _title_rules())
            .unionByName(_counts(names, "name_basics", _name_rules()))
            .unionByName(credit_counts)
            .unionByName(_counts(ratings, "title_ratings", _rating_rules())))


def quarantine_rule_breakers(spark: SparkSession, basics: DataFrame, ratings: DataFrame,
                             principals: DataFrame, names: DataFrame, dst: str) -> None:
    """Write each table's rule-breaking rows with their rule under ``dst/<table>``."""
    for table, df, rules in (("title_basics", basics, _title_rules()),
                             ("name_basics", names, _name_rules()),
                             ("title_ratings", ratings, _rating_rules())):
        broken = F.filter(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]),
                          lambda r: r.isNotNull())
        out = df.withColumn("rule", F.explode(broken))
        out.write.mode("overwrite").parquet(f"{dst}/{table}")
    w_rows = by_title(principals).groupBy(*principals.columns).agg(F.count(F.lit(1)).alias("copies"))
    repeated = w_rows.where(F.col("copies") > 1).withColumn("rule", F.lit("repeated_row"))
    nulls = principals.where(F.col("nconst").isNull()).withColumn("copies", F.lit(1).cast("long")) \
        .withColumn("rule", F.lit("null_person"))
    repeated.unionByName(nulls).write.mode("overwrite").parquet(f"{dst}/title_principals")


def referential_integrity_report(basics: DataFrame, ratings: DataFrame, principals: DataFrame,
                                 names: DataFrame) -> DataFrame:
    """``(check_name, n_rows, n_ids)`` for every reference check, zero counts included."""
    titles = basics.select("tconst").distinct()
    people = names.select("nconst").distinct()

    def check(name: str, rows: DataFrame, key: str | None) -> DataFrame:
        ids = F.count_distinct(key) if key else F.lit(0)
        return rows.agg(F.count(F.lit(1)).alias("n_rows"), ids.cast("long").alias("n_ids")) \
            .select(F.lit(name).alias("check_name"), "n_rows", "n_ids")

    known = names.select(F.explode(comma_list("knownForTitles")).alias("tconst"))
    return (check("ratings_without_title", ratings.join(titles, "tconst", "left_anti"), "tconst")
            .unionByName(check("credits_without_title", principals.join(titles, "tconst", "left_anti"),
                               "tconst"))
            .unionByName(check("credits_without_person",
                               principals.where(F.col("nconst").isNotNull())
                               .join(people, "nconst", "left_anti"), "nconst"))
            .unionByName(check("credits_null_person", principals.where(F.col("nconst").isNull()), None))
            .unionByName(check("known_for_without_title", known.join(titles, "tconst", "left_anti"),
                               "tconst")))


# Reference SQL (DuckDB dialect, over the input tables as views).

CATALOGUE_QUALITY_REPORT_SQL = r"""
WITH b AS (
  SELECT count(*) FILTER (WHERE endYear < startYear) AS end_before_start,
         count(*) FILTER (WHERE runtimeMinutes < 1 OR runtimeMinutes > 1000) AS runtime_out_of_range,
         count(*) FILTER (WHERE regexp_matches(primaryTitle, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')
                         OR regexp_matches(originalTitle, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$'))
           AS untrimmed_title,
         count(*) FILTER (WHERE len(list_filter(string_split(genres, ','), lambda g: g NOT IN (
           'Action', 'Adult', 'Adventure', 'Animation', 'Biography', 'Comedy', 'Crime', 'Documentary',
           'Drama', 'Family', 'Fantasy', 'Film-Noir', 'Game-Show', 'History', 'Horror', 'Music',
           'Musical', 'Mystery', 'News', 'Reality-TV', 'Romance', 'Sci-Fi', 'Short', 'Sport',
           'Talk-Show', 'Thriller', 'War', 'Western'))) > 0) AS unknown_genre
  FROM title_basics),
n AS (
  SELECT count(*) FILTER (WHERE deathYear < birthYear) AS death_before_birth,
         count(*) FILTER (WHERE regexp_matches(primaryName, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$'))
           AS untrimmed_name
  FROM name_basics),
p AS (
  SELECT (SELECT count(*) FROM title_principals)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM title_principals)) AS repeated_row,
         (SELECT count(*) FROM title_principals WHERE nconst IS NULL) AS null_person),
r AS (
  SELECT count(*) FILTER (WHERE averageRating < 1 OR averageRating > 10) AS rating_out_of_range,
         count(*) FILTER (WHERE numVotes < 5) AS low_votes
  FROM title_ratings)
SELECT 'title_basics' AS table_name, 'end_before_start' AS rule, end_before_start AS n_rows FROM b
UNION ALL SELECT 'title_basics', 'runtime_out_of_range', runtime_out_of_range FROM b
UNION ALL SELECT 'title_basics', 'untrimmed_title', untrimmed_title FROM b
UNION ALL SELECT 'title_basics', 'unknown_genre', unknown_genre FROM b
UNION ALL SELECT 'name_basics', 'death_before_birth', death_before_birth FROM n
UNION ALL SELECT 'name_basics', 'untrimmed_name', untrimmed_name FROM n
UNION ALL SELECT 'title_principals', 'repeated_row', repeated_row FROM p
UNION ALL SELECT 'title_principals', 'null_person', null_person FROM p
UNION ALL SELECT 'title_ratings', 'rating_out_of_range', rating_out_of_range FROM r
UNION ALL SELECT 'title_ratings', 'low_votes', low_votes FROM r
"""

REFERENTIAL_INTEGRITY_REPORT_SQL = r"""
WITH k AS (SELECT unnest(string_split(knownForTitles, ',')) AS tconst FROM name_basics
           WHERE knownForTitles IS NOT NULL)
SELECT 'ratings_without_title' AS check_name, count(*) AS n_rows, count(DISTINCT tconst) AS n_ids
FROM title_ratings WHERE tconst NOT IN (SELECT tconst FROM title_basics)
UNION ALL
SELECT 'credits_without_title', count(*), count(DISTINCT tconst)
FROM title_principals WHERE tconst NOT IN (SELECT tconst FROM title_basics)
UNION ALL
SELECT 'credits_without_person', count(*), count(DISTINCT nconst)
FROM title_principals WHERE nconst IS NOT NULL AND nconst NOT IN (SELECT nconst FROM name_basics)
UNION ALL
SELECT 'credits_null_person', count(*), 0 FROM title_principals WHERE nconst IS NULL
UNION ALL
SELECT 'known_for_without_title', count(*), count(DISTINCT tconst)
FROM k WHERE tconst NOT IN (SELECT tconst FROM title_basics)
"""
