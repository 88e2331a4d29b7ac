"""Careers over the years: which roles people played, and how long they keep working."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.functions import decade

# A JSON list of strings.  Possessive groups keep the search linear and its stack flat on very long values.
_STRING = r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4})[^"\\\x00-\x1F]*+)*+"'
_BLANK = r"[ \t\n\r]*+"
JSON_STRINGS = rf"\A{_BLANK}\[{_BLANK}(?:{_STRING}{_BLANK}(?:,{_BLANK}{_STRING}{_BLANK})*+)?+\]{_BLANK}\z"


def unreadable_characters(principals: DataFrame) -> DataFrame:
    """The credits whose ``characters`` are not a JSON list of strings."""
    return principals.where(~F.col("characters").rlike(JSON_STRINGS))


def character_portrayals(basics: DataFrame, principals: DataFrame) -> DataFrame:
    """Who played whom: ``(role_name, nconst, n_titles, first_year, last_year)``.

    A title counts once per person and role however often they are credited
    there.  Credits that :func:`unreadable_characters` returns are left out.
    """
    readable = principals.where(F.col("nconst").isNotNull() & F.col("characters").rlike(JSON_STRINGS))
    roles = readable.select("tconst", "nconst", F.explode(F.from_json("characters", "array<string>")).alias("role_name")).distinct()
    return (roles.join(basics.select("tconst", "startYear"), "tconst", "left").groupBy("role_name", "nconst")
            .agg(F.count("tconst").alias("n_titles"), F.min("startYear").alias("first_year"), F.max("startYear").alias("last_year")))


def career_retention(basics: DataFrame, principals: DataFrame) -> DataFrame:
    """Of the people who began in each decade, how many are credited again each later year of their career.

    Returns ``(debut_decade, years_after, cohort_size, n_active, share)``;
    years count from each person's own first one.
    """
    dated = basics.where("startYear is not null").select("tconst", "startYear")
    active = principals.where("nconst is not null").select("tconst", "nconst").join(dated, "tconst").select("nconst", "startYear").distinct()
    # A person has at most one row per year.
    debut = F.min("startYear").over(Window.partitionBy("nconst"))
    years = (active.withColumn("_debut", debut)
             .groupBy(decade("_debut").alias("debut_decade"), (F.col("startYear") - F.col("_debut")).alias("years_after"))
             .agg(F.count("nconst").alias("n_active")))
    # Everyone is active in their first year, which therefore counts the cohort.
    cohort = F.max(F.when(F.col("years_after") == 0, F.col("n_active"))).over(Window.partitionBy("debut_decade"))
    return years.select("debut_decade", "years_after", cohort.alias("cohort_size"), "n_active", (F.col("n_active") / cohort).alias("share"))


# Reference SQL (DuckDB dialect, over the input tables as views).

CHARACTER_PORTRAYALS_SQL = r"""
WITH roles AS (SELECT DISTINCT tconst, nconst, unnest(CAST(characters AS JSON)::VARCHAR[]) AS role_name
               FROM title_principals WHERE nconst IS NOT NULL AND characters IS NOT NULL)
SELECT role_name, nconst, count(*) AS n_titles, min(startYear) AS first_year, max(startYear) AS last_year
FROM roles LEFT JOIN title_basics USING (tconst) GROUP BY role_name, nconst
"""

CAREER_RETENTION_SQL = r"""
WITH a AS (SELECT DISTINCT nconst, startYear FROM title_principals JOIN title_basics USING (tconst)
           WHERE nconst IS NOT NULL AND startYear IS NOT NULL),
d AS (SELECT nconst, min(startYear) AS debut FROM a GROUP BY nconst),
c AS (SELECT debut - debut % 10 AS debut_decade, count(*) AS cohort_size FROM d GROUP BY 1)
SELECT debut_decade, startYear - debut AS years_after, any_value(cohort_size) AS cohort_size, count(*) AS n_active,
       CAST(count(*) AS DOUBLE) / any_value(cohort_size) AS share
FROM a JOIN d USING (nconst) JOIN c ON debut_decade = debut - debut % 10
GROUP BY debut_decade, years_after
"""
