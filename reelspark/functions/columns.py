"""Column expressions shared by the jobs; all built-in, so they stay in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "\\N"
ACTING_CATEGORIES = ("actor", "actress", "self")
ACTOR_PROFESSIONS = ("actor", "actress")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_list(genres: str | Column = "genres") -> Column:
    """The comma-separated genre text as a list, order kept.

    A missing genre text is the one-element list ``["\\N"]``: the unknown
    genre is a genre of its own in every genre report.
    """
    return F.split(F.coalesce(col(genres), F.lit(NULL_TOKEN)), ",", -1)


def comma_list(text: str | Column) -> Column:
    """A comma-separated list; a missing text lists nothing."""
    return F.coalesce(F.split(col(text), ",", -1), F.array().cast("array<string>"))


def decade(year: str | Column) -> Column:
    """2019 -> 2010; null stays null."""
    y = col(year)
    return (y - y % 10).cast("int")


def age_years(birth: str | Column, death: str | Column, as_of_year: int | Column | None = None) -> Column:
    """Age at death, or at ``as_of_year`` (default: the current year) for the living."""
    as_of = F.year(F.current_date()) if as_of_year is None else (
        as_of_year if isinstance(as_of_year, Column) else F.lit(int(as_of_year)))
    return (F.coalesce(col(death), as_of) - col(birth)).cast("int")


def first_element(arr: str | Column) -> Column:
    """The first element of a list, null for an empty or missing list."""
    return F.get(col(arr), 0)


def rating_tenths(rating: str | Column) -> Column:
    """A decimal(3,1) rating as an exact integer number of tenths."""
    return (col(rating) * 10).cast("long")


def exact_mean(sum_tenths: str | Column, n: str | Column) -> Column:
    """Mean rating from an exact sum of tenths and a count.

    Equal fractions give bit-identical doubles, so ties between people with the
    same mean compare equal regardless of row order.
    """
    return col(sum_tenths).cast("double") / (col(n).cast("double") * 10.0)


def decimal_mean(value: str | Column) -> Column:
    """Aggregate: the plain mean of a decimal column as a double, from an exact sum."""
    v = col(value)
    return F.sum(v).cast("double") / F.count(v)


def feed_date(file_name: str | Column) -> Column:
    """The business date in a ``title.ratings.YYYY-MM-DD.NNN.tsv`` file name."""
    return F.to_date(F.regexp_extract(col(file_name), r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), col(ts)))
