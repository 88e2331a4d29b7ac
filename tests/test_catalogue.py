"""The catalogue, the yearly movie summary and the genre recommendations."""

from reelspark.plans import catalogue as cat
from reelspark.sources import Tables
from tests.conftest import assert_same_rows, duck, rows_of


def test_catalogue_matches_sql(spark, sf001):
    t = Tables(spark, sf001)
    out = cat.title_catalogue(t.basics, t.ratings)
    assert out.count() == t.basics.count()
    assert_same_rows(rows_of(out), duck(sf001, cat.TITLE_CATALOGUE_SQL))


def test_movies_by_year_matches_sql(spark, sf001):
    t = Tables(spark, sf001)
    out = cat.movies_by_year(cat.title_catalogue(t.basics, t.ratings))
    assert_same_rows(rows_of(out), duck(sf001, cat.MOVIES_BY_YEAR_SQL))


def test_recommend_by_genre_matches_sql(spark, sf001):
    t = Tables(spark, sf001)
    out = cat.recommend_by_genre(cat.title_catalogue(t.basics, t.ratings))
    rows = rows_of(out)
    assert all(r["recommended_tconst"] != r["tconst"] for r in rows)
    assert_same_rows(rows, duck(sf001, cat.RECOMMEND_BY_GENRE_SQL))
