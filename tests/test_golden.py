"""Hand-worked cases: a nine-title catalogue with known answers for the main jobs.

The rows are made up for the test.  They include an undated film, titles with
no genre, a series, an adult film, a title with a leading quote, a rating for
a title that does not exist, a person without a name row and a person with
no birth year.
"""

from decimal import Decimal as D

import pytest

from reelspark.plans import catalogue as cat
from reelspark.plans import people as pq
from reelspark.plans import titles as tq
from reelspark.schemas import NAME_BASICS, TITLE_BASICS, TITLE_PRINCIPALS, TITLE_RATINGS
from tests.conftest import rows_of

N = None

BASICS = [
    ("t01", "movie", "Harbour", "Porto", 0, 1994, N, 101, "Drama,Romance"),
    ("t02", "movie", "Lantern", "Lanterna", 0, 1994, N, 95, "Drama"),
    ("t03", "movie", '"Door', '"Porta', 0, 1994, N, N, "Drama,Comedy"),
    ("t04", "movie", "Salt", "Sal", 0, 2001, N, 88, "Comedy"),
    ("t05", "movie", "Tide", "Maré", 1, 2001, N, 90, "Comedy,Drama"),
    ("t06", "tvSeries", "Quay", "Cais", 0, 2001, 2004, 45, "Drama"),
    ("t07", "movie", "Undated", "Sem Data", 0, N, N, 70, "Western"),
    ("t08", "movie", "Blank", "Branco", 0, 2015, N, N, N),
    ("t09", "movie", "Void", "Vazio", 0, 2015, N, N, N),
]
RATINGS = [("t01", D("10.0"), 50), ("t02", D("9.0"), 900), ("t04", D("7.5"), 300), ("t05", D("7.5"), 300),
           ("t06", D("8.0"), 5000), ("t07", D("6.0"), 10), ("t99", D("5.0"), 1)]
PRINCIPALS = [
    ("t01", 1, "n1", "actress", N, '["Pilot"]'), ("t01", 2, "n2", "actor", N, N),
    ("t01", 3, "n6", "director", N, N), ("t02", 1, "n1", "actress", N, N),
    ("t02", 2, "n3", "actress", N, N), ("t02", 3, "n3", "producer", "producer", N),
    ("t03", 1, "n1", "actress", N, N), ("t03", 2, "n2", "actor", N, N),
    ("t04", 1, "n2", "actor", N, N), ("t04", 2, "n4", "actor", N, N),
    ("t05", 1, "n9", "actor", N, N), ("t06", 1, "n5", "actress", N, N),
    ("t07", 1, "n1", "actress", N, N),
]
NAMES = [
    ("n1", "Ana", 1960, N, "actress", "t01"), ("n2", "Bruno", 1965, 2010, "actor", "t01,t04"),
    ("n3", "Carla", 1971, N, "actress,producer", "t02"), ("n4", "Duarte", N, N, "actor", "t04"),
    ("n5", "Eva", 1980, N, "actress", "t06"), ("n6", "Fausto", 1950, N, "director", "t01"),
]


@pytest.fixture(scope="module")
def t(spark):
    class Tables:
        basics = spark.createDataFrame(BASICS, TITLE_BASICS)
        ratings = spark.createDataFrame(RATINGS, TITLE_RATINGS)
        principals = spark.createDataFrame(PRINCIPALS, TITLE_PRINCIPALS)
        names = spark.createDataFrame(NAMES, NAME_BASICS)
    return Tables


def test_catalogue(t):
    rows = {r["tconst"]: r for r in rows_of(cat.title_catalogue(t.basics, t.ratings))}
    assert len(rows) == 9 and "t99" not in rows
    for k in ("t03", "t08", "t09"):
        assert (rows[k]["averageRating"], rows[k]["numVotes"]) == (0.0, 0)
    assert rows["t08"]["genres"] == ["\\N"] and rows["t03"]["titles"][0]["primary"] == '"Door'


def test_movies_by_year(t):
    rows = {r["year"]: r for r in rows_of(cat.movies_by_year(cat.title_catalogue(t.basics, t.ratings)))}
    assert set(rows) == {"1994", "2001", "2015"}
    assert rows["1994"]["numFilms"] == 3 and rows["1994"]["bestMovies"] == [{"movie": "Lanterna", "votes": 900}]
    assert [(f["position"], f["name"]) for f in rows["1994"]["filmRank"]] == [
        ("1", "Porto"), ("2", "Lanterna"), ("3", '"Porta')]
    assert rows["2001"]["bestMovies"] == [{"movie": "Sal", "votes": 300}]
    assert [f["name"] for f in rows["2001"]["filmRank"]] == ["Sal", "Maré"]
    assert rows["2015"]["bestMovies"] == [{"movie": "Branco", "votes": 0}]


def test_movies_by_year_cut_at_k(t):
    rows = {r["year"]: r for r in rows_of(cat.movies_by_year(cat.title_catalogue(t.basics, t.ratings), k=2))}
    assert [f["name"] for f in rows["1994"]["filmRank"]] == ["Porto", "Lanterna"]


def test_recommend_by_genre(t):
    rows = {r["title"]: (r["genre"], r["recommended"])
            for r in rows_of(cat.recommend_by_genre(cat.title_catalogue(t.basics, t.ratings)))}
    assert rows == {"Harbour": ("Drama", "Lantern"), "Lantern": ("Drama", "Harbour"),
                    '"Door': ("Drama", "Harbour"), "Salt": ("Comedy", "Tide"), "Tide": ("Comedy", "Salt"),
                    "Blank": ("\\N", "Void"), "Void": ("\\N", "Blank"), "Undated": ("Western", None)}


def test_top_genre_and_best_title(t):
    assert {(r["decade"], r["genre"], r["n_titles"]) for r in rows_of(tq.top_genre_by_decade(t.basics))} == {
        (1990, "Drama", 3), (2000, "Comedy", 2), (2010, "\\N", 2)}
    assert {(r["year"], r["title"], float(r["rating"]))
            for r in rows_of(tq.best_title_by_year(t.basics, t.ratings))} == {
        (1994, "Porto", 10.0), (2001, "Cais", 8.0)}


def test_most_credited_people(t):
    assert [(r["nconst"], r["n_credits"]) for r in sorted(
        rows_of(pq.most_credited_people(t.principals, t.names)), key=lambda r: r["rank"])] == [
        ("n1", 4), ("n2", 3), ("n3", 2), ("n4", 1), ("n5", 1), ("n6", 1)]


def test_actor_careers(t):
    rows = {r["nconst"]: r for r in rows_of(pq.actor_careers(t.basics, t.ratings, t.principals, t.names, 2021))}
    got = {k: (r["n_titles"], r["first"], r["last"], round(r["averageRating"], 6), r["decade"], r["age"])
           for k, r in rows.items()}
    assert got == {"n1": (3, 1994, 1994, round(25 / 3, 6), 1960, 61), "n2": (2, 1994, 2001, 8.75, 1960, 45),
                   "n4": (1, 2001, 2001, 7.5, N, N), "n5": (1, 2001, 2001, 8.0, 1980, 41)}


def test_actor_hits_generation_collaborators(t):
    hits = {r["nconst"]: r["hits"] for r in rows_of(pq.actor_hits(t.ratings, t.principals))}
    assert hits == {"n1": ["t01", "t02", "t07"], "n2": ["t01", "t04"], "n3": ["t02", "t02"], "n4": ["t04"],
                    "n5": ["t06"], "n6": ["t01"], "n9": ["t05"]}
    gen = {r["decade"]: r["generation"] for r in rows_of(pq.generation_top_actors(t.ratings, t.principals, t.names))}
    assert gen == {1960: ["n2", "n1"], 1980: ["n5"], N: ["n4"]}
    friends = {r["nconst"]: r["friends"] for r in rows_of(pq.collaborators(t.principals))}
    assert friends == {"n1": ["n2", "n2", "n3", "n3", "n6"], "n2": ["n1", "n1", "n4", "n6"],
                       "n3": ["n1", "n1"], "n4": ["n2"], "n6": ["n1", "n2"]}


def test_actor_profiles(t):
    rows = {r["nconst"]: r for r in rows_of(pq.actor_profiles(t.basics, t.ratings, t.principals, t.names, 2021))}
    assert set(rows) == {"n1", "n2", "n4"}
    assert rows["n4"]["generation"] == ["n4"]
    assert rows["n1"]["generation"] == ["n2", "n1"] and rows["n1"]["age"] == 61


def test_lone_movie_and_empty_inputs(spark, t):
    lone = spark.createDataFrame([BASICS[6]], TITLE_BASICS)
    recs = rows_of(cat.recommend_by_genre(cat.title_catalogue(lone, t.ratings)))
    assert [(r["title"], r["recommended_tconst"]) for r in recs] == [("Undated", None)]
    empty = spark.createDataFrame([], TITLE_BASICS)
    assert cat.movies_by_year(cat.title_catalogue(empty, t.ratings)).count() == 0


def _write_dump(folder, stem, header, rows):
    import gzip
    import os
    with gzip.open(os.path.join(folder, f"{stem}.tsv.gz"), "wt", encoding="utf-8") as f:
        f.write("\t".join(header) + "\n")
        for r in rows:
            f.write("\t".join("\\N" if v is None else str(v) for v in r) + "\n")


def test_jobs_read_raw_dump_files(spark):
    import tempfile
    from reelspark import jobs
    folder = tempfile.mkdtemp(prefix="run-")
    _write_dump(folder, "title.basics", TITLE_BASICS.fieldNames(), BASICS)
    _write_dump(folder, "title.ratings", TITLE_RATINGS.fieldNames(), RATINGS)
    _write_dump(folder, "title.principals", TITLE_PRINCIPALS.fieldNames(), PRINCIPALS)
    _write_dump(folder, "name.basics", NAME_BASICS.fieldNames(), NAMES)
    rows = {r["year"]: r for r in rows_of(jobs.movies_by_year(spark, folder))}
    assert rows["1994"]["bestMovies"] == [{"movie": "Lanterna", "votes": 900}]
    people = {r["nconst"]: r["n_credits"] for r in rows_of(jobs.most_credited_people(spark, folder))}
    assert people == {"n1": 4, "n2": 3, "n3": 2, "n4": 1, "n5": 1, "n6": 1}


def test_malformed_dump_row_fails(spark):
    import tempfile
    from reelspark import jobs
    folder = tempfile.mkdtemp(prefix="run-")
    # A made-up row with a text value in the integer isAdult field.
    _write_dump(folder, "title.basics", TITLE_BASICS.fieldNames(), BASICS + [("t10", "movie", "X", "Y", "no", 2000, N, N, "Drama")])
    _write_dump(folder, "title.ratings", TITLE_RATINGS.fieldNames(), RATINGS)
    with pytest.raises(Exception, match="malformed"):
        jobs.title_catalogue(spark, folder)
