"""Title-level reports against their reference SQL, quantile bounds and a brute-force duplicate check."""

import pandas as pd
import pytest

from reelspark.functions.text import normalise_text
from reelspark.plans import titles as tq
from reelspark.sources import Tables
from tests.conftest import assert_same_rows, duck, rows_of

BASICS_ONLY = {
    "title_genres": tq.TITLE_GENRES_SQL,
    "top_genre_by_decade": tq.TOP_GENRE_BY_DECADE_SQL,
    "genre_decade_histogram": tq.GENRE_DECADE_HISTOGRAM_SQL,
    "titles_per_year_type": tq.TITLES_PER_YEAR_TYPE_SQL,
    "genre_pair_counts": tq.GENRE_PAIR_COUNTS_SQL,
    "runtime_trend_by_genre": tq.RUNTIME_TREND_BY_GENRE_SQL,
    "series_longevity": tq.SERIES_LONGEVITY_SQL,
}

WITH_RATINGS = {
    "best_title_by_year": tq.BEST_TITLE_BY_YEAR_SQL,
    "genre_title_counts": tq.GENRE_TITLE_COUNTS_SQL,
    "most_voted_titles": tq.MOST_VOTED_TITLES_SQL,
    "top_rated_per_genre": tq.TOP_RATED_PER_GENRE_SQL,
    "best_title_by_year_genre": tq.BEST_TITLE_BY_YEAR_GENRE_SQL,
    "weighted_rating_by_genre": tq.WEIGHTED_RATING_BY_GENRE_SQL,
    "rating_summary_by_year": tq.RATING_SUMMARY_BY_YEAR_SQL,
}


@pytest.mark.parametrize("name", sorted(BASICS_ONLY))
def test_basics_reports(spark, sf001, name):
    t = Tables(spark, sf001)
    out = getattr(tq, name)(t.basics)
    assert_same_rows(rows_of(out), duck(sf001, BASICS_ONLY[name]))


@pytest.mark.parametrize("name", sorted(WITH_RATINGS))
def test_rated_reports(spark, sf001, name):
    t = Tables(spark, sf001)
    out = getattr(tq, name)(t.basics, t.ratings)
    assert_same_rows(rows_of(out), duck(sf001, WITH_RATINGS[name]))


def _rank_ok(values: list, chosen, q: float) -> bool:
    """Whether ``chosen`` is a present value with a rank within 1% of q*n (at least 1)."""
    n = len(values)
    lo = sum(1 for v in values if v < chosen) + 1
    hi = sum(1 for v in values if v <= chosen)
    if hi < lo:
        return False
    target, tol = q * n, max(1.0, 0.01 * n)
    return lo - tol <= target <= hi + tol


def test_rating_quantiles_by_genre(spark, sf001):
    t = Tables(spark, sf001)
    out = {r["genre"]: r for r in rows_of(tq.rating_quantiles_by_genre(t.basics, t.ratings))}
    truth = duck(sf001, r"""
        SELECT DISTINCT b.tconst, r.averageRating, unnest(string_split(coalesce(genres, '\N'), ',')) AS genre
        FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst""")
    by_genre = pd.DataFrame(truth).groupby("genre")["averageRating"].apply(list).to_dict()
    assert set(out) == set(by_genre)
    for g, vals in by_genre.items():
        assert out[g]["n_rated"] == len(vals)
        assert _rank_ok(vals, out[g]["p50"], 0.5)
        assert _rank_ok(vals, out[g]["p90"], 0.9)


def test_runtime_quantiles_by_type(spark, sf001):
    t = Tables(spark, sf001)
    out = {r["titleType"]: r for r in rows_of(tq.runtime_quantiles_by_type(t.basics))}
    truth = duck(sf001, "SELECT titleType, runtimeMinutes FROM title_basics WHERE runtimeMinutes IS NOT NULL")
    by_type = pd.DataFrame(truth).groupby("titleType")["runtimeMinutes"].apply(list).to_dict()
    assert set(out) == set(by_type)
    for k, vals in by_type.items():
        assert out[k]["n_titles"] == len(vals)
        for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _rank_ok(vals, out[k][col], q)


def test_normalise_text_laws():
    assert normalise_text("  The  Café  ") == normalise_text("the café")
    assert normalise_text("STRASSE") == normalise_text("straße")
    assert normalise_text('"Door') != normalise_text("Door")
    assert normalise_text(None) is None


def test_duplicate_title_candidates_brute_force(spark, odd):
    t = Tables(spark, odd)
    out = rows_of(tq.duplicate_title_candidates(t.basics))
    df = pd.DataFrame(duck(odd, "SELECT tconst, primaryTitle, startYear, titleType FROM title_basics "
                                "WHERE startYear IS NOT NULL"))
    df["norm_title"] = df["primaryTitle"].map(normalise_text)
    expected = []
    for (n, y, ty), g in df.groupby(["norm_title", "startYear", "titleType"]):
        if len(g) >= 2:
            expected.append({"norm_title": n, "startYear": int(y), "titleType": ty,
                             "n_titles": len(g), "tconsts": sorted(g["tconst"])})
    assert_same_rows(out, expected)
