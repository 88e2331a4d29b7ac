"""People-level queries against their reference SQL, plus brute-force and law checks."""

import collections

import pandas as pd
import pytest

from reelspark.functions.text import normalise_text
from reelspark.plans import people as pq
from reelspark.sources import Tables
from tests.conftest import assert_same_rows, duck, rows_of

CASES = {
    "most_credited_people": (("principals", "names"), pq.MOST_CREDITED_PEOPLE_SQL),
    "most_credited_distinct": (("principals", "names"), pq.MOST_CREDITED_DISTINCT_SQL),
    "person_average_rating": (("ratings", "principals"), pq.PERSON_AVERAGE_RATING_SQL),
    "actor_careers": (("basics", "ratings", "principals", "names"), pq.ACTOR_CAREERS_SQL),
    "actor_hits": (("ratings", "principals"), pq.ACTOR_HITS_SQL),
    "generation_top_actors": (("ratings", "principals", "names"), pq.GENERATION_TOP_ACTORS_SQL),
    "collaborators": (("principals",), pq.COLLABORATORS_SQL),
    "collaboration_pairs": (("principals",), pq.COLLABORATION_PAIRS_SQL),
    "collaborator_weights": (("principals",), pq.COLLABORATOR_WEIGHTS_SQL),
    "collaborator_counts": (("principals",), pq.COLLABORATOR_COUNTS_SQL),
    "collaborator_sets": (("principals",), pq.COLLABORATOR_SETS_SQL),
    "top_collaborators": (("principals",), pq.TOP_COLLABORATORS_SQL),
    "director_actor_pairs": (("principals",), pq.DIRECTOR_ACTOR_PAIRS_SQL),
    "actor_age_at_release": (("basics", "principals", "names"), pq.ACTOR_AGE_AT_RELEASE_SQL),
    "category_counts_by_decade": (("basics", "principals"), pq.CATEGORY_COUNTS_BY_DECADE_SQL),
    "profession_counts": (("names",), pq.PROFESSION_COUNTS_SQL),
    "known_for_without_credit": (("principals", "names"), pq.KNOWN_FOR_WITHOUT_CREDIT_SQL),
    "credits_per_title": (("principals",), pq.CREDITS_PER_TITLE_SQL),
    "credit_dedup": (("principals",), pq.CREDIT_DEDUP_SQL),
    "credit_details": (("basics", "ratings", "principals", "names"), pq.CREDIT_DETAILS_SQL),
    "person_top_genre": (("basics", "principals"), pq.PERSON_TOP_GENRE_SQL),
    "title_cast_lists": (("principals",), pq.TITLE_CAST_LISTS_SQL),
    "person_filmography": (("basics", "ratings", "principals"), pq.PERSON_FILMOGRAPHY_SQL),
}


def _run(spark, root, name):
    t = Tables(spark, root)
    args, _ = CASES[name]
    return getattr(pq, name)(*[getattr(t, a) for a in args])


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    assert_same_rows(rows_of(_run(spark, sf001, name)), duck(sf001, CASES[name][1]))


@pytest.mark.parametrize("name", ["collaborators", "collaborator_counts", "credit_dedup", "title_cast_lists", "actor_hits",
                                  "known_for_without_credit", "person_filmography"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    # The odd tables hold nulls, repeated rows and repeated keys.
    assert_same_rows(rows_of(_run(spark, odd, name)), duck(odd, CASES[name][1]))


def test_collaborators_symmetric(spark, sf001):
    rows = rows_of(_run(spark, sf001, "collaborators"))
    count = collections.Counter()
    for r in rows:
        assert r["friends"] == sorted(r["friends"])
        for f in r["friends"]:
            assert f != r["nconst"]
            count[(r["nconst"], f)] += 1
    for (a, b), n in count.items():
        assert count[(b, a)] == n


def test_approx_distinct_collaborators(spark, sf001):
    t = Tables(spark, sf001)
    approx = {r["nconst"]: r["n_collaborators_approx"]
              for r in rows_of(pq.approx_distinct_collaborators(t.principals))}
    exact = {r["nconst"]: r["n_collaborators"] for r in duck(sf001, pq.COLLABORATOR_SETS_SQL)}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_approx_distinct_people_by_year(spark, sf001):
    t = Tables(spark, sf001)
    approx = {r["year"]: r["people_approx"]
              for r in rows_of(pq.approx_distinct_people_by_year(t.basics, t.principals))}
    exact = {r["year"]: r["n"] for r in duck(sf001, """
        SELECT b.startYear AS year, count(DISTINCT c.nconst) AS n FROM title_principals c
        JOIN title_basics b ON b.tconst = c.tconst
        WHERE c.nconst IS NOT NULL AND b.startYear IS NOT NULL GROUP BY 1""")}
    assert set(approx) == set(exact)
    assert all(abs(approx[y] - n) <= 0.05 * n for y, n in exact.items())


def test_approx_top_people_by_credits(spark, sf001):
    t = Tables(spark, sf001)
    out = rows_of(pq.approx_top_people_by_credits(t.principals))
    counts = {r["nconst"]: r["n"] for r in duck(sf001, """
        SELECT nconst, count(*) AS n FROM title_principals WHERE nconst IS NOT NULL GROUP BY 1""")}
    total = sum(counts.values())
    c100 = sorted(counts.values(), reverse=True)[99]
    assert len(out) <= 100
    listed = {r["nconst"] for r in out}
    assert all(abs(r["n_credits_approx"] - counts[r["nconst"]]) <= 0.001 * total for r in out)
    assert all(p in listed for p, c in counts.items() if c > c100 + 0.002 * total)


def test_homonym_people_brute_force(spark, odd):
    t = Tables(spark, odd)
    out = rows_of(pq.homonym_people(t.names))
    df = pd.DataFrame(duck(odd, "SELECT nconst, primaryName FROM name_basics"))
    df["norm_name"] = df["primaryName"].map(normalise_text)
    expected = [{"norm_name": n, "n_people": len(g), "nconsts": sorted(g["nconst"])}
                for n, g in df.groupby("norm_name") if len(g) >= 2]
    assert_same_rows(out, expected)


def test_actor_profiles_consistent(spark, sf001):
    t = Tables(spark, sf001)
    prof = {r["nconst"]: r for r in rows_of(pq.actor_profiles(t.basics, t.ratings, t.principals,
                                                              t.names, as_of_year=2021))}
    careers = {r["nconst"]: r for r in rows_of(pq.actor_careers(t.basics, t.ratings, t.principals,
                                                                t.names, as_of_year=2021))}
    hits = {r["nconst"]: r["hits"] for r in duck(sf001, pq.ACTOR_HITS_SQL)}
    friends = {r["nconst"]: r["friends"] for r in duck(sf001, pq.COLLABORATORS_SQL)}
    gen = {r["decade"]: r["generation"] for r in duck(sf001, pq.GENERATION_TOP_ACTORS_SQL)}
    expected = {k for k in careers if k in hits and k in friends}
    assert set(prof) == expected
    for k, p in prof.items():
        c = careers[k]
        assert (p["n_titles"], p["first"], p["last"], p["age"]) == (c["n_titles"], c["first"], c["last"], c["age"])
        assert p["hits"] == hits[k] and p["friends"] == friends[k]
        assert p["generation"] == gen.get(c["decade"], [])


def test_actor_profiles_match_sql(spark, sf001):
    t = Tables(spark, sf001)
    out = pq.actor_profiles(t.basics, t.ratings, t.principals, t.names)
    assert_same_rows(rows_of(out), duck(sf001, pq.ACTOR_PROFILES_SQL))
