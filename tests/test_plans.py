"""Physical plan shapes that keep the jobs scalable."""

import contextlib
import io
import re

import pytest

from reelspark.plans import catalogue as cat
from reelspark.plans import feed as fq
from reelspark.plans import people as pq
from reelspark.plans import quality as qa
from reelspark.plans import titles as tq
from reelspark.sources import Tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def _plans(t):
    c = cat.title_catalogue(t.basics, t.ratings)
    return {
        "movies_by_year": cat.movies_by_year(c),
        "recommend_by_genre": cat.recommend_by_genre(c),
        "top_genre_by_decade": tq.top_genre_by_decade(t.basics),
        "top_rated_per_genre": tq.top_rated_per_genre(t.basics, t.ratings),
        "most_voted_titles": tq.most_voted_titles(t.basics, t.ratings),
        "most_credited_people": pq.most_credited_people(t.principals, t.names),
        "actor_hits": pq.actor_hits(t.ratings, t.principals),
        "generation_top_actors": pq.generation_top_actors(t.ratings, t.principals, t.names),
        "collaborators": pq.collaborators(t.principals),
        "top_collaborators": pq.top_collaborators(t.principals),
        "approx_distinct_collaborators": pq.approx_distinct_collaborators(t.principals),
        "daily_vote_movers": fq.daily_vote_movers(t.ratings, t.feed),
        "feed_delivery_audit": fq.feed_delivery_audit(t.feed),
    }


def test_no_cartesian_or_python(t):
    for name, df in _plans(t).items():
        plan = plan_of(df)
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name
        assert "EvalPython" not in plan, name


def test_top_k_per_group_limits_before_the_shuffle(t):
    plans = _plans(t)
    for name in ("movies_by_year", "top_rated_per_genre", "actor_hits", "generation_top_actors",
                 "top_collaborators", "daily_vote_movers"):
        plan = plan_of(plans[name])
        assert "WindowGroupLimit" in plan, name
        # A partial limit runs in every map task, before the exchange; the final one after it.
        assert re.search(r"WindowGroupLimit\nInput[^\n]*\nArguments:[^\n]*Partial", plan), name
        assert re.search(r"WindowGroupLimit\nInput[^\n]*\nArguments:[^\n]*Final", plan), name


def test_global_top_k_uses_a_heap(t):
    plans = _plans(t)
    for name in ("most_voted_titles", "most_credited_people"):
        assert "TakeOrderedAndProject" in plan_of(plans[name]), name


def test_scans_are_pruned_and_filtered(t):
    plan = plan_of(tq.best_title_by_year(t.basics, t.ratings))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert "struct<tconst:string,originalTitle:string,startYear:int>" in schemas
    assert "IsNotNull(startYear)" in plan
    assert all("runtimeMinutes" not in s and "genres" not in s for s in schemas)


def test_recommendations_never_shuffle_movies_by_genre(t):
    plan = plan_of(cat.recommend_by_genre(cat.title_catalogue(t.basics, t.ratings)))
    assert "BroadcastHashJoin" in plan
    # The top two per genre are computed and stored first; the movie rows are never
    # shuffled by genre, and are joined to that small table by broadcast.
    assert "hashpartitioning(genre" not in plan


def test_normalisation_is_the_only_python_step(t):
    plan = plan_of(tq.duplicate_title_candidates(t.basics))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_collaborator_lists_form_no_pairs(t):
    # One join only: each credit row meets its title's cast list; no self-join of credits.
    plan = plan_of(pq.collaborators(t.principals))
    joins = re.findall(r"^\(\d+\) (SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", plan, re.M)
    assert len(joins) == 1
    assert "Generate" not in plan


def test_collaborator_sets_drop_repeats_before_making_lists(t):
    assert "flatten" not in plan_of(pq.collaborator_sets(t.principals))


def test_credits_are_handled_in_parts_of_bounded_size(t, monkeypatch):
    monkeypatch.setattr(pq, "CREDITS_PER_PARTITION", 10_000)
    parts = t.principals.count() // 10_000 + 1
    for name, df in {
        "credits_per_title": pq.credits_per_title(t.principals),
        "approx_distinct_collaborators": pq.approx_distinct_collaborators(t.principals),
        "credit_dedup": pq.credit_dedup(t.principals),
        "catalogue_quality_report": qa.catalogue_quality_report(t.basics, t.ratings, t.principals, t.names),
        "director_actor_pairs": pq.director_actor_pairs(t.principals),
    }.items():  # grouped by title
        assert re.search(rf"hashpartitioning\(tconst#\d+, {parts}\), REPARTITION_BY_NUM", plan_of(df)), name


def test_credit_details_leave_role_lists_unread(t):
    assert "characters" not in plan_of(pq.credit_details(t.basics, t.ratings, t.principals, t.names))
