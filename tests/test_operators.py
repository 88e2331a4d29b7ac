"""Generic operators against plain-Python versions on generated rows with ties and nulls."""

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelspark.operators import graph
from reelspark.operators import (
    best_other_in_group, best_per_group, top_k_global, top_k_per_group,
    value_mode,
)
from reelspark.plans import people as pq
from reelspark.sources import Tables
from tests.conftest import assert_same_rows, rows_of

SCHEMA = "g string, score int, id string"
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 4)),
              st.text(alphabet="xyz", min_size=1, max_size=3)),
    min_size=0, max_size=40, unique_by=lambda r: r[2])
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _order_key(r):
    # score descending with nulls last, then id ascending
    return (r[1] is None, -(r[1] or 0), r[2])


@SETTINGS
@given(rows=rows_strategy, k=st.integers(1, 3))
def test_top_k_per_group(spark, rows, k):
    df = spark.createDataFrame(rows, SCHEMA)
    out = rows_of(top_k_per_group(df, ["g"], [("score", True), ("id", False)], k))
    expected = []
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    for g, members in groups.items():
        for i, r in enumerate(sorted(members, key=_order_key)[:k]):
            expected.append({"g": g, "score": r[1], "id": r[2], "rank": i + 1})
    assert_same_rows(out, expected, ["g", "score", "id", "rank"])


@SETTINGS
@given(rows=rows_strategy)
def test_best_per_group_and_global(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = rows_of(best_per_group(df, ["g"], [("score", True), ("id", False)], ["id", "score"]))
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    expected = [{"g": g, "id": sorted(m, key=_order_key)[0][2], "score": sorted(m, key=_order_key)[0][1]}
                for g, m in groups.items()]
    assert_same_rows(out, expected, ["g", "id", "score"])
    top = rows_of(top_k_global(df, [("score", True), ("id", False)], 3))
    assert [(r["id"], r["rank"]) for r in sorted(top, key=lambda r: r["rank"])] == [
        (r[2], i + 1) for i, r in enumerate(sorted(rows, key=_order_key)[:3])]


@SETTINGS
@given(rows=rows_strategy)
def test_value_mode(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("g", "cast(score as string) as v")
    out = rows_of(value_mode(df, ["g"], "v"))
    groups = collections.defaultdict(collections.Counter)
    for g, s, _ in rows:
        groups[g][None if s is None else str(s)] += 1
    expected = []
    for g, counts in groups.items():
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[0]
        expected.append({"g": g, "v": best[0], "n": best[1]})
    assert_same_rows(out, expected, ["g", "v", "n"])


@SETTINGS
@given(rows=rows_strategy)
def test_best_other_in_group(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = rows_of(best_other_in_group(df, ["g"], [("score", True), ("id", False)], "id", ["score"]))
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    expected = []
    for r in rows:
        ranked = sorted(groups[r[0]], key=_order_key)
        other = next((x for x in ranked if x[2] != r[2]), None)
        expected.append({"id": r[2], "best_id": other[2] if other else None})
    assert_same_rows(out, expected, ["id", "best_id"])


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    for parts in (1, 7):
        shuffled = t.principals.repartition(parts)
        a = rows_of(pq.actor_hits(t.ratings, shuffled))
        b = rows_of(pq.actor_hits(t.ratings, t.principals))
        assert_same_rows(a, b)
        c = rows_of(pq.generation_top_actors(t.ratings, shuffled, t.names.repartition(parts)))
        d = rows_of(pq.generation_top_actors(t.ratings, t.principals, t.names))
        assert_same_rows(c, d)


def test_bipartite_components_compare_numbers(spark, monkeypatch):
    seen, real = [], graph.components
    monkeypatch.setattr(graph, "components", lambda links, *names: seen.append(links.dtypes) or real(links, *names))
    rows = [("b", "x"), ("c", "x"), ("c", "y"), ("a", "y"), ("d", "z"), (None, "z"), ("e", None)]
    out = graph.bipartite_components(spark.createDataFrame(rows, "node string, hub string"))
    assert {(r["node"], r["component"]) for r in out.collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")}
    assert {kind for _, kind in seen[0]} == {"bigint"}
