"""Vector operators against exhaustive search on small made-up vectors."""

import numpy as np

from reelspark.llm import neighbours, topk
from tests.conftest import rows_of

ODD = [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, 1), (903, [0.0] * 8, 1), (904, [1.0] * 8, None)]


def _vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 8))
    rows = [(i, (centres[i % 40] + rng.normal(size=8) * 0.05).tolist(), i % 2) for i in range(300)]
    return rows + [(300 + i, rows[0][1], 0) for i in range(5)]


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, cell string")


def test_top_k_matches_exhaustive_search(spark):
    rows = _vectors()
    vectors = topk.quantise(_frame(spark, rows + ODD[:3]))
    out = rows_of(topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), 5))
    x = {i: np.floor(256 * np.array(v)) for i, v, _ in rows}
    expected = set()
    for q in (i for i in x if i % 20 == 0):
        best = sorted((-int(x[q] @ x[i]), i) for i in x if i != q)[:5]
        expected |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in out} == expected
    assert rows_of(topk.top_k(vectors.limit(0), vectors.limit(0))) == []


def test_near_duplicates_match_exhaustive_search(spark):
    rows = _vectors()
    out = {r["vec_id"]: r for r in rows_of(neighbours.near_duplicates(_frame(spark, rows + ODD)))}
    v = {i: np.array(x) / np.linalg.norm(x) for i, x, _ in rows}
    label = {i: y for i, _, y in rows}
    links = {i: {j for j in v if j != i and label[i] == label[j] and v[i] @ v[j] >= 0.98} for i in v}
    found = sum(out[i]["n_links"] for i in v)
    assert found >= 0.98 * sum(map(len, links.values()))
    assert all(out[i]["n_links"] <= len(links[i]) for i in v)
    assert all(out[i]["n_links"] == 0 and out[i]["kept"] for i, _, _ in ODD)
    assert [r for r in rows_of(neighbours.near_duplicates(_frame(spark, [])))] == []


def test_links_between_tight_groups_are_found(spark, monkeypatch):
    # A sample of two vectors cannot find the links in place of the search.
    monkeypatch.setattr(neighbours, "AUDITED", 2)
    monkeypatch.setattr(neighbours, "AUDITED_MOST", 2)
    rng = np.random.default_rng(6)
    turn = np.arccos(0.985)
    rows = []
    for i in range(40):
        middle = np.eye(16)[0] if i % 2 else np.cos(turn) * np.eye(16)[0] + np.sin(turn) * np.eye(16)[1]
        rows.append((i, (middle + rng.normal(size=16) * 1e-4).tolist(), 1))
    rows += [(100 + i, rng.normal(size=16).tolist(), 1) for i in range(60)]
    out = {r["vec_id"]: r for r in rows_of(neighbours.near_duplicates(_frame(spark, rows)))}
    assert all((out[i]["n_links"], out[i]["component_id"]) == (39, 0) for i in range(40))
    assert sum(r["kept"] for r in out.values()) == 61
