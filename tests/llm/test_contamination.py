"""Benchmark contamination against a plain search for every window."""

import random
import re

import pytest

from reelspark.llm import contamination
from tests.conftest import rows_of


def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(docs, items):
    windows = {}
    for i, text in items:
        w = _words(text)
        size = min(10, len(w))
        for a in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[a:a + size]), set()).add("" if i is None else str(i))
    rows = []
    for i, text in docs:
        w, hit, found = _words(text), set(), set()
        for size in {len(k) for k in windows}:
            for a in range(len(w) - size + 1):
                ids = windows.get(tuple(w[a:a + size]))
                if ids:
                    hit |= set(range(a, a + size))
                    found |= ids
        rows.append((i, len(w), len(hit), tuple(sorted(found))))
    return sorted(rows, key=repr)


def _find(spark, docs, items):
    frame = spark.createDataFrame([(i, t, 0, None, 7) for i, t in docs], "doc_id long, text string, place int, row string, shingle long")
    wanted = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, passage string")
    return sorted(((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in rows_of(contamination.find(frame, wanted))), key=repr)


def _tables(short):
    # Made-up words from a tiny vocabulary, so that parts of windows occur everywhere.
    rng = random.Random(8)
    vocabulary = ["the", "of", "and", "año", "Élan", "x9", "tree", "house", "river", "日本"]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, text(n)) for i, n in enumerate([10, 11, 14, 30, 64, 65, 150, 400, 12, 12])]
    items += [(20, items[3][1]), (21, items[3][1]), (22, ["again"] * 15)]
    items += [(30, ["Again", "river"]), (31, ["yes"]), (32, ["tree", "tree", "tree", "tree"])] if short else []
    docs = []
    for i in range(150):
        body = text(rng.randrange(80))
        for _ in range(rng.randrange(3)):
            w = rng.choice(items)[1]
            a = rng.randrange(len(w))
            at = rng.randrange(len(body) + 1)
            body[at:at] = w[a:a + rng.choice([3, 9, 10, 11, 25, 100])]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(body).replace("the", rng.choice(["The", "the"]))))
    docs += [(200, None), (201, ""), (202, " .,\n"), (203, "again " * 12 + "yes"), (204, " ".join(items[7][1])), (None, " ".join(items[6][1]))]
    docs += [docs[0], docs[0]]
    return docs, [(i, " ".join(w)) for i, w in items] + [(40, None), (41, ""), (42, "?!"), (None, " ".join(items[1][1])), (3, " ".join(items[0][1]))]


@pytest.mark.parametrize("short", [False, True])
def test_matches_a_plain_search(spark, short):
    docs, items = _tables(short)
    assert _find(spark, docs, items) == _expected(docs, items)


def test_empty_tables(spark):
    assert _find(spark, [], [(1, "a b c")]) == []
    assert _find(spark, [(1, "a b c")], []) == [(1, 3, 0, ())]
