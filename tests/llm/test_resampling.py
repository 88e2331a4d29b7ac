"""Importance resampling against a plain count of every feature."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from reelspark.llm import resampling
from tests.conftest import rows_of

SCHEMA = "doc_id long, text string, rank string, part long"


def _features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(w), Counter(crc32(" ".join(w[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(w) - k + 1))


def _expected(docs, target):
    s, t = Counter(), Counter()
    for _, text in docs:
        s += _features(text)[1]
    for text in target:
        t += _features(text)[1]
    all_s, all_t = s.total(), t.total()
    rows, able = [], 0
    for i, text in docs:
        n, f = _features(text)
        able += n >= 20
        weight = sum(c * math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b, c in f.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, f.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n >= 20])
    best = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))[:5 * able // 100]
    ranks = {r[0]: k for k, r in enumerate(best, 1)}
    return {(*r[:4], ranks.get(r[0])) for r in rows}


def _texts():
    # Made-up words, a few of them very common.
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)] + ["Élan", "ÉLAN", "año", "日本", "don't", "e-mail", "X9"]
    docs = [(i, " ".join(rng.choice(vocabulary[:40] if rng.random() < 0.6 else vocabulary) for _ in range(rng.randrange(60))))
            for i in range(400)]
    odd = [(1000, None), (1001, ""), (1002, " .,;\n\t "), (1003, "One"), (1004, "one TWO"), (1005, "é x y \U0001F600 z")]
    return docs + odd, [text for _, text in docs[:20]] + [None, "just these"]


def _draw(spark, docs, target):
    frame = spark.createDataFrame([(i, text, "a", 1) for i, text in docs], SCHEMA)
    wanted = spark.createDataFrame([(i, text) for i, text in enumerate(target)], "item_id long, text string")
    return {(r["doc_id"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in rows_of(resampling.resample(frame, wanted))}


def test_matches_a_plain_count(spark):
    docs, target = _texts()
    assert _draw(spark, docs, target) == _expected(docs, target)


def test_long_texts_in_slices(spark, monkeypatch):
    monkeypatch.setattr(resampling, "CHUNK_WORDS", 7)
    monkeypatch.setattr(resampling, "HEAD_WORDS", 3)
    docs, target = _texts()
    assert _draw(spark, docs[:50], target) == _expected(docs[:50], target)


def test_empty_tables(spark):
    assert _draw(spark, [], ["a"]) == set()
    assert _draw(spark, [(1, "a b")], []) == _expected([(1, "a b")], [])
