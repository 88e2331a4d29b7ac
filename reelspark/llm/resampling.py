"""Importance resampling: draw documents whose words resemble a target collection.

Features are all runs of one to three consecutive words, hashed to buckets by
their CRC.  A bucket is worth the logarithm of how much more often it occurs in
the target than in the documents; a document's weight is the worth of all its
features, and Gumbel noise tied to its id turns the highest scores into a
random draw by weight.

The vocabulary has a head and a tail.  The most frequent words of all documents
travel to every task with their CRC, and all pairs of them with theirs, so
their features are looked up.  Everything else takes its CRC directly, going on
from that of the words before.  Both give the same values: the split decides
how fast a document is counted, never what it counts.

Texts that are null or hold no word have no features and weight 0.  Repeated
rows are counted and drawn as often as they occur.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.session import materialize

BUCKETS = 10_000
# Frequent words; all pairs of them take HEAD_WORDS ** 2 * 4 bytes in every task.
HEAD_WORDS = 1024
# Words counted or hashed at a time.
CHUNK_WORDS = 100_000

# ASCII letters in lower case and digits stay, all other ASCII characters part words.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """The words of a text: ASCII letters in lower case, digits and everything outside ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


class Head:
    """CRCs of the frequent words and of all pairs of them."""

    def __init__(self, frequent: list[bytes]):
        self.size = len(frequent)
        self.places = {w: i for i, w in enumerate(frequent)}
        self.one = np.array([crc32(w) for w in frequent] + [0], np.uint32)
        after = [b" " + w for w in frequent]
        self.two = np.array([[crc32(b, a) for b in after] for a in self.one[:-1].tolist()], np.uint32).reshape(self.size, self.size)

    def features(self, w: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The buckets of all single words, pairs and triples, each by the place of its first word."""
        places = np.fromiter(map(self.places.get, w, repeat(self.size)), np.int64, len(w))
        after = [b" " + x for x in w]
        one = self.one[places]
        tail = np.flatnonzero(places == self.size)
        one[tail] = [crc32(w[i]) for i in tail.tolist()]
        first, second = places[:-1], places[1:]
        known = (first < self.size) & (second < self.size)
        two = np.empty(max(len(w) - 1, 0), np.uint32)
        two[known] = self.two[first[known], second[known]]
        tail = np.flatnonzero(~known)
        two[tail] = [crc32(after[i + 1], c) for i, c in zip(tail.tolist(), one[tail].tolist())]
        three = np.fromiter(map(crc32, after[2:], two.tolist()), np.uint32, max(len(w) - 2, 0))
        return one % BUCKETS, two % BUCKETS, three % BUCKETS


def _slices(w: list[bytes]) -> Iterator[tuple[list[bytes], int]]:
    """Pieces of a document with the two words that follow, and how many words begin there."""
    for a in range(0, len(w), CHUNK_WORDS):
        yield w[a:a + CHUNK_WORDS + 2], min(CHUNK_WORDS, len(w) - a)


def frequent_words(docs: DataFrame, n: int) -> list[bytes]:
    """The ``n`` most frequent words of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(words(text.as_py()))
                if len(found) > CHUNK_WORDS:
                    yield _counts(found)
                    found.clear()
        yield _counts(found)

    counted = docs.select("text").mapInArrow(count, "word binary, n long")
    best = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(n)
    return [bytes(r.word) for r in best.collect()]


def _counts(found: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])


def bucket_totals(docs: DataFrame, head: Head) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for w, begins in _slices(words(text.as_py())):
                    for buckets in head.features(w):
                        total += np.bincount(buckets[:begins], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    parts = docs.select("text").mapInArrow(count, "bucket int, n long")
    out = np.zeros(BUCKETS, np.int64)
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight, in thousandths, rounded down."""
    all_docs, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_docs / ((s + 1) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, head: Head, worth: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of every document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, weights = [], []
            for text in batch.column("text"):
                w = words(text.as_py())
                n_words.append(len(w))
                weights.append(sum(int(worth[b[:begins]].sum()) for part, begins in _slices(w) for b in head.features(part)))
            n = np.array(n_words, np.int64)
            features = n + np.maximum(n - 1, 0) + np.maximum(n - 2, 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(features), pa.array(weights, pa.int64())],
                                             ["doc_id", "n_words", "n_features", "weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {id_type}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)``: every document, with its place in the draw or null.

    Of the documents with ``least_words`` words, ``percent`` in a hundred are drawn, rounded down.
    """
    head = Head(frequent_words(docs, HEAD_WORDS))
    worth = gains(bucket_totals(docs, head), bucket_totals(target, head))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    # Stored before sorting, which reads its input twice.
    scored = materialize(weigh(docs, head, worth).withColumn("score", F.col("weight") + noise))
    # Stored in order of rank: an id then tells the partition and the place within it.
    able = F.col("n_words") >= least_words
    order = [F.when(able, F.col("score")).desc_nulls_last(), F.col("doc_id").asc_nulls_last()]
    placed = materialize(scored.orderBy(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    # One row per partition.
    sizes = placed.groupBy(part.alias("part")).agg(F.count("place").alias("n"), F.count_if(able).alias("able"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                          F.floor(F.sum("able").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (placed.withColumn("part", part).join(F.broadcast(starts), "part")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank")))
