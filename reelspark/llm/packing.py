"""Tokenise documents and pack them into as few training sequences as possible.

Packing follows minimum bin slack: take the longest piece left, find the
combination of other lengths that fills its sequence best by subset sums on
bit sets, and remove it.  A combination depends on lengths only, so the plan
is made from the number of pieces of each length (at most ``size`` numbers,
however large the corpus) and repeats each combination as often as its pieces
last.  Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.session import materialize

SIZE = 2048
# Words whose tokens a task remembers.
REMEMBERED = 200_000
# The fast encoder gives up on much longer runs of white space than this.
LONG_GAP = re.compile(r"\s{50000}")
# The way byte-level BPE vocabularies write text apart, and bytes that they write as themselves.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def encoder(vocabulary: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids (32-bit little-endian), given a byte-level BPE ``tokenizer.json``."""
    import tiktoken
    from tokenizers import Tokenizer

    spec = json.loads(vocabulary)
    others = iter(range(256, 512))
    byte_of = {chr(b if b in PRINTABLE else next(others)): b for b in range(256)}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", ()) if t.get("special")}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    coder = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    known: dict[str, bytes | None] = {}
    slower: list[Tokenizer] = []

    def whole(text: str) -> bytes:
        return np.array(coder.encode(text, allowed_special="all"), "<u4").tobytes()

    def encode(text: str) -> bytes:
        if LONG_GAP.search(text):
            if not slower:
                slower.append(Tokenizer.from_str(vocabulary))
            return np.array(slower[0].encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        # A blank after any other character than white space always starts a
        # token, so the words between such blanks can be looked up.
        if any(s in text for s in special):
            return whole(text)
        first, *rest = text.split(" ")
        parts = [whole(first)]
        for word in rest:
            if word not in known:
                if len(known) > REMEMBERED:
                    known.clear()
                known[word] = None if not word or word[-1].isspace() else np.array(
                    coder.encode_ordinary(" " + word), "<u4").tobytes()
            parts.append(known[word])
        return whole(text) if None in parts or first[-1:].isspace() else b"".join(parts)

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SIZE, end: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: every document's tokens and an ``end`` token, in pieces.

    ``tokenizer`` is the path of a ``tokenizer.json``.  Only documents of more
    than ``size`` tokens are cut; all their pieces but the first are full.
    ``ids`` holds 32-bit little-endian token ids.  A null text counts as empty.
    """
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, last = encoder(vocabulary.value), np.array([end], "<u4").tobytes()
        for pdf in batches:
            rows = []
            for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
                ids = encode(text or "") + last
                n = len(ids) // 4
                stops = range((n - 1) % size + 1, n + 1, size)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - size) if piece else 0
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def combinations(counts: dict[int, int], size: int = SIZE) -> Iterator[tuple[int, list[int]]]:
    """``(times, lengths)`` that together use up ``counts`` pieces of each length."""
    left = {n: c for n, c in sorted(counts.items(), reverse=True) if c}
    while left:
        longest = next(iter(left))
        room = size - longest
        # Bit i is set if i can be filled; a bit set is kept for each piece tried.
        reach, steps = 1, []
        for n, c in left.items():
            for _ in range(min(c - (n == longest), room // n)):
                more = (reach | reach << n) & ((1 << room + 1) - 1)
                if more == reach:
                    break
                steps.append((n, reach))
                reach = more
            if reach >> room:
                break
        chosen, at = [longest], reach.bit_length() - 1
        for n, before in reversed(steps):
            if not before >> at & 1:
                chosen.append(n)
                at -= n
        used = {n: chosen.count(n) for n in chosen}
        times = min(left[n] // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= times * k
            if not left[n]:
                del left[n]
        yield times, chosen


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a place without gaps for each piece.

    Needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``size``; other
    columns stay as they are.
    """
    pieces = materialize(pieces)
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, sequence = [], 0
    given = dict.fromkeys(counts, 0)
    for times, lengths in combinations(counts, size):
        offset = 0
        for n in dict.fromkeys(lengths):
            k = lengths.count(n)
            places.append((n, given[n], sequence, k, offset))
            given[n] += times * k
            offset += n * k
        sequence += times
    places.sort()
    table = spark.sparkContext.broadcast(np.array(places, np.int64).reshape(-1, 5))

    def find(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        length, first, sequence, each, offset = table.value.T
        starts = length << 48 | first
        for n, number in batches:
            i = np.searchsorted(starts, n.to_numpy() << 48 | number.to_numpy(), "right") - 1
            k = number.to_numpy() - first[i]
            yield pd.DataFrame({"sequence_id": sequence[i] + k // each[i], "offset": offset[i] + k % each[i] * length[i]})

    # Number the pieces of a length in many parts, since one length can hold most pieces.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "_part").agg(F.count("length").alias("n"))
              .select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1
    place = F.pandas_udf(find, "sequence_id long, offset long")("length", F.col("_number") + F.col("_before"))
    return (dealt.withColumn("_number", number).join(starts, ["length", "_part"]).withColumn("_place", place)
            .select(*[F.col(c) for c in pieces.columns], "_place.sequence_id", "_place.offset"))


def sequences(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, ids, doc_ids)``: the packed token ids, ready to write out."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return (pieces.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts, cast('' as binary), (a, p) -> concat(a, p.ids))").alias("ids"),
                    F.col("parts.doc_id").alias("doc_ids")))
