"""Similarity join of documents by the Jaccard similarity of their word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.  The join is exact.  It rests on signatures that
any two linked documents are certain to share:

* All shingles are ordered alike in all documents, frequent ones last.  Of a
  document with ``n`` shingles at most ``n // 4`` can be missing from a linked
  document, so two linked documents share one of their first ``n // 4 + 1``
  shingles.  That prefix holds rare shingles as long as there are enough.
* A document with too few rare shingles (a short text made of widely shared
  passages, or one of a large group of near copies) extends its prefix into
  the frequent ones.  These are dealt into blocks and indexed as pairs within
  a block: ``g`` shingles in a block of which at most one is shared leave
  ``g - 1`` unshared, so the prefix goes on until those add up to ``n // 4 + 1``.
* The later a signature stands in a prefix, the more shingles before it are
  missing from the other document.  So each carries its reach: the greatest
  size of a document that could still be linked if nothing earlier is shared.
  Only documents within each other's reach meet, which leaves two of equal
  size the first seventh of their shingles instead of the first quarter.
* The number of blocks follows the length of the longer document; a document
  close below a power of two is indexed for both lengths.

Only one document of each set of shingles has signatures.  Those meeting at a
signature are first compared with the few next to them in size, which are all
there are at most signatures.  At the others each document then meets one more
in every turn, as long as that joins components.  A group of near copies so
takes a few comparisons for each document instead of all pairs.  Only documents
that are then still in different components are all compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.llm.shingles import mix, shingle_sets
from reelspark.operators.graph import components
from reelspark.session import materialize

# A shingle counts as frequent from this many different texts on.
FREQUENT = 50
# Frequent shingles told apart: the most frequent ones, 16 bytes each on every executor.
# Others are indexed as rare ones, which changes the work but no result.
MOST_FREQUENT = 200_000
# Sets of shingles whose copies get no signatures: those with the most copies, 24 bytes each on every executor.
# Copies of others are compared like different texts, which changes the work but no result.
MOST_COPIED = 500_000
# Shingles gathered by a task before it counts them.
COUNTED_AT_ONCE = 1_000_000
# Documents whose shingles a task holds at a time, and characters of text after which it takes no more.
DOCS_AT_ONCE = 500
CHARS_AT_ONCE = 2_000_000
# Bits that mark the documents whose sets are compared; 64 make a row on every executor.
PICKED_BITS = 1 << 24
# Documents of fewer shingles index single shingles only.
SHORT = 16
# Documents next in size that each is compared with at a signature.
NEAREST = 8
# Most turns of comparing with a single document per signature before the exhaustive one.
TURNS = 2
# Sets of these sizes can be similar enough.
_LENGTHS = "4 * least({0}, {1}) >= 3 * greatest({0}, {1})"


def similarity_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per document.

    ``n_shingles`` is the number of distinct shingles; ``component_id`` is the
    smallest id reachable over links.  Texts that are null, empty or without
    words have no shingles and link with nothing.  Repeated ids count as one
    document with all their texts compared; rows without an id are left out.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    seen = materialize(docs.mapInPandas(_describe, "doc_id long, n long, a long, b long, shingle long, n_texts long"))
    sizes = seen.where("doc_id is not null").select("doc_id", "n", "a", "b")
    copies = materialize(sizes.where("n > 0").groupBy("n", "a", "b").agg(F.min("doc_id").alias("dst"), F.max("doc_id").alias("hi"), F.count("*").alias("n_docs"))
                         .where("dst < hi"))
    same = (sizes.join(copies, ["n", "a", "b"]).select(F.col("doc_id").alias("src"), "dst").where("src != dst"))

    signed = _signed(docs, _frequent_shingles(seen), _most_copied(copies))
    shared = _shared_signatures(signed)
    bits = signed.select("doc_id", "bits")
    near = (shared.select("doc_id", "n", F.explode("near").alias("o"))
            .select(F.col("doc_id").alias("src"), F.col("o.doc_id").alias("dst"), "n", F.col("o.n").alias("m")).distinct())
    links = materialize(same.unionByName(_linked(near, bits, docs)))
    groups = materialize(components(links))
    open_ = _undecided(shared.where("more").drop("near", "more"), groups)
    for turn in range(TURNS):
        # Compare each document with one other per signature, not the same at all of them.
        centre = F.struct(F.xxhash64("key", "doc_id", F.lit(turn)), "doc_id", "n", "component")
        centres = open_.groupBy("key").agg(F.min(centre).alias("c"))
        found = materialize(_linked(open_.join(centres, "key").where(f"component != c.component and {_LENGTHS.format('n', 'c.n')}")
                                    .select(F.col("doc_id").alias("src"), F.col("c.doc_id").alias("dst"), "n", F.col("c.n").alias("m")).distinct(), bits, docs))
        if found.isEmpty():
            break
        links = links.unionByName(found)
        groups = materialize(components(links))
        open_ = _undecided(open_.drop("component"), groups)
    others = open_.select("key", *[F.col(c).alias(f"_{c}") for c in ("doc_id", "n", "reach", "place", "component")])
    pairs = (open_.join(others, "key").where(f"_place > place + {NEAREST} and component != _component and n <= _reach and _n <= reach")
             .select(F.col("doc_id").alias("src"), F.col("_doc_id").alias("dst"), "n", F.col("_n").alias("m")).distinct())
    found = materialize(_linked(pairs, bits, docs))
    if not found.isEmpty():
        groups = components(links.unionByName(found))
    return (sizes.groupBy("doc_id").agg(F.max("n").alias("n_shingles"))
            .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        before = pdf["text"].str.len().fillna(0).astype(int).cumsum().to_numpy()
        a = 0
        while a < len(pdf):
            full = int(np.searchsorted(before, (before[a - 1] if a else 0) + CHARS_AT_ONCE)) + 1
            b = min(a + DOCS_AT_ONCE, full, len(pdf))
            yield pdf.iloc[a:b]
            a = b


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per document (size and checksums of its set), and counts of shingles that texts share."""
    known: set[tuple[int, int]] = set()
    gathered: list[np.ndarray] = []
    size = 0
    for pdf in _slices(batches):
        sets = shingle_sets(pdf["text"])
        a = np.array([int(np.bitwise_xor.reduce(s)) if len(s) else 0 for s in sets], np.uint64).view(np.int64)
        b = np.array([int(mix(s).sum()) if len(s) else 0 for s in sets], np.uint64).view(np.int64)
        yield pd.DataFrame({"doc_id": pdf["doc_id"].array, "n": [len(s) for s in sets], "a": a, "b": b,
                            "shingle": None, "n_texts": None})
        for s, key in zip(sets, zip(a.tolist(), b.tolist())):
            if len(s) and key not in known:  # copies of one text say nothing about a shingle
                known.add(key)
                gathered.append(s)
                size += len(s)
        if size >= COUNTED_AT_ONCE:
            yield _counts(gathered)
            gathered, size = [], 0
            known.clear()
    if gathered:
        yield _counts(gathered)


def _counts(sets: list[np.ndarray]) -> pd.DataFrame:
    shingle, n = np.unique(np.concatenate(sets), return_counts=True)
    often = n > 1
    return pd.DataFrame({"doc_id": None, "n": None, "a": None, "b": None,
                         "shingle": shingle[often].view(np.int64), "n_texts": n[often]})


def _frequent_shingles(seen: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles (sorted) and the number of texts counted for each."""
    top = (seen.where("shingle is not null").groupBy("shingle").agg(F.sum("n_texts").alias("n"))
           .where(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).toPandas())
    shingle = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], top["n"].to_numpy(np.int64)[order]


def _most_copied(copies: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The checksums of the most copied sets (sorted) and the smallest id of a document with each."""
    top = copies.orderBy(F.desc("n_docs"), "dst").limit(MOST_COPIED).select("a", "b", "dst").toPandas().sort_values("a")
    return tuple(top[c].to_numpy(np.int64) for c in ("a", "b", "dst"))


def signatures(shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of one document and their reach, given its sorted shingles and the frequent ones."""
    n = len(shingles)
    need = n // 4 + 1
    at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    often = frequent[at] == shingles if len(frequent) else np.zeros(n, bool)
    rare = shingles[~often]
    if len(rare) >= need:
        return rare[:need], _reach(n, np.arange(need))
    late = shingles[often][np.lexsort((shingles[often], counts[at[often]]))]
    found, places = [rare], [np.arange(len(rare))]
    scale = n.bit_length() - 1
    for level in (scale, scale + 1):
        if level > scale and 4 * n < 3 * (1 << level):
            break
        if (1 << level) < SHORT:
            found.append(late[:need - len(rare)])
            places.append(np.arange(len(rare), len(rare) + len(found[-1])))
            continue
        block = mix(late) & np.uint64((1 << (level - 1)) - 1)
        order = np.argsort(block, kind="stable")
        fresh = np.zeros(len(late), bool)  # the first of its block
        fresh[order] = np.concatenate(([True], block[order][1:] != block[order][:-1]))
        missing = np.cumsum(~fresh)  # at most one of each block is shared before the first signature in common
        upto = int(np.searchsorted(missing, need - len(rare))) + 1
        order = order[order < upto]
        tokens, blocks, place = late[order], block[order], len(rare) + missing[order] - 1
        for step in range(1, len(tokens)):
            together = blocks[step:] == blocks[:-step]
            if not together.any():
                break
            lo, hi = tokens[:-step][together], tokens[step:][together]
            found.append(mix(np.minimum(lo, hi) * np.uint64(3) + mix(np.maximum(lo, hi)) + np.uint64(level)))
            places.append(place[step:][together])
    keys, place = np.concatenate(found), np.concatenate(places)
    order = np.lexsort((place, keys))
    keys, place = keys[order], place[order]
    first = np.concatenate(([True], keys[1:] != keys[:-1]))
    return keys[first], _reach(n, place[first])


def _reach(n: int, place: np.ndarray) -> np.ndarray:
    # With `place` of n shingles missing, 3 * (n + m) <= 7 * (n - place) must hold for a document of m.
    return (4 * n - 7 * place) // 3


def bit_set(shingles: np.ndarray) -> np.ndarray:
    """A bit for each shingle by its hash, in at least twice as many bits as shingles."""
    size = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[(shingles & np.uint64(size - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view(np.int64)


def _signed(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], copied: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """``(doc_id, n, keys, reach, bits)``: size, signatures with their reach and bit set of each different text."""
    table = docs.sparkSession.sparkContext.broadcast((frequent, copied))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, (a, b, first) = table.value
        known: set[tuple[int, int]] = set()
        for pdf in _slices(batches):
            rows = []
            for doc, s in zip(pdf["doc_id"], shingle_sets(pdf["text"])):
                if not len(s):
                    continue
                x, y = np.array([np.bitwise_xor.reduce(s), mix(s).sum()], np.uint64).view(np.int64)
                at = int(np.searchsorted(a, x))
                if at < len(a) and a[at] == x and b[at] == y and first[at] != doc:
                    continue  # linked already, as are copies within a task
                key = (int(x), int(y))
                if key not in known:
                    known.add(key)
                    keys, reach = signatures(s, *frequent)
                    rows.append((doc, len(s), keys.view(np.int64), reach.astype(np.int32), bit_set(s)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "keys", "reach", "bits"])
            if len(known) > COUNTED_AT_ONCE:
                known.clear()

    return materialize(docs.mapInPandas(sign, "doc_id long, n long, keys array<long>, reach array<int>, bits array<long>"))


def _shared_signatures(signed: DataFrame) -> DataFrame:
    """The signatures that a document shares with another of a size within reach.

    ``(key, doc_id, n, reach, place, near, more)``: ``place`` counts the documents
    at a signature by size, ``near`` holds those within reach among the nearest
    smaller ones, and ``more`` tells whether there may be others within reach.
    """
    by_size = Window.partitionBy("key").orderBy("n", "doc_id")

    def within_reach(step: int) -> Column:
        return (4 * F.lag("n", step).over(by_size) >= 3 * F.col("n")) | (F.lead("n", step).over(by_size) <= F.col("reach"))

    before = F.collect_list(F.struct("doc_id", "n", "reach")).over(by_size.rowsBetween(-NEAREST, -1))
    return materialize(
        signed.select(F.explode(F.arrays_zip("keys", "reach")).alias("s"), "doc_id", "n")
        .select("s.keys", "doc_id", "n", "s.reach").toDF("key", "doc_id", "n", "reach")
        .withColumn("shared", within_reach(1)).where("shared").drop("shared")
        .select("*", F.row_number().over(by_size).alias("place"), before.alias("near"), F.coalesce(within_reach(NEAREST + 1), F.lit(False)).alias("more"))
        .withColumn("near", F.expr("filter(near, o -> o.doc_id != doc_id and n <= o.reach and o.n <= reach)"))
        .where("more or size(near) > 0"))


def _undecided(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Signatures whose documents are in several components, with the ``component`` of each."""
    placed = (shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("key", "doc_id", "n", "reach", "place", F.coalesce("component", "doc_id").alias("component")))
    several = (placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
               .where("lo < hi").select("key"))
    return materialize(placed.join(several, "key"))


def _sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The stored shingle sets of the documents in pairs, and of a few others.

    Documents are picked by a bit for the hash of their id.  All bits together
    are small enough for every executor, so no text is shuffled.
    """

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _slices(batches):
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "shingles": [s.view(np.int64) for s in shingle_sets(pdf["text"])]})

    slot = f"pmod(xxhash64(doc_id), {PICKED_BITS})"
    word, bit = F.expr(f"{slot} div 64").alias("word"), F.expr(f"shiftleft(1L, int({slot} % 64))")
    picked = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).groupBy(word).agg(F.bit_or(bit).alias("bits"))
    wanted = docs.select("doc_id", "text", word).join(F.broadcast(picked), "word").where(F.col("bits").bitwiseAND(bit) != 0)
    return materialize(wanted.select("doc_id", "text").mapInPandas(gather, "doc_id long, shingles array<long>"))


def _linked(pairs: DataFrame, bits: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs ``(src, dst)`` of sizes ``n`` and ``m`` that are similar enough.

    A bit that only one document has stands for at least one shingle that the
    other lacks.  That rules out most pairs before any set is made.
    """

    def of(side: DataFrame, column: str, doc: str, name: str) -> DataFrame:
        return side.select(F.col("doc_id").alias(doc), F.col(column).alias(name))

    def halved(a: Column, b: Column) -> Column:
        half = F.floor(F.size(a) / 2).cast("int")
        return F.when(F.size(a) > F.size(b), F.zip_with(F.slice(a, 1, half), F.slice(a, half + 1, half), lambda x, y: x.bitwiseOR(y))).otherwise(a)

    def lacking(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y)))), F.lit(0), lambda s, x: s + x)

    near = (pairs.join(of(bits, "bits", "src", "p"), "src").join(of(bits, "bits", "dst", "q"), "dst")
            .select("src", "dst", "n", "m", halved(F.col("p"), F.col("q")).alias("p"), halved(F.col("q"), F.col("p")).alias("q"))
            .where((7 * (F.col("n") - lacking("p", "q")) >= 3 * (F.col("n") + F.col("m")))
                   & (7 * (F.col("m") - lacking("q", "p")) >= 3 * (F.col("n") + F.col("m")))).select("src", "dst"))
    both = F.size(F.array_intersect("x", "y"))
    near = materialize(near)
    shingles = _sets(docs, near)
    return (near.join(of(shingles, "shingles", "src", "x"), "src").join(of(shingles, "shingles", "dst", "y"), "dst")
            .where(100 * both >= 75 * (F.size("x") + F.size("y") - both)).select("src", "dst").distinct())
