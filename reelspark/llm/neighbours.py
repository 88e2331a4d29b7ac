"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its nearest neighbours within its group of
linked vectors and another of those outside it.  The lists start from vectors
on the same side of random planes and get better by comparing the neighbours
of each vector with one another.  Where many vectors are near copies of each
other a short list is full of links to its own group, so the search goes on
outside: linked groups are joined, and new planes are drawn, until a round
joins nothing and an audit finds nearly all links of a sample within the
groups.  The links within each group are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.operators.graph import components
from reelspark.session import materialize

LIST = 8
THRESHOLD = 0.98
# Vectors compared with each other at a time.
BLOCK = 256
# Members of a group compared with each other at a time.
GROUP_BLOCK = 1024
PLANE_SETS = 4
# Vectors whose links are searched exhaustively: at first, and at most while they have few links.
AUDITED = 1024
AUDITED_MOST = 16_384
FEW_LINKS = 300
# The share of their links to be found, and the rounds to do where few links are there to judge by.
RECALL = 0.98
ROUNDS = 6

_EDGES = "src long, dst long, cosine double, apart boolean"


def unit_vectors(vectors: DataFrame, embedding: str = "embedding") -> DataFrame:
    """``(vec_id, label, v)`` scaled to length 1, without rows that can link with nothing."""
    x = F.transform(F.col(embedding), lambda c: c.cast("double"))
    good = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    norm = F.sqrt(F.aggregate("_x", F.lit(0.0), lambda a, c: a + c * c))
    return (vectors.where("vec_id is not null and label is not null").withColumn("_x", x).where(good).withColumn("_norm", norm)
            .where("_norm > 0").select("vec_id", "label", F.transform("_x", lambda c: c / F.col("_norm")).alias("v")))


def _best(ids: np.ndarray, groups: np.ndarray, v: np.ndarray) -> Iterator[pd.DataFrame]:
    """The nearest neighbours of each of some vectors among them, outside its group and within."""
    s = v @ v.T
    s[ids[:, None] == ids[None, :]] = -2
    outside = groups[:, None] != groups[None, :]
    k = min(LIST, len(ids) - 1)
    src = np.repeat(np.arange(len(ids)), k)
    for apart in (True, False):
        own = np.where(outside == apart, s, -2)
        near = np.argpartition(-own, k - 1, axis=1)[:, :k].ravel()
        cosine = own[src, near]
        real = cosine > -2
        yield pd.DataFrame({"src": ids[src][real], "dst": ids[near][real], "cosine": cosine[real], "apart": apart})


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the rows of each key, which come together, in blocks."""
    kept: pd.DataFrame | None = None
    for pdf in batches:
        pdf = pdf if kept is None else pd.concat([kept, pdf])
        last = pdf["key"].iloc[-1] if len(pdf) else None
        # The last key may go on in the next batch.
        kept = pdf[pdf["key"] == last] if last is not None else None
        yield from _compared(pdf[pdf["key"] != last])
        if kept is not None and len(kept) >= BLOCK:
            yield from _compared(kept)
            kept = None
    if kept is not None:
        yield from _compared(kept)


def _compared(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
    found = []
    for _, group in pdf.groupby("key", sort=False):
        for a in range(0, len(group), BLOCK):
            part = group.iloc[a:a + BLOCK].drop_duplicates("vec_id")
            if len(part) > 1:
                found.extend(_best(part["vec_id"].to_numpy(), part["component"].to_numpy(), np.stack(part["v"])))
    if found:
        yield pd.concat(found)


def _joined(keyed: DataFrame) -> DataFrame:
    """Neighbours found by comparing the ``(key, vec_id, component, v)`` rows of each key."""
    return keyed.repartition("key").sortWithinPartitions("key", F.xxhash64("vec_id", "key")).mapInPandas(_compare, _EDGES)


def _lists(edges: DataFrame) -> DataFrame:
    order = Window.partitionBy("src", "apart").orderBy(F.desc("cosine"), "dst")
    return materialize(edges.groupBy("src", "dst", "apart").agg(F.max("cosine").alias("cosine"))
                       .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= LIST).select("src", "dst", "cosine", "apart"))


def _regrouped(lists: DataFrame, vectors: DataFrame) -> DataFrame:
    """``lists`` with ``apart`` as the groups are now."""
    own, other = (vectors.select(F.col("vec_id").alias(c), F.col("component").alias(f"_{c}")) for c in ("src", "dst"))
    return lists.join(own, "src").join(other, "dst").select("src", "dst", "cosine", (F.col("_src") != F.col("_dst")).alias("apart"))


def _seed(vectors: DataFrame, width: int, largest: int, turn: int) -> DataFrame:
    # So many planes that a usual cell fits in a block.
    planes = max(1, int(np.ceil(np.log2(max(largest, 1) / (BLOCK / 4)))))
    normals = np.random.default_rng(turn).normal(size=(PLANE_SETS, planes, width))

    def side(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                v = np.stack(pdf["v"])
                for t, n in enumerate(normals):
                    code = ((v @ n.T > 0) @ (1 << np.arange(planes))).astype(np.int64)
                    yield pd.DataFrame({"label": pdf["label"], "cell": code, "t": t, "vec_id": pdf["vec_id"],
                                        "component": pdf["component"], "v": pdf["v"]})

    return _joined(vectors.mapInPandas(side, "label string, cell long, t int, vec_id long, component long, v array<double>")
                   .select(F.xxhash64("label", "cell", "t").alias("key"), "vec_id", "component", "v"))


def _descend(lists: DataFrame, vectors: DataFrame) -> DataFrame:
    """One join of the neighbours of each vector, in either direction, with one another."""
    both = (lists.select(F.col("src").alias("key"), F.col("dst").alias("vec_id"))
            .union(lists.select(F.col("dst").alias("key"), F.col("src").alias("vec_id"))).distinct())
    return _lists(lists.unionByName(_joined(both.join(vectors, "vec_id").select("key", "vec_id", "component", "v"))))


def _audit(vectors: DataFrame, size: int) -> DataFrame:
    """``(src, dst, n)``: the number of links of ``size`` sampled vectors by the groups of their ends."""
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(7)), "vec_id").limit(size).toPandas()
    parts = {label: (p["vec_id"].to_numpy(), p["component"].to_numpy(), np.stack(p["v"])) for label, p in sample.groupby("label")}

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for label, own in pdf.groupby("label"):
                ids, groups, v = parts.get(label, ((), (), ()))
                for a in range(0, len(own) if len(ids) else 0, BLOCK):
                    part = own.iloc[a:a + BLOCK]
                    near = (v @ np.stack(part["v"]).T >= THRESHOLD) & (ids[:, None] != part["vec_id"].to_numpy())
                    i, j = near.nonzero()
                    yield (pd.DataFrame({"src": groups[i], "dst": part["component"].to_numpy()[j]})
                           .groupby(["src", "dst"]).size().reset_index(name="n"))

    return materialize(vectors.mapInPandas(search, "src long, dst long, n long").groupBy("src", "dst").agg(F.sum("n").alias("n")))


def _groups(units: DataFrame) -> DataFrame:
    """``(node, component)`` of all linked vectors."""
    size, largest = units.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    width = len(units.first()["v"])
    groups = units.sparkSession.createDataFrame([], "node long, component long")
    lists, audited, turn = None, AUDITED, 0
    while True:
        turn += 1
        vectors = _grouped(units, groups)
        found = _seed(vectors, width, largest, turn)
        lists = _descend(_lists(found if lists is None else found.unionByName(_regrouped(lists, vectors))), vectors)
        own, other = (units.select(F.col("vec_id").alias(c), F.col("label").alias(f"{c}_label")) for c in ("src", "dst"))
        links = materialize(lists.where(F.col("apart") & (F.col("cosine") >= THRESHOLD)).join(own, "src").join(other, "dst")
                            .where("src_label = dst_label").select("src", "dst"))
        settled = links.isEmpty()
        if not settled:
            groups = _merged(groups, links)
            vectors = _grouped(units, groups)
        while True:
            seen = _audit(vectors, audited)
            n, within = seen.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))), F.lit(0))).first()
            if n >= FEW_LINKS or audited >= min(size, AUDITED_MOST):
                break
            audited *= 4
        if within < n:
            groups = _merged(groups, seen.where("src != dst").select("src", "dst"))
        # What the audit saw of all vectors is all there is.
        if audited >= size or settled and within >= RECALL * n and (n >= FEW_LINKS or turn >= ROUNDS):
            return groups


def _grouped(units: DataFrame, groups: DataFrame) -> DataFrame:
    """``units`` with their ``component``; vectors without links are their own."""
    return materialize(units.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
                       .withColumn("component", F.coalesce("component", "vec_id")))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    return materialize(components(links.unionByName(groups.select(F.col("node").alias("src"), F.col("component").alias("dst")))))


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per vector.

    Vectors link when their labels are equal and their cosine is at least
    0.98.  Vectors that are null, zero or hold a null or non-finite component,
    and those without a label, link with nothing.
    """
    everyone = vectors.select("vec_id").where("vec_id is not null").distinct()
    units = materialize(unit_vectors(vectors).withColumn("label", F.col("label").cast("string")))
    if units.isEmpty():
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    groups = _groups(units)
    counts = _count_links(groups.withColumnRenamed("node", "vec_id").join(units, "vec_id"))
    return (everyone.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").join(counts, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _count_links(members: DataFrame) -> DataFrame:
    """The number of links of each vector within its group, a pair of blocks at a time."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("vec_id") / GROUP_BLOCK).alias("blocks"))
    dealt = members.join(sizes, "component").withColumn("a", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = dealt.select("component", "a", others.alias("b"), "vec_id", "v")
    right = dealt.select(F.col("component").alias("component_"), others.alias("a_"), F.col("a").alias("b_"),
                         F.col("vec_id").alias("other_id"), F.col("v").alias("w"))

    def count(x: pd.DataFrame, y: pd.DataFrame) -> pd.DataFrame:
        if x.empty or y.empty:
            return pd.DataFrame({"vec_id": [], "n": []})
        near = np.stack(x["v"]) @ np.stack(y["w"]).T >= THRESHOLD
        near &= x["vec_id"].to_numpy()[:, None] != y["other_id"].to_numpy()
        return pd.DataFrame({"vec_id": x["vec_id"], "n": near.sum(axis=1)})

    return (left.groupBy("component", "a", "b").cogroup(right.groupBy("component_", "a_", "b_")).applyInPandas(count, "vec_id long, n long")
            .groupBy("vec_id").agg(F.sum("n").alias("n_links")))
