"""Exact search for the vectors with the highest inner products: a Voronoi join.

Vectors are grouped by their nearest pivot.  No member of a group can score
more with a query than the pivot does plus the query's length times the
group's radius.  A query therefore visits only those groups that can still
beat its ``k``-th best score among the pivots, which are vectors themselves.
Groups and the queries visiting them are cut into blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.session import materialize

PIVOTS = 64
# Vectors and queries compared in one piece.
BLOCK = 4096


def quantise(vectors: DataFrame, scale: int = 256, embedding: str = "embedding") -> DataFrame:
    """``(vec_id, v)`` with whole-numbered components ``floor(scale * x)``.

    Vectors that are null, empty or hold a null or non-finite component are left out.
    """
    x = F.transform(F.col(embedding), lambda c: c.cast("double"))
    good = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where("vec_id is not null").withColumn("_x", x).where((F.size("_x") > 0) & good)
            .select("vec_id", F.transform("_x", lambda c: F.floor(c * scale).cast("double")).alias("v")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other vectors of each query.

    Both inputs hold ``(vec_id, v)`` with whole-numbered components in vectors
    of one length.  Equal scores rank the smaller ``vec_id`` first.
    """
    spark = vectors.sparkSession
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if chosen.empty:
        return empty
    pivot_ids, pivots = chosen["vec_id"].to_numpy(), np.stack(chosen["v"])
    lengths = (pivots ** 2).sum(axis=1)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                x = np.stack(pdf["v"])
                far = (x ** 2).sum(axis=1)[:, None] - 2 * x @ pivots.T + lengths
                near = far.argmin(axis=1)
                yield pdf.assign(cell=near, radius=np.sqrt(np.maximum(far[np.arange(len(x)), near], 0)))

    placed = materialize(vectors.mapInPandas(assign, "vec_id long, v array<double>, cell int, radius double"))
    cells = placed.groupBy("cell").agg(F.count("cell").alias("n"), F.max("radius").alias("radius")).toPandas()
    cell, radius = cells["cell"].to_numpy(), cells["radius"].to_numpy()
    blocks = -(-cells["n"].to_numpy() // BLOCK)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for q, v in zip(pdf["vec_id"], pdf["v"]):
                s = pivots @ v
                others = np.sort(s[pivot_ids != q])
                least = others[-k] if len(others) >= k else -np.inf
                # A little room for rounding in the square roots.
                open_ = s[cell] + np.sqrt(v @ v) * radius * (1 + 1e-9) + 1e-3 >= least
                rows += [(q, v, c, b) for c, n in zip(cell[open_], blocks[open_]) for b in range(n)]
            yield pd.DataFrame(rows, columns=["query_id", "v", "cell", "block"])

    n_blocks = F.create_map(*[F.lit(x) for pair in zip(cell.tolist(), blocks.tolist()) for x in pair])
    data = placed.select("vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id"), F.element_at(n_blocks, F.col("cell"))).alias("block"))
    parts = -(-queries.count() // BLOCK)
    if not parts:
        return empty
    asked = (queries.mapInPandas(visit, "query_id long, v array<double>, cell int, block long")
             .withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts))))
    data = data.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("part", F.col("part").cast("long"))

    def solve(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if q.empty or x.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x = x.sort_values("vec_id")
        ids, found = x["vec_id"].to_numpy(), []
        scores = np.stack(q["v"]) @ np.stack(x["v"]).T
        for query, s in zip(q["query_id"], scores):
            s[ids == query] = -np.inf
            best = np.argsort(-s, kind="stable")[:k]
            found += [(query, ids[i], int(s[i])) for i in best if s[i] > -np.inf]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["cell", "block", "part"]
    found = asked.groupBy(keys).cogroup(data.groupBy(keys)).applyInPandas(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
