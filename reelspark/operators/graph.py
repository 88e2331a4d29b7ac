"""Iterative graph algorithms as DataFrame loops.

Each iteration is a handful of joins and aggregates; the driver only decides
whether to iterate again from one aggregated number.  Every iteration's state
is written to the session's checkpoint folder, which cuts the lineage (plans
stay small however many iterations run) and lets a lost executor's work be re-read instead of recomputed from the start.

Connectivity and distances on a graph whose links come from shared
memberships (people linked by shared titles) are computed on the bipartite
membership graph itself: a node reaches a hub (title) and the hub reaches its
other members.  That is linear in the memberships, whereas listing the
node-to-node links would be quadratic in the size of every hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.session import materialize as _checkpoint


def _edges_by_hub(members: DataFrame, node: str, hub: str) -> DataFrame:
    """Distinct (node, hub) memberships, stored hash-partitioned by hub.

    Hub groups are small (a title's cast), so this partitioning has no hot
    partition, and every join on the hub in the loop reuses it instead of
    shuffling the memberships again.  Joins on the node, whose groups can be
    huge, keep their shuffle so adaptive execution can split a hot node.
    """
    return _checkpoint(members.select(F.col(node).alias("n"), F.col(hub).alias("h"))
                       .where(F.col("n").isNotNull() & F.col("h").isNotNull())
                       .distinct().repartition("h"))


def components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected graph given by its links.

    Returns ``(node, component)``, one row per linked node, where ``component``
    is the smallest node id of its component.  Links to nulls are ignored; a
    link from a node to itself keeps that node in the result.

    Every link goes from its larger end up to its smaller one.  A round moves
    each link up to the smallest node its upper end is linked to, then ties all
    upper ends of a node to the smallest of them.  Stars and dense groups are
    settled in a round or two, a long chain in rounds that grow with the
    logarithm of its length, and a node with very many neighbours only costs
    map-side combined minimums and joins that adaptive execution can split.
    """
    links = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u is not null and v is not null")
    links = _checkpoint(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    graph = links.where("u != v")
    while not _is_settled(graph):
        moved = (graph.join(_smallest(graph).withColumnRenamed("u", "v"), "v", "left")
                 .select("u", F.coalesce("top", "v").alias("v")))
        top = _smallest(moved)
        tied = moved.join(top, "u").where("v != top").select(F.col("v").alias("u"), F.col("top").alias("v"))
        graph = _checkpoint(top.select("u", F.col("top").alias("v")).unionByName(tied).distinct())
    return (graph.unionByName(graph.select(F.col("v").alias("u"), "v")).unionByName(links.where("u = v"))
            .groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")))


def _smallest(graph: DataFrame) -> DataFrame:
    return graph.groupBy("u").agg(F.min("v").alias("top"))


def _is_settled(graph: DataFrame) -> bool:
    """Whether every node has one link up at most, to a node that has none."""
    ends = (graph.select("u", "v", F.lit(False).alias("below"))
            .unionByName(graph.select(F.col("v").alias("u"), F.lit(None).cast(graph.schema["v"].dataType).alias("v"), F.lit(True).alias("below"))))
    return (ends.groupBy("u").agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.max("below").alias("below"))
            .where("lo is not null and (below or lo != hi)").isEmpty())


def bipartite_components(members: DataFrame, node: str = "node", hub: str = "hub") -> DataFrame:
    """Connected components of nodes linked through shared hubs.

    Returns ``(node, component)`` where ``component`` is the smallest node id
    of the component.  Every member of a hub is linked to the hub's smallest
    one, so the work is linear in the memberships.  The rounds see numbers that
    sort as the nodes do: those are grouped much faster than texts.
    """
    members = members.select(F.col(node).alias("n"), F.col(hub).alias("h")).where("n is not null and h is not null")
    ids = _checkpoint(members.select("n").distinct().orderBy("n").withColumn("id", F.monotonically_increasing_id()))
    first = F.min("id").over(Window.partitionBy("h"))
    found = _checkpoint(components(members.join(ids, "n").select("id", first.alias("first")).distinct(), "id", "first"))
    names = (found.where("node = component").select("component").join(ids.withColumnRenamed("id", "component"), "component")
             .withColumnRenamed("n", "name"))
    return (found.join(names, "component").join(ids.withColumnRenamed("id", "node"), "node")
            .select(F.col("n").alias(node), F.col("name").alias("component")))


def bipartite_distances(members: DataFrame, source: str, node: str = "node", hub: str = "hub",
                        max_hops: int | None = None) -> DataFrame:
    """Breadth-first hop counts from ``source`` over nodes linked through shared hubs.

    One hop is node -> hub -> another node.  Returns ``(node, distance)`` for
    every reachable node, 0 for the source.  Each round expands only the
    newest frontier and skips hubs already used.
    """
    edges = _edges_by_hub(members, node, hub)
    spark: SparkSession = members.sparkSession
    visited = _checkpoint(spark.createDataFrame([(source, 0)], "n string, d int")
                          .join(edges.select("n").distinct(), "n"))
    if visited.isEmpty():
        return visited.select(F.col("n").alias(node), F.col("d").alias("distance"))
    frontier = visited
    used_hubs = _checkpoint(spark.createDataFrame([], "h string"))
    d = 0
    while max_hops is None or d < max_hops:
        d += 1
        hubs = (edges.join(frontier.select("n"), "n").select("h").distinct()
                .join(used_hubs, "h", "left_anti"))
        hubs = _checkpoint(hubs)
        if hubs.isEmpty():
            break
        reached = (edges.join(hubs, "h").select("n").distinct()
                   .join(visited.select("n"), "n", "left_anti")
                   .withColumn("d", F.lit(d)))
        frontier = _checkpoint(reached)
        if frontier.isEmpty():
            break
        visited = _checkpoint(visited.unionByName(frontier))
        used_hubs = _checkpoint(used_hubs.unionByName(hubs))
    return visited.select(F.col("n").alias(node), F.col("d").alias("distance"))


def pagerank(links: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
             tol: float = 1e-7, max_iter: int = 500, weight: str | None = None,
             members: DataFrame | None = None) -> DataFrame:
    """PageRank over distinct directed ``links`` (give both directions for an undirected graph).

    Every node must have at least one outgoing link.  Scores start uniform and
    iterate ``score(v) = (1-d)/n + d * sum(score(u)/deg(u))`` until the
    largest relative change falls below ``tol``; they sum to 1.  Returns
    ``(node, score)``; raises if scores have not settled after ``max_iter`` iterations.

    ``weight`` names a column that says how often a link counts (default once).
    With ``members``, distinct ``(node, hub)`` rows, each two nodes of a hub
    are linked as well, once for every hub they share; a negative weight takes
    surplus links back.  Such links are never listed: a node gets its hub's
    sum less its own part, so an iteration is linear in the memberships.
    """
    edges = _checkpoint(links.select(F.col(src).alias("u"), F.col(dst).alias("v"),
                                     (F.col(weight) if weight else F.lit(1)).cast("double").alias("w")))
    hubs = None if members is None else _checkpoint(members.select(F.col("node").alias("u"), F.col("hub").alias("h")))
    deg = edges.groupBy("u").agg(F.sum("w").alias("deg"))
    if hubs is not None:
        shared = _from_hubs(hubs.withColumn("x", F.lit(1.0))).withColumnRenamed("s", "deg")
        deg = deg.unionByName(shared).groupBy("u").agg(F.sum("deg").alias("deg")).where("deg > 0")
    deg = _checkpoint(deg)
    n = deg.count()
    if n == 0:
        return deg.select(F.col("u").alias("node"), F.lit(0.0).alias("score"))
    base = (1.0 - damping) / n
    ranks = deg.select("u", "deg", F.lit(1.0 / n).alias("r"))
    for _ in range(max_iter):
        parts = ranks.select("u", (F.col("r") / F.col("deg")).alias("x"))
        contrib = edges.join(parts, "u").groupBy(F.col("v").alias("u")).agg(F.sum(F.col("w") * F.col("x")).alias("s"))
        if hubs is not None:
            contrib = contrib.unionByName(_from_hubs(hubs.join(parts, "u"))).groupBy("u").agg(F.sum("s").alias("s"))
        score = F.lit(base) + F.lit(damping) * F.coalesce("s", F.lit(0.0))
        new = _checkpoint(ranks.join(contrib, "u", "left").select(
            "u", "deg", score.alias("r"), (F.abs(F.col("r") - score) / F.col("r")).alias("_delta")))
        delta = new.agg(F.max("_delta")).first()[0]
        ranks = new.drop("_delta")
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"scores still change by {delta:g} after {max_iter} iterations")
    return ranks.select(F.col("u").alias("node"), F.col("r").alias("score"))


def _from_hubs(parts: DataFrame) -> DataFrame:
    """What every node ``u`` gets from the others in its hubs ``h``, each giving ``x``."""
    others = F.sum("x").over(Window.partitionBy("h")) - F.col("x")
    return parts.select("u", others.alias("s")).groupBy("u").agg(F.sum("s").alias("s"))
