"""Reachability over directed edge tables: closure with shortest depth, cycles.

The closure is a breadth-first frontier loop (semi-naive evaluation): each
round joins only the pairs found in the previous round with the edges and
removes pairs already known, so every pair is found once at its shortest
depth and the loop ends on cyclic graphs. Each round's new pairs are
checkpointed to the shared checkpoint folder, which cuts the lineage and
lets a lost executor recompute only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.session import checkpoint_dir


def reachable(step_edges: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """All (origin, reached, depth) with a walk of ``depth`` >= 1 steps.

    ``step_edges`` has columns ``a`` and ``b``: one step leads from a to b.
    ``depth`` is the number of steps on the shortest walk. With ``seeds``
    (column ``a``) only walks that start at a seed are followed. Node values
    may be of any comparable type (strings, structs).
    """
    spark = step_edges.sparkSession
    checkpoint_dir(spark)
    edges = step_edges.select("a", "b").distinct()
    if seeds is not None:
        first = edges.join(seeds.select("a").distinct(), "a", "left_semi")
    else:
        first = edges
    frontier = (first.select(F.col("a").alias("origin"), F.col("b").alias("reached"))
                     .withColumn("depth", F.lit(1))).checkpoint()
    edges = edges.checkpoint()
    found = [frontier]
    depth = 1
    while not frontier.isEmpty():
        visited = found[0]
        for part in found[1:]:
            visited = visited.unionByName(part)
        step = (frontier.alias("f")
                .join(edges.alias("e"), F.col("f.reached") == F.col("e.a"))
                .select(F.col("f.origin").alias("origin"), F.col("e.b").alias("reached"))
                .distinct()
                .join(visited.select("origin", "reached"), ["origin", "reached"], "left_anti")
                .withColumn("depth", F.lit(depth + 1)))
        frontier = step.checkpoint()
        depth += 1
        found.append(frontier)
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def nearest(step_edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(node, depth) of every node that a walk of one or more steps reaches from any seed.

    ``step_edges`` has columns ``a`` and ``b``, ``seeds`` has column ``a``. ``depth`` is
    the number of steps from the closest seed. Only nodes are kept, not pairs, so the
    work grows with the graph and not with the number of seeds.
    """
    checkpoint_dir(step_edges.sparkSession)
    edges = step_edges.select("a", "b").distinct().checkpoint()
    found, at, depth = None, seeds.select("a").distinct(), 1
    while True:
        step = edges.join(at, "a", "left_semi").select(F.col("b").alias("node")).distinct()
        if found is not None:
            step = step.join(found, "node", "left_anti")
        step = step.withColumn("depth", F.lit(depth)).checkpoint()
        found = step if found is None else found.unionByName(step)
        if step.isEmpty():
            return found
        at, depth = step.select(F.col("node").alias("a")), depth + 1


def strongly_connected(step_edges: DataFrame) -> DataFrame:
    """Nodes on cycles with their component: (node, component = smallest member, size).

    Edges that can't lie on a cycle are trimmed first. Then the smallest name that
    reaches a node is handed on until nothing changes. A node that keeps its own name
    is the smallest of its component, and the component is whatever reaches it back
    among the nodes it named. Found components leave the graph, and the rest goes round again.
    No step keeps more than one row for each node or edge.
    """
    checkpoint_dir(step_edges.sparkSession)
    edges = _on_cycles(step_edges.select("a", "b").distinct().checkpoint())
    found = None
    while not edges.isEmpty():
        names = _smallest_origin(edges)
        inside = (edges.join(names.toDF("a", "name"), "a").join(names.toDF("b", "other"), "b")
                       .where("name = other").select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = names.where("node = name").select(F.col("node").alias("a"))
        part = nearest(inside, roots).select("node").join(names, "node").checkpoint()
        found = part if found is None else found.unionByName(part)
        left = edges.join(part.select(F.col("node").alias("a")), "a", "left_anti")
        edges = _on_cycles(left.join(part.select(F.col("node").alias("b")), "b", "left_anti").select("a", "b").checkpoint())
    if found is None:
        found = edges.select(F.col("a").alias("node"), F.col("a").alias("name"))
    sizes = found.groupBy("name").agg(F.count("*").alias("size"))
    return found.join(sizes, "name").select("node", F.col("name").alias("component"), "size")


def _on_cycles(edges: DataFrame) -> DataFrame:
    """The edges left when those that lead from a source or into a dead end are taken away again and again."""
    size = edges.count()
    while size:
        kept = (edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
                     .join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b").checkpoint())
        if (left := kept.count()) == size:
            break
        edges, size = kept, left
    return edges


def _smallest_origin(edges: DataFrame) -> DataFrame:
    """(node, name): the smallest node from which a walk leads to each node, itself included."""
    names = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("name", F.col("node"))
    names = changed = names.checkpoint()
    while not changed.isEmpty():
        offers = (edges.join(changed.toDF("a", "name"), "a").groupBy(F.col("b").alias("node")).agg(F.min("name").alias("offer")))
        merged = names.join(offers, "node", "left").withColumn("better", F.coalesce(F.col("offer") < F.col("name"), F.lit(False))).checkpoint()
        names = merged.select("node", F.when(F.col("better"), F.col("offer")).otherwise(F.col("name")).alias("name"))
        changed = names.join(merged.where("better").select("node"), "node", "left_semi")
    return names
