"""Connected components of a large undirected graph by contraction."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosewater.session import ensure_checkpoint_dir

STAR_NODES = 500_000


def _stars(batches):
    """Replaces the edges of a task by one edge from each node to the smallest node it is
    connected with there. Starts anew after ``STAR_NODES`` nodes, which bounds memory."""
    up: dict[int, int] = {}

    def root(x: int) -> int:
        while (y := up.setdefault(x, x)) != x:
            up[x] = x = up[y]
        return x

    def edges() -> pa.RecordBatch:
        found = [(x, root(x)) for x in list(up)]
        found = [(x, r) for x, r in found if x != r]
        return pa.RecordBatch.from_arrays([pa.array([e[i] for e in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    for batch in batches:
        for a, b in zip(*[c.to_pylist() for c in batch.columns]):
            a, b = root(a), root(b)
            up[max(a, b)] = min(a, b)
        if len(up) >= STAR_NODES:
            yield edges()
            up.clear()
    yield edges()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)``; nodes of one component share a root.

    In each round the tasks first shrink their own edges to stars. Then every node joins
    its smallest neighbour if that is smaller than itself, and the graph shrinks to the
    nodes joined, until no edge is left.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").mapInArrow(_stars, "a long, b long").checkpoint()
    roots = None
    while roots is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("up"))
        step = step.checkpoint()
        if roots is None:
            roots = step.withColumnRenamed("up", "root")
        else:
            moved = roots.join(step.withColumnRenamed("node", "root"), "root", "left")
            roots = moved.select("node", F.coalesce("up", "root").alias("root")).checkpoint()
        up_a = step.select(F.col("node").alias("a"), F.col("up").alias("new_a"))
        up_b = step.select(F.col("node").alias("b"), F.col("up").alias("new_b"))
        moved = edges.join(up_a, "a").join(up_b, "b").where(F.col("new_a") != F.col("new_b"))
        moved = moved.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        edges = moved.mapInArrow(_stars, "a long, b long").checkpoint()
    return roots
