"""Connected components by contraction.

Every vertex hooks to its smallest smaller neighbour, chains of hooks are
shortened by pointer jumping until each leads to its end, and the edges are
then rewritten between those ends.  At least half of the vertices that still
have edges disappear in every two rounds, so the rounds grow with the logarithm
of the graph's size, also for long chains, and the work ends only when no edge
is left.  Each step is a join or a partially aggregated ``groupBy``; lineage is
cut with reliable checkpoints in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.session import shared_dir


def _between_ends(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, from the greater end to the smaller; no loops."""
    return edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _follow(hooks: DataFrame) -> DataFrame:
    """Let every vertex point to the end of its chain of hooks."""
    while True:
        onward = hooks.select(F.col("vertex").alias("_at"), F.col("parent").alias("_next"))
        hooks = hooks.join(onward, hooks["parent"] == onward["_at"], "left").select(
            "vertex", F.coalesce("_next", "parent").alias("parent"), F.col("_next").isNotNull().alias("moved")
        ).checkpoint()
        if hooks.where("moved").isEmpty():
            return hooks.select("vertex", "parent")
        hooks = hooks.select("vertex", "parent")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)``: component = smallest vertex id reachable.

    ``edges`` holds undirected edges between vertex ids of any orderable type.  A
    vertex whose only edge is to itself is its own component.
    """
    shared_dir(edges.sparkSession)
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()).checkpoint()
    labels = given.select("a").union(given.select("b")).distinct().select(
        F.col("a").alias("vertex"), F.col("a").alias("component"))
    left = _between_ends(given).checkpoint()
    while not left.isEmpty():
        ends = _follow(left.groupBy(F.col("a").alias("vertex")).agg(F.min("b").alias("parent")))

        def moved(df: DataFrame, column: str, ends: DataFrame = ends) -> DataFrame:
            to = ends.select(F.col("vertex").alias(column), F.col("parent").alias("_to"))
            return df.join(to, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")

        labels = moved(labels, "component").checkpoint()
        left = _between_ends(moved(moved(left, "a"), "b")).checkpoint()
    return labels
