"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    self-links don't matter, nulls are dropped. Returns one row (node, root)
    per node that has a link to another node.

    Large-star and small-star steps alternate until every node points at its
    root: the first hangs each node's larger neighbours on its smallest
    neighbour, the second its smaller ones. A step is an aggregate and a join,
    so a node with very many links is reduced before the shuffle and its join
    partition can be split.
    """
    edges = written(_tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a is not null and b is not null")), "links")
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = written(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").distinct()


def _digest(edges: DataFrame) -> tuple:
    """Two numbers that change when the set of links does."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _tidy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _tidy(moved.unionByName(least.select("a", F.col("m").alias("b"))))
