"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns a and b): the smallest node it is linked with.

    Every node points at its smallest neighbour, pointers are followed to their ends, and links
    between different ends are left for the next turn. Each turn at least halves the nodes that still
    have links, whatever the graph's shape. All steps are joins and grouped minima of narrow rows.
    """
    labels = None
    links = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        ends = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        ends = _followed(staged(ends.select("node", F.least("node", "root").alias("root")), "pointers"))
        labels = ends if labels is None else staged(relabelled(labels, ends, "root"), "labels")
        links = relabelled(relabelled(links, ends, "a"), ends, "b")
        links = staged(links.where("a <> b").distinct(), "links")
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def relabelled(rows: DataFrame, ends: DataFrame, name: str) -> DataFrame:
    """``rows`` with the nodes in column ``name`` replaced by their roots, where they have one."""
    ends = ends.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    joined = rows.join(ends, F.col(name) == F.col("_node"), "left")
    return joined.withColumn(name, F.coalesce("_root", name)).select(*rows.columns)


def _followed(ends: DataFrame) -> DataFrame:
    """Pointers to smaller nodes, each replaced by where it finally leads."""
    while True:
        further = staged(relabelled(ends.withColumn("was", F.col("root")), ends, "root"), "pointers")
        if further.where("was <> root").isEmpty():
            return ends
        ends = further.select("node", "root")
