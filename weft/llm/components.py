"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    self-links do not matter.  Returns ``node`` and ``component`` for the
    nodes with a link to another node.

    Each step links the neighbours of every node to the smallest of them,
    first the larger neighbours, then the smaller ones.  That flattens chains
    in a logarithmic number of steps and adds no links, so a component of
    any size stays as many rows as it had links.
    """
    edges = cut_lineage(_directed(links))
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("bigint"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b")).distinct()
        before = state
        both = edges.union(edges.select("b", "a"))
        larger = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _directed(larger)
        smaller = edges.join(_smallest(edges), "a")
        edges = cut_lineage(_directed(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            smaller.select("a", "least"))))


def _directed(links: DataFrame) -> DataFrame:
    """Every link once, from its larger node ``a`` to its smaller node ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest node among each ``a`` and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
