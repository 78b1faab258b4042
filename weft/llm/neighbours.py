"""Approximate nearest neighbours by inner product, on a neighbour graph.

NN-descent builds the graph: starting from the nearest vectors in cells of
random hyperplanes and in random groups, each step joins every vector with the neighbours of its
neighbours and keeps the nearest.  A search starts at the query's own place
in the graph and at the longest vectors, which can be near any query, and expands the nearest vectors found so far until none of them
is new.  The graph and the search compare vectors in 8 bits a component; the
results are ranked by the exact inner product.

Vectors are lengthened by one component that makes all norms equal; nearness
in the graph then follows the inner product, also for vectors of different
norms.  Every vector has a scale of its own, so a very long one does not
round the others to zero.  Equal vectors are one node, so copies neither crowd the graph nor each other.

Defined cases: vectors that are null, empty, zero, or hold a null or
non-finite component take no part; ties go to the smaller id; a vector with
fewer others than asked for gets them all; an empty table gives an empty
result.  All vectors have one length.  Further columns are not read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.storage import cut_lineage, settle

DEGREE = 32
# The descent ends when a step changes no more than this share of the edges.
CHANGED = 0.01
# Cells of the first graph hold about so many vectors, in each of several random divisions.
CELL, DIVISIONS = 256, 4
# Proposals that one common neighbour makes to a vector in a step.
PROPOSALS = 8
# Nodes that a search keeps and expands.
POOL = 160
# Longest vectors that every search starts at, if they are longer than most.
STARTS = 32
# Nodes whose neighbours one Python call compares.
NODES_PER_GROUP = 256
SEED = 5


def usable(vector: Column) -> Column:
    """Whether a vector takes part."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(codes: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of ``codes``, and what their lengthening components lack to 1."""
    rows = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    scale, lack = np.ascontiguousarray(rows[:, -8:]).view(np.float32).T
    return rows[:, :-8].view(np.int8) * scale[:, None], lack


def encode_nodes(nodes: DataFrame) -> DataFrame:
    """``node``, its 8-bit ``code``, and the ``cells`` it falls in, one for each random division.

    Cells follow the direction alone, so a long vector shares them with short
    ones.  The last cell is a random group: no vector is alone in all of them.
    ``long`` marks the vectors that every search starts at.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    n, length, longest, middle = nodes.agg(F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(square)),
                                           F.percentile_approx(square, 0.5)).first()
    starts = [r.node for r in nodes.select("node", square.alias("square")).where(
        F.col("square") > (middle or 0.0) * 1.01).orderBy(F.desc("square"), "node").limit(STARTS).collect()]
    planes = max(0, int(np.ceil(np.log2(max(1, n / CELL)))))

    @F.pandas_udf("code binary, cells array<int>")
    def encode(vectors: pd.Series) -> pd.DataFrame:
        unit = np.stack(vectors).astype(float) / longest
        square = np.minimum((unit ** 2).sum(1), 1)
        lengthening = np.sqrt(1 - square)
        scale = np.abs(unit).max(1) / 127
        # Short vectors lack very little to 1, which a difference of rounded numbers would lose.
        tails = np.column_stack([scale, square / (1 + lengthening)]).astype(np.float32)
        sides = unit @ np.random.default_rng(SEED).normal(size=(length, DIVISIONS * planes)) > 0
        cells = sides.reshape(len(unit), DIVISIONS, planes) @ (1 << np.arange(planes))
        codes = np.rint(unit / scale[:, None]).astype(np.int8)
        return pd.DataFrame({"code": [c.tobytes() + t.tobytes() for c, t in zip(codes, tails)],
                             "cells": list(cells.astype(np.int32))})
    group = F.pmod(F.xxhash64("node", F.lit(SEED)), F.lit(1 << planes)).cast("int")
    return nodes.select("node", encode("vector").alias("found")).select(
        "node", "found.code", F.concat("found.cells", F.array(group)).alias("cells"), F.col("node").isin(starts).alias("long"))


def _compare(members: pd.DataFrame, most: int) -> pd.DataFrame:
    """The nearest others among the members of the same ``centre``, if nearer than a member's ``worst``."""
    members = members.sort_values("centre")
    _, first, sizes = np.unique(members.centre, return_index=True, return_counts=True)
    # Members of all centres side by side, short lists padded.
    centre = np.repeat(np.arange(len(sizes)), sizes)
    place = centre, np.arange(len(members)) - np.repeat(first, sizes)
    (codes, lack), shape = _matrix(members.code), (len(sizes), sizes.max())
    vectors, nodes, worst = np.zeros((*shape, codes.shape[1] + 3), np.float32), np.zeros(shape, np.int64), np.full(shape, np.inf)
    vectors[place], nodes[place], worst[place] = np.column_stack([codes, lack, -lack, np.ones_like(lack)]), members.node, members.worst
    # The inner product of the lengthened vectors less 1: xy + (1 - a)(1 - b) - 1 = xy + ab - a - b.
    others = vectors.copy()
    others[..., -2], others[..., -1] = vectors[..., -1], vectors[..., -2]
    similarities = vectors @ others.transpose(0, 2, 1)
    similarities[np.broadcast_to(np.isposinf(worst)[:, None, :], similarities.shape)] = -np.inf
    similarities[:, np.arange(shape[1]), np.arange(shape[1])] = -np.inf
    most = min(most, shape[1])
    columns = np.argpartition(-similarities, most - 1, axis=2)[:, :, :most]
    found = np.take_along_axis(similarities, columns, 2)
    at, row, column = np.nonzero(found > worst[:, :, None])
    return pd.DataFrame({"node": nodes[at, row], "other": nodes[at, columns[at, row, column]],
                         "similarity": found[at, row, column]})


def _nearest(edges: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest others of every node."""
    order = Window.partitionBy("node").orderBy(F.desc("similarity"), "other")
    # Rounding can differ between the calls that compare the same two vectors.
    edges = edges.groupBy("node", "other").agg(F.max("similarity").alias("similarity"))
    return edges.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


EDGES = "node bigint, other bigint, similarity float"


def _first_graph(codes: DataFrame) -> DataFrame:
    """Every node with its nearest others in the cells it falls in."""
    placed = codes.select("node", "code", F.posexplode("cells").alias("division", "cell"))
    # A crowded cell is cut at random into parts of a bounded size.
    parts = placed.groupBy("division", "cell").agg(F.ceil(F.count("*") / (4 * CELL)).alias("parts"))
    groups = placed.join(parts, ["division", "cell"]).withColumn("part", F.pmod(F.xxhash64("node", "division"), "parts")).select(
        "division", "cell", "part", "node", "code", F.lit(0).alias("centre"), F.lit(float("-inf")).alias("worst"))
    edges = groups.groupBy("division", "cell", "part").applyInPandas(lambda g: _compare(g, DEGREE), EDGES)
    return _nearest(edges, DEGREE)


def _descend(edges: DataFrame, codes: DataFrame, groups: int) -> DataFrame:
    """``edges`` after one step: neighbours of a common node are compared with each other."""
    members = edges.select(F.col("node").alias("centre"), F.col("other").alias("node"))
    back = edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "similarity")
    members = members.union(_nearest(back, DEGREE).select(F.col("node").alias("centre"), F.col("other").alias("node")))
    worst = edges.groupBy("node").agg(F.min("similarity").alias("worst"))
    members = members.distinct().join(codes.select("node", "code").join(worst, "node"), "node")
    found = members.groupBy(F.pmod(F.xxhash64("centre"), F.lit(groups))).applyInPandas(
        lambda g: _compare(g, PROPOSALS), EDGES)
    return _nearest(edges.select("node", "other", "similarity").union(found), DEGREE)


def build_graph(codes: DataFrame) -> DataFrame:
    """Neighbour graph of encoded nodes: ``node``, ``other``, ``similarity`` and ``rank``."""
    groups = max(1, codes.count() // NODES_PER_GROUP)
    edges = cut_lineage(_first_graph(codes))
    while True:
        before, edges = edges, cut_lineage(_descend(edges, codes, groups))
        kept = edges.join(before, ["node", "other"], "left_semi").count()
        if edges.count() - kept <= CHANGED * kept:
            return edges


def search_graph(queries: DataFrame, edges: DataFrame, codes: DataFrame, pool: int = POOL) -> DataFrame:
    """The ``pool`` nodes nearest to each query, as far as a greedy search finds them.

    ``queries`` is a column ``query`` of nodes.  Every round expands all nodes
    that are new among the nearest, for all queries at once, and ends when
    there are none.  Returns ``query`` and ``node``.
    """
    back = edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "similarity")
    links = settle(edges.select("node", "other").union(_nearest(back, DEGREE).select("node", "other")).distinct(),
                   "neighbour-links")
    wanted = codes.select(F.col("node").alias("query"), F.col("code").alias("query_code"))

    @F.pandas_udf("float")
    def similarity(query: pd.Series, code: pd.Series) -> pd.Series:
        return pd.Series(np.einsum("ij,ij->i", _matrix(query)[0], _matrix(code)[0]) if len(query) else [], dtype="float32")

    best = Window.partitionBy("query").orderBy(F.desc("similarity"), "node")
    found = queries.select("query", F.col("query").alias("node"), F.lit(float("inf")).cast("float").alias("similarity"),
                           F.lit(False).alias("expanded"))
    starts = codes.where("long").select("node", "code")
    found = found.union(wanted.join(queries, "query").crossJoin(F.broadcast(starts)).where("query <> node").select(
        "query", "node", similarity("query_code", "code"), F.lit(False)))
    while True:
        reached = found.where(~F.col("expanded")).select("query", "node").join(links, "node").select(
            "query", F.col("other").alias("node")).distinct().join(found, ["query", "node"], "left_anti")
        scored = reached.join(wanted, "query").join(codes.select("node", "code"), "node").select(
            "query", "node", similarity("query_code", "code").alias("similarity"), F.lit(False).alias("expanded"))
        found = cut_lineage(found.withColumn("expanded", F.lit(True)).union(scored).withColumn(
            "rank", F.row_number().over(best)).where(F.col("rank") <= pool).drop("rank"))
        if found.where(~F.col("expanded")).isEmpty():
            return found.select("query", "node")


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of the largest inner product with each query, among all others.

    ``queries`` is a condition on ``vec_id`` that says which rows are queries.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the exact ``score``.
    """
    rows = settle(vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
                  .where(usable(F.col("vector"))), "vectors")
    nodes = settle(rows.groupBy("vector").agg(F.min("vec_id").alias("node")), "vector-nodes")
    placed = rows.join(nodes, "vector").select("vec_id", "node")
    codes = settle(encode_nodes(nodes), "vector-codes")
    asked = settle(placed.where(queries).select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")),
                   "vector-queries")

    near = search_graph(asked.select("query").distinct(), build_graph(codes), codes)
    score = F.aggregate(F.zip_with("query_vector", "vector", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = near.join(nodes.select(F.col("node").alias("query"), F.col("vector").alias("query_vector")), "query").join(
        nodes, "node").select("query", "node", score.alias("score"))
    # Among equal vectors the k + 1 smallest ids are all that a result can hold besides the query itself.
    copies = placed.withColumn("copy", F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))).where(
        F.col("copy") <= k + 1).drop("copy")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    listed = scored.join(copies, "node").withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    own = Window.partitionBy("query_id").orderBy("place")
    return asked.join(settle(listed.select("query", "vec_id", "score", "place"), "vector-results"), "query").where(
        "vec_id <> query_id").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
