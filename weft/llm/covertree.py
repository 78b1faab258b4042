"""Vectors whose cosine reaches a threshold, found with cover trees.

A cover tree is an order of the vectors and nested levels of balls: each
level halves the radius and cuts every ball of the one above into balls
around some of its vectors.  Two trees are descended together.  A pair of
balls is dropped if their centres are further apart than the threshold and
both radii allow, and linked as a whole if all their vectors must be near.

Vectors are compared within groups only.  A group is cut into blocks of a
bounded size; every two blocks of a group meet in one task, which returns a row a
vector and never the pairs, so dense groups of near copies stay small.  Equal
vectors are one vector with a count.

Defined cases: a vector that is null, empty or zero, or holds a null or
non-finite component, or has no group, links with nothing; so do vectors of
different lengths; repeated rows link with each other; an empty table gives
an empty result.  Further columns are not read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from weft.llm.blockmax import ranges
from weft.llm.components import connected_components
from weft.llm.neighbours import usable
from weft.llm.storage import settle

BLOCK = 8192
# Radii of the levels, as straight distances between unit vectors.  Below the last one each vector is a ball of its own.
RADII = [2.0 ** -i for i in range(-1, 7)]
# Distances of unit vectors are this exact; balls this close to a bound are descended.
SLACK = 1e-6
# Cosines that a task holds at a time.
COSINES = 1 << 22
BATCH = 256


def _distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


def _cover(vectors: np.ndarray, radius: float) -> np.ndarray:
    """For every vector the place of a centre within ``radius``; centres are their own."""
    centre, open_rows = np.full(len(vectors), -1), np.arange(len(vectors))
    while len(open_rows):
        batch = open_rows[:BATCH]
        near = _distances(vectors[batch] @ vectors[batch].T) <= radius
        chosen: list[int] = []
        for i in range(len(batch)):
            if not near[i, chosen].any():
                chosen.append(i)
        reach = _distances(vectors[open_rows] @ vectors[batch[chosen]].T)
        reach[chosen, np.arange(len(chosen))] = -1
        best = reach.argmin(1)
        covered = reach[np.arange(len(open_rows)), best] <= radius
        centre[open_rows[covered]] = batch[chosen][best[covered]]
        open_rows = open_rows[~covered]
    return centre


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of unit ``vectors`` and, by place in it, the first level at which each is a centre.

    The ball of a centre holds the vectors from its place to the next centre of its level or one above.
    """
    order, level = np.arange(len(vectors)), np.full(len(vectors), len(RADII))
    level[0] = 0
    for i, radius in enumerate(RADII[1:], 1):
        starts = np.flatnonzero(level < i)
        for first, end in zip(starts, np.append(starts[1:], len(order))):
            if end - first > 1:
                rows = order[first:end]
                centre = _cover(vectors[rows], radius)
                # The ball's own centre comes first again, so the levels are nested.
                sort = np.lexsort((centre != np.arange(len(rows)), centre, centre != centre[0]))
                order[first:end] = rows[sort]
                level[first:end] = np.where(centre[sort] == sort, np.minimum(i, level[first:end]), len(RADII))
    return order, level


@dataclass
class Tree:
    """A cover tree over unit vectors in its order, with the number of copies of each."""
    vectors: np.ndarray
    level: np.ndarray
    copies: np.ndarray

    def __post_init__(self) -> None:
        self.before = np.append(0, np.cumsum(self.copies))
        self.starts = [np.flatnonzero(self.level <= i) for i in range(len(RADII) + 1)]
        self.ends = [np.append(s[1:], len(self.level)) for s in self.starts]
        self.reach = [self._radii(s, e) for s, e in zip(self.starts, self.ends)]
        # Balls of the next level that each ball is cut into.
        self.parts = [np.searchsorted(lower, np.append(upper, len(self.level)))
                      for upper, lower in zip(self.starts, self.starts[1:])]

    def _radii(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Covering radius of each ball, 0 for single vectors only."""
        centres = self.vectors[np.repeat(starts, ends - starts)]
        distances = _distances(np.einsum("ij,ij->i", self.vectors, centres))
        return np.where(ends - starts > 1, np.maximum(np.maximum.reduceat(distances, starts), SLACK), 0.0)


class Links:
    """Links between the vectors of two trees, as counts and as sets of linked vectors."""

    def __init__(self, a: Tree, b: Tree, min_cosine: float):
        self.trees, self.shift = (a, b), 0 if a is b else len(a.level)
        self.min_cosine, self.limit = min_cosine, float(_distances(np.float64(min_cosine)))
        self.counts = [np.zeros(len(t.level) + 1, np.int64) for t in self.trees]
        self.joined = [np.zeros(len(t.level) + 1, np.int64) for t in self.trees]
        self.root = np.arange(self.shift + len(b.level))
        self._descend(0, np.zeros(1, np.int64), np.zeros(1, np.int64))
        for side, start in zip(self.joined, (0, self.shift)):
            # Balls linked as a whole: each of their vectors goes with the one before it.
            inside = np.flatnonzero(np.cumsum(side)[:-1] > 0) + start
            self._join(inside, inside - 1)

    def _descend(self, level: int, balls: np.ndarray, others: np.ndarray) -> None:
        """Compare each of the first tree's ``balls`` with all of the second tree's ``others``."""
        a, b = self.trees
        step = max(1, COSINES // max(1, len(others)))
        for i in range(0, len(balls), step):
            rows = balls[i:i + step]
            cosines = a.vectors[a.starts[level][rows]] @ b.vectors[b.starts[level][others]].T
            reach = a.reach[level][rows][:, None] + b.reach[level][others]
            distances, single = _distances(cosines), reach == 0
            whole = np.where(single, cosines >= self.min_cosine, distances + reach <= self.limit - SLACK)
            self._link(level, rows, others, whole)
            still_open = ~whole & ~single & (distances <= self.limit + reach + SLACK)
            for ball, partners in zip(rows[still_open.any(1)], still_open[still_open.any(1)]):
                parts = ranges(b.parts[level][others[partners]], b.parts[level][others[partners] + 1])
                self._descend(level + 1, np.arange(a.parts[level][ball], a.parts[level][ball + 1]), parts)

    def _link(self, level: int, rows: np.ndarray, others: np.ndarray, whole: np.ndarray) -> None:
        spans = [(t.starts[level][balls], t.ends[level][balls]) for t, balls in zip(self.trees, (rows, others))]
        sizes = [t.before[end] - t.before[start] for t, (start, end) in zip(self.trees, spans)]
        for side, linked in enumerate((whole @ sizes[1], sizes[0] @ whole)):
            start, end = spans[side]
            self.counts[side][start] += linked
            self.counts[side][end] -= linked
            self.joined[side][start + 1] += linked > 0
            self.joined[side][end] -= linked > 0
        ball, other = np.nonzero(whole)
        self._join(spans[0][0][ball], spans[1][0][other] + self.shift)

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give linked vectors one root, the first of them in order."""
        while True:
            low, high = np.minimum(self.root[a], self.root[b]), np.maximum(self.root[a], self.root[b])
            if (low == high).all():
                return
            np.minimum.at(self.root, high, low)
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


LINKED = "node bigint, linked bigint, root bigint"


def _link_blocks(members: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Linked copies and a common root of the vectors of one or two blocks."""
    members = members.sort_values(["block", "place"])
    trees = [Tree(np.stack(m.vector), m.level.to_numpy(), m.copies.to_numpy()) for _, m in members.groupby("block")]
    links = Links(trees[0], trees[-1], min_cosine)
    counts = np.concatenate([np.cumsum(c)[:-1] for c in links.counts[:len(trees)]])
    nodes = members.node.to_numpy()
    found = pd.DataFrame({"node": nodes, "linked": counts, "root": nodes[links.root]})
    return found[found.linked > 0]


def near_vectors(vectors: DataFrame, min_cosine: float, id_col: str = "vec_id", vector_col: str = "embedding",
                 group_col: str = "label", block: int = BLOCK) -> DataFrame:
    """Links and link groups of all vectors, compared with those of equal ``group_col``.

    Returns ``vec_id``, ``n_links``, the number of other vectors whose cosine
    is at least ``min_cosine``, and ``component_id``, the smallest id that
    links lead to.
    """
    rows = settle(vectors.select(F.col(id_col).alias("vec_id"), F.col(group_col).alias("group"),
                                 F.col(vector_col).cast("array<double>").alias("vector")), "vectors")
    compared = F.col("group").isNotNull() & usable(F.col("vector"))
    nodes = settle(rows.where(compared).groupBy("group", "vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")).withColumn("length", F.size("vector")), "vector-nodes")
    blocks = nodes.groupBy("group", "length").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = nodes.join(blocks, ["group", "length"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))

    def grow(members: pd.DataFrame) -> pd.DataFrame:
        rows = np.stack(members.vector)
        # Scaled first, so that no square is too large or too small for a double.
        rows = rows / np.abs(rows).max(1, keepdims=True)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        order, level = build_tree(rows)
        return members.iloc[order].assign(vector=list(rows[order]), place=np.arange(len(rows)), level=level)
    schema = StructType([*placed.schema, StructField("place", IntegerType()), StructField("level", IntegerType())])
    trees = settle(placed.groupBy("group", "length", "block").applyInPandas(grow, schema), "cover-trees")

    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = trees.withColumn("other", other).withColumn("low", F.least("block", "other")).withColumn(
        "high", F.greatest("block", "other"))
    found = settle(met.select("group", "length", "low", "high", "block", "node", "copies", "vector", "place", "level").groupBy(
        "group", "length", "low", "high").applyInPandas(lambda m: _link_blocks(m, min_cosine), LINKED), "vector-links")
    # A vector meets its own copies, itself included, in its own block.
    linked = found.groupBy("node").agg((F.sum("linked") - 1).alias("n_links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = settle(nodes.join(linked, "node").join(groups, "node", "left").select(
        "group", "vector", "n_links", F.coalesce("component", "node").alias("component_id")), "vector-groups")
    return rows.where(compared).join(known, ["group", "vector"]).select("vec_id", "n_links", "component_id").union(
        rows.where(~compared).select("vec_id", F.lit(0).cast("bigint"), "vec_id"))
