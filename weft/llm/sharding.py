"""Placing records on weighted shards by rendezvous hashing.

Every shard scores every key by a hash of both, and the highest score wins.
A further shard takes over exactly the keys it wins, in proportion to its
weight, and no record moves between the others.

Defined cases: a null key counts as a key of its own; records of equal keys
share a shard; ties go to the lower shard; an empty table gives an empty
result.  Columns named like an added one are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.running import running_total


def shard_score(key: Column, shard: Column, weight: Column) -> Column:
    """Score of a shard for a key: the chance to win is proportional to the weight."""
    # The top 52 bits of the hash as a number between 0 and 1, both excluded.
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -weight / F.ln(uniform)


def winning_shard(key: Column, weights: Sequence[float]) -> Column:
    """Struct of the winning shard's ``score`` and ``shard`` (from 0)."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    scored = F.transform(F.array(*[F.lit(float(w)) for w in weights]), lambda weight, i: F.struct(
        shard_score(key, i, weight).alias("score"), (-i).alias("lower")))
    best = F.array_max(scored)
    return F.struct(best["score"].alias("score"), (-best["lower"]).alias("shard"))


def place_on_shards(records: DataFrame, weights: Sequence[float], key: str = "doc_id",
                    next_weight: float | None = None) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, their place in it (gapless from 0).

    With ``next_weight``, ``grown_shard`` tells where each record would be
    with one more shard of that weight.  ``records`` should be a table or
    cheap to compute, as slots need the row counts of the parts of each shard.
    """
    added = ["shard", "slot"] if next_weight is None else ["shard", "slot", "grown_shard"]
    # The records' own columns travel together, so that none of their names matters here.
    own = F.struct(*[F.col(c) for c in records.columns if c not in added]).alias("own")
    placed = records.select(own, F.col(key).alias("key"), winning_shard(F.col(key), weights).alias("best")).select(
        "own", "key", "best", "best.shard")
    if next_weight is not None:
        challenger = shard_score(F.col("key"), F.lit(len(weights)), F.lit(float(next_weight)))
        placed = placed.withColumn("grown_shard", F.when(challenger > F.col("best.score"), len(weights)).otherwise(
            F.col("shard")))
    return running_total(placed.drop("best"), "shard", ["key"], F.lit(1), "slot").select("own.*", *added)
