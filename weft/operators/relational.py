"""Key membership, key bags, weighted means and sortedness of series."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def key_membership(probes: DataFrame, value: str, keys: DataFrame, key: str,
                   present: bool = True) -> DataFrame:
    """Probe rows whose non-NULL ``value`` is (or, with ``present=False``, is
    not) among the non-NULL ``key`` values.

    The keys are reduced to distinct values before the join, so heavily
    repeated keys cost one row each; each probe row is returned at most once.
    """
    distinct_keys = keys.where(F.col(key).isNotNull()).select(F.col(key).alias("_key")).distinct()
    probes = probes.where(F.col(value).isNotNull())
    how = "left_semi" if present else "left_anti"
    return probes.join(distinct_keys, probes[value] == distinct_keys["_key"], how)


def append_keys(bag: DataFrame, new: DataFrame) -> DataFrame:
    """Bag union that keeps duplicates: one row per distinct non-NULL key with
    n, its number of copies.  An empty bag has no rows."""
    both = bag.select(F.col("key")).unionByName(new.select(F.col("key")))
    return both.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("n"))


def weighted_mean(df: DataFrame, by: str, value: str, weight: str) -> DataFrame:
    """Per group: weighted_mean = sum(v*w) / sum(w) as a double, and
    ratio_of_sums = sum(v) div sum(w) truncated toward zero.

    Rows with a NULL value or weight are ignored; both results are NULL
    when the weights sum to 0 or no row is left.  Sums are exact decimals.
    """
    ok = F.col(value).isNotNull() & F.col(weight).isNotNull()
    wide = "decimal(38,0)"
    v = F.col(value).cast(wide)
    w = F.col(weight).cast(wide)
    agg = df.groupBy(by).agg(
        F.sum(F.when(ok, v * w)).alias("_p"), F.sum(F.when(ok, v)).alias("_v"), F.sum(F.when(ok, w)).alias("_w"))
    nonzero = F.coalesce(F.col("_w") != 0, F.lit(False))
    return agg.select(
        by,
        F.when(nonzero, F.col("_p").cast("double") / F.col("_w").cast("double")).alias("weighted_mean"),
        F.when(nonzero, F.expr("_v div _w")).cast("bigint").alias("ratio_of_sums"))


STRICTLY_ASCENDING: Callable[[Column, Column], Column] = lambda a, b: a < b
NON_ASCENDING: Callable[[Column, Column], Column] = lambda a, b: a >= b


def is_sorted(df: DataFrame, by: str, order_by: str, value: str,
              ordered: Callable[[Column, Column], Column] = STRICTLY_ASCENDING, block: int = 65_536) -> DataFrame:
    """Per group: true when every adjacent pair (in ``order_by``) satisfies
    ``ordered(previous, next)``; a single row is sorted; any NULL value makes
    the answer NULL.

    ``order_by`` is an integer column.  Rows are shuffled once, by group and
    block of ``block`` positions, so a long series spreads over many tasks.
    Each block is judged by itself; then the last value of every block is
    compared with the first of the next.
    """
    blocks = df.select(by, order_by, value, F.floor(F.col(order_by) / block).alias("_block"))
    previous = F.lag(value).over(Window.partitionBy(by, "_block").orderBy(order_by))
    judged = blocks.withColumn("_step", ordered(previous, F.col(value))).groupBy(by, "_block").agg(
        F.bool_or(F.col(value).isNull()).alias("_nulls"), F.bool_and("_step").alias("_inside"),
        F.min_by(value, order_by).alias("_first"), F.max_by(value, order_by).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(by).orderBy("_block"))
    verdict = judged.withColumn("_edge", ordered(before, F.col("_first"))).groupBy(by).agg(
        F.bool_or("_nulls").alias("_nulls"),
        F.bool_and(F.coalesce("_inside", F.lit(True)) & F.coalesce("_edge", F.lit(True))).alias("_ok"))
    return verdict.select(by, F.when(~F.col("_nulls"), F.col("_ok")).alias("is_sorted"))


def track_play_totals(listens: DataFrame) -> DataFrame:
    """Per track: listeners (distinct users), lines, and exact totals of
    local plays, radio plays and skips.

    Distinct users are counted by first reducing to (track, user) pairs, so
    both aggregations combine partial results in each task and a popular
    track is not gathered in one task.
    """
    wide = "decimal(38,0)"
    per_user = listens.groupBy("track_id", "user_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("local_plays").cast(wide)).alias("_local"),
        F.sum(F.col("radio_plays").cast(wide)).alias("_radio"),
        F.sum(F.col("skips").cast(wide)).alias("_skips"))
    return per_user.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("_lines").alias("lines"),
        F.sum("_local").cast(wide).alias("local_plays"), F.sum("_radio").cast(wide).alias("radio_plays"),
        F.sum("_skips").cast(wide).alias("skips"))
