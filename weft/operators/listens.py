"""Track similarity and recommendations from listening counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLAYED = "local_plays > 0 or radio_plays > 0"
# Similar tracks that each played track adds to a user's candidates.
NEIGHBOURS = 50
# Neighbours of all tracks together that are sent to every executor.
MAX_BROADCAST = 1_000_000
# Candidates that one task adds up, about.
CANDIDATES_PER_PART = 2_000_000


def track_listeners(listens: DataFrame) -> DataFrame:
    """Distinct ``user_id`` and ``track_id`` of users who played a track at least once."""
    return listens.where(PLAYED).select("user_id", "track_id").distinct()


def _nearest_tracks(listeners: DataFrame, k: int) -> DataFrame:
    """``similar_tracks``, with the number of ``listeners`` of each similar track.

    Tracks take their sizes along into the pairs, so pairs are shuffled only
    to count them and to rank them.
    """
    sizes = listeners.groupBy("track_id").agg(F.count(F.lit(1)).alias("size"))
    sized = listeners.join(sizes, "track_id").select("user_id", "track_id", "size")
    common = sized.toDF("user_id", "a", "size_a").join(sized.toDF("user_id", "b", "size_b"), "user_id").where(
        "a < b").groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("common"))
    measured = common.withColumn("similarity", F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common")))
    ways = F.array(*[F.struct(F.col(one).alias("track_id"), F.col(other).alias("similar"),
                              F.col(f"size_{other}").alias("listeners")) for one, other in ("ab", "ba")])
    best = Window.partitionBy("track_id").orderBy(F.desc("similarity"), "similar")
    return measured.select(F.inline(ways), "common", "similarity").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k)


def similar_tracks(listeners: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tracks whose listeners overlap most with those of each track.

    Similarity is the number of users who listen to both tracks over the
    number who listen to at least one; ties go to the smaller track.  Tracks
    meet only through a common user, so pairs without one are never formed.
    Each pair is counted one way round and turned over afterwards.
    """
    return _nearest_tracks(listeners, k).select("track_id", "rank", "similar", "common", "similarity")


def recommend_tracks(listens: DataFrame, k: int = 10, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` tracks that suit each user best among those the user has no line for.

    A track's score is the sum of its similarities to the tracks that the user
    played, each taken from the ``neighbours`` tracks most similar to that
    one.  Ties, and users whose tracks nobody shares, are served by the
    number of listeners.  Returns ``user_id``, ``rank``, ``track_id`` and ``score``.

    A user's lines are brought together first, and the similar tracks come to
    them, so the many candidates are added up and ranked where they arise.
    Only the neighbours of a very large catalogue are joined by a shuffle.
    """
    listeners = track_listeners(listens)
    popularity = listeners.groupBy("track_id").agg(F.count(F.lit(1)).alias("listeners"))
    # A user knows some of the most popular tracks, so twice as many as needed are offered.
    popular = popularity.orderBy(F.desc("listeners"), "track_id").limit(2 * k).collect()
    if not popular:
        return listens.where("false").select("user_id", F.lit(0).alias("rank"), "track_id", F.lit(0.0).alias("score"))

    def candidate(track: Column, similarity: Column, listeners: Column, known: bool = False) -> Column:
        return F.struct(track.alias("track_id"), similarity.alias("similarity"), listeners.alias("listeners"),
                        F.lit(known).alias("known"))
    alike = _nearest_tracks(listeners, neighbours).groupBy("track_id").agg(F.collect_list(
        candidate(F.col("similar"), F.col("similarity"), F.col("listeners"))).alias("alike"))
    if listeners.select("track_id").distinct().count() * neighbours <= MAX_BROADCAST:
        alike = F.broadcast(alike)
    parts = 1 + listens.count() * neighbours // CANDIDATES_PER_PART
    first = F.row_number().over(Window.partitionBy("user_id").orderBy("track_id")) == 1
    known = listens.select("user_id", "track_id", F.expr(PLAYED).alias("played")).repartition(parts, "user_id").groupBy(
        "user_id", "track_id").agg(F.max("played").alias("played")).withColumn("first", first)
    offered = F.array(*[candidate(F.lit(row.track_id), F.lit(0.0), F.lit(row.listeners).cast("bigint")) for row in popular])
    itself = F.array(candidate(F.col("track_id"), F.lit(0.0), F.lit(0).cast("bigint"), known=True))
    none = F.slice(offered, 1, 0)
    candidates = known.join(alike, "track_id", "left").select("user_id", F.inline(F.concat(
        itself, F.when(F.col("first"), offered).otherwise(none),
        F.when(F.col("played"), F.coalesce("alike", none)).otherwise(none))))
    scores = candidates.groupBy("user_id", "track_id").agg(
        F.sum("similarity").alias("score"), F.max("listeners").alias("listeners"), F.max("known").alias("known"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("listeners"), "track_id")
    return scores.where("not known").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "user_id", "rank", "track_id", "score")
