"""Behaviour of the clients of the search log: sessions and daily visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.operators.ordering import with_neighbour


def _sessions(searches: DataFrame, *keys: str) -> DataFrame:
    """One row per session, the searches that agree in ``keys``: their last time, number and distinct keywords.

    Only keywords of sessions with several searches are compared between rows;
    an ``_alone`` search counts its own.
    """
    own = F.when(F.col("_alone"), F.array_size(F.array_distinct(F.array_compact("keywords"))))
    words = searches.select(*keys, "ts", own.alias("_own"), F.posexplode_outer(
        F.when(~F.col("_alone"), F.col("keywords"))).alias("_i", "_word"))
    return words.groupBy(*keys).agg(
        F.max("ts").alias("session_end"), F.count_if(F.coalesce("_i", F.lit(0)) == 0).alias("searches"),
        (F.count_distinct("_word") + F.coalesce(F.max("_own"), F.lit(0))).alias("keywords"))


def search_sessions(records: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Searches of each ``ip`` grouped into sessions that end after more than ``gap`` of silence.

    Returns ip, session_start, session_end, searches, and keywords, the number
    of distinct ones.  The searches of a client and day meet in one task, so a
    busy client's rows spread over tasks.  Most sessions are complete there;
    only the searches of those that may cross midnight move once more.
    """
    seen = with_neighbour(records.select("ip", "ts", "keywords"), "ip", "ts", "_before", within=gap)
    day = Window.partitionBy("ip", "_day")
    begins = F.col("_before").isNull()
    # Searches that continue the session of an earlier day have no start of their own.
    started = seen.select(
        "ip", "_day", "ts", "keywords", F.max(F.when(begins, F.col("ts"))).over(day.orderBy("ts")).alias("session_start"),
        (begins & F.lead(begins, 1, True).over(day.orderBy("ts"))).alias("_alone"))
    goes_on = ((F.max("ts").over(day) + F.expr(f"INTERVAL {gap}") >= F.date_add("_day", 1))
               & (F.col("session_start") == F.max("session_start").over(day)))
    parts = started.withColumn("_crosses", F.col("session_start").isNull() | goes_on)
    columns = ["ip", "session_start", "session_end", "searches", "keywords"]
    # The day among the keys tells Spark that the rows of these sessions are already together.
    inside = _sessions(parts.where("NOT _crosses"), "ip", "_day", "session_start").select(*columns)

    crossing = parts.where("_crosses")
    earlier = Window.partitionBy("ip").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    begun = crossing.groupBy("ip", "_day").agg(F.max("session_start").alias("_start")).select(
        "ip", "_day", F.max("_start").over(earlier).alias("_begun"))
    joined = crossing.join(begun, ["ip", "_day"], "left").withColumn(
        "session_start", F.coalesce("session_start", "_begun")).withColumn("_alone", F.lit(False))
    return inside.unionByName(_sessions(joined, "ip", "session_start").select(*columns))


def daily_visitors(records: DataFrame) -> DataFrame:
    """Per day with searches: searches, distinct visitors, and visitors never seen on an earlier day."""
    visits = records.groupBy("ip", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    first = visits.withColumn("first", F.min("day").over(Window.partitionBy("ip")))
    return first.groupBy("day").agg(F.sum("n").alias("searches"), F.count(F.lit(1)).alias("visitors"),
                                    F.count_if(F.col("day") == F.col("first")).alias("new_visitors"))
