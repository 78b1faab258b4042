"""Locating connections by the /16 network prefix of their address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.ip import ip_prefix
from weft.session import shared_dir

DEFAULT_LOCALITY = "default"


def city_prefixes(cities: DataFrame) -> DataFrame:
    """Distinct (prefix, city) pairs: each city offers the prefix of ip1 and,
    when present, of ip2 (two networks, not a range)."""
    offered = cities.select("city", F.explode(F.array_compact(F.array(
        ip_prefix(F.col("ip1"), strip_spaces=False), ip_prefix(F.col("ip2"), strip_spaces=False)))).alias("prefix"))
    return offered.select("prefix", "city").distinct()


def prefix_owner(prefixes: DataFrame) -> DataFrame:
    """One city per prefix: the smallest name in byte order.

    The table is checkpointed, so that a join knows its size and can split
    the other side where one prefix is hot.
    """
    shared_dir(prefixes.sparkSession)
    return prefixes.groupBy("prefix").agg(F.min("city").alias("locality")).checkpoint()


def locate_connections(connections: DataFrame, prefixes: DataFrame) -> DataFrame:
    """row_key, address, prefix and locality of every connection with an address.

    The locality is the city owning the address's /16 prefix, or 'default'.
    The owner table has one row per network prefix claimed by a city, so it
    grows with the city list, not with traffic; the join is a plain left join
    on the prefix, which adaptive execution turns into a broadcast join when
    the measured owner table is small and into a skew-split sort-merge join
    otherwise (one busy address makes one prefix hot).
    """
    conns = (connections.where(F.col("address").isNotNull())
             .select("row_key", "address", ip_prefix(F.col("address")).alias("prefix")))
    located = conns.join(prefix_owner(prefixes), "prefix", "left")
    return located.select("row_key", "address", "prefix",
                          F.coalesce(F.col("locality"), F.lit(DEFAULT_LOCALITY)).alias("locality"))


def keyword_counts_by_locality(records: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Keyword occurrences per locality of the searching address.

    Each search record is located by the /16 prefix of its address (the
    smallest city name owning it, else 'default'); the result has one row
    per locality and keyword with n, the number of occurrences.  Records are
    joined to the prefix owners before their keywords are exploded, and the
    count combines partial results in each task.
    """
    located = (records.select(ip_prefix(F.col("ip")).alias("prefix"), "keywords")
               .join(prefix_owner(prefixes), "prefix", "left"))
    words = located.select(F.coalesce(F.col("locality"), F.lit(DEFAULT_LOCALITY)).alias("locality"),
                           F.explode("keywords").alias("keyword"))
    return words.groupBy("locality", "keyword").agg(F.count(F.lit(1)).alias("n"))
