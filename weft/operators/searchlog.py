"""Keyword statistics over search records.

Winners per slot are found with one aggregation keyed by the slot that
keeps the minimum of (-count, keyword): the highest count wins and ties go
to the smallest keyword in UTF-8 byte order.  Both aggregations combine
partial results inside each task, so a hot keyword or a busy client does
not concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.functions.datetime import half_hour
from weft.functions.formatting import month_slot_key, month_slot_value, slot_key, slot_value
from weft.functions.ip import ip_prefix as ip_prefix_expr
from weft.functions.keywords import plain_keywords, stored_keywords


def explode_keywords(records: DataFrame) -> DataFrame:
    """One row per keyword occurrence: file, offset, record, pos, ts, ip, keyword."""
    return records.select("file", "offset", "record", "ts", "ip",
                          F.posexplode("keywords").alias("pos", "keyword")) \
        .select("file", "offset", "record", F.col("pos").cast("int").alias("pos"), "ts", "ip", "keyword")


def half_hour_slot(records: DataFrame) -> DataFrame:
    """Hour of day and half-hour slot (0 or 30) of every record."""
    return records.select("file", "offset", "record", F.hour("ts").alias("hour"),
                          half_hour(F.col("ts")).alias("slot_minute"))


def ip_prefix(records: DataFrame) -> DataFrame:
    """The /16 prefix of every record's address."""
    return records.select("file", "offset", "record", "ip", ip_prefix_expr(F.col("ip")).alias("prefix"))


def normalize_keywords(fields: DataFrame) -> DataFrame:
    """Stored, printable and list forms of the raw keyword field."""
    stored = stored_keywords(F.col("raw"))
    return fields.select("file", "offset", "record", "raw", stored.alias("stored"),
                         plain_keywords(stored).alias("plain"), "keywords")


def _occurrences(records: DataFrame, group: list) -> DataFrame:
    """Group columns plus keyword, one row per occurrence; a record without
    keywords gives one row with a NULL keyword so that its group exists."""
    return records.select(*[expr.alias(name) for name, expr in group],
                          F.explode_outer("keywords").alias("keyword"))


def slot_group() -> list:
    """Half hour of the day, all dates pooled."""
    return [("hour", F.hour("ts")), ("slot_minute", half_hour(F.col("ts")))]


def month_slot_group() -> list:
    """Calendar month and half hour, all years pooled."""
    return [("month", F.month("ts"))] + slot_group()


def month_second_group() -> list:
    """Calendar month and exact clock second, with the half hour carried along."""
    return [("month", F.month("ts")), ("hour", F.hour("ts")), ("minute", F.minute("ts")),
            ("second", F.second("ts").cast("int")), ("slot_minute", half_hour(F.col("ts")))]


def keyword_counts(records: DataFrame, group: list | None = None) -> DataFrame:
    """Occurrences of each keyword in each group (by default the half hour of
    the day with all dates pooled): group columns, keyword, n."""
    group = group or slot_group()
    names = [name for name, _ in group]
    return (_occurrences(records, group).where(F.col("keyword").isNotNull())
            .groupBy(*names, "keyword").agg(F.count(F.lit(1)).alias("n")))


def top_keyword(records: DataFrame, group: list | None = None, min_count: int = 1) -> DataFrame:
    """The most searched keyword per group holding at least one record.

    Ties go to the smallest keyword in byte order.  A group whose winner has
    fewer than ``min_count`` occurrences, or that has records but no
    keywords, keeps a row with keyword NULL and n 0.
    """
    group = group or slot_group()
    names = [name for name, _ in group]
    return _winners(_occurrences(records, group).groupBy(*names, "keyword").agg(F.count(F.lit(1)).alias("n")), names, min_count)


def _winners(counts: DataFrame, names: list[str], min_count: int) -> DataFrame:
    """The keyword of the highest ``n`` in each group of ``names``."""
    best = F.min(F.when(F.col("keyword").isNotNull(),
                        F.struct(F.negative(F.col("n")).alias("neg"), F.col("keyword").alias("kw"))))
    top = counts.groupBy(*names).agg(best.alias("_b"))
    n = F.coalesce(F.negative(F.col("_b.neg")), F.lit(0)).cast("bigint")
    keep = n >= F.lit(min_count)
    return top.select(*names, F.when(keep, F.col("_b.kw")).alias("keyword"),
                      F.when(keep, n).otherwise(F.lit(0).cast("bigint")).alias("n"))


def top_keyword_by_slot(records: DataFrame, min_count: int = 1) -> DataFrame:
    """Winner per half hour of the day, all dates pooled."""
    return top_keyword(records, slot_group(), min_count)


def top_keyword_by_month_slot(records: DataFrame, min_count: int = 1) -> DataFrame:
    """Winner per calendar month and half hour, all years pooled."""
    return top_keyword(records, month_slot_group(), min_count)


def top_keyword_by_all_slots(records: DataFrame, min_count: int = 1) -> DataFrame:
    """Winners per half hour, for each calendar month and, with ``month`` NULL, for all months together.

    Keywords are counted once, by month; grouping sets add up the months.
    """
    slot, names = ["hour", "slot_minute"], ["month", "hour", "slot_minute"]
    counts = _occurrences(records, month_slot_group()).groupBy(*names, "keyword").agg(F.count(F.lit(1)).alias("n"))
    sets = [[*names, "keyword"], [*slot, "keyword"]]
    return _winners(counts.groupingSets(sets, *names, "keyword").agg(F.sum("n").alias("n")), names, min_count)


def top_keyword_by_month_second(records: DataFrame, min_count: int = 1) -> DataFrame:
    """Winner per calendar month and exact clock second, slot carried along."""
    return top_keyword(records, month_second_group(), min_count) \
        .select("month", "hour", "minute", "second", "slot_minute", "keyword", "n")


def format_slot_report(winners: DataFrame) -> DataFrame:
    """Report key and value text of the winners of ``top_keyword_by_all_slots``.

    Rows with month NULL have key 'H,0' and value 'entre H:00 et H:30 KW
    nbtot : N'; monthly rows key 'M,H,0' and value 'MOIS :M' + that value.
    """
    h, s, kw, n, m = (F.col(c) for c in ("hour", "slot_minute", "keyword", "n", "month"))
    return winners.select(
        "month", "hour", "slot_minute",
        F.when(m.isNull(), slot_key(h, s)).otherwise(month_slot_key(m, h, s)).alias("key"),
        F.when(m.isNull(), slot_value(h, s, kw, n)).otherwise(month_slot_value(m, h, s, kw, n)).alias("value"))


def slot_report(records: DataFrame) -> DataFrame:
    """Winners of the half hours that have a keyword, with report key and value."""
    top = top_keyword_by_slot(records).where(F.col("keyword").isNotNull())
    h, s, kw, n = (F.col(c) for c in ("hour", "slot_minute", "keyword", "n"))
    return top.select("hour", "slot_minute", "keyword", "n", slot_key(h, s).alias("key"),
                      slot_value(h, s, kw, n).alias("value"))


def month_slot_report(records: DataFrame) -> DataFrame:
    """Monthly winners of the slots that have a keyword, with key and value."""
    top = top_keyword_by_month_slot(records).where(F.col("keyword").isNotNull())
    m, h, s, kw, n = (F.col(c) for c in ("month", "hour", "slot_minute", "keyword", "n"))
    return top.select("month", "hour", "slot_minute", "keyword", "n",
                      month_slot_key(m, h, s).alias("key"), month_slot_value(m, h, s, kw, n).alias("value"))


def related_keywords(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keywords most often searched together with each keyword: keyword, rank, related, n.

    Each search counts once for a pair.  Pairs are counted one way round and
    turned over afterwards, and every task keeps only its ``k`` best partners
    of a keyword before they are shuffled for the final ranks.
    """
    searches = records.select(F.array_distinct("keywords").alias("all")).where(F.size("all") > 1)
    pairs = searches.select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b")).where("a < b")
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    ways = F.array(F.struct(F.col("a").alias("keyword"), F.col("b").alias("related")),
                   F.struct(F.col("b").alias("keyword"), F.col("a").alias("related")))
    best = Window.partitionBy("keyword").orderBy(F.desc("n"), "related")
    return (counts.select(F.inline(ways), "n").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("keyword", "rank", "related", "n"))


def trending_keywords(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keywords of each month whose searches rose most over the calendar month before.

    Returns month (its first day), rank, keyword, n, before and rise.  The
    first month with a record has no rows, as nothing is known before it.
    """
    months = records.select(F.trunc("ts", "month").alias("month"), "keywords")
    first = months.agg(F.min("month")).scalar()
    counts = months.select("month", F.explode("keywords").alias("keyword")).groupBy("month", "keyword").agg(
        F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("keyword").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    rises = (counts.withColumn("before", F.when(follows, F.lag("n").over(earlier)).otherwise(F.lit(0)))
             .withColumn("rise", F.col("n") - F.col("before")).where((F.col("rise") > 0) & (F.col("month") > first)))
    best = Window.partitionBy("month").orderBy(F.desc("rise"), "keyword")
    return rises.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "month", "rank", "keyword", "n", "before", "rise")


def _shortened(with_place: bool) -> Column:
    """Digests of ``keyword`` without one of its characters, for each character, if asked with its place."""
    def digest(i: Column) -> Column:
        rest = F.concat(F.substring("keyword", F.lit(1), i - 1), F.substring("keyword", i + 1, F.length("keyword")))
        return F.md5(F.concat(i.cast("string"), F.lit(":"), rest) if with_place else rest)
    return F.transform(F.sequence(F.lit(1), F.length("keyword")), digest)


def spelling_suggestions(records: DataFrame, factor: int = 10) -> DataFrame:
    """The most searched keyword one character away from each keyword that is ``factor`` times rarer.

    Two keywords are one replaced character apart if they are equal without
    the character at the same place, and one inserted character apart if one
    of them, without some character, is the other.  Keywords therefore meet
    on digests of such forms, and each form keeps only its most searched
    keyword, so common forms stay small.  ``factor`` must be above 1.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1")
    counts = records.select(F.explode("keywords").alias("keyword")).groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
    replaced, removed, whole = _shortened(True), _shortened(False), F.array(F.md5("keyword"))

    def tagged(way: str, keys: Column) -> Column:
        return F.transform(keys, lambda key: F.struct(F.lit(way).alias("way"), key.alias("key")))

    def forms(same: Column, longer: Column, shorter: Column) -> Column:
        """One row per digest, with how the suggestion differs from the keyword that it is for."""
        return F.inline(F.concat(tagged("replaced", same), tagged("longer", longer), tagged("shorter", shorter)))

    # A keyword searched less than ``factor`` times can be no one's suggestion.
    offered = counts.where(F.col("n") >= factor).select("keyword", "n", forms(replaced, removed, whole))
    best = offered.groupBy("way", "key").agg(
        F.min(F.struct(F.negative("n").alias("n"), F.col("keyword").alias("word"))).alias("best"))
    asked = counts.select("keyword", "n", forms(replaced, whole, removed))
    found = asked.join(best, ["way", "key"]).groupBy("keyword", "n").agg(F.min("best").alias("best"))
    return found.select("keyword", "n", F.col("best.word").alias("suggestion"),
                        F.negative("best.n").alias("suggestion_n")).where(F.col("suggestion_n") >= F.col("n") * factor)
