"""Total orders, row positions and per-group winners.

A global ``row_number()`` window runs in one task.  The operators here
instead range-partition the rows on the sort keys, number rows inside each
range, and add the running total of the range sizes.  The table of range
sizes has one row per range, so broadcasting it is bounded by the range
count chosen here, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.session import shared_dir

ColumnLike = str | Column
# Rows that one task sorts and numbers, about.
ROWS_PER_RANGE = 5_000_000
_POS_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def _as_col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def range_count(df: DataFrame, num_partitions: int | None = None, rows_per_range: int = ROWS_PER_RANGE) -> int:
    """Ranges to sort ``df`` in: ``num_partitions``, or as many as its rows need.

    The rows are counted, so that a range stays one task's work however large
    the table is; small tables still use the session's shuffle partitions.
    """
    if num_partitions:
        return num_partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // rows_per_range))


def numbered_ranges(df: DataFrame, order_by: Sequence[ColumnLike], num_partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order_by``, with ``_part`` (range
    number) and ``_pos`` (position inside the range), materialised once.

    A unique tiebreaker taken at the input is appended to the keys, so rows
    that tie on every key (a hot key) can be split over several ranges.
    The numbered ranges are checkpointed to the shared checkpoint folder:
    Spark may draw different range bounds each time a range shuffle is
    planned, so positions and range sizes must come from one materialised
    copy.  The checkpoint also cuts the lineage.
    """
    shared_dir(df.sparkSession)
    keys = [_as_col(c) for c in order_by] + [F.col("_tie")]
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(range_count(df, num_partitions), *keys).sortWithinPartitions(*keys))
    tagged = (ranged.withColumn("_rid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_rid", _POS_BITS))
              .withColumn("_pos", F.col("_rid").bitwiseAND((1 << _POS_BITS) - 1))
              .drop("_rid", "_tie"))
    return tagged.checkpoint(eager=True)


def _range_starts(sizes: DataFrame, part: str, size: str, start: str) -> DataFrame:
    """Exclusive running total of ``size`` over ranges ordered by ``part``.

    ``sizes`` has one row per range, so the unpartitioned window is small.
    """
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(part, F.coalesce(F.sum(size).over(before), F.lit(0)).cast("bigint").alias(start))


def with_row_index(df: DataFrame, order_by: Sequence[ColumnLike], index_col: str = "i",
                   partition_by: Sequence[str] | None = None,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``index_col``: the dense 0-based position of each row in ``order_by``.

    With ``partition_by`` the position restarts at 0 in every group; the
    group columns must lead ``order_by``.  Rows that tie on every order key
    must be identical for the result to be deterministic.  The answer does
    not depend on the input partitioning.

    ``num_partitions`` is the number of ranges, each sorted by one task; by
    default it follows the number of rows (``range_count``).  Only the columns of ``df`` are checkpointed, so pass
    the narrow projection that needs numbering.
    """
    tagged = numbered_ranges(df, order_by, num_partitions)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = _range_starts(sizes, "_part", "_n", "_start")
    out = (tagged.join(F.broadcast(starts), "_part")
           .withColumn(index_col, F.col("_start") + F.col("_pos"))
           .drop("_part", "_pos", "_start"))
    if partition_by:
        firsts = out.groupBy(*partition_by).agg(F.min(index_col).alias("_first"))
        out = (out.join(firsts, list(partition_by))
               .withColumn(index_col, F.col(index_col) - F.col("_first")).drop("_first"))
    return out


def running_total(df: DataFrame, order_by: Sequence[ColumnLike], value: str, out_col: str,
                  partition_by: Sequence[str] | None = None,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of non-negative ``value`` over all earlier rows.

    Earlier means before in ``order_by``, whose keys must be unique; with
    ``partition_by`` (leading columns of ``order_by``) the total restarts in
    every group.
    """
    tagged = numbered_ranges(df, order_by, num_partitions)
    inside = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    sizes = tagged.groupBy("_part").agg(F.sum(value).alias("_n"))
    starts = _range_starts(sizes, "_part", "_n", "_start")
    out = (local.join(F.broadcast(starts), "_part")
           .withColumn(out_col, (F.col("_start") + F.col("_local")).cast("bigint"))
           .drop("_part", "_pos", "_local", "_start"))
    if partition_by:
        firsts = out.groupBy(*partition_by).agg(F.min(out_col).alias("_first"))
        out = (out.join(firsts, list(partition_by))
               .withColumn(out_col, F.col(out_col) - F.col("_first")).drop("_first"))
    return out


def sort_by_key(df: DataFrame, keys: Sequence[ColumnLike], pos_col: str = "pos",
                num_partitions: int | None = None) -> DataFrame:
    """Rows in one ascending total order over ``keys``, numbered from 0 in ``pos_col``."""
    return with_row_index(df, keys, pos_col, num_partitions=num_partitions)


def top_per_group(df: DataFrame, by: Sequence[str], score: str, item: str,
                  score_alias: str | None = None) -> DataFrame:
    """The highest ``score`` per group of ``by``, ties to the smallest ``item``.

    One aggregation with map-side partial results: a hot group is reduced
    inside every task before the shuffle, and no group is gathered whole.
    """
    best = F.min(F.struct(F.negative(F.col(score)).alias("s"), F.col(item).alias("it")))
    return (df.where(F.col(score).isNotNull())
            .groupBy(*by).agg(best.alias("_best"))
            .select(*by, F.col("_best.it").alias(item),
                    F.negative(F.col("_best.s")).alias(score_alias or score)))


def with_neighbour(df: DataFrame, key: str, time: str, out_col: str, following: bool = False,
                   within: str | None = None) -> DataFrame:
    """Add ``out_col``: the ``time`` of the row before (or ``following``) of the same ``key``; NULL at the end.

    Rows meet per key and day (kept as ``_day``), so a hot key spreads over
    tasks; the first or last row of a day gets its neighbour from a table
    with one row per key and day.  Rows without a key or time are left out.

    With ``within``, an interval such as ``30 minutes``, neighbours further
    away count as none.  Only rows that close to midnight can then have one
    on another day, so that table is made from those rows alone.
    """
    edge, move = (F.min, F.lead) if following else (F.max, F.lag)
    dated = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn("_day", F.to_date(time))
    edges, found = dated, F.coalesce("_near", "_beyond")
    if within:
        most = F.expr(f"INTERVAL {within}")
        edges = dated.where((F.col(time) - most < F.col("_day")) | (F.col(time) + most >= F.date_add("_day", 1)))
        earlier, later = (F.col(time), found) if following else (found, F.col(time))
        found = F.when(later <= earlier + most, found)
    beyond = move("_edge").over(Window.partitionBy(key).orderBy("_day"))
    days = edges.groupBy(key, "_day").agg(edge(time).alias("_edge")).select(key, "_day", beyond.alias("_beyond"))
    near = move(time).over(Window.partitionBy(key, "_day").orderBy(time))
    return (dated.withColumn("_near", near).join(days.where("_beyond IS NOT NULL"), [key, "_day"], "left")
            .withColumn(out_col, found).drop("_near", "_beyond"))
