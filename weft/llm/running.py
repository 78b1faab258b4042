"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one group that a task numbers together.
ROWS_PER_PART = 50_000


def running_total(rows: DataFrame, group: str, order: list[str], value: Column, name: str,
                  rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``rows`` with the total of ``value`` over earlier rows of the same group.

    The order within a group is a fixed one that depends on ``order`` alone:
    rows fall into parts by the hash of these columns and are sorted inside
    each part.  A part is one task's work, so a group may hold any share of
    the rows.  ``group`` must not be null; ``rows`` is read three times and should
    be a table or cheap to compute.  A column called ``name`` is replaced.
    """
    parts = max(1, -(-rows.count() // rows_per_part))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts))).withColumn("_value", value)
    before = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts_before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(group, "_part").agg(F.sum("_value").alias("_sum")).select(
        group, "_part", F.coalesce(F.sum("_sum").over(parts_before), F.lit(0)).alias("_offset"))
    return rows.withColumn(name, F.coalesce(F.sum("_value").over(before), F.lit(0))).join(
        offsets, [group, "_part"]).withColumn(name, F.col(name) + F.col("_offset")).drop("_part", "_value", "_offset")
