"""Points inside a circle and the pi estimate they give."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def inside_circle(x: Column, y: Column, radius: float = 1.0, inclusive: bool = False) -> Column:
    """x*x + y*y < r*r in IEEE double, or <= when ``inclusive``."""
    d2, r2 = x * x + y * y, F.lit(float(radius) * float(radius))
    return d2 <= r2 if inclusive else d2 < r2


def classify_points(points: DataFrame, radius: float = 1.0, inclusive: bool = False) -> DataFrame:
    """seq, x, y and inside for every point."""
    return points.select("seq", "x", "y", inside_circle(F.col("x"), F.col("y"), radius, inclusive).alias("inside"))


def pi_columns(inside: Column, total: Column) -> list[Column]:
    """inside, total and estimate = 4 * inside / total (NULL when total is 0)."""
    estimate = F.when(total > 0, F.lit(4.0) * inside.cast("double") / total.cast("double"))
    return [inside.alias("inside"), total.alias("total"), estimate.alias("estimate")]


def in_circle_ratio(points: DataFrame, radius: float = 1.0, inclusive: bool = False) -> DataFrame:
    """One row: points inside, all points, and 4 * inside / total."""
    flag = inside_circle(F.col("x"), F.col("y"), radius, inclusive)
    agg = points.agg(F.count_if(flag).alias("_in"), F.count(F.lit(1)).alias("_n"))
    return agg.select(*pi_columns(F.col("_in").cast("bigint"), F.col("_n").cast("bigint")))


def running_accuracy(points: DataFrame) -> DataFrame:
    """Pi estimate and its standard error after each ``source``, in their order.

    ``points`` has source, x, y and reason; rows with a reason are rejected
    ones, which count for nothing but keep their source in the result.  Points
    are added up per source first, so the running totals pass over one row
    for each.
    """
    inside = inside_circle(F.col("x"), F.col("y")) & F.col("reason").isNull()
    sources = points.groupBy("source").agg(F.count_if(inside).alias("_in"), F.count_if(F.col("reason").isNull()).alias("_n"))
    so_far = Window.orderBy("source").rowsBetween(Window.unboundedPreceding, 0)
    totals = sources.select("source", *pi_columns(F.sum("_in").over(so_far), F.sum("_n").over(so_far)))
    p = F.col("inside") / F.col("total")
    return totals.withColumn("standard_error", F.when(F.col("total") > 0, 4 * F.sqrt(p * (1 - p) / F.col("total"))))
