"""Point stream reader: ``x y`` lines with a delivery number and arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.numbers import finite, number_double
from weft.functions.text import drop_final_cr, separated_fields
from weft.sources.checked import accepted

POINT_COLUMNS = ("seq", "arrived", "x", "y")


def checked_points(rows: DataFrame, sep: str = " ") -> DataFrame:
    """Every row with x, y and reason (NULL when the row is valid); fields are separated by ``sep``."""
    kept = rows.columns
    split = rows.select(*kept, separated_fields(drop_final_cr(F.col("line")), sep).alias("_f"))
    f = F.col("_f")
    parsed = split.select(*kept, F.size(f).alias("_n"),
                          number_double(F.get(f, 0)).alias("_x"), number_double(F.get(f, 1)).alias("_y"))
    values = parsed.select(*kept, "_n", finite(F.col("_x")).alias("x"),
                           finite(F.col("_y")).alias("y"))
    reason = (F.when(F.col("_n") < 2, F.lit("field_count"))
              .when(F.col("x").isNull(), F.lit("bad_x"))
              .when(F.col("y").isNull(), F.lit("bad_y")))
    return values.withColumn("reason", reason)


def read_points(rows: DataFrame) -> DataFrame:
    """Valid points: seq, arrived, x and y (the first two fields as doubles).

    A row is valid when its line has at least two single-space fields and
    the first two are finite decimal numbers; further fields are ignored.
    Works on batch and streaming DataFrames alike.
    """
    return accepted(checked_points(rows), POINT_COLUMNS)
