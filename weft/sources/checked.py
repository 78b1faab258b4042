"""Selecting accepted or rejected rows of a parsed line table.

A reader parses each line once into columns and a ``reason`` (NULL for an
accepted line).  A plain ``where`` on ``reason`` would let the optimizer
push the test below the parsing projection and substitute the parse into
it, computing the regular expressions again for the test.  The rows are
therefore kept with a one-row generator: the parse stays in the projection
below it and runs once per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``."""
    return df.select(F.inline(F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))))


def accepted(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose ``reason`` is NULL."""
    return rows_where(df, F.col("reason").isNull(), columns)


def rejected(df: DataFrame, columns: Sequence[str] = ("file", "offset", "line", "reason")) -> DataFrame:
    """Rows whose ``reason`` is set."""
    return rows_where(df, F.col("reason").isNotNull(), columns)


def split_checked(checked: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """``columns`` of the accepted rows, with all rows parsed once and written to ``path``.

    Accepted rows are stored under ``accepted=true``; rejected ones, with
    their line and reason, under ``accepted=false``.
    """
    ok = F.col("reason").isNull()
    kept = [F.col(c) if c in columns or c != "line" else F.when(~ok, F.col(c)).alias(c) for c in checked.columns]
    rows = checked.select(*kept, ok.alias("accepted"))
    rows.write.mode("overwrite").partitionBy("accepted").parquet(path)
    return checked.sparkSession.read.schema(rows.schema).parquet(path).where("accepted").select(*columns)
