"""Reader for lines whose tokens go to column names given at run time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.text import drop_final_cr, space_tokens
from weft.sources.checked import rows_where, split_checked

CITY_COLUMNS = ("city", "ip1", "ip2")


def checked_delimited(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Every line with row_key, token count, the named cells and ``reason``."""
    toks = lines.select("file", "offset", "line", space_tokens(drop_final_cr(F.col("line"))).alias("_t"))
    reason = F.when(F.size("_t") > len(names), F.lit("too_many_tokens"))
    return toks.select("file", "offset", "line", F.md5(F.col("line")).alias("row_key"),
                       F.size("_t").alias("_n"), reason.alias("reason"),
                       *[F.get(F.col("_t"), i).alias(name) for i, name in enumerate(names)])


def read_delimited(lines: DataFrame, names: Sequence[str] = CITY_COLUMNS) -> DataFrame:
    """Token n of each line under the n-th name, keyed by the line's MD5.

    Tokens are runs of characters other than U+0020 after one final U+000D
    is dropped; missing tokens give NULL cells.  Blank lines give no row;
    lines with more tokens than names are rejected.  Repeated lines stay.
    """
    return rows_where(checked_delimited(lines, names), F.col("reason").isNull() & (F.col("_n") > 0),
                      ["file", "offset", "row_key", *names])


def split_delimited(lines: DataFrame, names: Sequence[str], path: str) -> DataFrame:
    """The rows of ``read_delimited``, with the lines split once and written to ``path``."""
    columns = ["file", "offset", "row_key", *names]
    return split_checked(checked_delimited(lines, names), [*columns, "_n"], path).where("_n > 0").select(*columns)
