"""Content keys and the connections / cities keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.keywords import plain_keywords, stored_keywords

CONNECTION_CELLS = ("date", "hour", "address", "keywords")


def content_key(lines: DataFrame) -> DataFrame:
    """file, offset and row_key, the lowercase hex MD5 of the stored line's UTF-8 bytes."""
    return lines.select("file", "offset", F.md5(F.col("line")).alias("row_key"))


def dedupe_by_content(lines: DataFrame) -> DataFrame:
    """One row per distinct line text: row_key, line and copies.

    The key is a function of the line, so grouping on both keeps the
    aggregation hash-based with partial counts in every task.
    """
    return (lines.groupBy(F.md5(F.col("line")).alias("row_key"), "line")
            .agg(F.count(F.lit(1)).alias("copies")))


def connection_rows(fields: DataFrame, names: Sequence[str] = CONNECTION_CELLS) -> DataFrame:
    """One row per distinct accepted line, keyed by the line's MD5.

    The cells hold the raw tokens of the line's last record under the given
    names; the keyword cell gains a trailing '+' when it holds none.
    Identical lines share a key and identical cells, so they collapse to
    one row under a plain ``distinct``.
    """
    last = fields.where(F.col("last_record"))
    cells = [F.col("date"), F.col("time"), F.col("ip"), stored_keywords(F.col("raw"))]
    rows = last.select(F.md5(F.col("line")).alias("row_key"),
                       *[c.alias(n) for c, n in zip(cells, names)])
    return rows.distinct()


def city_rows(delimited: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per distinct accepted city line: row_key and the named cells."""
    return delimited.select("row_key", *names).distinct()


def with_cell(table: DataFrame, cell: str = "address", present: bool = True) -> DataFrame:
    """Rows whose ``cell`` is not NULL (or, with ``present=False``, is NULL)."""
    cond = F.col(cell).isNotNull() if cell in table.columns else F.lit(False)
    return table.where(cond if present else ~cond)


def union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of several tables as one input: a ``source`` tag plus the union of
    their columns by name, NULL where a table lacks a column."""
    out = None
    for source, table in tables.items():
        tagged = table.select(F.lit(source).alias("source"), *table.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def format_log_line(connections: DataFrame) -> DataFrame:
    """row_key and the rebuilt 'date hour address keywords' line of every
    connection that has all four cells; one trailing '+' is removed."""
    full = connections.where(F.col("date").isNotNull() & F.col("hour").isNotNull()
                             & F.col("address").isNotNull() & F.col("keywords").isNotNull())
    return full.select("row_key", F.concat_ws(" ", "date", "hour", "address",
                                              plain_keywords(F.col("keywords"))).alias("line"))
