"""Prose jobs: tokens, word counts and letter counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.operators import text as ops
from weft.session import run_dir
from weft.sources import sinks
from weft.sources.tables import read_line_table
from weft.sources.tables import read_lines as lines_of

WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM prose_lines)
GROUP BY word
"""

LETTER_COUNT_SQL = r"""
SELECT coalesce(sum(length(replace(line, ' ', ''))), 0)::BIGINT AS n FROM prose_lines
"""


def prose_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, "prose_lines")


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_of(prose_lines(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tokenize(prose_lines(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count(prose_lines(spark, tables_dir))


def letter_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.letter_count(prose_lines(spark, tables_dir))


def word_count_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts written as word<TAB>n lines sorted by word; returns the counts."""
    out = out_dir or run_dir(spark, "word_count_report")
    counts = sinks.write_table(ops.word_count(prose_lines(spark, tables_dir)), f"{out}/result")
    sinks.write_text_report(counts, "word", "n", f"{out}/report")
    return counts


def write_text_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts written as a sorted text report and read back with positions."""
    out = out_dir or run_dir(spark, "write_text_report")
    counts = ops.word_count(prose_lines(spark, tables_dir))
    sinks.write_text_report(counts, "word", "n", f"{out}/report")
    return sinks.read_text_report(spark, f"{out}/report")
