"""Loading the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import path_exists, table_path
from weft.sources.textfiles import scan_text_files

LINE_COLUMNS = ("file", "offset", "line")


# Session setting: deal every raw table out to so many partitions before it is parsed.
SCAN_PARTITIONS = "spark.weft.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """``df`` as its scan deals it out, or over as many partitions as the session asks for.

    The setting ``spark.weft.scanPartitions`` is off by default.  It helps
    with tables stored as one row group, which a single task would parse,
    and holds for tables of any size.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of input tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw line table: ``file``, ``offset`` and ``line``.

    Where ``tables_dir`` holds a folder of text files called ``name`` instead
    of a Parquet table, its lines are read.
    """
    if path_exists(spark, f"{tables_dir}/{name}"):
        return scan_text_files(spark, f"{tables_dir}/{name}")
    return spread(read_table(spark, tables_dir, name).select(*LINE_COLUMNS))


def read_lines(lines: DataFrame) -> DataFrame:
    """One row per stored line: ``file``, ``offset`` and the text as ``value``.

    Blank and repeated lines stay rows; nothing is trimmed or split.
    """
    return lines.select("file", "offset", F.col("line").alias("value"))
