"""Scanning a directory of UTF-8 text files into a raw line table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.ordering import running_total


def scan_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as ``(file, offset, line)`` rows.

    Lines are split on ``\\n`` only, so a carriage return inside a line is
    kept.  ``file`` is the path relative to ``path``.  ``offset`` is the byte
    position of the line start in its file: the running total of the byte
    lengths (plus the line feed) of the lines before it.  The total is taken
    across range partitions, so one large file is not left to a single task.
    """
    root = re.escape(path.rstrip("/").split(":", 1)[-1].lstrip("/"))
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
           .select(F.col("value").alias("line"),
                   F.regexp_replace(F.col("_metadata.file_path"), f"^.*?{root}/", "").alias("file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq")))
    sized = raw.withColumn("_bytes", F.octet_length("line") + F.lit(1))
    out = running_total(sized, ["file", "_block", "_seq"], "_bytes", "offset", partition_by=["file"])
    return out.select("file", "offset", "line")


def read_text_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Lines of the text files under ``path`` as ``(file, line)``, in one plain scan.

    Only ``\\n`` ends a line.  ``file`` is the full path.  With ``streaming``
    the folder is watched and files count as they land.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
