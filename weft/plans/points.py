"""Point table jobs: parsing, classification and the pi estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import points as ops
from weft.session import run_dir
from weft.sources import points as reader
from weft.sources.checked import split_checked
from weft.sources.sinks import read_sequence_file, write_sequence_file as write_pairs
from weft.sources.sinks import write_table
from weft.sources.tables import read_table, spread
from weft.sources.textfiles import read_text_lines

PI_ESTIMATE_SQL = r"""
WITH f AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ' ') AS p FROM point_lines
), v AS (
  SELECT TRY_CAST(p[1] AS DOUBLE) AS x, TRY_CAST(p[2] AS DOUBLE) AS y FROM f
  WHERE len(p) >= 2
    AND regexp_full_match(p[1], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND regexp_full_match(p[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
)
SELECT count(*) FILTER (WHERE x * x + y * y < 1) AS inside, count(*) AS total,
       CASE WHEN count(*) > 0 THEN 4.0::DOUBLE * count(*) FILTER (WHERE x * x + y * y < 1) / count(*) END AS estimate
FROM v WHERE isfinite(x) AND isfinite(y)
"""


def point_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "point_lines").select("seq", "arrived", "line"))


def valid_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reader.read_points(point_rows(spark, tables_dir))


def read_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid points; rejected rows (with seq, line and reason) are kept under ``lines``."""
    return split_checked(reader.checked_points(point_rows(spark, tables_dir)), reader.POINT_COLUMNS,
                         f"{out_dir or run_dir(spark, 'read_points')}/lines")


def classify_points(spark: SparkSession, tables_dir: str, radius: float = 1.0,
                    inclusive: bool = False) -> DataFrame:
    return ops.classify_points(valid_points(spark, tables_dir), radius, inclusive)


def in_circle_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.in_circle_ratio(valid_points(spark, tables_dir))


def in_circle_ratio_inclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.in_circle_ratio(valid_points(spark, tables_dir), inclusive=True)


def pi_estimate_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pi from the whole point table; writes ``lines`` (points and rejected rows) and the one-row ``result``."""
    out = out_dir or run_dir(spark, "pi_estimate_job")
    return write_table(ops.in_circle_ratio(read_points(spark, tables_dir, out)), f"{out}/result")


def write_sequence_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The (seq, line) pairs exported as a SequenceFile and read back."""
    out = out_dir or run_dir(spark, "write_sequence_file")
    write_pairs(point_rows(spark, tables_dir), "seq", "line", f"{out}/pairs")
    return read_sequence_file(spark, f"{out}/pairs")


def pi_accuracy_report(spark: SparkSession, text_dir: str, out_dir: str | None = None, sep: str = ";") -> DataFrame:
    """How the pi estimate settles from source to source, from a folder of point text files.

    The folder that a file lies in names its source; a leading ``name=`` is
    not part of it.  Lines are parsed once into ``lines``, where
    ``accepted=false`` holds the rejected ones with their reason.
    """
    out = out_dir or run_dir(spark, "pi_accuracy_report")
    lines = read_text_lines(spark, text_dir).withColumn("source", F.regexp_extract("file", "([^/=]+)/[^/]+$", 1))
    split_checked(reader.checked_points(lines, sep), ["source", "x", "y"], f"{out}/lines")
    return write_table(ops.running_accuracy(spark.read.parquet(f"{out}/lines")), f"{out}/result")
