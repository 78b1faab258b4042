"""Matrix file jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import matrix as ops
from weft.session import run_dir, shared_dir
from weft.sources import matrix as reader
from weft.sources.sinks import write_table
from weft.sources.tables import read_line_table

# Text of a matrix file that is turned at a time.
BLOCK_BYTES = 1 << 18


def _load(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(rows of accepted files, per-file summary)."""
    lines = read_line_table(spark, tables_dir, "matrix_lines")
    # One small row per file, read by several steps: materialised once so
    # the lines are not parsed again for each of them.
    shared_dir(spark)
    files = reader.matrix_files(reader.parse_matrix_lines(lines)).checkpoint(eager=True)
    return reader.read_matrix(lines, files), files


def read_matrix(spark: SparkSession, tables_dir: str, rejected: str | None = None) -> DataFrame:
    """Rows of the well-formed matrix files; rejected files and reasons go to ``rejected``."""
    rows, files = _load(spark, tables_dir)
    write_table(files.where(F.col("reason").isNotNull()).select("file", "reason"),
                rejected or f"{run_dir(spark, 'read_matrix')}/rejected")
    return rows


def matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_line_table(spark, tables_dir, "matrix_lines")
    return ops.matrix_shape(reader.matrix_files(reader.parse_matrix_lines(lines)))


def matrix_get(spark: SparkSession, tables_dir: str, i: int = 3, j: int = 1) -> DataFrame:
    rows, files = _load(spark, tables_dir)
    return ops.matrix_get(rows, files, i, j)


def first_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.first_row(reader.accepted_rows(read_line_table(spark, tables_dir, "matrix_lines")))


def matrix_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.matrix_format(_load(spark, tables_dir)[0])


def matrix_transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    # These rows are ordered by their byte offsets, so a block is that much text.
    return ops.matrix_transpose(reader.accepted_rows(read_line_table(spark, tables_dir, "matrix_lines")), height=BLOCK_BYTES)


def matrix_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, files = _load(spark, tables_dir)
    return ops.matrix_equals(rows, files)


def zip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, files = _load(spark, tables_dir)
    return ops.zip_rows(rows, files)


def matrix_add(spark: SparkSession, tables_dir: str, rejected: str | None = None) -> DataFrame:
    """a + c per family; rejected families and reasons go to ``rejected``."""
    rows, files = _load(spark, tables_dir)
    sums, bad = ops.matrix_add(rows, files)
    write_table(bad, rejected or f"{run_dir(spark, 'matrix_add')}/rejected")
    return sums


def matrix_multiply(spark: SparkSession, tables_dir: str, rejected: str | None = None) -> DataFrame:
    """a * b per family; rejected families and reasons go to ``rejected``."""
    rows, files = _load(spark, tables_dir)
    products, bad = ops.matrix_multiply(rows, files)
    write_table(bad, rejected or f"{run_dir(spark, 'matrix_multiply')}/rejected")
    return products


def multiply_matrix_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Multiply a by b of every family and write each product as a matrix file.

    Writes ``rejected`` (families and reasons), ``files_rejected`` (files
    that are not well-formed), ``result`` (Parquet rows) and ``products``:
    one folder per family holding one text file, rows in order, cells
    separated by single spaces.
    """
    out = out_dir or run_dir(spark, "multiply_matrix_files")
    rows, files = _load(spark, tables_dir)
    products, rejected = ops.matrix_multiply(rows, files)
    write_table(files.where(F.col("reason").isNotNull()).select("file", "reason"), f"{out}/files_rejected")
    write_table(rejected, f"{out}/rejected")
    result = write_table(products, f"{out}/result")
    text = result.select("family", "i", F.array_join(F.col("row").cast("array<string>"), " ").alias("value"))
    (text.repartition("family").sortWithinPartitions("family", "i").drop("i")
     .write.mode("overwrite").partitionBy("family").text(f"{out}/products"))
    return result
