"""Integer matrix files: one matrix per file, one row per line.

Row i is the file's i-th line in offset order.  After trailing U+0020
spaces are dropped a line is split on single spaces; every field must be
an optional '-' followed by digits within 64 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.text import drop_trailing_spaces, single_space_fields
from weft.operators.ordering import with_row_index


# A well-formed matrix line: integers separated by single spaces.  The repeated part
# gives nothing back, so a line of any length needs no backtracking stack.
ROW_SHAPE = r"^-?[0-9]+(?: -?[0-9]+)*+\z"


def parse_matrix_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed cells: file, offset, row, n_fields, empty, bad.

    The line's shape is checked with one regular expression; each field is
    then cast, and a field outside 64 bits casts to NULL and marks the line
    bad.
    """
    body = lines.select("file", "offset", drop_trailing_spaces(F.col("line")).alias("_b"))
    b = F.col("_b")
    parsed = body.select("file", "offset", "_b", F.coalesce(b.rlike(ROW_SHAPE), F.lit(False)).alias("_shaped"),
                         F.transform(single_space_fields(b), lambda x: x.try_cast("bigint")).alias("row"))
    return parsed.select("file", "offset", "row", F.size("row").alias("n_fields"),
                         (F.col("_b") == "").alias("empty"),
                         (~F.col("_shaped") | F.exists("row", lambda v: v.isNull())).alias("bad"))


def matrix_files(parsed: DataFrame) -> DataFrame:
    """One row per file: n_rows, n_cols (fields of row 0), ragged, and reason.

    reason is NULL for an accepted file, else 'empty_line', 'bad_field' or
    'ragged', the first that applies.
    """
    summary = parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("n_fields", "offset").cast("bigint").alias("n_cols"),
        (F.min("n_fields") != F.max("n_fields")).alias("ragged"),
        F.max(F.col("empty").cast("int")).alias("_empty"),
        F.max(F.col("bad").cast("int")).alias("_bad"))
    reason = (F.when(F.col("_empty") == 1, F.lit("empty_line"))
              .when(F.col("_bad") == 1, F.lit("bad_field"))
              .when(F.col("ragged"), F.lit("ragged")))
    return summary.select("file", "n_rows", "n_cols", "ragged", reason.alias("reason"))


def accepted_rows(lines: DataFrame) -> DataFrame:
    """Rows of the accepted files: file, i and row, where i only orders the rows (their byte offset)."""
    parsed = parse_matrix_lines(lines)
    accepted = matrix_files(parsed).where(F.col("reason").isNull()).select("file")
    return parsed.join(accepted, "file", "left_semi").select("file", F.col("offset").alias("i"), "row")


def read_matrix(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Rows of the accepted files: file, i (0-based line number) and row."""
    parsed = parse_matrix_lines(lines)
    files = matrix_files(parsed) if files is None else files
    accepted = parsed.join(files.where(F.col("reason").isNull()).select("file"), "file", "left_semi")
    indexed = with_row_index(accepted.select("file", "offset", "row"), ["file", "offset"], "i",
                             partition_by=["file"])
    return indexed.select("file", "i", "row")


def matrix_rejects(lines: DataFrame) -> DataFrame:
    """Rejected files with the reason."""
    return matrix_files(parse_matrix_lines(lines)).where(F.col("reason").isNotNull()).select("file", "reason")
