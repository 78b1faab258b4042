"""Jobs over the table of vector pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import vectors as ops
from weft.sources.tables import read_table, spread


def pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "vector_pairs"))


def vector_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs(spark, tables_dir).select("pair_id", ops.vector_length(F.col("a")).alias("length"))


def vector_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs(spark, tables_dir).select("pair_id", ops.vector_get(F.col("a"), F.col("k")).alias("element"))


def vector_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs(spark, tables_dir).select("pair_id", ops.vector_equals(F.col("a"), F.col("b")).alias("equal"))


def vector_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs(spark, tables_dir).select("pair_id", ops.vector_add(F.col("a"), F.col("b")).alias("sum"))


def vector_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs(spark, tables_dir).select("pair_id", ops.vector_scale(F.col("a"), F.col("k")).alias("scaled"))


def vector_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs(spark, tables_dir).select("pair_id", ops.vector_outer(F.col("a"), F.col("b")).alias("product"))


def vector_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs(spark, tables_dir).select("pair_id", ops.vector_format(F.col("a")).alias("line"))


def vector_sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.vector_sum_by_key(pairs(spark, tables_dir), "k", "a")
