"""Price table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import catalog as ops
from weft.session import run_dir
from weft.sources import keyed as store
from weft.sources.sinks import write_table
from weft.sources.tables import read_table

CATALOG_DELETE_SQL = r"""
SELECT product, price FROM price_list
WHERE product NOT IN (SELECT product FROM price_changes WHERE action = 'delete')
"""


def price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_list").select("product", "price")


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_changes")


def catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.catalog_upsert(price_list(spark, tables_dir), price_changes(spark, tables_dir))


def catalog_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    deletes = price_changes(spark, tables_dir).where(F.col("action") == "delete")
    return ops.catalog_delete(price_list(spark, tables_dir), deletes)


def catalog_discount(spark: SparkSession, tables_dir: str, percent: int = 10, times: int = 1) -> DataFrame:
    return ops.catalog_discount(price_list(spark, tables_dir), percent, times)


def catalog_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.catalog_format(price_list(spark, tables_dir))


def apply_price_changes(spark: SparkSession, tables_dir: str, table: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Apply every valid change in time order and write the new price table
    as a new version of ``table``; rejected changes go to ``rejects``."""
    out = out_dir or run_dir(spark, "apply_price_changes")
    table = table or f"{out}/prices"
    changes = price_changes(spark, tables_dir)
    write_table(ops.rejected_changes(changes), f"{out}/rejects")
    current = store.latest_version(spark, table)
    catalog = spark.read.parquet(current) if current else price_list(spark, tables_dir)
    updated = ops.apply_changes(catalog, ops.valid_changes(changes))
    return spark.read.parquet(store.write_version(updated, table))


def price_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every product's price for each period; rejected changes go to ``rejects``."""
    out = out_dir or run_dir(spark, "price_history_job")
    changes = price_changes(spark, tables_dir)
    write_table(ops.rejected_changes(changes), f"{out}/rejects")
    return ops.price_history(price_list(spark, tables_dir), ops.valid_changes(changes))
