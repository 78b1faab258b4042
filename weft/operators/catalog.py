"""Maintenance of a (product, price) table from timed changes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.formatting import price_line
from weft.operators.ordering import with_neighbour


def valid_changes(changes: DataFrame) -> DataFrame:
    """Deletes, and sets with a price."""
    return changes.where((F.col("action") == "delete")
                         | ((F.col("action") == "set") & F.col("price").isNotNull()))


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Changes that are neither a delete nor a set with a price."""
    valid = F.coalesce((F.col("action") == "delete")
                       | ((F.col("action") == "set") & F.col("price").isNotNull()), F.lit(False))
    return changes.where(~valid)


def last_change(changes: DataFrame) -> DataFrame:
    """The last change per product, ordered by changed_at then change_id.

    Repeated rows are one change; the result is independent of row order.
    """
    latest = F.max(F.struct("changed_at", "change_id", "action", "price"))
    return changes.groupBy("product").agg(latest.alias("_c")).select(
        "product", F.col("_c.action").alias("action"), F.col("_c.price").alias("new_price"))


def apply_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Products present after applying the changes in time order.

    A product's last change decides: a set gives its price (adding the
    product if absent), a delete removes it; products without a change keep
    their listed price.
    """
    last = last_change(changes)
    merged = catalog.join(last, "product", "full")
    return (merged.where(F.coalesce(F.col("action"), F.lit("keep")) != "delete")
            .select("product", F.when(F.col("action") == "set", F.col("new_price"))
                    .otherwise(F.col("price")).cast(catalog.schema["price"].dataType).alias("price")))


def catalog_upsert(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Add products or replace prices with the set changes (deletes ignored)."""
    sets = changes.where((F.col("action") == "set") & F.col("price").isNotNull())
    return apply_changes(catalog, sets)


def catalog_delete(catalog: DataFrame, names: DataFrame) -> DataFrame:
    """Products whose name equals none of ``names.product`` byte for byte."""
    return catalog.join(names.select("product").distinct(), "product", "left_anti")


def catalog_discount(catalog: DataFrame, percent: int = 10, times: int = 1) -> DataFrame:
    """Every price times ((100 - percent) / 100) ** times, exactly, as decimal(38,10)."""
    if not 0 <= percent <= 100 or not 1 <= times <= 3:
        raise ValueError("percent must be 0-100 and times 1-3")
    factor = F.lit(Decimal(100 - percent).scaleb(-2))
    price = F.col("price")
    for _ in range(times):
        price = price * factor
    return catalog.select("product", price.cast("decimal(38,10)").alias("price"))


def catalog_format(catalog: DataFrame) -> DataFrame:
    """product and 'product : price euros' with four fraction digits."""
    return catalog.select("product", price_line(F.col("product"), F.col("price")).alias("line"))


def price_history(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Price of every product for each period: product, valid_from, valid_to (exclusive), price.

    Listed prices hold from the beginning (valid_from NULL) and the last
    ones without end (valid_to NULL).  Of several changes of a product at one
    moment the one with the largest change_id counts; a delete starts no period.
    """
    last = F.max(F.struct("change_id", "action", "price")).alias("_c")
    effective = changes.groupBy("product", "changed_at").agg(last).select("product", "changed_at", "_c.action", "_c.price")
    kind = catalog.schema["price"].dataType
    changed = with_neighbour(effective, "product", "changed_at", "valid_to", following=True).where("action = 'set'").select(
        "product", F.col("changed_at").alias("valid_from"), "valid_to", F.col("price").cast(kind).alias("price"))
    first = effective.groupBy("product").agg(F.min("changed_at").alias("valid_to"))
    listed = catalog.join(first, "product", "left").select(
        "product", F.lit(None).cast(changes.schema["changed_at"].dataType).alias("valid_from"), "valid_to", "price")
    return listed.unionByName(changed)
