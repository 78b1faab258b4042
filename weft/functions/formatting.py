"""Text forms of results: report lines, vectors and prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_text(v: Column) -> Column:
    """'(' + ' x ' for every element + ')': [1, 4, -1] gives '( 1  4  -1 )'.

    An empty array gives '()', a NULL element prints 'null', and a NULL
    array gives NULL.
    """
    cells = F.transform(v, lambda x: F.concat(F.lit(" "), F.coalesce(x.cast("string"), F.lit("null")), F.lit(" ")))
    return F.when(v.isNotNull(), F.concat(F.lit("("), F.array_join(cells, ""), F.lit(")")))


def slot_value(hour: Column, slot_minute: Column, keyword: Column, n: Column) -> Column:
    """'entre H:00 et H:30 KW nbtot : N', or 'entre H:30 et H:59 ...' for slot 30."""
    span = F.when(slot_minute == 0, F.lit(":00 et ")).otherwise(F.lit(":30 et "))
    end = F.when(slot_minute == 0, F.lit(":30 ")).otherwise(F.lit(":59 "))
    return F.concat(F.lit("entre "), hour.cast("string"), span, hour.cast("string"), end,
                    F.coalesce(keyword, F.lit("null")), F.lit(" nbtot : "), n.cast("string"))


def slot_key(hour: Column, slot_minute: Column) -> Column:
    """'H,0' or 'H,30'."""
    return F.concat_ws(",", hour.cast("string"), slot_minute.cast("string"))


def month_slot_key(month: Column, hour: Column, slot_minute: Column) -> Column:
    """'M,H,0' or 'M,H,30'."""
    return F.concat_ws(",", month.cast("string"), hour.cast("string"), slot_minute.cast("string"))


def month_slot_value(month: Column, hour: Column, slot_minute: Column, keyword: Column, n: Column) -> Column:
    """'MOIS :M' directly followed by the slot value."""
    return F.concat(F.lit("MOIS :"), month.cast("string"), slot_value(hour, slot_minute, keyword, n))


def price_line(product: Column, price: Column) -> Column:
    """'product : price euros' with four fraction digits; NULL for a NULL price."""
    text = price.cast("decimal(38,4)").cast("string")
    return F.when(price.isNotNull(), F.concat(product, F.lit(" : "), text, F.lit(" euros")))
