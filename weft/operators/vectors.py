"""Exact element-wise integer vector operations on array<bigint> columns.

An operation whose exact result has an element outside 64 bits gives a NULL
vector instead of a wrapped value or a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.formatting import vector_text
from weft.operators.matrix import fits_long


def _overflowed(pairs: Column) -> Column:
    """True if any (x, y, result) has both inputs set and no result."""
    return F.exists(pairs, lambda p: p["x"].isNotNull() & p["y"].isNotNull() & p["r"].isNull())


def vector_length(a: Column) -> Column:
    """Number of elements, NULL elements included; NULL for a NULL array."""
    return F.when(a.isNotNull(), F.size(a))


def vector_get(a: Column, k: Column) -> Column:
    """Element k (0-based); NULL when out of range or anything is NULL."""
    in_range = (k >= 0) & (k < F.size(a))
    return F.when(in_range, F.get(a, F.when(in_range, k).cast("int")))


def vector_equals(a: Column, b: Column) -> Column:
    """Same length and equal elements (two NULL elements are equal); NULL if a or b is NULL."""
    return F.when(a.isNotNull() & b.isNotNull(), a.eqNullSafe(b))


def vector_add(a: Column, b: Column) -> Column:
    """a[i] + b[i] for i below the shorter length; NULL on 64-bit overflow."""
    n = F.least(F.size(a), F.size(b))
    trip = F.slice(F.zip_with(a, b, lambda x, y: F.struct(x.alias("x"), y.alias("y"), F.try_add(x, y).alias("r"))),
                   1, n)
    return F.when(a.isNotNull() & b.isNotNull() & ~_overflowed(trip), F.transform(trip, lambda p: p["r"]))


def vector_scale(a: Column, k: Column) -> Column:
    """a[i] * k for every element; NULL on 64-bit overflow or a NULL input."""
    trip = F.transform(a, lambda x: F.struct(x.alias("x"), k.alias("y"), F.try_multiply(x, k).alias("r")))
    return F.when(a.isNotNull() & k.isNotNull() & ~_overflowed(trip), F.transform(trip, lambda p: p["r"]))


def _nulls(v: Column) -> Column:
    return F.size(F.filter(v, lambda x: x.isNull()))


# Below this bound (with a wide margin under 2^63) a product or sum of two
# magnitudes computed in doubles cannot overflow 64 bits.
_SAFE = 9.0e18


def _max_abs(v: Column) -> Column:
    return F.coalesce(F.array_max(F.transform(v, lambda x: F.abs(x.cast("double")))), F.lit(0.0))


def vector_outer(a: Column, b: Column) -> Column:
    """Outer product: row i is a[i] * b; NULL on 64-bit overflow.

    The product is built once with ``try_multiply``.  A cell is NULL when
    either factor is NULL or the exact product overflows, so an overflow
    shows as more NULL cells than the NULL factors explain; the cells are
    only counted when the largest magnitudes could overflow at all.
    """
    rows = F.transform(a, lambda x: F.transform(b, lambda y: F.try_multiply(x, y)))
    null_cells = F.aggregate(rows, F.lit(0), lambda acc, row: acc + _nulls(row))
    na, nb = _nulls(a), _nulls(b)
    explained = na * F.size(b) + F.size(a) * nb - na * nb
    exact = F.when(_max_abs(a) * _max_abs(b) < F.lit(_SAFE), F.lit(True)).otherwise(null_cells == explained)
    return F.when(a.isNotNull() & b.isNotNull() & exact, rows)


def vector_format(a: Column) -> Column:
    """'( x  y  z )' text of a vector."""
    return vector_text(a)


def vector_sum_by_key(df: DataFrame, key: str, v: str) -> DataFrame:
    """Element-wise sum of the vectors of each key, cut to the group's shortest
    vector.  A position holding any NULL element sums to NULL; a sum outside
    64 bits makes the whole total NULL.

    Position i is summed only when every vector of the group has it, which
    is the case exactly when i's count equals the group size, so the cut
    needs no join against raw rows.  Both aggregations combine partial
    results in each task, so a key holding a large share of rows is fine.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(v).isNotNull())
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    cells = rows.select(key, F.posexplode(v).alias("_pos", "_x"))
    per_pos = cells.groupBy(key, "_pos").agg(
        F.count(F.lit(1)).alias("_c"),
        F.count_if(F.col("_x").isNull()).alias("_nulls"),
        F.sum(F.col("_x").cast("decimal(38,0)")).alias("_s"))
    full = per_pos.join(sizes, key).where(F.col("_c") == F.col("_rows"))
    elems = full.select(key, "_pos", F.when(F.col("_nulls") == 0, F.col("_s")).alias("_s"))
    packed = elems.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_s"))).alias("_e"),
        F.max((F.col("_s").isNotNull() & ~fits_long(F.col("_s"))).cast("int")).alias("_over"))
    total = F.when(F.coalesce(F.col("_over"), F.lit(0)) == 0,
                   F.coalesce(F.transform("_e", lambda e: e["_s"].cast("bigint")),
                              F.array().cast("array<bigint>")))
    return sizes.join(packed, key, "left").select(key, total.alias("total"))
