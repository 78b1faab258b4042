"""Exact integer matrix algebra on distributed matrices.

A matrix is a set of rows ``(key..., i, row array<bigint>)``.  Products and
transposes work on blocks of rows and columns: a task turns or multiplies
whole blocks, shuffles carry blocks instead of cells, and no matrix is
gathered by one task unless it is a single output row.  Arithmetic is exact:
any cell outside 64 bits is reported instead of wrapping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.formatting import vector_text
from weft.session import shared_dir

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
_WIDE = "decimal(38,0)"
# Rows and columns of a block.
BLOCK = 64


def fits_long(v: Column) -> Column:
    """True when an exact decimal value lies within 64-bit range."""
    return (v >= F.lit(LONG_MIN).cast(_WIDE)) & (v <= F.lit(LONG_MAX).cast(_WIDE))


def family_of(file: Column, suffix: str) -> Column:
    """The path before ``suffix`` (such as '_a.txt'), or NULL for other files."""
    return F.when(file.endswith(suffix), file.substr(F.lit(1), F.length(file) - len(suffix)))


def column_blocks(rows: DataFrame, keys: Sequence[str], height: int, width: int | None = None) -> DataFrame:
    """The columns of blocks of rows: keys, ``ib``, ``jb``, ``ids`` and ``columns``.

    A block holds the rows whose ``i div height`` is ``ib``, in order, and the
    ``width`` columns (default: all) from ``jb * width`` on.  ``i`` need not
    be dense: anything that orders the rows will do, such as byte offsets.
    """
    cut = rows.where(F.size("row") > 0).select(*keys, "i", "row", F.lit(0).alias("jb"))
    if width:
        cut = cut.withColumn("jb", F.explode(F.sequence(F.lit(0), F.expr(f"int((size(row) - 1) div {width})")))).withColumn(
            "row", F.slice("row", F.col("jb") * width + 1, width))
    blocks = cut.groupBy(*keys, F.expr(f"i div {height}").alias("ib"), "jb").agg(
        F.array_sort(F.collect_list(F.struct("i", "row"))).alias("_rows"))
    columns = F.transform(F.sequence(F.lit(0), F.size(F.get("_rows", F.lit(0))["row"]) - 1),
                          lambda j: F.transform("_rows", lambda r: F.get(r["row"], j)))
    return blocks.select(*keys, "ib", "jb", F.col("_rows.i").alias("ids"), columns.alias("columns"))


def matrix_shape(files: DataFrame) -> DataFrame:
    """Files without an empty line or bad field: n_rows, n_cols and ragged."""
    return (files.where(F.col("reason").isNull() | (F.col("reason") == "ragged"))
            .select("file", "n_rows", "n_cols", "ragged"))


def matrix_get(rows: DataFrame, files: DataFrame, i: int = 3, j: int = 1) -> DataFrame:
    """Cell (i, j) of every accepted matrix, NULL when out of range."""
    accepted = files.where(F.col("reason").isNull()).select("file")
    cell = rows.where(F.col("i") == i).select("file", F.get("row", j).alias("v"))
    return accepted.join(cell, "file", "left")


def first_row(rows: DataFrame) -> DataFrame:
    """The row of the smallest ``i`` of every matrix."""
    return rows.groupBy("file").agg(F.min_by("row", "i").alias("row"))


def matrix_format(rows: DataFrame) -> DataFrame:
    """Each row as '(' + ' v ' per cell + ')', such as '( 1  1  -1 )'."""
    return rows.select("file", "i", vector_text(F.col("row")).alias("line"))


def matrix_transpose(rows: DataFrame, keys: Sequence[str] = ("file",), height: int = BLOCK) -> DataFrame:
    """Column j of each matrix as row j, cells in original row order.

    Blocks of rows are turned inside a task; what is then shuffled is one
    piece of a column for every block, of at most ``height`` steps of ``i``.
    """
    pieces = column_blocks(rows, keys, height).select(*keys, "ib", F.posexplode("columns").alias("j", "piece"))
    whole = pieces.groupBy(*keys, F.col("j").cast("bigint").alias("j")).agg(
        F.array_sort(F.collect_list(F.struct("ib", "piece"))).alias("_pieces"))
    return whole.select(*keys, "j", F.flatten("_pieces.piece").alias("row"))


def families(files: DataFrame, left: str, right: str) -> DataFrame:
    """Per family (path before ``left``): acceptance and shape of both files.

    Columns: family, l_ok, l_rows, l_cols, r_ok, r_rows, r_cols.  A missing
    right file counts as not accepted.
    """
    def side(suffix: str, p: str) -> DataFrame:
        return files.where(F.col("file").endswith(suffix)).select(
            family_of(F.col("file"), suffix).alias("family"),
            F.col("reason").isNull().alias(f"{p}_ok"),
            F.col("n_rows").alias(f"{p}_rows"), F.col("n_cols").alias(f"{p}_cols"))
    fam = side(left, "l").join(side(right, "r"), "family", "left")
    return fam.withColumn("r_ok", F.coalesce("r_ok", F.lit(False)))


def family_rows(rows: DataFrame, suffix: str) -> DataFrame:
    """Rows of the files ending in ``suffix``, keyed by family."""
    return rows.where(F.col("file").endswith(suffix)).select(
        family_of(F.col("file"), suffix).alias("family"), "i", "row")


def matrix_equals(rows: DataFrame, files: DataFrame, left: str = "_a.txt", right: str = "_c.txt") -> DataFrame:
    """Per family: true when both matrices are accepted and equal, false when
    both are accepted but differ, NULL when either is rejected or missing."""
    fam = families(files, left, right)
    both = fam.where("l_ok AND r_ok").select("family")
    a = family_rows(rows, left).join(both, "family", "left_semi").withColumnRenamed("row", "a")
    c = family_rows(rows, right).join(both, "family", "left_semi").withColumnRenamed("row", "c")
    diff = (a.join(c, ["family", "i"], "full")
            .groupBy("family").agg(F.count_if(~F.col("a").eqNullSafe(F.col("c"))).alias("_diff")))
    out = fam.join(diff, "family", "left")
    same = (F.col("l_rows") == F.col("r_rows")) & (F.coalesce(F.col("_diff"), F.lit(0)) == 0)
    return out.select("family", F.when(F.col("l_ok") & F.col("r_ok"), same).alias("equal"))


def _shape_reason(fam: DataFrame, shapes_ok: Column) -> Column:
    return (F.when(~F.col("l_ok"), F.lit("left_rejected"))
            .when(F.col("r_rows").isNull(), F.lit("right_missing"))
            .when(~F.col("r_ok"), F.lit("right_rejected"))
            .when(~shapes_ok, F.lit("shape_mismatch")))


def matrix_add(rows: DataFrame, files: DataFrame, left: str = "_a.txt",
               right: str = "_c.txt") -> tuple[DataFrame, DataFrame]:
    """Cell-by-cell sum of each family's two matrices.

    Returns ``(sums, rejected)``: sums has family, i, row; rejected lists
    family and reason for families with a rejected or missing file, a shape
    mismatch, or a sum outside 64 bits.
    """
    fam = families(files, left, right)
    shapes_ok = (F.col("l_rows") == F.col("r_rows")) & (F.col("l_cols") == F.col("r_cols"))
    checked = fam.withColumn("reason", _shape_reason(fam, shapes_ok))
    good = checked.where(F.col("reason").isNull()).select("family")
    a = family_rows(rows, left).join(good, "family", "left_semi").withColumnRenamed("row", "a")
    c = family_rows(rows, right).join(good, "family", "left_semi").withColumnRenamed("row", "c")
    summed = a.join(c, ["family", "i"]).select(
        "family", "i",
        F.zip_with("a", "c", lambda x, y: F.try_add(x, y)).alias("row"),
        F.exists(F.zip_with("a", "c", lambda x, y: F.try_add(x, y).isNull()), lambda o: o).alias("_over"))
    over = summed.groupBy("family").agg(F.max(F.col("_over").cast("int")).alias("_over"))
    overflow = over.where(F.col("_over") == 1).select("family", F.lit("overflow").alias("reason"))
    sums = summed.join(overflow, "family", "left_anti").select("family", "i", "row")
    rejected = checked.where(F.col("reason").isNotNull()).select("family", "reason").unionByName(overflow)
    return sums, rejected


def _dot(row: Column, column: Column, small: Column) -> Column:
    """Exact sum of products, as one ``value`` if it is known to be ``small``, else in halves ``hi`` and ``lo``.

    The upper and lower 32 bits of the products are summed on their own, which
    cannot overflow for fewer than 2^31 of them.  ``hi`` is NULL if a product
    is outside 64 bits.
    """
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    terms = F.zip_with(row, column, F.try_multiply)
    return F.when(small, F.struct(
        F.aggregate(F.zip_with(row, column, lambda x, y: x * y), zero, lambda s, x: s + x).alias("value"),
        none.alias("hi"), none.alias("lo"))).otherwise(F.struct(
            none.alias("value"), F.aggregate(terms, zero, lambda s, x: s + F.shiftright(x, 32)).alias("hi"),
            F.aggregate(terms, zero, lambda s, x: s + x.bitwiseAND(0xFFFFFFFF)).alias("lo")))


def matrix_multiply(rows: DataFrame, files: DataFrame, left: str = "_a.txt",
                    right: str = "_b.txt") -> tuple[DataFrame, DataFrame]:
    """Exact product of each family's left and right matrix.

    Cell (i, j) is the sum over t of left[i][t] * right[t][j].  Blocks of the
    left matrix meet the blocks of the right one that share their range of t;
    a task sums each cell inside a pair of blocks, so what is shuffled for a
    cell is one partial sum for every ``BLOCK`` terms.  Returns ``(products,
    rejected)``; a family whose files are rejected or missing, whose shapes
    do not chain, or with any exact term or cell outside 64 bits gives no
    rows and is listed with the reason.
    """
    fam = families(files, left, right)
    checked = fam.withColumn("reason", _shape_reason(fam, F.col("l_cols") == F.col("r_rows")))
    good = checked.where(F.col("reason").isNull()).select("family")
    b = column_blocks(family_rows(rows, right).join(good, "family", "left_semi"), ["family"], BLOCK, BLOCK).select(
        "family", F.col("ib").alias("tb"), "jb", F.col("columns").alias("b"))
    a = family_rows(rows, left).join(good, "family", "left_semi").select(
        "family", "i", "row", F.explode(F.sequence(F.lit(0), F.expr(f"(size(row) - 1) div {BLOCK}"))).alias("tb"))
    a = a.groupBy("family", F.expr(f"i div {BLOCK}").alias("ib"), "tb").agg(F.collect_list(F.struct(
        "i", F.slice("row", F.col("tb").cast("int") * BLOCK + 1, BLOCK).alias("row"))).alias("a"))
    # A pair of blocks is few bytes but much work, so the pairs are dealt over
    # a fixed number of partitions, which adaptive execution does not merge.
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = a.join(b, ["family", "tb"]).repartition(spread, "family", "ib", "jb", "tb")
    # If no sum of a block's terms can leave 64 bits, plain sums are exact.
    largest = [F.array_max(F.transform(m, lambda r: F.array_max(F.transform(cells(r), lambda v: F.abs(v.cast("double"))))))
               for m, cells in (("a", lambda r: r["row"]), ("b", lambda r: r))]
    small = met.withColumn("_small", largest[0] * largest[1] < 2.0 ** 62 / BLOCK)
    sums = small.select("family", "jb", "_small", "b", F.inline("a")).select(
        "family", "i", "jb", "_small", F.posexplode(F.transform("b", lambda column: _dot(F.col("row"), column, F.col("_small")))))
    halves = sums.select("family", "i", (F.col("jb") * BLOCK + F.col("pos")).cast("bigint").alias("j"),
                         F.when(F.col("_small"), F.shiftright("col.value", 32)).otherwise(F.col("col.hi")).alias("hi"),
                         F.when(F.col("_small"), F.col("col.value").bitwiseAND(0xFFFFFFFF)).otherwise(F.col("col.lo")).alias("lo"))
    cells = halves.groupBy("family", "i", "j").agg(F.sum("hi").alias("_hi"), F.sum("lo").alias("_lo"),
                                                   F.max(F.col("hi").isNull()).alias("_bad_term"))
    exact = F.col("_hi").cast(_WIDE) * F.lit(2 ** 32).cast(_WIDE) + F.col("_lo").cast(_WIDE)
    cells = cells.select("family", "i", "j", F.when(~F.col("_bad_term"), exact).alias("cell"), "_bad_term")
    # The family-wide overflow rule reads the cell sums twice (to list the
    # overflowing families and to keep the others); they are materialised
    # once so the term join is not computed again.  They are output-sized.
    shared_dir(rows.sparkSession)
    cells = cells.withColumn("_over", F.col("_bad_term") | ~fits_long(F.col("cell"))).checkpoint(eager=True)
    over = (cells.groupBy("family").agg(F.max(F.col("_over").cast("int")).alias("_o"))
            .where(F.col("_o") == 1).select("family", F.lit("overflow").alias("reason")))
    kept = cells.join(over, "family", "left_anti").select("family", "i", "j", F.col("cell").cast("bigint").alias("v"))
    products = kept.groupBy("family", "i").agg(F.array_sort(F.collect_list(F.struct("j", "v"))).alias("_cells")).select(
        "family", "i", F.col("_cells.v").alias("row"))
    rejected = checked.where(F.col("reason").isNotNull()).select("family", "reason").unionByName(over)
    return products, rejected


def zip_rows(rows: DataFrame, files: DataFrame, left: str = "_a.txt", right: str = "_c.txt") -> DataFrame:
    """Rows of both matrices paired by row number; NULL on the side lacking it."""
    fam = families(files, left, right)
    both = fam.where("l_ok AND r_ok").select("family")
    a = family_rows(rows, left).join(both, "family", "left_semi").withColumnRenamed("row", "left_row")
    c = family_rows(rows, right).join(both, "family", "left_semi").withColumnRenamed("row", "right_row")
    return a.join(c, ["family", "i"], "full").select("family", "i", "left_row", "right_row")
