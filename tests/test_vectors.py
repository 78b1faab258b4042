"""Vector operations against plain Python, overflow and NULL rules included."""

from tests import brute
from weft.plans import vectors

L = brute.LONG_MAX


def _fits(v):
    return brute.LONG_MIN <= v <= L


def _add(a, b):
    if a is None or b is None:
        return None
    out = [None if x is None or y is None else x + y for x, y in zip(a, b)]
    return None if any(v is not None and not _fits(v) for v in out) else out


def _scale(a, k):
    if a is None or k is None:
        return None
    out = [None if x is None else x * k for x in a]
    return None if any(v is not None and not _fits(v) for v in out) else out


def _outer(a, b):
    if a is None or b is None:
        return None
    out = [[None if x is None or y is None else x * y for y in b] for x in a]
    return None if any(v is not None and not _fits(v) for row in out for v in row) else out


def test_row_wise_ops(spark, tables):
    rows = {r["pair_id"]: r for r in brute.rows(tables, "vector_pairs")}

    def got(fn, col):
        return {r.pair_id: r[col] for r in fn(spark, tables).collect()}

    assert got(vectors.vector_length, "length") == {p: None if r["a"] is None else len(r["a"]) for p, r in rows.items()}
    exp_get = {}
    for p, r in rows.items():
        a, k = r["a"], r["k"]
        exp_get[p] = a[k] if a is not None and k is not None and 0 <= k < len(a) else None
    assert got(vectors.vector_get, "element") == exp_get
    assert got(vectors.vector_equals, "equal") == {
        p: None if r["a"] is None or r["b"] is None else r["a"] == r["b"] for p, r in rows.items()}
    assert {p: None if v is None else list(v) for p, v in got(vectors.vector_add, "sum").items()} == \
        {p: _add(r["a"], r["b"]) for p, r in rows.items()}
    assert {p: None if v is None else list(v) for p, v in got(vectors.vector_scale, "scaled").items()} == \
        {p: _scale(r["a"], r["k"]) for p, r in rows.items()}
    assert {p: None if v is None else [list(x) for x in v] for p, v in got(vectors.vector_outer, "product").items()} == \
        {p: _outer(r["a"], r["b"]) for p, r in rows.items()}
    assert got(vectors.vector_format, "line") == {p: brute.vector_text(r["a"]) for p, r in rows.items()}


def test_sum_by_key(spark, tables):
    groups = {}
    for r in brute.rows(tables, "vector_pairs"):
        if r["k"] is not None and r["a"] is not None:
            groups.setdefault(r["k"], []).append(r["a"])
    expected = {}
    for k, vs in groups.items():
        n = min(len(v) for v in vs)
        total = []
        for i in range(n):
            col = [v[i] for v in vs]
            total.append(None if any(x is None for x in col) else sum(col))
        expected[k] = None if any(t is not None and not _fits(t) for t in total) else total
    got = {r.k: None if r.total is None else list(r.total) for r in vectors.vector_sum_by_key(spark, tables).collect()}
    assert got == expected


def test_examples(spark):
    from pyspark.sql import functions as F
    from weft.operators import vectors as ops
    df = spark.createDataFrame([([1, 4, 1], [2, -1, 4], [2, -1, 4, 6, 10, -3])], "a array<bigint>, b array<bigint>, c array<bigint>")
    r = df.select(ops.vector_add(F.col("a"), F.col("b")).alias("ab"),
                  ops.vector_outer(F.col("b"), F.col("a")).alias("o"),
                  ops.vector_add(F.col("a"), F.col("c")).alias("ac"),
                  ops.vector_equals(ops.vector_scale(F.col("c"), F.lit(10)),
                                    ops.vector_add(F.col("c"), ops.vector_scale(F.col("c"), F.lit(9)))).alias("law"),
                  ops.vector_format(F.col("a")).alias("text")).first()
    assert list(r.ab) == [3, 3, 5] and list(r.ac) == [3, 3, 5] and r.law
    assert [list(x) for x in r.o] == [[2, 8, 2], [-1, -4, -1], [4, 16, 4]]
    assert r.text == "( 1  4  1 )"
