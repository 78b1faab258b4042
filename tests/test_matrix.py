"""Matrix algebra: golden matrices, laws, and the matrix files."""

from tests import brute
from weft.operators import matrix as ops
from weft.plans import matrices
from weft.sources.matrix import matrix_files, parse_matrix_lines, read_matrix

LEFT = [[1, 1, -1], [4, 0, 2], [1, 0, 0], [5, 7, -1]]
RIGHT = [[2, -1, 3, 5], [3, -2, 6, 2], [0, 1, -3, 7]]
PRODUCT = [[5, -4, 12, 0], [8, -2, 6, 34], [2, -1, 3, 5], [31, -20, 60, 32]]
LEFT_TWICE = [[2, 2, -2], [8, 0, 4], [2, 0, 0], [10, 14, -2]]
LEFT_TWICE_T = [[2, 8, 2, 10], [2, 0, 0, 14], [-2, 4, 0, -2]]


def _lines(spark, files):
    data = []
    for name, rows in files.items():
        offset = 0
        for row in rows:
            text = row if isinstance(row, str) else " ".join(str(v) for v in row)
            data.append((name, offset, text))
            offset += len(text) + 1
    return spark.createDataFrame(data, "file string, offset bigint, line string")


def _load(spark, files):
    lines = _lines(spark, files)
    info = matrix_files(parse_matrix_lines(lines))
    return read_matrix(lines, info), info


def _as_lists(df, key, i="i"):
    out = {}
    for r in df.collect():
        out.setdefault(r[key], {})[r[i]] = list(r["row"])
    return {k: [v[j] for j in sorted(v)] for k, v in out.items()}


def test_golden(spark):
    rows, info = _load(spark, {"f1_a.txt": LEFT, "f1_b.txt": RIGHT, "f1_c.txt": LEFT,
                               "f2_a.txt": LEFT, "f2_c.txt": PRODUCT, "f3_a.txt": LEFT_TWICE_T, "f3_c.txt": RIGHT})
    assert {r.file: r.v for r in ops.matrix_get(rows, info, 3, 1).collect()}["f1_a.txt"] == 7
    assert {r.file: r.v for r in ops.matrix_get(rows, info, 2, 3).collect()}["f3_a.txt"] == -2
    products, rejected = ops.matrix_multiply(rows, info)
    assert _as_lists(products, "family") == {"f1": PRODUCT}
    assert {r.family: r.reason for r in rejected.collect()} == {"f2": "right_missing", "f3": "right_missing"}
    sums, _ = ops.matrix_add(rows, info)
    assert _as_lists(sums, "family")["f1"] == LEFT_TWICE
    equal = {r.family: r.equal for r in ops.matrix_equals(rows, info).collect()}
    assert equal == {"f1": True, "f2": False, "f3": False}
    t = _as_lists(ops.matrix_transpose(rows), "file", "j")
    assert t["f1_a.txt"] == [list(c) for c in zip(*LEFT)]
    rows4, _ = _load(spark, {"m4": LEFT_TWICE})
    assert _as_lists(ops.matrix_transpose(rows4), "file", "j")["m4"] == LEFT_TWICE_T
    assert {r.file: list(r.row) for r in ops.first_row(rows).collect()}["f1_a.txt"] == [1, 1, -1]
    lines = {(r.file, r.i): r.line for r in ops.matrix_format(rows).collect()}
    assert lines[("f1_a.txt", 0)] == "( 1  1  -1 )"


def test_bad_files_and_overflow(spark):
    # Made-up bad files: ragged rows, a stray token, an empty line, and an overflowing product.
    big = [[4000000000, 4000000000], [1, 1]]
    rows, info = _load(spark, {"g1_a.txt": [[1, 2], [3]], "g2_a.txt": ["1 x"], "g3_a.txt": [[1], ""],
                               "g4_a.txt": big, "g4_b.txt": big, "g5_a.txt": [[1, 2]], "g5_b.txt": [[1], [2], [3]]})
    reasons = {r.file: r.reason for r in info.collect()}
    assert reasons["g1_a.txt"] == "ragged" and reasons["g2_a.txt"] == "bad_field"
    assert reasons["g3_a.txt"] == "empty_line"
    products, rejected = ops.matrix_multiply(rows, info)
    assert products.count() == 0
    got = {r.family: r.reason for r in rejected.collect()}
    assert got["g4"] == "overflow" and got["g5"] == "shape_mismatch" and got["g1"] == "left_rejected"


def test_sums_that_leave_64_bits_on_the_way(spark):
    big = 3037000499
    rows, info = _load(spark, {"h_a.txt": [[big, big, -big] + [0] * 70 + [1], [1] * 74], "h_b.txt": [[big]] * 73 + [[-5]]})
    products, _ = ops.matrix_multiply(rows, info)
    assert _as_lists(products, "family") == {"h": [[big * big - 5], [73 * big - 5]]}


def test_laws(spark):
    a = [[(i * 7 + j * 3) % 11 - 5 for j in range(6)] for i in range(9)]
    b = [[(i * 5 + j) % 7 - 3 for j in range(4)] for i in range(6)]
    rows, info = _load(spark, {"p_a.txt": a, "p_b.txt": b})
    t = ops.matrix_transpose(rows)
    back = ops.matrix_transpose(t.withColumnRenamed("j", "i"))
    assert _as_lists(back, "file", "j") == _as_lists(rows, "file")
    ab = _as_lists(ops.matrix_multiply(rows, info)[0], "family")["p"]
    assert ab == brute.matmul(a, b)
    bt = [list(c) for c in zip(*b)]
    at = [list(c) for c in zip(*a)]
    assert [list(c) for c in zip(*ab)] == brute.matmul(bt, at)


def test_matrix_jobs_match_rules(spark, tables, tmp_path):
    lines = brute.rows(tables, "matrix_lines")
    files = brute.matrix_files(lines)
    fams = {f[:-len("_a.txt")] for f in files if f.endswith("_a.txt")}
    expected = {}
    for fam in fams:
        a, b = files.get(fam + "_a.txt"), files.get(fam + "_b.txt")
        if a and b and a[0] is not None and b[0] is not None and a[3] == b[2]:
            p = brute.matmul(a[0], b[0])
            if p is not None:
                expected[fam] = p
    out = str(tmp_path / "mm")
    assert _as_lists(matrices.multiply_matrix_files(spark, tables, out_dir=out), "family") == expected
    eq = {}
    for fam in fams:
        a, c = files.get(fam + "_a.txt"), files.get(fam + "_c.txt")
        ok = a is not None and c is not None and a[0] is not None and c[0] is not None
        eq[fam] = (a[0] == c[0]) if ok else None
    assert {r.family: r.equal for r in matrices.matrix_equals(spark, tables).collect()} == eq
    zipped = {(r.family, r.i): (r.left_row, r.right_row) for r in matrices.zip_rows(spark, tables).collect()}
    exp_zip = {}
    for fam, v in eq.items():
        if v is not None:
            a, c = files[fam + "_a.txt"][0], files[fam + "_c.txt"][0]
            for i in range(max(len(a), len(c))):
                exp_zip[(fam, i)] = (a[i] if i < len(a) else None, c[i] if i < len(c) else None)
    assert zipped == exp_zip


def test_matrix_projections_match_rules(spark, tables):
    files = brute.matrix_files(brute.rows(tables, "matrix_lines"))
    good = {f: v[0] for f, v in files.items() if v[0] is not None}
    assert {r.file: list(r.row) for r in matrices.first_row(spark, tables).collect()} == {f: m[0] for f, m in good.items()}
    assert {r.file: r.v for r in matrices.matrix_get(spark, tables).collect()} == {
        f: (m[3][1] if len(m) > 3 and len(m[3]) > 1 else None) for f, m in good.items()}
    assert {(r.file, r.i): r.line for r in matrices.matrix_format(spark, tables).collect()} == {
        (f, i): brute.vector_text(row) for f, m in good.items() for i, row in enumerate(m)}
    assert _as_lists(matrices.matrix_transpose(spark, tables), "file", "j") == {
        f: [list(c) for c in zip(*m)] for f, m in good.items()}
    sums = {}
    for f, m in good.items():
        if f.endswith("_a.txt") and f[:-6] + "_c.txt" in good:
            c = good[f[:-6] + "_c.txt"]
            if len(m) == len(c) and len(m[0]) == len(c[0]):
                s = [[x + y for x, y in zip(r1, r2)] for r1, r2 in zip(m, c)]
                if all(brute.LONG_MIN <= v <= brute.LONG_MAX for row in s for v in row):
                    sums[f[:-6]] = s
    assert _as_lists(matrices.matrix_add(spark, tables), "family") == sums
