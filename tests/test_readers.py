"""Readers against the plain-Python rules, on dirty inputs."""

from collections import Counter
from datetime import datetime

from tests import brute
from weft.plans import matrices, points, relational, searchlog, tables as city_tables


def _ts(t):
    return datetime(*t)


def test_search_log_records(spark, tables):
    lines = brute.rows(tables, "search_log")
    expected = sorted((f, o, r, _ts(ts), ip, kws) for f, o, r, ts, ip, kws in brute.search_records(lines))
    got = sorted(tuple(r) for r in searchlog.read_search_log(spark, tables).collect())
    got = [(f, o, r, ts, ip, list(k)) for f, o, r, ts, ip, k in got]
    assert got == expected


def test_search_log_rejects_cover_the_rest(spark, tables):
    lines = brute.rows(tables, "search_log")
    got = sorted(tuple(r) for r in searchlog.search_log_rejects(spark, tables).collect())
    assert got == brute.search_rejects(lines)


def test_listens(spark, tables):
    lines = brute.rows(tables, "listen_lines")
    expected = sorted((r["file"], r["offset"]) + brute.listen_line(r["line"])
                      for r in lines if brute.listen_line(r["line"]))
    got = sorted(tuple(r) for r in relational.read_listens(spark, tables).collect())
    assert got == expected


def test_points(spark, tables):
    rows = brute.rows(tables, "point_lines")
    expected = Counter((r["seq"], brute.point_line(r["line"])) for r in rows if brute.point_line(r["line"]))
    got = Counter((r.seq, (r.x, r.y)) for r in points.read_points(spark, tables).collect())
    assert got == expected


def test_delimited(spark, tables):
    lines = brute.rows(tables, "city_lines")
    expected = []
    for r in lines:
        reason, cells = brute.city_line(r["line"])
        if reason is None:
            expected.append((r["file"], r["offset"], brute.md5(r["line"])) + cells)
    got = sorted(tuple(r) for r in city_tables.read_delimited(spark, tables).collect())
    assert got == sorted(expected)


def test_matrix_files(spark, tables):
    lines = brute.rows(tables, "matrix_lines")
    files = brute.matrix_files(lines)
    expected = sorted((f, i, row) for f, v in files.items() if v[0] is not None for i, row in enumerate(v[0]))
    got = sorted((r.file, r.i, list(r.row)) for r in matrices.read_matrix(spark, tables).collect())
    assert got == expected
    shapes = sorted((f, v[2], v[3], v[4]) for f, v in files.items() if v[1] in (None, "ragged"))
    assert sorted(tuple(r) for r in matrices.matrix_shape(spark, tables).collect()) == shapes
