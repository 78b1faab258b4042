"""Tokens, word counts, letter counts and text reports."""

from collections import Counter

import duckdb

from tests import brute
from weft.plans import text


def test_tokenize_rules(spark):
    # Made-up line with the separators and characters that belong to tokens.
    line = "Ab,  c\td\x0be f\rg\x0ch  "
    df = spark.createDataFrame([("t.txt", 0, line), ("t.txt", 20, "")], "file string, offset bigint, line string")
    from weft.operators.text import tokenize
    got = [(r.pos, r.word) for r in tokenize(df).orderBy("pos").collect()]
    assert got == [(0, "Ab,"), (1, "c"), (2, "d\x0be f"), (3, "g"), (4, "h")]


def test_word_count_matches_rules(spark, tables):
    lines = brute.rows(tables, "prose_lines")
    expected = Counter(w for r in lines for w in brute.PROSE_SEP.split(r["line"]) if w)
    got = {r.word: r.n for r in text.word_count(spark, tables).collect()}
    assert got == dict(expected)


def test_word_count_matches_sql(spark, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW prose_lines AS SELECT * FROM '{tables}/prose_lines.parquet'")
    expected = dict(con.execute(text.WORD_COUNT_SQL).fetchall())
    assert {r.word: r.n for r in text.word_count(spark, tables).collect()} == expected
    assert text.letter_count(spark, tables).first().n == con.execute(text.LETTER_COUNT_SQL).fetchall()[0][0]


def test_letter_count(spark, tables):
    lines = brute.rows(tables, "prose_lines")
    assert text.letter_count(spark, tables).first().n == sum(len(r["line"]) - r["line"].count(" ") for r in lines)


def test_text_report_round_trip(spark, odd, tmp_path):
    got = text.write_text_report(spark, odd, out_dir=str(tmp_path / "r")).orderBy("pos").collect()
    counts = Counter(w for r in brute.rows(odd, "prose_lines") for w in brute.PROSE_SEP.split(r["line"]) if w)
    expected = [f"{w}\t{n}" for w, n in sorted(counts.items(), key=lambda kv: brute.utf8_key(kv[0]))]
    assert [r.line for r in got] == expected
    assert [r.pos for r in got] == list(range(len(expected)))


def test_scan_text_files_offsets(spark, tmp_path):
    from weft.sources.textfiles import scan_text_files
    folder = tmp_path / "texts"
    (folder / "sub").mkdir(parents=True)
    # Made-up files: a carriage return inside a line, a blank line, non-ASCII text.
    (folder / "a.txt").write_bytes("one\rtwo\n\nthré\n".encode("utf-8"))
    (folder / "sub" / "b.txt").write_bytes(b"x y\nlast")
    got = sorted(tuple(r) for r in scan_text_files(spark, str(folder)).collect())
    assert got == [("a.txt", 0, "one\rtwo"), ("a.txt", 8, ""), ("a.txt", 9, "thré"),
                   ("sub/b.txt", 0, "x y"), ("sub/b.txt", 4, "last")]


def test_lines_keep_their_text(spark, tables):
    expected = Counter((r["file"], r["offset"], r["line"]) for r in brute.rows(tables, "prose_lines"))
    assert Counter(map(tuple, text.read_lines(spark, tables).collect())) == expected


def test_word_report_is_sorted(spark, odd, tmp_path):
    counts = {r.word: r.n for r in text.word_count_report(spark, odd, out_dir=str(tmp_path)).collect()}
    parts = sorted((tmp_path / "report").glob("part-*"))
    lines = [line.split("\t") for part in parts for line in part.read_bytes().decode().split("\n") if line]
    assert {w: int(n) for w, n in lines} == counts and len(lines) == len(counts)
    assert [w.encode() for w, _ in lines] == sorted(w.encode() for w, _ in lines)
