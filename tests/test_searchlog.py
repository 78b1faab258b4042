"""Keyword statistics and slot reports."""

import os
from collections import Counter

from tests import brute
from weft.operators import searchlog as ops
from weft.plans import searchlog
from weft.sources.searchlog import read_search_log

# Six made-up search log lines: two slots tie, one line repeats.
SAMPLE = [
    "3_7_2014 9_5_0 10.1.2.3 word1",
    "3_7_2014 9_29_59 10.1.9.9 word1+word2",
    "4_8_2014 9_30_0 10.2.0.1 word3+word2",
    "4_8_2014 9_59_59 10.3.0.1 word2+word3",
    "5_8_2015 23_0_0 99.9.9.9 word7",
    "3_7_2014 9_5_0 10.1.2.3 word1",
]


def _lines(spark, texts):
    return spark.createDataFrame([("log.txt", i * 100, t) for i, t in enumerate(texts)],
                                 "file string, offset bigint, line string")


def test_top_keyword_by_slot_sample(spark):
    recs = read_search_log(_lines(spark, SAMPLE))
    got = sorted(tuple(r) for r in ops.top_keyword_by_slot(recs).collect())
    assert got == [(9, 0, "word1", 3), (9, 30, "word2", 2), (23, 0, "word7", 1)]
    got2 = sorted(tuple(r) for r in ops.top_keyword_by_slot(recs, min_count=2).collect())
    assert got2[-1] == (23, 0, None, 0)


def test_month_second_grain_sample(spark):
    recs = read_search_log(_lines(spark, SAMPLE))
    got = [r for r in ops.top_keyword_by_month_second(recs, min_count=2).collect()]
    assert len(got) == 5
    winners = [(r.month, r.hour, r.minute, r.second, r.keyword, r.n) for r in got if r.keyword]
    assert winners == [(7, 9, 5, 0, "word1", 2)]


def test_odd_lines(spark):
    # Made-up dirty lines: blank, two records, three tokens, impossible date, empty keywords.
    texts = ["", "1_1_2010 1_1_1 1.2.3.4 a 2_1_2010 1_1_1 1.2.3.4 b", "1_1_2010 1_1_1 1.2.3.4",
             "31_2_2014 1_1_1 1.2.3.4 a", "1_1_2010 1_1_1 1.2.3.4 +a++b+", "1_1_2010 24_0_0 1.2.3.4 a\r"]
    recs = sorted((r.offset, r.record, list(r.keywords)) for r in read_search_log(_lines(spark, texts)).collect())
    assert recs == [(100, 0, ["a"]), (100, 1, ["b"]), (400, 0, ["a", "b"])]
    from weft.sources.searchlog import search_log_rejects
    rej = sorted((r.offset, r.reason) for r in search_log_rejects(_lines(spark, texts)).collect())
    assert rej == [(200, "token_count"), (300, "bad_date"), (500, "bad_time")]


def test_keyword_counts_and_tops_match_rules(spark, tables):
    records = brute.search_records(brute.rows(tables, "search_log"))
    counts = Counter()
    for rec in records:
        for kw in rec[5]:
            counts[brute.slot_of(rec[3]) + (kw,)] += 1
    got = {(r.hour, r.slot_minute, r.keyword): r.n for r in searchlog.keyword_counts(spark, tables).collect()}
    assert got == dict(counts)
    expected = brute.top_keywords(records, brute.slot_of)
    got = {(r.hour, r.slot_minute): (r.keyword, r.n) for r in searchlog.top_keyword_by_slot(spark, tables).collect()}
    assert got == expected
    expected = brute.top_keywords(records, lambda ts: (ts[1],) + brute.slot_of(ts))
    got = {(r.month, r.hour, r.slot_minute): (r.keyword, r.n)
           for r in searchlog.top_keyword_by_month_slot(spark, tables).collect()}
    assert got == expected
    expected = brute.top_keywords(records, lambda ts: (ts[1], ts[3], ts[4], ts[5]))
    got = {(r.month, r.hour, r.minute, r.second): (r.keyword, r.n)
           for r in searchlog.top_keyword_by_month_second(spark, tables).collect()}
    assert got == expected


def test_slot_report_written_sorted(spark, odd, tmp_path):
    out = str(tmp_path / "run")
    result = searchlog.top_keyword_slot_report(spark, odd, out_dir=out)
    rows = {r.key: r.value for r in result.collect()}
    assert all(v.startswith("entre ") for v in rows.values())
    text = []
    for name in sorted(os.listdir(f"{out}/report")):
        if name.startswith("part-"):
            text += open(f"{out}/report/{name}", encoding="utf-8").read().splitlines()
    keys = [t.split("\t")[0] for t in text]
    assert keys == sorted(keys) and len(text) == len(rows)
    assert all(rows[k] == v for k, v in (t.split("\t", 1) for t in text))
    # Writing again replaces the report instead of adding to it.
    searchlog.top_keyword_slot_report(spark, odd, out_dir=out)
    again = sum(len(open(f"{out}/report/{n}", encoding="utf-8").read().splitlines())
                for n in os.listdir(f"{out}/report") if n.startswith("part-"))
    assert again == len(rows)


def test_report_text_forms(spark):
    recs = read_search_log(_lines(spark, SAMPLE))
    winners = ops.top_keyword_by_all_slots(recs)
    got = {(r.month, r.hour, r.slot_minute): (r.key, r.value) for r in ops.format_slot_report(winners).collect()}
    assert got[(None, 9, 30)] == ("9,30", "entre 9:30 et 9:59 word2 nbtot : 2")
    assert got[(7, 9, 0)] == ("7,9,0", "MOIS :7entre 9:00 et 9:30 word1 nbtot : 3")


def test_slot_winners_are_counted_once(spark, tables):
    records = searchlog.search_records(spark, tables)
    found = ops.top_keyword_by_all_slots(records)
    assert found._jdf.queryExecution().toString().count("FileScan") == 1
    months = {tuple(r) for r in ops.top_keyword_by_month_slot(records).collect()}
    assert {tuple(r) for r in found.collect()} == months | {(None, *r) for r in ops.top_keyword_by_slot(records).collect()}


def test_month_report_folders(spark, odd, tmp_path):
    rows = searchlog.top_keyword_month_report(spark, odd, out_dir=str(tmp_path)).collect()
    winners = {tuple(r) for r in ops.top_keyword_by_month_slot(searchlog.search_records(spark, odd)).collect() if r.keyword}
    assert {(r.month, r.hour, r.slot_minute, r.keyword, r.n) for r in rows} == winners
    for month in {r.month for r in rows}:
        parts = sorted((tmp_path / "report" / f"month={month}").glob("part-*"))
        lines = [line for part in parts for line in part.read_text(encoding="utf-8").splitlines()]
        assert lines == sorted((f"{r.key}\t{r.value}" for r in rows if r.month == month), key=lambda t: t.split("\t")[0].encode())


def test_month_folders_round_trip(spark, odd, tmp_path):
    out = str(tmp_path / "months")
    back = searchlog.write_by_month(spark, odd, out_dir=out)
    records = brute.search_records(brute.rows(odd, "search_log"))
    assert Counter((r.month, r.file, r.offset, r.record) for r in back.collect()) == \
        Counter((ts[1], f, o, i) for f, o, i, ts, _, _ in records)
    folders = {n for n in os.listdir(out + "/months") if n.startswith("month=")}
    assert folders == {f"month={rec[3][1]}" for rec in records}


def test_row_index_dense_and_partition_free(spark, odd):
    lines = brute.rows(odd, "search_log")
    expected = {(r["file"], r["offset"]): i for i, r in
                enumerate(sorted(lines, key=lambda r: (brute.utf8_key(r["file"]), r["offset"])))}
    got = {(r.file, r.offset): r.i for r in searchlog.with_row_index(spark, odd).collect()}
    assert got == expected


def test_record_projections_match_rules(spark, tables):
    lines = brute.rows(tables, "search_log")
    fields = []
    for r in lines:
        reason, recs = brute.search_line(r["line"])
        if reason is None:
            fields += [(r["file"], r["offset"], i) + rec for i, rec in enumerate(recs)]
    got = {(x.file, x.offset, x.record): x.prefix for x in searchlog.ip_prefix(spark, tables).collect()}
    assert got == {(f, o, i): brute.prefix(ip) for f, o, i, _, _, ip, _, _, _ in fields}
    got = {(x.file, x.offset, x.record): (x.raw, x.stored, x.plain, list(x.keywords))
           for x in searchlog.normalize_keywords(spark, tables).collect()}
    expected = {}
    for f, o, i, _, _, _, raw, _, kws in fields:
        stored = raw if "+" in raw else raw + "+"
        expected[(f, o, i)] = (raw, stored, stored[:-1] if stored.endswith("+") else stored, kws)
    assert got == expected
    got = Counter((x.file, x.offset, x.record, x.pos, x.keyword) for x in searchlog.explode_keywords(spark, tables).collect())
    assert got == Counter((f, o, i, p, k) for f, o, i, *_, kws in fields for p, k in enumerate(kws))
    got = {(x.file, x.offset, x.record): (x.hour, x.slot_minute) for x in searchlog.half_hour_slot(spark, tables).collect()}
    assert got == {(f, o, i): brute.slot_of(ts) for f, o, i, _, _, _, _, ts, _ in fields}


def test_content_keys(spark, tables):
    lines = brute.rows(tables, "search_log")
    got = {(x.file, x.offset): x.row_key for x in searchlog.content_key(spark, tables).collect()}
    assert got == {(r["file"], r["offset"]): brute.md5(r["line"]) for r in lines}
    copies = Counter(r["line"] for r in lines)
    got = {x.row_key: (x.line, x.copies) for x in searchlog.dedupe_by_content(spark, tables).collect()}
    assert got == {brute.md5(line): (line, n) for line, n in copies.items()}


def _one_apart(a, b):
    """Whether one replaced, inserted or removed character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _suggestions(counts, factor):
    found = {}
    for word, n in counts.items():
        near = [(-m, brute.utf8_key(other), other) for other, m in counts.items() if m >= factor * n and _one_apart(word, other)]
        if near:
            found[word] = (n, min(near)[2], -min(near)[0])
    return found


def test_spelling_suggestions(spark, odd):
    # Made-up keywords: a replaced, an added and a missing letter, one-letter words, accents in two forms, a tie.
    words = {"spark": 40, "spork": 2, "sparkk": 3, "park": 1, "sprak": 1, "a": 30, "b": 2, "été": 20,
             "été": 1, "eté": 2, "x\U0001f600": 1, "\U0001f600": 10, "tok": 1, "tik": 10, "tak": 10}
    rows = spark.createDataFrame([([w] * n,) for w, n in words.items()], "keywords array<string>")
    got = {r.keyword: (r.n, r.suggestion, r.suggestion_n) for r in ops.spelling_suggestions(rows).collect()}
    assert got == _suggestions(words, 10)
    assert got["park"] == (1, "spark", 40) and got["tok"] == (1, "tak", 10) and "sprak" not in got
    counts = Counter(kw for rec in brute.search_records(brute.rows(odd, "search_log")) for kw in rec[5])
    for factor in (2, 10):
        got = {r.keyword: (r.n, r.suggestion, r.suggestion_n)
               for r in searchlog.spelling_suggestions_job(spark, odd, factor).collect()}
        assert got == _suggestions(counts, factor)
