"""Keyed tables: loading, reloading, locating connections and writing back."""

from tests import brute
from weft.operators import geo
from weft.operators import keyed as ops
from weft.plans import tables
from weft.plans import tables as tables_plan
from weft.sources import keyed as store
from weft.sources.delimited import read_delimited
from weft.sources.searchlog import search_record_fields


def _lines(spark, texts, name="x.txt"):
    return spark.createDataFrame([(name, i * 100, t) for i, t in enumerate(texts)],
                                 "file string, offset bigint, line string")


# Made-up search lines and cities.
LOG = ["3_7_2014 9_5_0 10.1.2.3 word1", "3_7_2014 9_29_59 10.1.9.9 word1+word2",
       "4_8_2014 9_30_0 10.2.0.1 word3+word2", "4_8_2014 9_59_59 10.3.0.1 word2+word3",
       "5_8_2015 23_0_0 99.9.9.9 word7", "3_7_2014 9_5_0 10.1.2.3 word1"]
CITIES = ["Paris 10.1.0.0 10.3.0.0", "Lyon 10.3.7.7", "Nice 77.7.0.0"]


def test_load_locate_and_write_back(spark, tmp_path):
    table = str(tmp_path / "connections")
    rows = ops.connection_rows(search_record_fields(_lines(spark, LOG)))
    first = store.upsert_keyed_table(spark, table, rows)
    assert first.count() == 5
    r0 = first.where(f"row_key = '{brute.md5(LOG[0])}'").first()
    assert (r0.date, r0.hour, r0.address, r0.keywords) == ("3_7_2014", "9_5_0", "10.1.2.3", "word1+")
    again = store.upsert_keyed_table(spark, table, rows)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    cities = ops.city_rows(read_delimited(_lines(spark, CITIES, "c.txt")), ("city", "ip1", "ip2"))
    located = {r.address: r.locality for r in geo.locate_connections(again, geo.city_prefixes(cities)).collect()}
    assert located == {"10.1.2.3": "Paris", "10.1.9.9": "Paris", "10.2.0.1": "default",
                       "10.3.0.1": "Lyon", "99.9.9.9": "default"}
    updates = geo.locate_connections(again, geo.city_prefixes(cities)).select("row_key", "locality")
    merged = store.upsert_keyed_table(spark, table, updates)
    assert set(merged.columns) == {"row_key", "date", "hour", "address", "keywords", "locality"}
    assert merged.count() == 5 and merged.where("locality IS NULL").count() == 0
    twice = store.upsert_keyed_table(spark, table, updates)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))
    lines = {r.row_key: r.line for r in ops.format_log_line(merged).collect()}
    assert lines[brute.md5(LOG[1])] == LOG[1] and lines[brute.md5(LOG[0])] == LOG[0]


def test_small_updates_write_one_part(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = [(brute.md5(str(i)), str(i)) for i in range(500)]
    store.upsert_keyed_table(spark, table, spark.createDataFrame(rows, "row_key string, cell string"))
    before = store.current_version(spark, table).folders
    assert len(before) == store.PARTS
    for update, part_count in [([(rows[7][0], "x")], 1), ([], 0)]:
        merged = store.upsert_keyed_table(spark, table, spark.createDataFrame(update, "row_key string, note string"))
        after = store.current_version(spark, table).folders
        assert sum(before[p] != folder for p, folder in after.items()) == part_count
        assert sorted(tuple(r) for r in merged.select("row_key", "cell", "note").collect()) == sorted(
            (k, c, "x" if k == rows[7][0] else None) for k, c in rows)
        before = after


def test_updates_are_merged_without_a_copy_in_the_table(spark, tmp_path, monkeypatch):
    table, written, write = str(tmp_path / "t"), [], store._write_parts
    monkeypatch.setattr(store, "_write_parts", lambda df, folder, part: written.append(folder) or write(df, folder, part))
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    rows = lambda *r: spark.createDataFrame(list(r), "row_key string, cell string")
    store.upsert_keyed_table(spark, table, rows(("a", "1"), ("b", "2"), ("c", "3")))
    # Made-up updates: a repeated one, one without a value, a new key and one that is missing.
    merged = store.upsert_keyed_table(spark, table, rows(("a", "x"), ("a", "x"), ("b", None), ("d", "4"), (None, "5")))
    assert written == [f"{table}/v00000001/rows", f"{table}/v00000002/rows"]
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(
        [("a", "x"), ("b", "2"), ("c", "3"), ("d", "4"), (None, "5")], key=str)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == held


def test_localities_are_written_once(spark, odd, monkeypatch):
    written, write = [], store._write_parts
    monkeypatch.setattr(store, "_write_parts", lambda df, folder, part: written.append(folder) or write(df, folder, part))
    tables.update_localities(spark, odd)
    assert ["/".join(folder.split("/")[-3:]) for folder in written] == [
        "connections/v00000001/rows", "cities/v00000001/rows", "connections/v00000002/rows"]


def test_readers_keep_the_old_version_until_the_new_one_is_complete(spark, tmp_path):
    table = str(tmp_path / "t")
    store.upsert_keyed_table(spark, table, spark.createDataFrame([("a", "1")], "row_key string, cell string"))
    store.upsert_keyed_table(spark, table, spark.createDataFrame([("a", "2")], "row_key string, cell string"))
    (tmp_path / "t" / "v00000002" / store.PART_LIST).rename(tmp_path / "list")
    assert [tuple(r) for r in store.read_keyed_table(spark, table).collect()] == [("a", "1")]
    (tmp_path / "list").rename(tmp_path / "t" / "v00000002" / store.PART_LIST)
    assert [tuple(r) for r in store.read_keyed_table(spark, table).collect()] == [("a", "2")]


def test_conflicting_updates_fail(spark, tmp_path):
    import pytest
    updates = spark.createDataFrame([("k", "a"), ("k", "b")], "row_key string, locality string")
    with pytest.raises(Exception):
        store.upsert_keyed_table(spark, str(tmp_path / "t"), updates)


def test_jobs_match_rules(spark, odd):
    log = brute.rows(odd, "search_log")
    conns = {}
    for r in log:
        reason, recs = brute.search_line(r["line"])
        if reason is None and recs:
            d, t, ip, raw = recs[-1][:4]
            conns[brute.md5(r["line"])] = (d, t, ip, raw if "+" in raw else raw + "+")
    got = {r.row_key: (r.date, r.hour, r.address, r.keywords) for r in tables.load_search_log_table(spark, odd).collect()}
    assert got == conns
    claims = {}
    for r in brute.rows(odd, "city_lines"):
        reason, cells = brute.city_line(r["line"])
        if reason is None:
            for ip in cells[1:]:
                p = brute.prefix(ip, strip=False)
                if ip is not None and p is not None:
                    claims.setdefault(p, set()).add(cells[0])
    owner = {p: min(c, key=brute.utf8_key) for p, c in claims.items()}
    expected = {k: (v[2], owner.get(brute.prefix(v[2]), "default")) for k, v in conns.items() if v[2] is not None}
    got = {r.row_key: (r.address, r.locality) for r in tables.update_localities(spark, odd).collect()}
    assert got == expected
    cities = {}
    for r in brute.rows(odd, "city_lines"):
        reason, cells = brute.city_line(r["line"])
        if reason is None:
            cities[brute.md5(r["line"])] = tuple((*cells, None, None)[:3])
    assert {r.row_key: tuple(r)[1:] for r in tables.read_keyed_table(spark, odd).collect()} == cities
    union = sorted(map(tuple, tables.union_tables(spark, odd).collect()), key=str)
    assert union == sorted([("connection", k, *v, None, None, None) for k, v in conns.items()]
                           + [("city", k, None, None, None, None, *v) for k, v in cities.items()], key=str)
    with_address = sorted(r.row_key for r in tables.with_cell(spark, odd).collect())
    assert with_address == sorted(k for k, v in conns.items() if v[2] is not None)
    assert tables.with_cell(spark, odd, "address", present=False).count() == len(conns) - len(with_address)


def test_keyword_counts_by_locality(spark, tables):
    from collections import Counter
    claims = {}
    for r in brute.rows(tables, "city_lines"):
        reason, cells = brute.city_line(r["line"])
        if reason is None:
            for ip in cells[1:]:
                p = brute.prefix(ip, strip=False)
                if ip is not None and p is not None:
                    claims.setdefault(p, set()).add(cells[0])
    owner = {p: min(c, key=brute.utf8_key) for p, c in claims.items()}
    expected = Counter()
    for f, o, i, ts, ip, kws in brute.search_records(brute.rows(tables, "search_log")):
        loc = owner.get(brute.prefix(ip), "default")
        for kw in kws:
            expected[(loc, kw)] += 1
    got = {(r.locality, r.keyword): r.n for r in tables_plan.keyword_counts_by_locality(spark, tables).collect()}
    assert got == dict(expected)
