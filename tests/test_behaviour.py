"""Sessions, visitors, related keywords, price history and the jobs over text folders."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests import brute
from weft.plans import catalog, searchlog
from weft.streaming import jobs


def _searches(tables):
    """(time, address, keywords) of every accepted record."""
    return [(datetime(*r[3]), r[4], r[5]) for r in brute.search_records(brute.rows(tables, "search_log"))]


def _sessions(searches, gap):
    by_ip = defaultdict(list)
    for ts, ip, words in searches:
        by_ip[ip].append((ts, words))
    found = []
    for ip, rows in by_ip.items():
        rows.sort(key=lambda r: r[0])
        session = []
        for row in [*rows, None]:
            if session and (row is None or row[0] - session[-1][0] > gap):
                found.append((ip, session[0][0], session[-1][0], len(session), len({w for _, ws in session for w in ws})))
                session = []
            session.append(row)
    return sorted(found)


def test_sessions_match_rules(spark, tables, tmp_path):
    searches = _searches(tables)
    got = searchlog.search_sessions_job(spark, tables, out_dir=str(tmp_path / "a"))
    assert sorted(map(tuple, got.collect())) == _sessions(searches, timedelta(minutes=30))
    rejects = spark.read.parquet(str(tmp_path / "a" / "lines" / "accepted=false"))
    assert sorted((r.file, r.offset, r.line, r.reason) for r in rejects.collect()) == brute.search_rejects(
        brute.rows(tables, "search_log"))
    # A long gap joins sessions over several nights.
    got = searchlog.search_sessions_job(spark, tables, gap="40 hours", out_dir=str(tmp_path / "b"))
    assert sorted(map(tuple, got.collect())) == _sessions(searches, timedelta(hours=40))


def test_session_edges(spark):
    from weft.operators.visits import search_sessions
    at = lambda d, h, m, s=0: datetime(2020, 1, d, h, m, s)
    # Made-up searches: exactly the gap apart over midnight, a start at midnight itself, equal times.
    rows = [("a", at(1, 23, 45), ["x"]), ("a", at(2, 0, 15), ["X"]), ("a", at(2, 0, 45, 1), []),
            ("b", at(3, 0, 0), ["x", "x"]), ("b", at(3, 0, 0), ["x"]), ("b", at(3, 0, 30), []), ("c", at(1, 5, 0), [])]
    df = spark.createDataFrame(rows, "ip string, ts timestamp_ntz, keywords array<string>")
    assert sorted(map(tuple, search_sessions(df).collect())) == [
        ("a", at(1, 23, 45), at(2, 0, 15), 2, 2), ("a", at(2, 0, 45, 1), at(2, 0, 45, 1), 1, 0),
        ("b", at(3, 0, 0), at(3, 0, 30), 3, 1), ("c", at(1, 5, 0), at(1, 5, 0), 1, 0)]


@pytest.mark.parametrize("gap", [timedelta(minutes=30), timedelta(hours=5), timedelta(hours=30)])
def test_sessions_over_midnight(spark, gap):
    from weft.operators.visits import search_sessions
    # Made-up searches: a client who never stops, some who come now and then, and rows without address, time or keywords.
    draw, start = random.Random(7), datetime(2020, 2, 27, 12)
    searches = [(start + timedelta(minutes=20 * i), "busy", [f"w{i % 9}", f"w{i % 4}"]) for i in range(300)]
    searches += [(start + timedelta(minutes=15 * draw.randrange(700)), f"c{draw.randrange(12)}",
                  draw.choices("xyz", k=draw.randrange(4))) for _ in range(600)]
    odd = [(None, "a", ["x"]), (start, None, ["x"]), (None, None, None), (start, "none", None), (start, "null", [None, "x", "x"])]
    df = spark.createDataFrame(searches + odd, "ts timestamp_ntz, ip string, keywords array<string>")
    found = search_sessions(df, f"{gap.total_seconds() / 60:.0f} minutes")
    assert sorted(map(tuple, found.collect())) == sorted(
        [*_sessions(searches, gap), ("none", start, start, 1, 0), ("null", start, start, 1, 1)])


def test_sessions_inside_a_day_are_complete_where_their_searches_meet(spark):
    from weft.operators.visits import search_sessions
    df = spark.createDataFrame([], "ip string, ts timestamp_ntz, keywords array<string>")
    plan = search_sessions(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Window")]


def test_daily_visitors_match_rules(spark, tables):
    days, seen, expected = defaultdict(list), set(), []
    for ts, ip, _ in _searches(tables):
        days[ts.date()].append(ip)
    for day in sorted(days):
        visitors = set(days[day])
        expected.append((day, len(days[day]), len(visitors), len(visitors - seen)))
        seen |= visitors
    assert sorted(map(tuple, searchlog.daily_visitors_report(spark, tables).collect())) == expected


def test_related_keywords_match_rules(spark, tables):
    partners = defaultdict(Counter)
    for _, _, words in _searches(tables):
        for a in set(words):
            partners[a].update(set(words) - {a})
    expected = [(a, i + 1, b, n) for a, found in partners.items() for i, (b, n) in enumerate(
        sorted(found.items(), key=lambda p: (-p[1], brute.utf8_key(p[0])))[:10])]
    assert sorted(map(tuple, searchlog.related_keywords_job(spark, tables).collect())) == sorted(expected)


def test_price_history_matches_rules(spark, tables):
    changes, periods = defaultdict(dict), []
    for c in brute.rows(tables, "price_changes"):
        if c["action"] == "delete" or (c["action"] == "set" and c["price"] is not None):
            at = changes[c["product"]]
            if c["changed_at"] not in at or at[c["changed_at"]]["change_id"] < c["change_id"]:
                at[c["changed_at"]] = c
    listed = {p["product"]: p["price"] for p in brute.rows(tables, "price_list")}
    for product in changes.keys() | listed.keys():
        times = sorted(changes.get(product, {}))
        if product in listed:
            periods.append((product, None, times[0] if times else None, listed[product]))
        for t, end in zip(times, [*times[1:], None]):
            if changes[product][t]["action"] == "set":
                periods.append((product, t, end, changes[product][t]["price"]))
    plain = lambda t: t and t.replace(tzinfo=None)
    got = catalog.price_history_job(spark, tables)
    # Times as text: the session's zone is UTC, that of the test's machine may not be.
    text = got.selectExpr("product", "cast(valid_from as timestamp_ntz)", "cast(valid_to as timestamp_ntz)", "price")
    assert Counter(map(tuple, text.collect())) == Counter((p, plain(a), plain(b), v) for p, a, b, v in periods)
    current = Counter((r.product, r.price) for r in got.where("valid_to is null").collect())
    assert current == Counter(map(tuple, catalog.apply_price_changes(spark, tables).select("product", "price").collect()))


def test_point_files_resume_with_new_files_only(spark, tmp_path):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    (folder / "source=east").mkdir(parents=True)
    (folder / "west").mkdir()
    # Made-up points; the last lines of each file are not valid.
    (folder / "source=east" / "1.txt").write_text("0.1;0.2\n1;1\n0 0\n")
    (folder / "west" / "1.txt").write_text("x;1\n")
    first = jobs.stream_point_files_job(spark, str(folder), out).collect()
    assert sorted(map(tuple, first)) == [("east", 1, 2, 2.0), ("west", 0, 0, None)]
    # A file that was read must not be read again: what it holds now would show.
    (folder / "source=east" / "1.txt").write_text("0;0\n" * 50)
    (folder / "west" / "2.txt").write_text("0;0\r\n0;0.5;9\n")
    again = jobs.stream_point_files_job(spark, str(folder), out).collect()
    assert sorted(map(tuple, again)) == [("east", 1, 2, 2.0), ("west", 2, 2, 4.0)]
    rejects = spark.read.parquet(f"{out}/rejects")
    assert sorted((r.source, r.line, r.reason) for r in rejects.select("source", "line", "reason").collect()) == [
        ("east", "0 0", "field_count"), ("west", "x;1", "bad_x")]


def test_line_tables_may_be_text_folders(spark, odd, tmp_path):
    from weft.plans import text
    lines = sorted(brute.rows(odd, "prose_lines"), key=lambda r: (r["file"], r["offset"]))
    (tmp_path / "prose_lines").mkdir()
    (tmp_path / "prose_lines" / "all.txt").write_bytes("".join(r["line"] + "\n" for r in lines).encode())
    expected = Counter(map(tuple, text.word_count(spark, odd).collect()))
    assert expected and Counter(map(tuple, text.word_count(spark, str(tmp_path)).collect())) == expected


def test_sortedness_across_blocks(spark):
    from weft.operators.relational import is_sorted
    # Series "b" falls only where one block ends and the next begins; "c" holds a NULL.
    rows = [("a", i, i) for i in range(-3, 9)] + [("b", i, i if i < 4 else i - 4) for i in range(8)] + [("c", 0, None), ("c", 9, 1)]
    df = spark.createDataFrame(rows, "s string, pos bigint, v bigint")
    assert dict(map(tuple, is_sorted(df, "s", "pos", "v", block=4).collect())) == {"a": True, "b": False, "c": None}
