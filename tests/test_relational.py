"""Key membership, bags, sorted positions, sortedness and weighted means."""

from collections import Counter

import duckdb

from tests import brute
from weft.operators import relational as ops
from weft.plans import relational


def _con(tables):
    con = duckdb.connect()
    for t in ("number_series", "key_bag"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    return con


def test_against_sql(spark, tables):
    con = _con(tables)
    for fn, sql in ((relational.keys_present, relational.KEYS_PRESENT_SQL),
                    (relational.keys_absent, relational.KEYS_ABSENT_SQL),
                    (relational.append_keys, relational.APPEND_KEYS_SQL)):
        assert Counter(tuple(r) for r in fn(spark, tables).collect()) == Counter(con.execute(sql).fetchall())
    got = {r.series_id: (r.weighted_mean, r.ratio_of_sums) for r in relational.weighted_mean(spark, tables).collect()}
    assert got == {s: (w, q) for s, w, q in con.execute(relational.WEIGHTED_MEAN_SQL).fetchall()}


def test_sort_by_key(spark, tables):
    bag = brute.rows(tables, "key_bag")
    expected = sorted(((r["key"] is not None, r["key"] or 0, r["batch"]), r["key"], r["batch"]) for r in bag)
    got = sorted(relational.sort_by_key(spark, tables).collect(), key=lambda r: r.pos)
    assert [r.pos for r in got] == list(range(len(bag)))
    assert [(r.key, r.batch) for r in got] == [(k, b) for _, k, b in expected]


def test_is_sorted(spark, tables):
    series = {}
    for r in brute.rows(tables, "number_series"):
        series.setdefault(r["series_id"], []).append((r["pos"], r["value"]))

    def verdict(vals, ok):
        if any(v is None for v in vals):
            return None
        return all(ok(a, b) for a, b in zip(vals, vals[1:]))

    vals = {s: [v for _, v in sorted(rows)] for s, rows in series.items()}
    up = {r.series_id: r.is_sorted for r in relational.is_sorted_ascending(spark, tables).collect()}
    assert up == {s: verdict(v, lambda a, b: a < b) for s, v in vals.items()}
    down = {r.series_id: r.is_sorted for r in relational.is_sorted_descending(spark, tables).collect()}
    assert down == {s: verdict(v, lambda a, b: a >= b) for s, v in vals.items()}


def test_sortedness_examples(spark):
    data = []
    for sid, values in enumerate([[3, 4, 5, 6, 10], [13, 4, 6, 7, 49], [10, 6, 5, 4, 3], [49, 7, 6, 4, 13], [2, 2], [7]]):
        data += [(sid, pos * 10, v) for pos, v in enumerate(values)]
    df = spark.createDataFrame(data, "series_id bigint, pos bigint, value bigint")
    up = {r.series_id: r.is_sorted for r in ops.is_sorted(df, "series_id", "pos", "value").collect()}
    down = {r.series_id: r.is_sorted for r in ops.is_sorted(df, "series_id", "pos", "value", ops.NON_ASCENDING).collect()}
    assert up == {0: True, 1: False, 2: False, 3: False, 4: False, 5: True}
    assert down == {0: False, 1: False, 2: True, 3: False, 4: True, 5: True}


def test_weighted_mean_example(spark):
    df = spark.createDataFrame([(1, 10, 1), (1, 12, 2), (1, 20, 10), (2, 5, 0)], "s bigint, v bigint, w bigint")
    got = {r.s: (r.weighted_mean, r.ratio_of_sums) for r in ops.weighted_mean(df, "s", "v", "w").collect()}
    assert got == {1: (18.0, 3), 2: (None, None)}


def test_top_per_group(spark, tables):
    best = {}
    for r in brute.rows(tables, "listen_lines"):
        v = brute.listen_line(r["line"])
        if v:
            user, track, local = v[0], v[1], v[2]
            if track not in best or (-local, user) < (-best[track][1], best[track][0]):
                best[track] = (user, local)
    got = {r.track_id: (r.user_id, r.score) for r in relational.top_per_group(spark, tables).collect()}
    assert got == best


def test_track_play_totals(spark, tables):
    per_track = {}
    for r in brute.rows(tables, "listen_lines"):
        v = brute.listen_line(r["line"])
        if v:
            t = per_track.setdefault(v[1], [set(), 0, 0, 0, 0])
            t[0].add(v[0])
            t[1] += 1
            t[2] += v[2]
            t[3] += v[3]
            t[4] += v[4]
    expected = {k: (len(u), n, lp, rp, sk) for k, (u, n, lp, rp, sk) in per_track.items()}
    got = {r.track_id: (r.listeners, r.lines, int(r.local_plays), int(r.radio_plays), int(r.skips))
           for r in relational.track_play_totals(spark, tables).collect()}
    assert got == expected


def test_sortedness_across_many_ranges(spark):
    # More ranges than rows, so some ranges are empty and series cross range ends.
    data = [(1, 0, 5), (1, 10, 4), (1, 20, 6), (2, 0, 1), (2, 10, 2), (3, 0, 9)]
    df = spark.createDataFrame(data, "series_id bigint, pos bigint, value bigint")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        up = {r.series_id: r.is_sorted for r in ops.is_sorted(df, "series_id", "pos", "value").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert up == {1: False, 2: True, 3: True}
