"""Row numbering and running totals: dense, exact and partition-free."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from weft.operators.ordering import range_count, running_total, sort_by_key, top_per_group, with_neighbour, with_row_index


def _bag(spark):
    # One key holds a third of the rows; NULL keys and repeated rows included.
    rows = [(7, 1)] * 300 + [(None, 2)] * 20 + [(k % 97 - 40, k % 5) for k in range(580)] + [(2 ** 62, 0), (-(2 ** 62), 3)]
    return spark.createDataFrame(rows, "key bigint, batch int").repartition(5)


def test_sort_by_key_independent_of_ranges(spark):
    bag = _bag(spark)
    keys = [F.col("key").asc_nulls_first(), F.col("batch").asc_nulls_first()]
    one = [tuple(r) for r in sort_by_key(bag, keys, num_partitions=1).orderBy("pos").collect()]
    seven = [tuple(r) for r in sort_by_key(bag, keys, num_partitions=7).orderBy("pos").collect()]
    assert one == seven
    assert [r[2] for r in one] == list(range(len(one)))
    expected = sorted(((k is not None, k or 0, b), k, b) for k, b in
                      [(r.key, r.batch) for r in bag.collect()])
    assert [(r[0], r[1]) for r in one] == [(k, b) for _, k, b in expected]


def test_row_index_per_group(spark):
    df = spark.createDataFrame([("b", 5), ("a", 9), ("b", 1), ("a", 3), ("c", 0)], "f string, o bigint")
    got = sorted(tuple(r) for r in with_row_index(df, ["f", "o"], "i", partition_by=["f"], num_partitions=3).collect())
    assert got == [("a", 3, 0), ("a", 9, 1), ("b", 1, 0), ("b", 5, 1), ("c", 0, 0)]


def test_running_total(spark):
    df = spark.createDataFrame([("x", i, i % 3 + 1) for i in range(50)] + [("y", i, 2) for i in range(10)],
                               "f string, o bigint, w bigint").repartition(4)
    got = {(r.f, r.o): r.t for r in running_total(df, ["f", "o"], "w", "t", partition_by=["f"], num_partitions=6).collect()}
    expected = {}
    for f, n, weight in (("x", 50, lambda i: i % 3 + 1), ("y", 10, lambda i: 2)):
        total = 0
        for i in range(n):
            expected[(f, i)] = total
            total += weight(i)
    assert got == expected


def test_top_per_group_ties(spark):
    df = spark.createDataFrame([(1, 10, 5), (1, 3, 5), (1, 4, 2), (2, 8, 0)], "g bigint, item bigint, score bigint")
    got = sorted(tuple(r) for r in top_per_group(df, ["g"], "score", "item").collect())
    assert got == [(1, 3, 5), (2, 8, 0)]


def test_ranges_grow_with_the_rows(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert range_count(spark.range(10), rows_per_range=100) == least
    assert [range_count(spark.range(n * 100 * least), rows_per_range=100) for n in (2, 4)] == [2 * least, 4 * least]


def test_neighbours_within_a_distance(spark):
    start = datetime(2020, 2, 28, 20)
    times = {k: [start + timedelta(minutes=i * i * n) for i in range(30)] for k, n in (("a", 3), ("b", 11))}
    df = spark.createDataFrame([(k, t) for k, ts in times.items() for t in ts] + [(None, start), ("a", None)],
                               "k string, t timestamp_ntz")
    for minutes in (45, 60 * 30):
        for following in (False, True):
            got = with_neighbour(df, "k", "t", "other", following, f"{minutes} minutes").select("k", "t", "other")
            expected = []
            for k, ts in times.items():
                for t, other in zip(ts, [*ts[1:], None] if following else [None, *ts]):
                    expected.append((k, t, other if other and abs(t - other) <= timedelta(minutes=minutes) else None))
            assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
