"""Very long lines, failed writes, pair files and scan settings."""

import glob

import pytest

from weft.sources import keyed
from weft.sources.matrix import matrix_files, parse_matrix_lines
from weft.sources.searchlog import search_log_rejects
from weft.sources.sinks import read_sequence_file, write_sequence_file
from weft.sources.tables import SCAN_PARTITIONS, read_line_table

LINES = "file string, offset bigint, line string"


def test_matrix_row_of_many_columns(spark):
    row = " ".join(["-7"] * 100_000)
    files = matrix_files(parse_matrix_lines(spark.createDataFrame([("good", 0, row), ("bad", 0, row + " x")], LINES)))
    assert {r.file: r.reason for r in files.collect()} == {"good": None, "bad": "bad_field"}


def test_search_line_of_many_records(spark):
    # Made-up search records.
    line = " ".join(["3_7_2014 9_5_0 10.1.2.3 word"] * 20_000)
    lines = spark.createDataFrame([("good", 0, line), ("bad", 0, line + " 31_2_2014 9_5_0 10.1.2.3 word")], LINES)
    assert [r.file for r in search_log_rejects(lines).select("file").collect()] == ["bad"]


def test_keyed_table_survives_a_failed_write(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = lambda *r: spark.createDataFrame(list(r), "row_key string, cell string")
    keyed.upsert_keyed_table(spark, table, rows(("a", "1")))
    with pytest.raises(Exception, match="conflicting updates"):
        keyed.upsert_keyed_table(spark, table, rows(("a", "2"), ("a", "3")))
    assert [tuple(r) for r in keyed.read_keyed_table(spark, table).collect()] == [("a", "1")]
    keyed.upsert_keyed_table(spark, table, rows(("b", "4")))
    assert sorted(tuple(r) for r in keyed.read_keyed_table(spark, table).collect()) == [("a", "1"), ("b", "4")]


def test_sequence_file_keys_have_64_bits(spark, tmp_path):
    path = str(tmp_path / "pairs")
    write_sequence_file(spark.createDataFrame([(1, "a"), (1 << 40, None)], "k bigint, v string"), "k", "v", path)
    assert sorted(tuple(r) for r in read_sequence_file(spark, path).collect()) == [(1, "a"), (1 << 40, "")]
    for part in glob.glob(path + "/part-*"):
        assert b"org.apache.hadoop.io.LongWritable" in open(part, "rb").read(80)


def test_scan_partitions_only_follow_the_setting(spark, odd):
    scan = lambda: read_line_table(spark, odd, "search_log")
    own = scan().rdd.getNumPartitions()
    spark.conf.set(SCAN_PARTITIONS, "5")
    try:
        assert scan().rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(SCAN_PARTITIONS)
    assert scan().rdd.getNumPartitions() == own
