"""Keyed-table jobs: loading connections and cities, locating connections.

The connections table is keyed by the MD5 of each search log line; the
cities table by the MD5 of each city line.  Both are versioned keyed tables
(see ``weft.sources.keyed``) so loads and write-backs are upserts that
readers see whole or not at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import geo
from weft.operators import keyed as ops
from weft.session import run_dir
from weft.sources import keyed as store
from weft.sources.delimited import CITY_COLUMNS, split_delimited
from weft.sources.delimited import read_delimited as parse_delimited
from weft.sources.searchlog import read_search_log, search_record_fields
from weft.sources.tables import read_line_table


def load_search_log_table(spark: SparkSession, tables_dir: str, table: str | None = None,
                          names: Sequence[str] = ops.CONNECTION_CELLS,
                          out_dir: str | None = None, keep_rejects: bool = True) -> DataFrame:
    """Upsert the accepted search log lines into the connections table.

    Parsed and rejected lines are kept under ``lines`` (not with
    ``keep_rejects=False``, when only the table is wanted).  Reloading the same lines leaves the
    table unchanged, since identical lines share a key and supply the same
    cells.  Returns the table's new version.
    """
    base = out_dir or run_dir(spark, "load_search_log_table")
    table = table or f"{base}/connections"
    lines = read_line_table(spark, tables_dir, "search_log")
    fields = search_record_fields(lines, f"{base}/lines" if keep_rejects else None)
    return store.upsert_keyed_table(spark, table, ops.connection_rows(fields, names))


def load_city_table(spark: SparkSession, tables_dir: str, table: str | None = None,
                    names: Sequence[str] = CITY_COLUMNS, out_dir: str | None = None,
                    keep_rejects: bool = True) -> DataFrame:
    """Upsert the accepted city lines into the cities table; returns the new version.

    Parsed and rejected lines are kept under ``lines``, unless ``keep_rejects`` is off.
    """
    base = out_dir or run_dir(spark, "load_city_table")
    table = table or f"{base}/cities"
    lines = read_line_table(spark, tables_dir, "city_lines")
    cities = split_delimited(lines, names, f"{base}/lines") if keep_rejects else parse_delimited(lines, names)
    return store.upsert_keyed_table(spark, table, ops.city_rows(cities, names))


def read_delimited(spark: SparkSession, tables_dir: str, names: Sequence[str] = CITY_COLUMNS,
                   out_dir: str | None = None) -> DataFrame:
    """City lines split under the given names; lines with too many tokens are kept under ``lines``."""
    lines = read_line_table(spark, tables_dir, "city_lines")
    return split_delimited(lines, names, f"{out_dir or run_dir(spark, 'read_delimited')}/lines")


def city_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_line_table(spark, tables_dir, "city_lines")
    cities = ops.city_rows(parse_delimited(lines, CITY_COLUMNS), CITY_COLUMNS)
    return geo.city_prefixes(cities)


def connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connections table as loaded from the search log."""
    return load_search_log_table(spark, tables_dir, keep_rejects=False)


def with_cell(spark: SparkSession, tables_dir: str, cell: str = "address", present: bool = True) -> DataFrame:
    return ops.with_cell(connections(spark, tables_dir), cell, present)


def format_log_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.format_log_line(connections(spark, tables_dir))


def read_keyed_table(spark: SparkSession, tables_dir: str, cells: Sequence[str] = CITY_COLUMNS) -> DataFrame:
    """The wanted cells of every row of the cities table."""
    base = run_dir(spark, "read_keyed_table")
    load_city_table(spark, tables_dir, table=f"{base}/cities", keep_rejects=False)
    return store.read_keyed_table(spark, f"{base}/cities", cells)


def union_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    conns = connections(spark, tables_dir)
    cities = load_city_table(spark, tables_dir, keep_rejects=False)
    out = ops.union_tables({"connection": conns, "city": cities})
    return out.select("source", "row_key", *ops.CONNECTION_CELLS, *CITY_COLUMNS)


def locate_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.locate_connections(connections(spark, tables_dir), city_prefixes(spark, tables_dir))


def upsert_keyed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the located (row_key, locality) rows into the connections table."""
    base = run_dir(spark, "upsert_keyed_table")
    table = f"{base}/connections"
    conns = load_search_log_table(spark, tables_dir, table=table, keep_rejects=False)
    updates = geo.locate_connections(conns, city_prefixes(spark, tables_dir)).select("row_key", "locality")
    merged = store.upsert_keyed_table(spark, table, updates)
    return merged.select("row_key", *ops.CONNECTION_CELLS, "locality")


def update_localities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the locality of every connection with an address back to the
    connections table, using the cities table; other cells stay."""
    base = run_dir(spark, "update_localities")
    table = f"{base}/connections"
    conns = load_search_log_table(spark, tables_dir, table=table, keep_rejects=False)
    cities = load_city_table(spark, tables_dir, table=f"{base}/cities", keep_rejects=False)
    located = geo.locate_connections(conns, geo.city_prefixes(cities))
    merged = store.upsert_keyed_table(spark, table, located.select("row_key", "locality"))
    return merged.where(F.col("address").isNotNull()).select("row_key", "address", "locality")


def keyword_counts_by_locality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword occurrences per city of the searching address (or 'default')."""
    lines = read_line_table(spark, tables_dir, "search_log")
    return geo.keyword_counts_by_locality(read_search_log(lines), city_prefixes(spark, tables_dir))
