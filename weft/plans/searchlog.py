"""Search log jobs: keyword statistics, slot reports and month folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import searchlog as ops
from weft.operators import visits
from weft.operators.keyed import content_key as content_key_op
from weft.operators.keyed import dedupe_by_content as dedupe_op
from weft.operators.ordering import with_row_index as with_row_index_op
from weft.session import run_dir
from weft.sources.searchlog import read_search_log as parse_search_log
from weft.sources.searchlog import search_log_rejects as parse_rejects
from weft.sources.searchlog import search_record_fields, split_search_log
from weft.sources.sinks import write_by_month as write_month_folders
from weft.sources.sinks import write_table, write_text_report
from weft.sources.tables import read_line_table


# Accepted search records stated in DuckDB SQL, as a common table
# expression ``records`` over the ``search_log`` table.
SEARCH_RECORDS_CTE = r"""
WITH t AS (
  SELECT file, "offset", list_filter(string_split(regexp_replace(line, '\r$', ''), ' '), lambda x: x <> '') AS toks
  FROM search_log
), r AS (
  SELECT file, "offset", len(toks) AS n, unnest(range(len(toks) // 4)) AS rec, toks FROM t
), f AS (
  SELECT file, "offset", n, rec, toks[4 * rec + 1] AS d, toks[4 * rec + 2] AS tm, toks[4 * rec + 3] AS ip,
         toks[4 * rec + 4] AS raw,
         CASE WHEN regexp_full_match(toks[4 * rec + 1], '[0-9]{1,2}_[0-9]{1,2}_[0-9]{4}')
              THEN string_split(toks[4 * rec + 1], '_') END AS dp,
         CASE WHEN regexp_full_match(toks[4 * rec + 2], '[0-9]{1,2}_[0-9]{1,2}_[0-9]{1,2}')
              THEN string_split(toks[4 * rec + 2], '_') END AS tp
  FROM r
), v AS (
  SELECT *, dp[1]::INT AS dd, dp[2]::INT AS mm, dp[3]::INT AS yy, tp[1]::INT AS hh, tp[2]::INT AS mi,
         tp[3]::INT AS ss FROM f
), g AS (
  SELECT *, coalesce(mm BETWEEN 1 AND 12 AND dd >= 1 AND hh <= 23 AND mi <= 59 AND ss <= 59 AND dd <=
           CASE WHEN mm = 2 THEN CASE WHEN (yy % 4 = 0 AND yy % 100 <> 0) OR yy % 400 = 0 THEN 29 ELSE 28 END
                WHEN mm IN (4, 6, 9, 11) THEN 30 ELSE 31 END, false) AS good
  FROM v
), ok_lines AS (
  SELECT file, "offset" FROM g GROUP BY file, "offset", n HAVING n % 4 = 0 AND bool_and(good)
), records AS (
  SELECT g.file, g."offset", rec, yy AS year, mm AS month, hh AS hour, mi AS minute, ss AS second, ip,
         CASE WHEN mi < 30 THEN 0 ELSE 30 END AS slot_minute,
         list_filter(string_split(raw, '+'), lambda x: x <> '') AS keywords
  FROM g JOIN ok_lines USING (file, "offset")
)
"""

KEYWORD_COUNTS_SQL = SEARCH_RECORDS_CTE + r"""
SELECT hour, slot_minute, keyword, count(*) AS n
FROM (SELECT hour, slot_minute, unnest(keywords) AS keyword FROM records)
GROUP BY hour, slot_minute, keyword
"""

TOP_KEYWORD_BY_SLOT_SQL = SEARCH_RECORDS_CTE + r"""
, counts AS (
  SELECT hour, slot_minute, keyword, count(*) AS n
  FROM (SELECT hour, slot_minute, unnest(keywords) AS keyword FROM records)
  GROUP BY hour, slot_minute, keyword
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hour, slot_minute ORDER BY n DESC, keyword) AS rk
                 FROM counts) WHERE rk = 1
)
SELECT s.hour, s.slot_minute, b.keyword, coalesce(b.n, 0) AS n
FROM (SELECT DISTINCT hour, slot_minute FROM records) s
LEFT JOIN best b ON s.hour = b.hour AND s.slot_minute = b.slot_minute
"""

TOP_KEYWORD_BY_MONTH_SLOT_SQL = SEARCH_RECORDS_CTE + r"""
, counts AS (
  SELECT month, hour, slot_minute, keyword, count(*) AS n
  FROM (SELECT month, hour, slot_minute, unnest(keywords) AS keyword FROM records)
  GROUP BY month, hour, slot_minute, keyword
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY month, hour, slot_minute ORDER BY n DESC, keyword) AS rk
                 FROM counts) WHERE rk = 1
)
SELECT s.month, s.hour, s.slot_minute, b.keyword, coalesce(b.n, 0) AS n
FROM (SELECT DISTINCT month, hour, slot_minute FROM records) s
LEFT JOIN best b ON s.month = b.month AND s.hour = b.hour AND s.slot_minute = b.slot_minute
"""

TRENDING_KEYWORDS_SQL = SEARCH_RECORDS_CTE + r"""
, counts AS (
  SELECT make_date(year, month, 1) AS month, keyword, count(*) AS n
  FROM (SELECT year, month, unnest(keywords) AS keyword FROM records) GROUP BY ALL
), rises AS (
  SELECT c.month, c.keyword, c.n, coalesce(b.n, 0) AS before, c.n - coalesce(b.n, 0) AS rise
  FROM counts c LEFT JOIN counts b ON b.keyword = c.keyword AND b.month = c.month - INTERVAL 1 MONTH
  WHERE c.month > (SELECT min(make_date(year, month, 1)) FROM records)
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY rise DESC, keyword) AS rank, keyword, n, before, rise
FROM rises WHERE rise > 0 QUALIFY rank <= 10
"""


def search_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, "search_log")


def search_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the accepted search log lines."""
    return parse_search_log(search_lines(spark, tables_dir))


def read_search_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed records; rejected lines (file, offset, line, reason) are kept under ``lines``."""
    out = out_dir or run_dir(spark, "read_search_log")
    return split_search_log(search_lines(spark, tables_dir), f"{out}/lines")


def search_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_rejects(search_lines(spark, tables_dir))


def explode_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.explode_keywords(search_records(spark, tables_dir))


def half_hour_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.half_hour_slot(search_records(spark, tables_dir))


def ip_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ip_prefix(search_records(spark, tables_dir))


def normalize_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.normalize_keywords(search_record_fields(search_lines(spark, tables_dir)))


def keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.keyword_counts(search_records(spark, tables_dir))


def top_keyword_by_slot(spark: SparkSession, tables_dir: str, min_count: int = 1) -> DataFrame:
    return ops.top_keyword_by_slot(search_records(spark, tables_dir), min_count)


def top_keyword_by_month_slot(spark: SparkSession, tables_dir: str, min_count: int = 1) -> DataFrame:
    return ops.top_keyword_by_month_slot(search_records(spark, tables_dir), min_count)


def top_keyword_by_month_second(spark: SparkSession, tables_dir: str, min_count: int = 1) -> DataFrame:
    return ops.top_keyword_by_month_second(search_records(spark, tables_dir), min_count)


def format_slot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.format_slot_report(ops.top_keyword_by_all_slots(search_records(spark, tables_dir)))


def content_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return content_key_op(search_lines(spark, tables_dir))


def dedupe_by_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_op(search_lines(spark, tables_dir))


def with_row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search log line numbered from 0 in (file, offset) order."""
    lines = search_lines(spark, tables_dir).select("file", "offset")
    return with_row_index_op(lines, ["file", "offset"], "i")


def top_keyword_slot_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Most searched keyword per half hour of the day, written as a report.

    Writes ``lines`` (records and rejected lines), ``result`` (Parquet) and
    ``report`` (key<TAB>value lines sorted by key, replacing earlier output).
    """
    out = out_dir or run_dir(spark, "top_keyword_slot_report")
    records = split_search_log(search_lines(spark, tables_dir), f"{out}/lines")
    result = write_table(ops.slot_report(records), f"{out}/result")
    write_text_report(result, "key", "value", f"{out}/report")
    return result


def top_keyword_month_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Most searched keyword per month and half hour, one report folder per month."""
    out = out_dir or run_dir(spark, "top_keyword_month_report")
    records = split_search_log(search_lines(spark, tables_dir), f"{out}/lines")
    result = write_table(ops.month_slot_report(records), f"{out}/result")
    write_text_report(result, "key", "value", f"{out}/report", partition_by="month")
    return result


def write_by_month(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records written to one folder per calendar month and read back."""
    out = out_dir or run_dir(spark, "write_by_month")
    records = search_records(spark, tables_dir).select("file", "offset", "record", "ts", "ip", "keywords")
    write_month_folders(records, f"{out}/months")
    return spark.read.parquet(f"{out}/months").select(
        F.col("month").cast("int").alias("month"), "file", "offset", "record")


def search_sessions_job(spark: SparkSession, tables_dir: str, gap: str = "30 minutes",
                        out_dir: str | None = None) -> DataFrame:
    """Sessions of each client address; parsed records and rejected lines are kept under ``lines``."""
    out = out_dir or run_dir(spark, "search_sessions_job")
    return visits.search_sessions(split_search_log(search_lines(spark, tables_dir), f"{out}/lines"), gap)


def daily_visitors_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Searches, visitors and new visitors of each day; rejected lines are kept under ``lines``."""
    out = out_dir or run_dir(spark, "daily_visitors_report")
    return visits.daily_visitors(split_search_log(search_lines(spark, tables_dir), f"{out}/lines"))


def related_keywords_job(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The keywords most often searched together with each keyword; rejected lines are kept under ``lines``."""
    out = out_dir or run_dir(spark, "related_keywords_job")
    return ops.related_keywords(split_search_log(search_lines(spark, tables_dir), f"{out}/lines"), k)


def trending_keywords_job(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The keywords of each month whose searches rose most; rejected lines are kept under ``lines``."""
    out = out_dir or run_dir(spark, "trending_keywords_job")
    return ops.trending_keywords(split_search_log(search_lines(spark, tables_dir), f"{out}/lines"), k)


def spelling_suggestions_job(spark: SparkSession, tables_dir: str, factor: int = 10,
                             out_dir: str | None = None) -> DataFrame:
    """A far more searched keyword for each probably misspelt one; rejected lines are kept under ``lines``."""
    out = out_dir or run_dir(spark, "spelling_suggestions_job")
    return ops.spelling_suggestions(split_search_log(search_lines(spark, tables_dir), f"{out}/lines"), factor)
