"""Jobs over the key bag, number series and listening counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import listens as tracks
from weft.operators import ordering
from weft.operators import relational as ops
from weft.session import run_dir
from weft.sources.checked import split_checked
from weft.sources.listens import LISTEN_COLUMNS, checked_listens
from weft.sources.listens import read_listens as parse_listens
from weft.sources.tables import read_line_table, read_table

WEIGHTED_MEAN_SQL = r"""
SELECT series_id,
       CASE WHEN sum(weight) FILTER (WHERE value IS NOT NULL AND weight IS NOT NULL) <> 0
            THEN (sum(value::HUGEINT * weight) FILTER (WHERE value IS NOT NULL AND weight IS NOT NULL))::DOUBLE
                 / (sum(weight) FILTER (WHERE value IS NOT NULL AND weight IS NOT NULL))::DOUBLE END AS weighted_mean,
       CASE WHEN sum(weight) FILTER (WHERE value IS NOT NULL AND weight IS NOT NULL) <> 0
            THEN trunc((sum(value) FILTER (WHERE value IS NOT NULL AND weight IS NOT NULL))::HUGEINT
                 / (sum(weight) FILTER (WHERE value IS NOT NULL AND weight IS NOT NULL))::HUGEINT)::BIGINT END AS ratio_of_sums
FROM number_series GROUP BY series_id
"""

KEYS_PRESENT_SQL = r"""
SELECT series_id, pos, value FROM number_series
WHERE value IN (SELECT key FROM key_bag WHERE key IS NOT NULL)
"""

KEYS_ABSENT_SQL = r"""
SELECT series_id, pos, value FROM number_series
WHERE value IS NOT NULL AND value NOT IN (SELECT key FROM key_bag WHERE key IS NOT NULL)
"""

APPEND_KEYS_SQL = r"""
SELECT key, count(*) AS n FROM (
  SELECT key FROM key_bag UNION ALL SELECT value AS key FROM number_series
) WHERE key IS NOT NULL GROUP BY key
"""

SIMILAR_TRACKS_SQL = r"""
WITH f AS (
  SELECT string_split(rtrim(regexp_replace(line, '\r$', ''), ' '), ' ') AS p FROM listen_lines
), v AS (
  SELECT list_transform(p, lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS p
  FROM f WHERE len(p) = 5
), listeners AS (
  SELECT DISTINCT p[1] AS u, p[2] AS track FROM v
  WHERE len(list_filter(p, lambda x: x IS NOT NULL)) = 5 AND (p[3] > 0 OR p[4] > 0)
), sizes AS (
  SELECT track, count(*) AS n FROM listeners GROUP BY track
), common AS (
  SELECT a.track AS track_id, b.track AS "similar", count(*) AS common
  FROM listeners a JOIN listeners b ON a.u = b.u AND a.track <> b.track GROUP BY ALL
), measured AS (
  SELECT track_id, "similar", common, common::DOUBLE / (s.n + t.n - common) AS similarity
  FROM common JOIN sizes s ON s.track = track_id JOIN sizes t ON t.track = "similar"
)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY similarity DESC, "similar") AS rank, "similar", common,
       similarity
FROM measured QUALIFY rank <= 10
"""


def series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "number_series")


def key_bag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "key_bag")


def keys_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    probes = series(spark, tables_dir).select("series_id", "pos", "value")
    return ops.key_membership(probes, "value", key_bag(spark, tables_dir), "key", present=True)


def keys_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    probes = series(spark, tables_dir).select("series_id", "pos", "value")
    return ops.key_membership(probes, "value", key_bag(spark, tables_dir), "key", present=False)


def append_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    new = series(spark, tables_dir).select(F.col("value").alias("key"))
    return ops.append_keys(key_bag(spark, tables_dir), new)


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    bag = key_bag(spark, tables_dir).select("key", "batch")
    ordered = ordering.sort_by_key(bag, [F.col("key").asc_nulls_first(), F.col("batch").asc_nulls_first()])
    return ordered.select("pos", "key", "batch")


def weighted_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weighted_mean(series(spark, tables_dir), "series_id", "value", "weight")


def is_sorted_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.is_sorted(series(spark, tables_dir), "series_id", "pos", "value", ops.STRICTLY_ASCENDING)


def is_sorted_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.is_sorted(series(spark, tables_dir), "series_id", "pos", "value", ops.NON_ASCENDING)


def valid_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_listens(read_line_table(spark, tables_dir, "listen_lines"))


def read_listens(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listening counts; rejected lines (file, offset, line, reason) are kept under ``lines``."""
    checked = checked_listens(read_line_table(spark, tables_dir, "listen_lines"))
    return split_checked(checked, ["file", "offset", *LISTEN_COLUMNS], f"{out_dir or run_dir(spark, 'read_listens')}/lines")


def top_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track, the user with the most local plays (ties to the smallest user)."""
    listens = valid_listens(spark, tables_dir)
    return ordering.top_per_group(listens, ["track_id"], "local_plays", "user_id", score_alias="score") \
        .select("track_id", "user_id", "score")


def track_play_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners, lines and play and skip totals per track."""
    return ops.track_play_totals(valid_listens(spark, tables_dir))


def similar_tracks_job(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The tracks that share most listeners with each track; rejected lines are kept under ``lines``."""
    found = read_listens(spark, tables_dir, out_dir or run_dir(spark, "similar_tracks_job"))
    return tracks.similar_tracks(tracks.track_listeners(found), k)


def recommend_tracks_job(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """New tracks that suit each user best; rejected lines are kept under ``lines``."""
    return tracks.recommend_tracks(read_listens(spark, tables_dir, out_dir or run_dir(spark, "recommend_tracks_job")), k)
