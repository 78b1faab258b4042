"""Point stream jobs over a folder of input tables.

Each job reads ``point_lines`` as a stream, keeps its state and progress in
a checkpoint folder, runs until it has caught up with the available rows,
and returns its final result read back from what it wrote.  Starting a job
again with the same ``out_dir`` resumes from the checkpoint: rows already
counted are not counted again and rows not yet read are not skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import run_dir, table_path
from weft.sources.textfiles import read_text_lines
from weft.streaming import points as sp

COUNTS_SCHEMA = "inside boolean, n bigint"
RATIO_SCHEMA = "inside bigint, total bigint, estimate double"


def _source(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    return sp.classified(sp.read_point_stream(spark, table_path(tables_dir, "point_lines"), max_files))


def stream_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Valid points as they arrive (rejected rows quarantined): seq, arrived, x, y."""
    out = out_dir or run_dir(spark, "stream_points")
    q = sp.start(_source(spark, tables_dir, max_files), sp.split_writer(f"{out}/points", f"{out}/rejects"),
                 f"{out}/checkpoint", mode="append", available_now=True)
    sp.run_until_caught_up(q)
    return sp.read_batches(spark, f"{out}/points", "seq bigint, arrived timestamp, x double, y double, batch_id bigint") \
        .select("seq", "arrived", "x", "y")


def stream_batch_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Inside and outside counts of each micro-batch: batch_id, inside, n."""
    out = out_dir or run_dir(spark, "stream_batch_counts")
    q = sp.start(_source(spark, tables_dir, max_files), sp.per_batch_writer(f"{out}/batches", sp.running_counts),
                 f"{out}/checkpoint", mode="append", available_now=True)
    sp.run_until_caught_up(q)
    return sp.read_batches(spark, f"{out}/batches", "inside boolean, n bigint, batch_id bigint") \
        .select("batch_id", "inside", "n")


def stream_batch_ratio(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Pi estimate from each micro-batch alone: batch_id, inside, total, estimate."""
    out = out_dir or run_dir(spark, "stream_batch_ratio")
    q = sp.start(_source(spark, tables_dir, max_files), sp.per_batch_writer(f"{out}/batches", _batch_ratio),
                 f"{out}/checkpoint", mode="append", available_now=True)
    sp.run_until_caught_up(q)
    return sp.read_batches(spark, f"{out}/batches", f"{RATIO_SCHEMA}, batch_id bigint") \
        .select("batch_id", "inside", "total", "estimate")


def _batch_ratio(batch: DataFrame) -> DataFrame:
    return sp.with_estimate(sp.running_ratio(batch))


def stream_running_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files: int | None = None, trigger: str | None = None,
                          show: bool = False) -> DataFrame:
    """Cumulative count per class over the whole stream: inside, n.

    With ``trigger`` (such as '10 seconds') the query runs on that interval;
    without, it reads what is available and stops.
    """
    out = out_dir or run_dir(spark, "stream_running_counts")
    q = sp.start(sp.running_counts(_source(spark, tables_dir, max_files)),
                 sp.snapshot_writer(f"{out}/snapshots", show=show, label="counts "), f"{out}/checkpoint",
                 trigger=trigger, available_now=trigger is None)
    sp.run_until_caught_up(q)
    return sp.latest_snapshot(spark, f"{out}/snapshots", COUNTS_SCHEMA)


def stream_running_ratio(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files: int | None = None, trigger: str | None = None,
                         show: bool = False) -> DataFrame:
    """Cumulative inside, total and estimate over the whole stream (one row)."""
    out = out_dir or run_dir(spark, "stream_running_ratio")
    q = sp.start(sp.with_estimate(sp.running_ratio(_source(spark, tables_dir, max_files))),
                 sp.snapshot_writer(f"{out}/snapshots", show=show, label="pi "), f"{out}/checkpoint",
                 trigger=trigger, available_now=trigger is None)
    sp.run_until_caught_up(q)
    return sp.latest_snapshot(spark, f"{out}/snapshots", RATIO_SCHEMA, [(0, 0, None)])


def stream_windowed_ratio(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          length: str = "10 seconds", slide: str = "10 seconds",
                          max_files: int | None = None) -> DataFrame:
    """Pi estimate per arrival-time window, late rows counted in their own window.

    A batch writes only the windows that its rows fall in, with their new totals.
    """
    out = out_dir or run_dir(spark, "stream_windowed_ratio")
    q = sp.start(sp.with_estimate(sp.windowed_ratio(_source(spark, tables_dir, max_files), length, slide)),
                 sp.per_batch_writer(f"{out}/windows", lambda changed: changed), f"{out}/checkpoint", mode="update",
                 available_now=True)
    sp.run_until_caught_up(q)
    schema = f"window_start timestamp, window_end timestamp, {RATIO_SCHEMA}, batch_id bigint"
    return sp.newest_rows(sp.read_batches(spark, f"{out}/windows", schema), ["window_start", "window_end"])


def stream_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
               trigger: str = sp.DEFAULT_TRIGGER, max_files: int | None = None) -> DataFrame:
    """Running class counts on a trigger, printed after each trigger and
    resumable from the checkpoint under ``out_dir``."""
    out = out_dir or run_dir(spark, "stream_run")
    return stream_running_counts(spark, tables_dir, out, max_files, trigger, show=True)


def stream_pi_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  trigger: str = sp.DEFAULT_TRIGGER, max_files: int | None = None) -> DataFrame:
    """The running pi estimate with checkpointed state, printed after each
    batch and resumable; rejected lines are quarantined."""
    out = out_dir or run_dir(spark, "stream_pi_job")
    rows = _source(spark, tables_dir, max_files)
    rejects = sp.start(rows, sp.reject_writer(f"{out}/rejects"), f"{out}/checkpoint_rejects",
                       mode="append", trigger=trigger)
    try:
        result = stream_running_ratio(spark, tables_dir, f"{out}/ratio", max_files, trigger, show=True)
        sp.run_until_caught_up(rejects)
    finally:
        rejects.stop()
    return result.select("inside", "total", F.col("estimate"))


def stream_point_files_job(spark: SparkSession, text_dir: str, out_dir: str | None = None,
                           sep: str = ";") -> DataFrame:
    """Running pi estimate for each source of points, from a folder in which text files land.

    The folder that a file lies in names its source; a leading ``name=`` is
    not part of it.  Each run takes the files that landed since the last one
    with the same ``out_dir`` and keeps the counts in checkpointed state;
    rejected lines go to ``rejects``.
    """
    out = out_dir or run_dir(spark, "stream_point_files_job")
    lines = read_text_lines(spark, text_dir, streaming=True)
    rows = sp.classified(lines.withColumn("source", F.regexp_extract("file", "([^/=]+)/[^/]+$", 1)), sep=sep)
    sp.run_until_caught_up(sp.start(
        rows, sp.reject_writer(f"{out}/rejects", ["file", "source", "line", "reason"]), f"{out}/checkpoint_rejects",
        mode="append", available_now=True))
    sp.run_until_caught_up(sp.start(
        sp.with_estimate(sp.source_ratio(rows)), sp.snapshot_writer(f"{out}/snapshots"), f"{out}/checkpoint",
        available_now=True))
    return sp.latest_snapshot(spark, f"{out}/snapshots", f"source string, {RATIO_SCHEMA}")
