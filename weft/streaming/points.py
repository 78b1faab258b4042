"""Running and windowed in-circle statistics over a stream of points.

The point stream is a file source of ``(seq, arrived, line)`` rows.  Lines
are parsed with the same expressions as the batch reader, so a stream and a
batch read of the same rows give the same answer.  Small results,
such as one row per class, run in complete mode: each micro-batch writes
the whole current result as a snapshot folder named by its batch id, and
readers take the newest complete snapshot.  Windows run in update mode: a
micro-batch writes the windows it changed, and readers take the newest row
of each.  A replayed batch rewrites its own folder, so with the checkpoint
both are exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weft.operators.points import inside_circle, pi_columns
from weft.session import is_folder, path_exists, remove_folder
from weft.sources.checked import rows_where
from weft.sources.points import checked_points

POINT_SCHEMA = "seq bigint, arrived timestamp, line string"
DEFAULT_TRIGGER = "10 seconds"
# Snapshots that a running query leaves in place: one to read, others for readers that started earlier.
KEPT_SNAPSHOTS = 3


def watch_path(spark: SparkSession, path: str) -> str:
    """A path the file source can watch: a folder as is, one file through a
    glob that matches only its name."""
    if path_exists(spark, path) and not is_folder(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_point_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming rows ``(seq, arrived, line)`` from Parquet files under ``path``."""
    reader = spark.readStream.schema(POINT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(spark, path))


def classified(rows: DataFrame, radius: float = 1.0, inclusive: bool = False, sep: str = " ") -> DataFrame:
    """Parsed rows with ``reason`` (NULL when valid) and ``inside``."""
    out = checked_points(rows, sep)
    return out.withColumn("inside", F.when(F.col("reason").isNull(),
                                           inside_circle(F.col("x"), F.col("y"), radius, inclusive)))


def _valid(points: DataFrame) -> DataFrame:
    return rows_where(points, F.col("reason").isNull(), ["seq", "arrived", "x", "y", "inside"])


def running_counts(points: DataFrame) -> DataFrame:
    """Cumulative count per class (inside true or false); counts never expire."""
    return _valid(points).groupBy("inside").agg(F.count(F.lit(1)).alias("n"))


def running_ratio(points: DataFrame) -> DataFrame:
    """One global aggregate: cumulative inside and total counts."""
    valid = _valid(points)
    return valid.agg(F.count_if(F.col("inside")).alias("inside"), F.count(F.lit(1)).alias("total"))


def source_ratio(points: DataFrame) -> DataFrame:
    """Cumulative inside and total counts per ``source``; one with rejected lines only has a total of 0."""
    return points.groupBy("source").agg(F.count_if("inside").alias("inside"),
                                        F.count_if(F.col("reason").isNull()).alias("total"))


def windowed_ratio(points: DataFrame, length: str = "10 seconds", slide: str = "10 seconds") -> DataFrame:
    """Inside and total per arrival-time window; windows start at multiples of
    ``slide`` and last ``length``.  Every late row still counts in its window,
    so state grows with the number of windows."""
    valid = _valid(points)
    return (valid.groupBy(F.window("arrived", length, slide).alias("w"))
            .agg(F.count_if(F.col("inside")).alias("inside"), F.count(F.lit(1)).alias("total"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "inside", "total"))


def with_estimate(counts: DataFrame) -> DataFrame:
    """Add estimate = 4 * inside / total."""
    return counts.select(*[c for c in counts.columns if c not in ("inside", "total")],
                         *pi_columns(F.col("inside").cast("bigint"), F.col("total").cast("bigint")))


# ------------------------------------------------------------------- sinks

def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id:012d}"


def snapshot_writer(path: str, show: bool = False, label: str = "", keep: int = KEPT_SNAPSHOTS):
    """foreachBatch function writing each batch's complete result to its own folder.

    Of the snapshots that this run of the query writes, only the newest
    ``keep`` stay; those of earlier runs are left alone.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(path, batch_id))
        written.append(_batch_folder(path, batch_id))
        while len(written) > keep:
            remove_folder(batch.sparkSession, written.pop(0))
        if show:
            for row in batch.sparkSession.read.parquet(_batch_folder(path, batch_id)).collect():
                print(f"{label}batch {batch_id}: " + ", ".join(f"{k}={v}" for k, v in row.asDict().items()),
                      flush=True)
    return write


def per_batch_writer(path: str, summarize):
    """foreachBatch function writing ``summarize(batch)`` tagged with the batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        summarize(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("overwrite").parquet(_batch_folder(path, batch_id))
    return write


def split_writer(valid_path: str, rejected_path: str):
    """foreachBatch function writing valid and rejected rows of each batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        valid = rows_where(batch, F.col("reason").isNull(), ["seq", "arrived", "x", "y"])
        rejected = rows_where(batch, F.col("reason").isNotNull(), ["seq", "arrived", "line", "reason"])
        valid.write.mode("overwrite").parquet(_batch_folder(valid_path, batch_id))
        rejected.write.mode("overwrite").parquet(_batch_folder(rejected_path, batch_id))
    return write


def reject_writer(path: str, columns: Sequence[str] = ("seq", "arrived", "line", "reason")):
    """foreachBatch function writing the rejected rows of each batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows_where(batch, F.col("reason").isNotNull(), columns) \
            .write.mode("overwrite").parquet(_batch_folder(path, batch_id))
    return write


def latest_snapshot(spark: SparkSession, path: str, schema: str, first: Sequence[tuple] = ()) -> DataFrame:
    """The newest complete snapshot under ``path``; the rows ``first`` before any batch."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    best = None
    if fs.exists(jpath):
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                best = max(best or name, name)
    if best is None:
        return spark.createDataFrame(list(first), schema)
    return spark.read.parquet(f"{path}/{best}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All per-batch outputs under ``path``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def newest_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of the rows that batches wrote for the same ``keys``, the one of the latest batch."""
    values = [c for c in batches.columns if c not in (*keys, "batch_id")]
    newest = F.max_by(F.struct(*values), "batch_id").alias("_newest")
    return batches.groupBy(*keys).agg(newest).select(*keys, "_newest.*")


def start(df: DataFrame, writer, checkpoint: str, mode: str = "complete", trigger: str | None = DEFAULT_TRIGGER,
          available_now: bool = False) -> StreamingQuery:
    """Start ``df`` into a foreachBatch ``writer`` with a checkpoint and trigger."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query (a query
    started with ``available_now`` stops by itself)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    query.awaitTermination()
