"""Content-keyed tables stored as versions that share unchanged parts.

A keyed table is a folder of versions ``v00000001``, ``v00000002``, ...  The
hash of a row's key gives its part.  A version holds the parts that its
update touched, and a list of the folders of all parts, which names earlier
versions for the others.  That list is written last and readers take the
newest version that has one, so they see the old or the new table, never a
mix.  One writer at a time is assumed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KEY = "row_key"
# Parts of a new table.  More of them make small updates of large tables cheaper.
PARTS = 16
PART_LIST = "_parts.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _versions(spark: SparkSession, path: str, marker: str | None = "_SUCCESS") -> list[int]:
    """Numbers of the table's versions; with a ``marker`` only of those that hold this file."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if not marker or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
                found.append(int(name[1:]))
    return sorted(found)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version, or None for a new table."""
    versions = _versions(spark, path)
    return f"{path}/v{versions[-1]:08d}" if versions else None


def next_version(spark: SparkSession, path: str) -> str:
    """Folder of a version to write; one that a failed write left behind keeps its number."""
    versions = _versions(spark, path, marker=None)
    return f"{path}/v{(versions[-1] if versions else 0) + 1:08d}"


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of the unparted table at ``path``."""
    target = next_version(df.sparkSession, path)
    df.write.mode("errorifexists").parquet(target)
    return target


@dataclass
class TableVersion:
    """Columns of a keyed table and the folders of its parts, relative to the table's."""
    parts: int
    schema: StructType
    folders: dict[str, str]

    def read(self, spark: SparkSession, path: str, parts: Sequence[str] | None = None) -> DataFrame:
        """The rows of the given parts (default: all); cells that a part lacks are NULL."""
        folders = [f"{path}/{f}" for p, f in self.folders.items() if parts is None or p in parts]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)


def current_version(spark: SparkSession, path: str) -> TableVersion | None:
    """The newest complete version of a keyed table, or None for a new table."""
    versions = _versions(spark, path, PART_LIST)
    if not versions:
        return None
    fs, jpath, jvm = _fs(spark, f"{path}/v{versions[-1]:08d}/{PART_LIST}")
    stream = fs.open(jpath)
    try:
        found = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return TableVersion(found["parts"], StructType.fromJson(found["schema"]), found["folders"])


def _complete(spark: SparkSession, target: str, version: TableVersion) -> None:
    """Write the part list of the version at ``target``, which makes it the current one."""
    fs, jpath, jvm = _fs(spark, f"{target}/{PART_LIST}")
    draft = jpath.suffix(".draft")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps({
        "parts": version.parts, "schema": version.schema.jsonValue(), "folders": version.folders}).encode()))
    stream.close()
    if not fs.rename(draft, jpath):
        raise OSError(f"could not complete {target}")


def _write_parts(df: DataFrame, folder: str, part: Column) -> dict[str, str]:
    """Write ``df`` by ``part``; returns the folder of every part that got rows."""
    # The hint lets adaptive execution cut large parts into several files and write small ones as one.
    df.withColumn("_part", part).hint("rebalance", "_part").write.partitionBy("_part").parquet(folder)
    fs, jpath, _ = _fs(df.sparkSession, folder)
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return {n.partition("=")[2]: f"{folder}/{n}" for n in names if n.startswith("_part=")}


def read_keyed_table(spark: SparkSession, path: str, cells: Sequence[str] | None = None) -> DataFrame:
    """The newest version of a keyed table, with the wanted cells.

    A wanted cell the table never had is returned as NULL strings.  A table
    with no version yet reads as empty.
    """
    version = current_version(spark, path)
    if version is None:
        cols = ", ".join(f"`{c}` string" for c in [KEY, *(cells or [])])
        return spark.createDataFrame([], cols)
    table = version.read(spark, path)
    if cells is None:
        return table
    present = set(table.columns)
    return table.select(KEY, *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in cells])


def collapse_updates(updates: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key: identical updates collapse; differing updates of one
    key raise an error when the result is computed."""
    cells = [c for c in updates.columns if c != key]
    packed = F.struct(*[F.col(c) for c in cells])
    return (updates.groupBy(key).agg(F.min(packed).alias("_lo"), F.max(packed).alias("_hi"))
            .select(key, F.when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
                    .otherwise(F.raise_error(F.concat(F.lit("conflicting updates for key "), F.col(key))))
                    .alias("_u"))
            .select(key, *[F.col(f"_u.{c}").alias(c) for c in cells]))


def merge_updates(current: DataFrame, updates: DataFrame, key: str = KEY) -> DataFrame:
    """Merge keyed updates, one row per key, into a table.

    New keys are inserted; for existing keys each non-NULL supplied cell
    replaces the stored one (NULL means unchanged); columns new to the table
    are added.
    """
    cells = [c for c in updates.columns if c != key]
    old_cols = [c for c in current.columns if c != key]
    merged = current.alias("o").join(updates.alias("u"), key, "full")
    out = [F.col(key)]
    for c in dict.fromkeys(old_cols + cells):
        if c in cells and c in old_cols:
            out.append(F.coalesce(F.col(f"u.{c}"), F.col(f"o.{c}")).alias(c))
        elif c in cells:
            out.append(F.col(f"u.{c}").alias(c))
        else:
            out.append(F.col(f"o.{c}").alias(c))
    return merged.select(*out)


def upsert_keyed_table(spark: SparkSession, path: str, updates: DataFrame, key: str = KEY,
                       parts: int = PARTS) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` as a new version; return it.

    Identical updates of one key collapse; differing ones are an error, and
    the table stays as it was.  Only the parts that hold an updated key are
    read and written.  ``parts`` is their number in a new table.
    """
    version, target = current_version(spark, path), next_version(spark, path)
    part = F.pmod(F.xxhash64(key), F.lit(version.parts if version else parts))
    changes = collapse_updates(updates, key)
    if version is None:
        version, written = TableVersion(parts, changes.schema, {}), _write_parts(changes, f"{target}/rows", part)
    else:
        # Kept on the executors' disks, as they tell the parts to read before they are merged.
        changes = changes.persist(StorageLevel.DISK_ONLY)
        try:
            touched = [str(row[0]) for row in changes.select(part).distinct().collect()]
            merged = merge_updates(version.read(spark, path, touched), changes, key)
            written = _write_parts(merged, f"{target}/rows", part)
        finally:
            changes.unpersist()
        version.schema = merged.schema
    # Relative folders, so that a table can be moved.
    version.folders |= {p: folder[len(path) + 1:] for p, folder in written.items()}
    _complete(spark, target, version)
    return version.read(spark, path)
