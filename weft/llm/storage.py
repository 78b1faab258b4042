"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from weft.session import remove_folder, run_dir, shared_dir

_scopes: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``settle`` writes inside the block when it ends.

    Write the results that you need elsewhere before that, as they are read
    from those tables.
    """
    made: list[str] = []
    _scopes.append(made)
    try:
        yield
    finally:
        _scopes.remove(made)
        for path in made:
            remove_folder(spark, path)


def settle(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder, and read back.

    What follows starts from the files, so a lost executor costs no more
    than its own tasks, and several readers do not repeat the work.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    if _scopes:
        _scopes[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` checkpointed in the shared folder, for the steps of a loop."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
