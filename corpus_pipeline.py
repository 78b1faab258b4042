"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept and returns the
documents it keeps; the last also says on which shard each one belongs.

Defined cases: null and empty texts have no toxic words and hold no benchmark
items; they are near duplicates of each other, so one stays, and the mixture
leaves it out, as it has no words.  Repeated rows are near duplicates of each
other, but share an id, so all of them stay.  Further columns keep their
values, unless they are called ``shard`` or ``slot``.  Empty tables give an
empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.decontaminate import find_leaks
from weft.llm.jobs import SHARDS, TOXIC_SCORE, toxicity_labels
from weft.llm.mixing import mixed_documents
from weft.llm.sharding import place_on_shards
from weft.llm.simhash import near_duplicates
from weft.llm.storage import temporary_tables
from weft.llm.toxicity import score_toxicity
from weft.session import remove_folder, run_dir
from weft.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less those whose id is in ``dropped``."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit."""
    scores = score_toxicity(docs, toxicity_labels(spark, sf_dir))
    return _without(docs, scores.where(F.col("score") >= TOXIC_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    groups = near_duplicates(docs, shingle_words=4, max_distance=4)
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    return _without(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' texts in the amounts that the source weights ask for."""
    return mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and their slot in it."""
    return place_on_shards(docs, [1.0] * SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is written before the next reads it.

    Only the last result stays in the shared folder.
    """
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        with temporary_tables(spark):
            kept = stage(spark, docs, sf_dir)
            kept.write.parquet(path)
        if before:
            remove_folder(spark, before)
        docs, before = spark.read.schema(kept.schema).parquet(path), path
    return docs
