"""Corpus jobs over a folder of input tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.alignment import alignment_counts
from weft.llm.covertree import near_vectors
from weft.llm.decontaminate import find_leaks
from weft.llm.language import fit_languages, predict_languages
from weft.llm.lines import repeated_lines
from weft.llm.mixing import mix_sources
from weft.llm.neighbours import nearest_vectors
from weft.llm.quality import score_quality
from weft.llm.ranking import rank_documents
from weft.llm.sharding import place_on_shards
from weft.llm.simhash import near_duplicates
from weft.llm.tokens import read_documents, write_tokens
from weft.llm.toxicity import score_toxicity
from weft.sources.tables import read_table

SHARDS = 40
TOXIC_SCORE = 0.3
GOOD_SCORE = 0.5
VOCABULARY = "word_bpe_49k.json"
END_ID = 2
BYTE_LEVEL_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
NEAR_COSINE = 0.98


def fold(doc_id: Column, folds: int) -> Column:
    """Fixed fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def toxicity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels to learn toxicity from; the fold 2 of 4 is held out."""
    return read_table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 4) != 2).select("doc_id", "toxic")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score, verdict and evidence of every document."""
    scores = score_toxicity(read_table(spark, tables_dir, "documents"), toxicity_labels(spark, tables_dir))
    return scores.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "evidence", "cosines")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the passages."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mixture takes of every document, beside its source's size and target."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixture = mix_sources(documents)
    taken = mixture.picks.groupBy("row").agg(F.sum(F.col("end") - F.col("first")).alias("taken"))
    sources = spark.createDataFrame([(i, s.size, s.target) for i, s in enumerate(mixture.sources)],
                                    "source_no int, source_size bigint, target double")
    return mixture.rows.join(taken, "row", "left").join(sources, "source_no").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"))
    return place_on_shards(documents, [1.0] * SHARDS, next_weight=1.0).select(
        "doc_id", "size", "text_crc32", "law", F.col("shard").cast("int"), F.col("slot").cast("bigint"),
        F.col("grown_shard").cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document; the labels of fold 1 of 3 are held out."""
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "quality")
    return score_quality(read_table(spark, tables_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
        "statistics")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; the documents of fold 1 of 3 are held out."""
    documents, held_out = read_table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 3) == 1
    model = fit_languages(documents, documents.where(~held_out))
    return predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids as sequence files, and list the documents read back from them."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return read_documents(write_tokens(read_table(spark, tables_dir, "documents"), vocabulary, END_ID))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of documents that repeat an earlier line within two edits, and those they repeat."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))


def token_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary align in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment_counts(read_table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_LEVEL_VOCABULARY),
                            os.path.join(folder, PIECE_VOCABULARY))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies of every embedding within its label; one of each group is kept."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"), NEAR_COSINE).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=50)
