"""Result sinks: Parquet tables, sorted text reports, month folders, pair files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.ordering import with_row_index
from weft.sources.textfiles import scan_text_files


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing it, and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_text_report(df: DataFrame, key: str | Column, value: str | Column, path: str,
                      partition_by: str | None = None) -> None:
    """Write ``key<TAB>value`` lines in ascending byte order of key, replacing ``path``.

    The sort is a range-partitioned global order, so part files follow one
    another in key order.  With ``partition_by`` one folder per value of that
    column is written; rows are range-partitioned on (folder, key), so a
    large folder is written by several tasks whose part files follow one
    another in key order.
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    line = F.concat(k, F.lit("\t"), v.cast("string")).alias("value")
    if partition_by:
        out = (df.select(F.col(partition_by), k.alias("_k"), line)
               .repartitionByRange(partition_by, "_k").sortWithinPartitions(partition_by, "_k").drop("_k"))
        out.write.mode("overwrite").partitionBy(partition_by).text(path)
    else:
        df.select(k.alias("_k"), line).orderBy("_k").drop("_k").write.mode("overwrite").text(path)


def read_text_report(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written report in file order: pos (from 0) and line."""
    lines = scan_text_files(spark, path)
    return with_row_index(lines, ["file", "offset"], "pos").select("pos", F.col("line"))


def write_by_month(records: DataFrame, path: str, ts: str = "ts") -> None:
    """Write records into one folder per calendar month of ``ts``, all years
    pooled, replacing ``path``.  A month without records gets no folder."""
    (records.withColumn("month", F.month(ts))
     .write.mode("overwrite").partitionBy("month").parquet(path))


def _class_tags(jvm) -> list:
    """Scala's tags of the classes of keys and values."""
    return [jvm.scala.reflect.ClassTag.apply(jvm.java.lang.Class.forName(f"java.lang.{n}")) for n in ("Long", "String")]


def write_sequence_file(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write two columns as an uncompressed Hadoop SequenceFile of 64-bit integer keys and texts.

    The rows go from the DataFrame to Hadoop's writer inside the JVM; a NULL
    text is written as an empty one.
    """
    jvm = df.sparkSession.sparkContext._jvm
    encoders, factory = jvm.org.apache.spark.sql.Encoders, jvm.org.apache.spark.WritableFactory
    pairs = df.select(F.col(key).cast("bigint").alias("_1"), F.coalesce(F.col(value), F.lit("")).alias("_2"))
    typed = getattr(pairs._jdf, "as")(encoders.tuple(encoders.LONG(), encoders.STRING()))
    jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(
        typed.rdd(), *_class_tags(jvm), factory.longWritableFactory(), factory.stringWritableFactory()).saveAsSequenceFile(
        path, jvm.scala.Option.empty())


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of a SequenceFile as ``(key bigint, value string)``, read inside the JVM."""
    jvm, context = spark.sparkContext._jvm, spark.sparkContext._jsc.sc()
    encoders, converters = jvm.org.apache.spark.sql.Encoders, jvm.org.apache.spark.WritableConverter
    pairs = context.sequenceFile(path, context.defaultMinPartitions(), *_class_tags(jvm),
                                 converters.longWritableConverterFn(), converters.stringWritableConverterFn())
    rows = spark._jsparkSession.createDataset(pairs, encoders.tuple(encoders.LONG(), encoders.STRING()))
    return DataFrame(rows.toDF(), spark).toDF("key", "value")
