"""Token statistics over prose lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.text import prose_tokens


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token: file, offset, pos (index in the line) and word.

    Tokens are runs of characters other than space, tab, line feed,
    carriage return and form feed; text is kept exactly.
    """
    return lines.select("file", "offset", F.posexplode(prose_tokens(F.col("line"))).alias("pos", "word")) \
        .select("file", "offset", F.col("pos").cast("int").alias("pos"), "word")


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct token, compared byte for byte: word, n."""
    words = lines.select(F.explode(prose_tokens(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def letter_count(lines: DataFrame) -> DataFrame:
    """Code points other than U+0020 over all lines: one row, n (0 if empty)."""
    per_line = F.length(F.translate(F.col("line"), " ", ""))
    return lines.agg(F.coalesce(F.sum(per_line), F.lit(0)).cast("bigint").alias("n"))
