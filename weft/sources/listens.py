"""Listening counts reader: ``user track local radio skips``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.numbers import unsigned_long
from weft.functions.text import drop_final_cr, drop_trailing_spaces, single_space_fields
from weft.sources.checked import accepted

LISTEN_COLUMNS = ("user_id", "track_id", "local_plays", "radio_plays", "skips")


def checked_listens(lines: DataFrame) -> DataFrame:
    """Every line with its five values and ``reason`` (NULL when valid)."""
    body = drop_trailing_spaces(drop_final_cr(F.col("line")))
    parsed = lines.select("file", "offset", "line", single_space_fields(body).alias("_f"))
    values = [unsigned_long(F.get(F.col("_f"), i)).alias(name) for i, name in enumerate(LISTEN_COLUMNS)]
    out = parsed.select("file", "offset", "line", F.size("_f").alias("_n"), *values)
    bad_field = F.lit(False)
    for name in LISTEN_COLUMNS:
        bad_field = bad_field | F.col(name).isNull()
    reason = F.when(F.col("_n") != 5, F.lit("field_count")).when(bad_field, F.lit("bad_field"))
    return out.withColumn("reason", reason)


def read_listens(lines: DataFrame) -> DataFrame:
    """Valid lines of exactly five unsigned 64-bit integers, in field order."""
    return accepted(checked_listens(lines), ("file", "offset", *LISTEN_COLUMNS))
