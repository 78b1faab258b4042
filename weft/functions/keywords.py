"""Keyword field forms of the search log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyword_list(raw: Column) -> Column:
    """The '+'-separated pieces of ``raw``, empty pieces dropped, in order."""
    return F.array_remove(F.split(raw, r"\+", -1), "")


def stored_keywords(raw: Column) -> Column:
    """``raw`` with a '+' appended when it holds none (the stored cell form)."""
    return F.when(F.instr(raw, "+") > 0, raw).otherwise(F.concat(raw, F.lit("+")))


def plain_keywords(stored: Column) -> Column:
    """``stored`` without one trailing '+' (the printable form)."""
    return F.regexp_replace(stored, r"\+\z", "")
