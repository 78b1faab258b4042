"""Words of whole texts, for the operators that compare or count them."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

_TERM = re.compile(r"\w+")
# Lower-case letters, digits and underscores; a space for every other ASCII character.
_ASCII = bytes(ord(c.lower()) if _TERM.match(c) else 32 for c in map(chr, range(128))) + bytes(128)


def terms(text: str | None) -> list[str]:
    """Lower-case runs of letters, digits and underscores, in order; none for null."""
    if not text:
        return []
    return text.encode().translate(_ASCII).decode().split() if text.isascii() else _TERM.findall(text.lower())


def count_words(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([len(t.encode().split()) if t else 0 for t in texts], dtype="int64")
    return of(text)
