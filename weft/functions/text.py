"""Line splitting rules of the raw text tables."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate prose tokens: space, tab, line feed, carriage
# return and form feed.  Vertical tab and no-break space belong to tokens.
PROSE_TOKEN = r"[^ \t\n\r\f]+"
# A token of the space-separated logs: any run of characters but U+0020.
SPACE_TOKEN = r"[^ ]+"


def drop_final_cr(line: Column) -> Column:
    """The line without one final U+000D, if it ends with one."""
    return F.regexp_replace(line, r"\r\z", "")


def space_tokens(line: Column) -> Column:
    """Maximal runs of characters other than U+0020, in order."""
    return F.regexp_extract_all(line, F.lit(SPACE_TOKEN), 0)


def single_space_fields(line: Column) -> Column:
    """Split on every single U+0020, keeping empty fields (also trailing ones)."""
    return separated_fields(line, " ")


def separated_fields(line: Column, sep: str) -> Column:
    """Split on every ``sep``, keeping empty fields (also trailing ones)."""
    return F.split(line, re.escape(sep), -1)


def drop_trailing_spaces(line: Column) -> Column:
    """The line without its trailing U+0020 characters."""
    return F.rtrim(line)


def prose_tokens(line: Column) -> Column:
    """Tokens of a prose line; case, punctuation and Unicode form are kept."""
    return F.regexp_extract_all(line, F.lit(PROSE_TOKEN), 0)
