"""Network prefixes of IPv4 address text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ip_prefix(address: Column, strip_spaces: bool = True) -> Column:
    """The /16 prefix of an address as text: 'a.b.c.d' gives 'a.b.0.0'.

    The first two '.'-separated parts are kept as written, not renumbered;
    'a.b.c' also gives 'a.b.0.0'.  Fewer than two parts give NULL.
    """
    text = F.regexp_replace(address, " ", "") if strip_spaces else address
    parts = F.split(text, r"\.", -1)
    return F.when(F.size(parts) >= 2,
                  F.concat(F.get(parts, 0), F.lit("."), F.get(parts, 1), F.lit(".0.0")))
