"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint holds, for each of 64 bits, whether more than half
of its word shingles have that bit set in their hash.  Documents whose
fingerprints differ in few bits are linked, and linked documents form groups.

Defined cases: a null, empty or blank text has no words and the fingerprint
zero, and is linked like any other; a text with fewer words than a shingle
is one shingle; repeated rows get the same fingerprint and group; an empty
table gives an empty result.  Only the two named columns are read, so further
columns of any name do no harm.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from weft.llm.components import connected_components
from weft.llm.storage import settle

SEED = 42
# Shingles whose bits are summed at a time, so that a very long text needs little memory.
CHUNK = 1 << 15

# The 64 bits fall into seven blocks.  Fingerprints that differ in at most
# four bits agree in at least three whole blocks.
WIDTHS = (10, 9, 9, 9, 9, 9, 9)
MAX_DISTANCE = len(WIDTHS) - 3

# Reference fingerprints: alternating runs of 1, 2, 4, ... 32 set bits, and two mixtures of them.
PIVOTS = (0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F, 0x00FF00FF00FF00FF,
          0x0000FFFF0000FFFF, 0x00000000FFFFFFFF, 0x6666666666666666, 0x6996966969966996)


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint of one text; ASCII letters count as lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        part = words[start:start + CHUNK + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) > shingle_words else [part]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint32)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Fingerprint of a text column as a (signed) bigint."""
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))
    return of(text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _block_masks() -> list[int]:
    masks, low = [], 0
    for width in WIDTHS:
        masks.append(_signed(((1 << width) - 1) << low))
        low += width
    return masks


def link_fingerprints(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs of different fingerprints that differ in at most ``max_distance`` bits.

    ``nodes`` has ``fingerprint`` (distinct) and ``node``; returns the links
    ``a`` and ``b`` between nodes.

    Fingerprints meet under each choice of three whole blocks they agree in.
    A pair that meets is first held against the pivot table: distances to a
    reference fingerprint can differ by no more than the pair's own distance,
    so the largest difference over all references discards most pairs; the
    rest are compared bit by bit.  A pair is kept under its first choice of
    blocks only, so every link comes out once.

    The join merges whatever the size of ``nodes``: each fingerprint enters it
    once for every choice, which Spark's estimate leaves out, so it would
    broadcast a table far larger than the driver's memory.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    blocks, bits = _block_masks(), F.col("fingerprint")
    choices = []
    for chosen in combinations(range(len(blocks)), 3):
        mask = 0
        for i in chosen:
            mask |= blocks[i]
        choices.append(F.struct(F.lit(sum(1 << i for i in chosen)).alias("blocks"),
                                bits.bitwiseAND(F.lit(mask)).alias("value")))
    table = F.lit(0).cast("bigint")
    for i, pivot in enumerate(PIVOTS):
        distance = F.bit_count(bits.bitwiseXOR(F.lit(_signed(pivot)))).cast("bigint")
        table = table.bitwiseOR(F.shiftleft(distance, 7 * i))
    keyed = nodes.select("node", "fingerprint", table.alias("pivots"), F.inline(F.array(*choices)))
    left, right = keyed.alias("l"), keyed.alias("r")

    near_pivots = F.lit(True)
    for i in range(len(PIVOTS)):
        own, other = (F.shiftright(F.col(f"{side}.pivots"), 7 * i).bitwiseAND(F.lit(127)) for side in "lr")
        near_pivots &= F.abs(own - other) <= max_distance
    differing = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    equal = F.lit(0)
    for i, mask in enumerate(blocks):
        equal = equal + F.when(differing.bitwiseAND(F.lit(mask)) == 0, 1 << i).otherwise(0)
    further = equal.bitwiseXOR(F.col("l.blocks"))
    first_choice = (further == 0) | (further.bitwiseAND(-further) > F.col("l.blocks"))
    met = (F.col("l.blocks") == F.col("r.blocks")) & (F.col("l.value") == F.col("r.value"))
    return left.join(right.hint("merge"), met & (F.col("l.fingerprint") < F.col("r.fingerprint")) & near_pivots
                     & (F.bit_count(differing) <= max_distance) & first_choice).select(
        F.col("l.node").alias("a"), F.col("r.node").alias("b"))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the
    smallest id reachable over links.  Documents with equal fingerprints
    count as one node, so copies add no links.
    """
    prints = settle(documents.select(F.col(id_col).alias("doc_id"),
                                     fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    nodes = settle(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    groups = connected_components(link_fingerprints(nodes, max_distance))
    # Written first: Spark then knows both sizes and can split a fingerprint that many documents share.
    nodes = settle(nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")), "fingerprint-groups")
    return prints.join(nodes, "fingerprint").select("doc_id", "fingerprint", "component_id")
