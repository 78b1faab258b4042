"""Mixing sources to target weights.

The words of every source form one stream, cut into blocks of equal length.
A mixture is a list of slots, grouped into output shards.  Each shard draws
how many of its slots every source fills from a multinomial distribution over
what the sources still owe; a slot's running number in its source, mapped
through a pseudorandom permutation of the source's blocks, names its block.
No block comes a second time before all others of its source came once.

Defined cases: a null source is a source of its own, last in order; null and
empty texts have no words and are never taken; repeated rows are separate
documents; an empty table gives an empty mixture.  Columns called ``row``,
``size`` or ``source_no`` in the input are replaced in the result of
``lay_out`` and left alone by ``mixed_documents``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from weft.llm.running import running_total
from weft.llm.storage import settle
from weft.llm.words import count_words

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 128
SLOTS_PER_SHARD = 65_536
SEED = 17

_WORD = re.compile(rb"[^\x20\x09-\x0d]+")


@dataclass
class Source:
    """One source, its words, and the words that the mixture should take of it."""
    name: str | None
    size: int
    target: float


@dataclass
class Mixture:
    """``rows``: the documents with ``row``, ``size`` and ``source_no``; ``picks``:
    the word ranges taken, as ``row``, ``shard``, ``repeat``, ``first`` and ``end``."""
    sources: list[Source]
    rows: DataFrame
    picks: DataFrame


def target_sizes(sizes: list[int], weights: tuple[float, ...] = WEIGHTS,
                 max_repeats: float = MAX_REPEATS) -> list[float]:
    """Words to take of each source: all words, shared by the repeating weights.

    A source gives at most ``max_repeats`` times its size; what exceeds that
    is shared anew among the others until none is above.
    """
    weight = np.resize(np.array(weights, float), len(sizes))
    most, targets = max_repeats * np.array(sizes, float), np.zeros(len(sizes))
    free = most > 0
    while free.any():
        left = sum(sizes) - targets[~free].sum()
        share = np.where(free, left * weight / weight[free].sum(), 0)
        above = free & (share > most)
        if not above.any():
            return np.where(free, share, targets).tolist()
        targets[above], free = most[above], free & ~above
    return targets.tolist()


def plan_shards(blocks: np.ndarray, draws: np.ndarray, slots_per_shard: int, seed: int) -> list[tuple]:
    """Rows (shard, source, first draw, draws, blocks of the source), from multinomial counts a shard."""
    random, left, done, plan = np.random.default_rng(seed), draws.copy(), np.zeros_like(draws), []
    for shard in range(-(-int(draws.sum()) // slots_per_shard)):
        slots = min(slots_per_shard, int(left.sum()))
        counts = left.copy() if slots == left.sum() else np.zeros_like(left)
        while (short := slots - int(counts.sum())) > 0:
            # No source fills more slots than it owes; the rest is drawn again.
            rest = left - counts
            counts = np.minimum(counts + random.multinomial(short, rest / rest.sum()), left)
        plan += [(shard, s, int(done[s]), int(counts[s]), int(blocks[s])) for s in np.flatnonzero(counts).tolist()]
        left, done = left - counts, done + counts
    return plan


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1, one for each key, at the given places.

    A four-round Feistel network permutes the next power of four; places that
    leave the range go through it again until they are back inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(2, size)) / 2)).astype(np.uint64)
    mask, limit = (np.uint64(1) << half) - np.uint64(1), size.astype(np.uint64)
    value, key, todo = index.astype(np.uint64), key.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        high, low = value[todo] >> half[todo], value[todo] & mask[todo]
        for turn in range(4):
            mixed = (low + key[todo] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            high, low = low, high ^ ((mixed ^ (mixed >> np.uint64(32))) & mask[todo])
        value[todo] = (high << half[todo]) | low
        todo &= value >= limit
    return value.astype(np.int64)


@F.pandas_udf(LongType())
def _block_of(draw: pd.Series, blocks: pd.Series, source: pd.Series) -> pd.Series:
    turn = draw // blocks
    return pd.Series(permuted((draw % blocks).to_numpy(), blocks.to_numpy(), (source * 1_000_003 + turn).to_numpy()))


def lay_out(documents: DataFrame) -> tuple[list[Source], DataFrame]:
    """The sources in order with their targets, and the documents with ``row``, ``size``, ``source_no``.

    The driver holds one entry for each source, not for their documents.
    """
    sized = settle(documents.withColumn("size", count_words(F.col("text"))).withColumn(
        "row", F.monotonically_increasing_id()), "mixing-documents")
    return _number_sources(sized)


def _number_sources(sized: DataFrame) -> tuple[list[Source], DataFrame]:
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()
    targets = target_sizes([r["size"] for r in found])
    sources = [Source(r["source"], r["size"], t) for r, t in zip(found, targets)]
    numbers = sized.sparkSession.createDataFrame([(s.name, i) for i, s in enumerate(sources)],
                                                 "_name string, source_no int")
    rows = sized.drop("source_no").join(numbers, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    return sources, rows


def mix_sources(documents: DataFrame, block_words: int = BLOCK_WORDS, slots_per_shard: int = SLOTS_PER_SHARD,
                seed: int = SEED) -> Mixture:
    """Draw a mixture as long as all ``documents`` (``doc_id``, ``text``, ``source``, ...) together."""
    sources, rows = lay_out(documents)
    blocks = np.array([-(-s.size // block_words) for s in sources], np.int64)
    draws = np.array([round(s.target / s.size * b) if s.size else 0 for s, b in zip(sources, blocks)], np.int64)
    plan = documents.sparkSession.createDataFrame(plan_shards(blocks, draws, slots_per_shard, seed),
                                                  "shard int, source_no int, first bigint, draws bigint, blocks bigint")
    slots = plan.repartition("shard", "source_no").select(
        "shard", "source_no", "blocks", F.explode(F.expr("sequence(first, first + draws - 1)")).alias("draw"))
    slots = slots.select("shard", "source_no", F.expr("draw div blocks").cast("int").alias("repeat"),
                         _block_of("draw", "blocks", "source_no").alias("block"))

    narrow = rows.where("size > 0").select("row", "doc_id", "size", "source_no")
    placed = running_total(narrow, "source_no", ["doc_id", "size", "row"], F.col("size"), "start")
    spans = placed.withColumn("block", F.explode(F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))).select(
        "row", "source_no", "block",
        F.greatest(F.lit(0), F.col("block") * block_words - F.col("start")).alias("first"),
        F.least("size", (F.col("block") + 1) * block_words - F.col("start")).alias("end"))
    # The slots come from a short plan; the hint keeps Spark from taking them for as few rows and broadcasting them.
    return Mixture(sources, rows, spans.join(slots.hint("merge"), ["source_no", "block"]).drop("source_no", "block"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mixture as documents, with the columns of ``documents``.

    The words that one pass over a source takes of a document form one row:
    the whole text if all of it is taken, else the ranges taken, in order,
    joined by line breaks.
    """
    # The other columns travel together, so that none of their names matters here.
    others = {c: F.col(f"own.{i}") for i, c in enumerate(documents.columns) if c not in ("doc_id", "text", "source")}
    own = F.struct(F.lit(0).alias("none"), *[F.col(c).alias(str(i)) for i, c in enumerate(documents.columns) if c in others])
    mixture = mix_sources(documents.select("doc_id", "text", "source", own.alias("own")))
    taken = mixture.picks.groupBy("row", "repeat").agg(
        F.sort_array(F.collect_list(F.struct("first", "end"))).alias("_taken"))
    kept = mixture.rows.join(taken, "row").withColumn("text", cut_words(F.col("text"), F.col("_taken")))
    changed = others | ({"n_chars": F.length("text").cast("bigint")} if "n_chars" in others else {})
    return kept.select(*[changed.get(c, F.col(c)).alias(c) for c in documents.columns])


def cut_words(text: Column, ranges: Column) -> Column:
    """The given ranges of a text's words, with the white space between them kept."""
    @F.pandas_udf("string")
    def of(texts: pd.Series, taken: pd.Series) -> pd.Series:
        return pd.Series([take_words(t, [(r["first"], r["end"]) for r in rs]) for t, rs in zip(texts, taken)])
    return of(text, ranges)


def take_words(text: str, ranges: list[tuple[int, int]]) -> str:
    """Words of ``text`` in the given ranges; touching ranges are one."""
    joined: list[list[int]] = []
    for first, end in ranges:
        if joined and joined[-1][1] == first:
            joined[-1][1] = end
        else:
            joined.append([first, end])
    raw = text.encode()
    places = [m.span() for m in _WORD.finditer(raw)]
    if joined == [[0, len(places)]]:
        return text
    return b"\n".join(raw[places[a][0]:places[b - 1][1]] for a, b in joined).decode()
