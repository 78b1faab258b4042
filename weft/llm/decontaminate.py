"""Documents that contain benchmark items.

Every passage of every document is a BM25 query against an inverted index of
the benchmark's items.  Items whose score reaches a share of what the item's
own text would score are retrieved, with block-max bounds to pass over the
others, and kept if both their question and their answer overlap the passage.

Defined cases: null and empty texts and items match nothing; equal items are
all reported; of passages that score alike the first counts; repeated rows
are reported each; empty tables give an empty result.  Further columns of the
inputs are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.blockmax import BlockMaxIndex
from weft.llm.storage import settle
from weft.llm.words import terms

K1, B = 1.2, 0.75
# Items in one index; a larger benchmark is searched in several passes over the documents.
ITEMS_PER_INDEX = 50_000
MIN_SHARE = 0.5
MIN_OVERLAP = 0.5
# A passage is two steps long and starts at every step, so any shorter text lies whole in one.
MIN_STEP = 64
# Without an answer column the last part of an item's words counts as its answer.
ANSWER_SHARE = 0.25


@dataclass
class ItemStatistics:
    """Number of items with words, their mean and largest number of words, and the items that hold each term."""
    items: int
    mean: float
    largest: int
    seen: dict[str, int]


class ItemIndex:
    """BM25 index of benchmark items, with the words that verify a match."""

    def __init__(self, ids: list, questions: list[list[str]], answers: list[list[str]], statistics: ItemStatistics):
        self.ids, self.questions, self.answers = ids, questions, answers
        items = [q + a for q, a in zip(questions, answers)]
        self.number = {t: i for i, t in enumerate(sorted({t for item in items for t in item}))}
        lengths = np.array([len(i) for i in items], float)
        counted = [np.unique([self.number[t] for t in item], return_counts=True) for item in items]
        seen = np.array([statistics.seen[t] for t in self.number], float)
        idf = np.log1p((statistics.items - seen + 0.5) / (seen + 0.5))
        rows = [(t, idf[t] * c * (K1 + 1) / (c + K1 * (1 - B + B * n / statistics.mean)))
                for (t, c), n in zip(counted, lengths)]
        self.own_score = np.array([w.sum() for _, w in rows])
        self.index = BlockMaxIndex(rows, len(self.number), block=8)
        self.step = max(MIN_STEP, statistics.largest)

    def search(self, text: str | None, min_share: float, min_overlap: float) -> Iterator[tuple]:
        """Item, first word, score share, question and answer overlap of each item's best passage."""
        words = terms(text)
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        least = min_share * self.own_score
        best: dict[int, tuple] = {}
        for start in self._promising(numbers, least, 0, max(1, -(-len(words) // self.step) - 1)):
            rows, scores = self._retrieve(numbers[start:start + 2 * self.step], least)
            passage = words[start:start + 2 * self.step]
            pairs = set(zip(passage, passage[1:])) if len(rows) else set()
            for row, score in zip(rows.tolist(), scores):
                share = float(score / self.own_score[row])
                if row in best and best[row][1] >= share:
                    continue
                overlaps = overlap(self.questions[row], passage, pairs), overlap(self.answers[row], passage, pairs)
                if min(overlaps) >= min_overlap:
                    best[row] = (start, share, *overlaps)
        for row, found in sorted(best.items()):
            yield self.ids[row], *found

    def _promising(self, numbers: np.ndarray, least: np.ndarray, first: int, end: int) -> Iterator[int]:
        """Starts of the passages ``first`` to ``end`` that may hold an item.

        A stretch of text scores no lower than any passage in it, so the
        stretches are halved and those without an item are passed over.
        """
        if len(self._retrieve(numbers[first * self.step:(end + 1) * self.step], least)[0]):
            if end - first == 1:
                yield first * self.step
            else:
                middle = (first + end) // 2
                yield from self._promising(numbers, least, first, middle)
                yield from self._promising(numbers, least, middle, end)

    def _retrieve(self, numbers: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        query = np.unique(numbers)
        query = query[np.searchsorted(query, 0):]
        return self.index.above(query, np.ones(len(query)), least)


def overlap(part: list[str], passage: list[str], pairs: set[tuple[str, str]]) -> float:
    """Share of a part's words that stand in a word pair the passage has too.

    A part of one word counts if the passage has the word; no words overlap fully.
    """
    if len(part) < 2:
        return float(not part or part[0] in passage)
    shared = [p in pairs for p in zip(part, part[1:])]
    return sum(map(max, [False, *shared], [*shared, False])) / len(part)


def find_leaks(documents: DataFrame, items: DataFrame, min_share: float = MIN_SHARE,
               min_overlap: float = MIN_OVERLAP, items_per_index: int = ITEMS_PER_INDEX) -> DataFrame:
    """Each document's benchmark items, with the passage that holds them.

    ``documents``: ``doc_id``, ``text``; ``items``: ``item_id`` and ``text``,
    or ``question`` and ``answer``.  Returns ``doc_id``, ``item_id``,
    ``first_word`` of the passage, ``score_share`` (BM25 score by the item's
    own), ``question_overlap`` and ``answer_overlap``.

    The documents are scanned in place and never shuffled; the driver and
    each task hold one index of at most about ``items_per_index`` items.
    Weights come from all items, so it does not matter how they are divided.
    """
    schema = ("doc_id bigint, item_id bigint, first_word int, score_share double, "
              "question_overlap double, answer_overlap double")
    texts, result = documents.select(F.col("doc_id").cast("bigint"), "text"), None
    passes = -(-items.count() // items_per_index)
    fields = ["item_id", "question", "answer"] if "question" in items.columns else ["item_id", "text"]
    words = settle(items.select(*fields, F.pmod(F.xxhash64(*fields), F.lit(passes)).alias("part"), item_terms(
        F.concat_ws(" ", *fields[1:])).alias("terms")).where(F.size("terms") > 0), "benchmark-terms")
    n, mean, largest = words.agg(F.count("*"), F.avg(F.size("terms")), F.max(F.size("terms"))).first()
    held = words.select("part", F.explode(F.array_distinct("terms")).alias("term"))
    for i in range(passes if n else 0):
        part = words.where(F.col("part") == i)
        seen = held.join(held.where(F.col("part") == i).select("term").distinct(), "term").groupBy("term").count().collect()
        index = index_items([tuple(r) for r in part.select(*fields).collect()],
                            ItemStatistics(n, mean, largest, {r["term"]: r["count"] for r in seen}))
        if index is None:
            continue

        def search(batches: Iterator[pd.DataFrame], index: ItemIndex = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [(doc_id, *hit) for doc_id, text in zip(batch.doc_id, batch.text)
                         for hit in index.search(text, min_share, min_overlap)]
                yield pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])
        found = texts.mapInPandas(search, schema)
        if passes > 1:
            found = settle(found, "benchmark-leaks")
        result = found if result is None else result.union(found)
    return documents.sparkSession.createDataFrame([], schema) if result is None else result


def item_terms(text: Column) -> Column:
    """The words of an item."""
    @F.pandas_udf("array<string>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(terms)
    return of(text)


def index_items(rows: list[tuple], statistics: ItemStatistics) -> ItemIndex | None:
    """Index of (id, text) or (id, question, answer) rows; None if no row has words."""
    parts = []
    for item_id, *texts in rows:
        question, *answer = map(terms, texts)
        if not answer:
            cut = len(question) - int(len(question) * ANSWER_SHARE)
            question, answer = question[:cut], [question[cut:]]
        if question or answer[0]:
            parts.append((item_id, question, answer[0]))
    # Items of like words stand together, so that a block's bound is close to its scores.
    parts.sort(key=lambda p: (p[1], p[2]))
    return ItemIndex(*map(list, zip(*parts)), statistics) if parts else None
