"""The documents that match each item of a small collection best.

An item's score for a document depends only on how often the item's terms
occur there and on the document's length, so documents are reduced to the
items' vocabulary first.  Documents whose reduced texts and length factors
are identical form a class; each class is scored once, and its documents
take their places in the ranking by ascending id.

Defined cases: null and blank texts have no terms, so such documents match
nothing and such items get no rows; rows of equal ``item_id`` are one item
with the terms of all; repeated documents are ranked each; an empty table
gives an empty result.  Further columns of the inputs are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.storage import settle

# Terms of the items that are searched together, about; more items take several passes.
TERMS_PER_PASS = 500_000
# Scores of classes by items that a task holds at a time.
SCORES = 1 << 22

# ASCII letters and digits and all bytes of other characters belong to terms.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def split_terms(text: str | None) -> list[bytes]:
    """Terms of a text in order, as UTF-8; only A-Z are lower-cased."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


class Items:
    """Items of one pass: their vocabulary, and the items that hold each term."""

    def __init__(self, ids: list, terms: list[set[bytes]]):
        self.ids = np.array(ids, np.int64)
        self.number = {t: i for i, t in enumerate(sorted(set().union(*terms)))}
        held = np.array([(self.number[t], i) for i, ts in enumerate(terms) for t in ts], np.int64).reshape(-1, 2)
        self.items = held[np.argsort(held[:, 0], kind="stable"), 1]
        self.ends = np.cumsum(np.bincount(held[:, 0], minlength=len(self.number)))
        self.counts = np.diff(self.ends, prepend=0)

    def scores(self, bags: list[bytes], factors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score of every class (row) for every item (column).

        They are integers far below 2^53, so sums of doubles are exact.
        """
        pairs = [np.frombuffer(b, np.int32).reshape(2, -1) for b in bags]
        term, times = np.concatenate(pairs, axis=1).astype(np.int64)
        row = np.repeat(np.arange(len(bags)), [p.shape[1] for p in pairs])
        value = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * factors[row]))
        counts = self.counts[term]
        # Every entry once for each item that holds its term.
        at = np.repeat(self.ends[term] - np.cumsum(counts), counts) + np.arange(counts.sum())
        cell = np.repeat(row, counts) * len(self.ids) + self.items[at]
        return np.bincount(cell, np.repeat(value, counts), len(bags) * len(self.ids)).reshape(len(bags), -1)


def reduced(text: Column, number: dict[bytes, int]) -> Column:
    """``n_terms`` of a text, and its ``bag``: numbers of the vocabulary's terms in it, then their counts."""
    @F.pandas_udf("n_terms bigint, bag binary")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            terms = split_terms(text)
            found = np.fromiter(map(number.get, terms, repeat(-1)), np.int32, len(terms))
            rows.append((len(terms), np.stack(np.unique(found[found >= 0], return_counts=True)).astype(np.int32).tobytes()))
        return pd.DataFrame(rows, columns=["n_terms", "bag"])
    return of(text)


def document_counts(bags: DataFrame, n_terms: int) -> np.ndarray:
    """Number of documents that hold each term of the vocabulary."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(n_terms, np.int64)
        for batch in batches:
            terms = [np.frombuffer(b, np.int32)[:len(b) // 8] for b in batch.bag]
            seen += np.bincount(np.concatenate(terms), minlength=n_terms) if terms else 0
        yield pd.DataFrame({"term": np.flatnonzero(seen), "n": seen[seen > 0]})
    counts = np.zeros(n_terms, np.int64)
    for row in bags.select("bag").mapInPandas(count, "term int, n bigint").groupBy("term").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def best_classes(classes: DataFrame, items: Items, weights: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best classes of every item: ``item_id``, ``class`` and ``score``.

    ``classes`` has ``class``, ``doc_id`` (its smallest), ``factor`` and ``bag``.  Every task
    keeps the best of what it has seen.
    """
    step = max(1, SCORES // len(items.ids))

    def first(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["item", "score", "doc_id"], ascending=[True, False, True])
        return found[found.groupby("item").cumcount() < k]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best, least = None, np.ones(len(items.ids))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch[start:start + step]
                scores = items.scores(part.bag.tolist(), part.factor.to_numpy(), weights)
                row, item = np.nonzero(scores >= least)
                found = pd.DataFrame({"item": item, "score": scores[row, item].astype(np.int64),
                                      "doc_id": part.doc_id.to_numpy()[row], "class": part["class"].to_numpy()[row]})
                best = first(found if best is None else pd.concat([best, found]))
                full = best[best.groupby("item").cumcount() == k - 1]
                least[full["item"]] = full.score
        if best is not None:
            yield best.assign(item_id=items.ids[best["item"]])[["item_id", "class", "doc_id", "score"]]
    found = classes.mapInPandas(score, "item_id bigint, class bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select(
        "item_id", "class", "score")


def _rank(documents: DataFrame, items: Items, k: int) -> DataFrame:
    texts = settle(documents.select(F.col("doc_id").cast("bigint"), F.monotonically_increasing_id().alias("row"),
                                    reduced(F.col("text"), items.number).alias("found")).select(
        "doc_id", "row", "found.*").where("n_terms > 0"), "reduced-texts")
    n, total = texts.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                        for df in document_counts(texts, len(items.number)).tolist()], np.int64)

    # No ranking holds more than the first k of a class.  Spark sorts by the hash first, so it rarely compares bags.
    texts = texts.where(F.length("bag") > 0).withColumn("factor", F.expr(f"50 + (50 * n_terms * {n}L) div {max(1, total)}L"))
    same = Window.partitionBy(F.xxhash64("bag", "factor"), "factor", "bag").orderBy("doc_id", "row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    members = settle(texts.select(
        "doc_id", "factor", "bag", F.row_number().over(same).alias("place"), F.first("row").over(same).alias("class")).where(
        F.col("place") <= k).withColumn("bag", F.when(F.col("place") == 1, F.col("bag"))), "text-classes")
    best = best_classes(members.where("place = 1").select("class", "doc_id", "factor", "bag"), items, weights, k)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return settle(best.join(members.select("class", "doc_id"), "class").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"), "rankings")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 50, terms_per_pass: int = TERMS_PER_PASS) -> DataFrame:
    """The ``k`` documents with the highest positive scores for each item.

    ``documents``: ``doc_id``, ``text``; ``items``: ``item_id``, ``text``.
    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.  A term's
    part of the score grows with its rarity and its count in the document,
    and shrinks with the document's length; all of it is integer arithmetic,
    so results do not depend on the order of the work.

    The driver and each task hold the items of one pass.
    """
    # A text of b bytes has at most (b + 1) / 2 terms.
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes, results = max(1, -(-size // (2 * terms_per_pass))), []
    for i in range(passes):
        terms: dict[int, set[bytes]] = {}
        for row in items.select("item_id", "text").where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect():
            terms.setdefault(row.item_id, set()).update(split_terms(row.text))
        terms = {item: found for item, found in terms.items() if found}
        if terms:
            results.append(_rank(documents, Items(list(terms), list(terms.values())), k))
    empty = documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.union, results, empty)
