"""Toxicity scores by votes of the nearest labelled examples.

Texts are compared by the TF-IDF cosine over all their words.  *Telling
terms*, words and word beginnings that occur in far more toxic examples than
clean ones, weigh more; beginnings recognise forms of a word that no example
has.  A block-max inverted index finds the exact nearest examples of every
document; each votes with the cube of its cosine, and the voters are returned as
evidence.

Defined cases: words that no indexed example has are left out, and a text
without any other (null and empty texts too) gets the share of toxic ones
among the examples without telling terms; equal cosines prefer the example that comes first in the index, so
runs agree; null labels teach nothing; without any label the score is 0; an
empty table gives an empty result.  Further columns of the inputs are not
read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.blockmax import BlockMaxIndex
from weft.llm.storage import settle
from weft.llm.words import terms

# Labelled rows that telling terms are learned from, and those of them that are indexed and vote.
MAX_EXAMPLES = 20_000
MAX_INDEXED = 4_000
MAX_TELLING = 20_000
# How much more telling terms weigh.
TELLING_WEIGHT = 8.0
# A telling term's share of toxic examples is this many times its share of clean ones,
# and the difference this unlikely by chance (log-likelihood ratio).
MIN_RATIO = 10.0
MIN_EVIDENCE = 15.0
BEGINNINGS = (4, 5)
# Words whose terms a worker remembers; they are forgotten all at once.  More would take much memory and save little time.
REMEMBERED_WORDS = 100_000
NEIGHBOURS = 25
# Full votes that the share of toxic examples has (of those without telling terms, if the text has none):
# a few distant neighbours decide little.
PRIOR_VOTES = 0.5
# Examples whose weights are bounded together; with smaller blocks nearly every text opens all of them one after the other.
BLOCK = 4096
# Terms that this share of the examples have are multiplied as a matrix; nearly every text opens all their blocks.
COMMON_SHARE = 0.05
# Texts that are multiplied together; each needs a row of cosines with all examples.
TEXTS_AT_ONCE = 256


class WordNumbers(dict):
    """Numbers of the terms that each word stands for, remembered for the words seen."""

    def __init__(self, number: dict[str, int]):
        super().__init__()
        self.number = number

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = tuple([self.number[form] for form in word_forms(word) if form in self.number])
        return found


@dataclass
class Vocabulary:
    """Terms with their numbers, and how many of the first ones are telling."""
    number: dict[str, int]
    telling: int

    def numbers(self, text: str | None) -> np.ndarray:
        """Number of each term in a text, as often as it occurs."""
        words = terms(text)
        # Few words begin like a term; only for these are the beginnings looked up.
        begun = [word for word in words if word[:BEGINNINGS[0]] in self.starts]
        found = np.fromiter(chain(map(self.number.get, words, repeat(-1)), chain.from_iterable(
            map(self.begun.__getitem__, begun))), np.int64)
        return found[found >= 0]

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the terms in a text, ascending, and their counts."""
        return np.unique(self.numbers(text), return_counts=True)

    @cached_property
    def begun(self) -> WordNumbers:
        """Numbers of the beginnings of each word."""
        return WordNumbers({term: number for term, number in self.number.items() if term[-1] == "*"})

    @cached_property
    def starts(self) -> set[str]:
        """First letters of all beginnings."""
        return {term[:BEGINNINGS[0]] for term in self.begun.number}

    def __getstate__(self) -> dict:
        return {"number": self.number, "telling": self.telling}

    def document_counts(self, texts: DataFrame) -> np.ndarray:
        """Number of documents that hold each term."""
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen = np.zeros(len(self.number), np.int64)
            for batch in batches:
                for text, copies in Counter(batch.text).items():
                    # A term that occurs again in the text adds nothing here.
                    seen[self.numbers(text)] += copies
            yield pd.DataFrame({"term": np.flatnonzero(seen), "n": seen[seen > 0]})
        counts = np.zeros(len(self.number), np.int64)
        found = texts.select("text").mapInPandas(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
        counts[found.term.to_numpy(int)] = found.n
        return counts


class Examples:
    """The index of labelled examples, and what the votes need."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray, examples: pd.DataFrame, share: float):
        self.vocabulary, self.weights, self.share = vocabulary, weights, share
        rows = [self.vector(t) for t in examples.text]
        # Examples of like telling terms stand together, so that a block's bound is close to its scores.
        order = sorted((i for i, r in enumerate(rows) if len(r[0])), key=lambda i: (rows[i][0][:8].tolist(), examples.doc_id.iat[i]))
        plain = [toxic for toxic, (found, _) in zip(examples.toxic, rows) if not (found < vocabulary.telling).any()]
        self.share_of_plain = (sum(plain) + share) / (len(plain) + 1)
        rows = [rows[i] for i in order]
        held = np.bincount(np.concatenate([t for t, _ in rows] or [np.empty(0, np.int64)]), minlength=len(weights))
        # Column of each common term, -1 for the others.
        self.column = np.where(held >= COMMON_SHARE * max(1, len(rows)), 0, -1)
        self.column[self.column == 0] = np.arange((self.column == 0).sum())
        parts = [self._split(*r) for r in rows]
        self._common = [common for common, _ in parts]
        self.index = BlockMaxIndex([rare for _, rare in parts], len(weights), BLOCK)
        self.ids, self.toxic = examples.doc_id.to_numpy()[order], examples.toxic.to_numpy(float)[order]

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Terms and TF-IDF weights of a text, of length one; counts weigh by their logarithm."""
        terms, counts = self.vocabulary.count(text)
        found = (1 + np.log(counts)) * self.weights[terms]
        return terms, found / (np.linalg.norm(found) or 1)

    def _split(self, terms: np.ndarray, weights: np.ndarray) -> tuple[tuple, tuple]:
        """Columns and weights of the common terms, and numbers and weights of the others."""
        columns = self.column[terms]
        common = columns >= 0
        return (columns[common].astype(np.int32), weights[common]), (terms[~common], weights[~common])

    def _matrix(self, parts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Weights of the common terms, a row for each text."""
        found = np.zeros((len(parts), self.column.max(initial=-1) + 1))
        for row, (columns, weights) in zip(found, parts):
            row[columns] = weights
        return found

    @cached_property
    def common(self) -> np.ndarray:
        """Common terms of the examples; made by each worker, as it is much larger than what it is made from."""
        return self._matrix(self._common).T

    def score(self, texts: Sequence[str | None], k: int) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Score of each text, and the ids and cosines of the examples that voted."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            vectors = [self.vector(t) for t in texts[start:start + TEXTS_AT_ONCE]]
            parts = [self._split(*v) for v in vectors]
            known = self._matrix([common for common, _ in parts]) @ self.common
            for (terms, _), (_, rare), cosines in zip(vectors, parts, known):
                yield self._vote(terms, rare, cosines, k)

    def _vote(self, terms: np.ndarray, rare: tuple[np.ndarray, np.ndarray], known: np.ndarray,
              k: int) -> tuple[float, np.ndarray, np.ndarray]:
        if not len(terms) or not self.index.size:
            return self.share_of_plain, self.ids[:0], np.empty(0)
        rows, cosines = self.index.top(*rare, k, known)
        votes, prior = cosines ** 3, self.share if terms[0] < self.vocabulary.telling else self.share_of_plain
        score = (votes @ self.toxic[rows] + PRIOR_VOTES * prior) / (votes.sum() + PRIOR_VOTES)
        return float(score), self.ids[rows], cosines


def word_forms(word: str) -> tuple[str, ...]:
    """A word, and its beginnings if it is longer, marked by a star."""
    return word, *[word[:n] + "*" for n in BEGINNINGS if len(word) > n]


def telling_terms(examples: DataFrame) -> list[str]:
    """Word forms in ``examples`` (``text``, ``toxic``) that mark toxic ones, strongest first."""
    @F.pandas_udf("array<string>")
    def distinct_terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list({form for word in set(terms(t)) for form in word_forms(word)}))

    size = examples.agg(F.count("*"), F.sum("toxic")).first()
    n, toxic = size[0], size[1] or 0
    if not 0 < toxic < n:
        return []
    with_term = examples.select("toxic", F.explode(distinct_terms("text")).alias("term")).groupBy("term").agg(
        F.sum("toxic").cast("double").alias("bad"), F.count("*").cast("double").alias("all"))

    def part(seen: Column, of: Column | float, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    good, share = F.col("all") - F.col("bad"), toxic / n
    evidence = 2 * (part(F.col("bad"), toxic, F.col("all") * share) + part(good, n - toxic, F.col("all") * (1 - share))
                    + part(toxic - F.col("bad"), toxic, (n - F.col("all")) * share)
                    + part(n - toxic - good, n - toxic, (n - F.col("all")) * (1 - share)))
    told = with_term.where((F.col("bad") / toxic >= MIN_RATIO * good / (n - toxic)) & (evidence >= MIN_EVIDENCE))
    return [r.term for r in told.orderBy(evidence.desc(), "term").limit(MAX_TELLING).collect()]


def learn_examples(texts: DataFrame, labels: DataFrame, max_examples: int, max_indexed: int) -> Examples:
    """Index the labelled ones of ``texts``; term weights come from all of them."""
    chosen = settle(labels.where("toxic is not null").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("place")).orderBy(
        "place", "doc_id", "toxic").limit(max_examples), "toxicity-labels")
    # At most as many rows as the caller allows.
    examples = settle(texts.join(F.broadcast(chosen), "doc_id"), "toxicity-examples")
    telling = telling_terms(examples)
    share = examples.agg(F.avg("toxic")).first()[0] or 0.0
    indexed = examples.orderBy("place", "doc_id", "toxic").limit(max_indexed).toPandas()
    others = sorted({w for t in indexed.text for w in terms(t)} - set(telling))
    vocabulary = Vocabulary({t: i for i, t in enumerate([*telling, *others])}, len(telling))
    weights = np.log((1 + texts.count()) / (1 + vocabulary.document_counts(texts))) + 1
    weights[:len(telling)] *= TELLING_WEIGHT
    return Examples(vocabulary, weights, indexed, share)


def score_toxicity(documents: DataFrame, labels: DataFrame, neighbours: int = NEIGHBOURS,
                   max_examples: int = MAX_EXAMPLES, max_indexed: int = MAX_INDEXED) -> DataFrame:
    """Toxicity of every document, from 0 to 1, with its evidence.

    ``documents``: ``doc_id``, ``text``; ``labels``: ``doc_id``, ``toxic``
    (0 or 1) of documents to learn from.  Telling terms are learned from the
    labelled documents whose hashed id comes first, at most ``max_examples``;
    the first ``max_indexed`` of these vote.  Returns ``doc_id``, ``score``,
    and the ids (``evidence``) and cosines (``cosines``) of the examples that
    voted.
    """
    texts = documents.select("doc_id", "text")
    model = learn_examples(texts, labels, max_examples, max_indexed)

    @F.pandas_udf("score double, evidence array<bigint>, cosines array<double>")
    def vote(texts: pd.Series) -> pd.DataFrame:
        # Copies are scored once.
        different = texts.unique()
        known = dict(zip(different, model.score(different, neighbours)))
        return pd.DataFrame([known[t] for t in texts], columns=["score", "evidence", "cosines"])
    return texts.select("doc_id", vote("text").alias("vote")).select("doc_id", "vote.*")
