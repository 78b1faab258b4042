"""Text quality by kernel ridge regression over document statistics.

A few statistics of each whole text (lengths, shares of character classes,
repetition) go through random Fourier features, whose inner products
approximate a Gaussian kernel.  Every partition sums its part of the normal
equations, so all labelled documents count and only the sums meet.  Scores are
made probabilities by isotonic regression on labelled documents that the
ridge fit did not see.

Defined cases: null and empty texts have all statistics zero and are scored
like any other; null labels teach nothing; without labels, or with one kind
only, the score is the share of good ones (0.5 without any); an empty table gives
an empty result.  Further columns of the inputs are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.storage import settle

FEATURES = 128
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
SEED = 11
# One in so many labelled documents calibrates the scores.
CALIBRATION_FOLDS = 4
# Scores are pooled in steps of 1/1000 before the isotonic fit, which bounds what the driver holds.
STEPS = 1000

STATISTICS = ("words", "word_length", "upper", "digits", "symbols", "non_ascii", "distinct_words", "distinct_lines",
              "line_words", "symbol_ends")


def _byte_classes() -> np.ndarray:
    """Membership of each byte value: upper case, digit, symbol, non-ASCII, white space."""
    classes = np.zeros((5, 256))
    for value in range(256):
        char = chr(value)
        kind = (3 if value > 127 else 0 if char.isupper() else 1 if char.isdigit() else 4 if char.isspace()
                else None if char.isalpha() else 2)
        if kind is not None:
            classes[kind, value] = 1
    return classes


_CLASSES = _byte_classes()


def text_statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for one text."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    upper, digits, symbols, other, space = _CLASSES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines, size = raw.split(b"\n"), len(raw) - space
    ends = sum(map(raw.count, (b"! ", b"% ", b"& ", b"# ", b"$ ", b"* ", b"| ")))
    return [float(np.log1p(len(words))), size / len(words), upper / size, digits / size, symbols / size, other / size,
            len(set(words)) / len(words), len(set(lines)) / len(lines), float(np.log1p(len(words) / len(lines))),
            ends / len(words)]


def statistics(text: Column) -> Column:
    """``text_statistics`` of a text column, as an array."""
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)
    return of(text)


@dataclass
class QualityModel:
    """Scaling, random features, ridge weights and the calibration curve."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: pd.Series) -> np.ndarray:
        random = np.random.default_rng(SEED)
        directions = random.normal(0, 1 / KERNEL_WIDTH, (len(STATISTICS), FEATURES))
        # Statistics far from all labelled texts say no more than five deviations do.
        scaled = np.clip((np.stack(stats) - self.mean) / self.scale, -5, 5)
        waves = np.cos(scaled @ directions + random.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(waves))])

    def raw_scores(self, stats: pd.Series) -> np.ndarray:
        return self.features(stats) @ self.weights

    def scores(self, stats: pd.Series) -> np.ndarray:
        return np.interp(self.raw_scores(stats), *self.curve)


def isotonic(values: np.ndarray, rates: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing least-squares fit of ``rates`` over sorted ``values``, as the points of a curve.

    Neighbours in the wrong order are pooled into their mean until none is left.
    """
    pools: list[list[float]] = []
    for value, rate, count in zip(values, rates, counts):
        pools.append([value * count, rate * count, count])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def _fit(labelled: DataFrame) -> QualityModel:
    """Fit on ``doc_id``, ``stats`` and ``good`` (0 or 1)."""
    moments = labelled.agg(F.count("*"), F.avg("good"), *[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop)
                                                          for i in range(len(STATISTICS))]).first()
    n, share, k = moments[0], moments[1], len(STATISTICS)
    if not n or share in (0.0, 1.0):
        constant = 0.5 if share is None else share
        return QualityModel(np.zeros(k), np.ones(k), np.zeros(FEATURES + 1), (np.zeros(1), np.array([constant])))
    deviation = np.array(moments[2 + k:], float)
    model = QualityModel(np.array(moments[2:2 + k], float), np.where(deviation > 1e-9, deviation, 1))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                features = model.features(batch.stats)
                total += features.T @ np.column_stack([features, batch.good])
        row, column = np.indices(total.shape)
        yield pd.DataFrame({"i": row.ravel(), "j": column.ravel(), "value": total.ravel()})

    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_FOLDS)) == 0
    equations = np.zeros((FEATURES + 1, FEATURES + 2))
    for r in labelled.where(~calibrates).select("stats", "good").mapInPandas(sums, "i int, j int, value double").groupBy(
            "i", "j").agg(F.sum("value").alias("value")).collect():
        equations[r.i, r.j] = r.value
    model.weights = np.linalg.solve(equations[:, :-1] + RIDGE * n * np.eye(FEATURES + 1) / FEATURES, equations[:, -1])

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.raw_scores(stats))
    steps = labelled.where(calibrates).select(F.round(raw("stats") * STEPS).alias("step"), "good").groupBy("step").agg(
        F.avg("good").alias("rate"), F.count("*").alias("n")).orderBy("step").toPandas()
    model.curve = isotonic(steps.step / STEPS, steps.rate, steps.n) if len(steps) else (np.zeros(1), np.array([share]))
    return model


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each document is of good quality.

    ``documents``: ``doc_id``, ``text``; ``labels``: ``doc_id``, ``quality``
    (0 or 1) of the documents to learn from.  Returns ``doc_id``, ``score``
    and the ``statistics`` behind it.  Texts are read once; the fit and the
    scores work on their statistics.
    """
    known = settle(documents.select("doc_id", statistics(F.col("text")).alias("stats")), "quality-statistics")
    model = _fit(known.join(labels.where("quality is not null").select(
        "doc_id", F.col("quality").cast("double").alias("good")), "doc_id"))

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.scores(stats)) if len(stats) else pd.Series(dtype=float)
    return known.select("doc_id", score("stats").alias("score"), F.col("stats").alias("statistics"))
