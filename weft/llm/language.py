"""Language of a text by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams.  The regression is
trained example by example with follow-the-regularised-leader and an
elastic-net penalty, which leaves most weights zero; a temperature fitted on
examples it did not see turns its outputs into probabilities.

Defined cases: a null text or one without a letter is ``und`` with score 0,
as is every text if there is nothing to learn from; ties go to the language
that sorts first; null languages teach nothing; an empty table gives an empty
result.  Further columns of the inputs are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BITS = 15
# Examples of one language; the driver trains on their vectors.
MAX_EXAMPLES = 600
EPOCHS = 3
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.02, 0.01
# One in so many examples fits the temperature.
TEMPERATURE_FOLDS = 5
MULTIPLIERS = (2654435761, 2246822519, 3266489917)


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the runs of one to three characters; None if there is no letter.

    Letters count in lower case, anything else as a gap.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _letters()[codes]
    if not letters.any():
        return None
    codes = np.concatenate([[0], np.where(letters, codes, 0), [0]]).astype(np.uint32)
    counts, hashed = np.zeros(1 << BITS, np.int64), np.zeros(len(codes), np.uint32)
    for n, factor in enumerate(MULTIPLIERS):
        hashed = (hashed[:len(codes) - n] ^ codes[n:]) * np.uint32(factor)
        counts += np.bincount(hashed >> np.uint32(32 - BITS), minlength=1 << BITS)
        hashed = (hashed ^ (hashed >> np.uint32(15)))[:-1]
    return counts


def weigh(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the TF-IDF vector of length one."""
    places = np.flatnonzero(counts)
    values = np.log1p(counts[places]) * idf[places]
    return places, values / np.linalg.norm(values)


@dataclass
class LanguageModel:
    """Languages in order, their weights, and the temperature."""
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        places, values = weigh(counts, self.idf)
        chances = softmax(values @ self.weights[places] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(outputs: np.ndarray) -> np.ndarray:
    powers = np.exp(outputs - outputs.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def train(examples: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Weights (place, class) after ``EPOCHS`` passes over the examples in a fixed random order."""
    pulls, squares = np.zeros((2, 1 << BITS, n_classes))

    def weights(places: np.ndarray | slice) -> np.ndarray:
        pull = pulls[places]
        shrunk = np.sign(pull) * L1 - pull
        return np.where(np.abs(pull) > L1, shrunk / ((SMOOTHING + np.sqrt(squares[places])) / RATE + L2), 0)

    random = np.random.default_rng(0)
    for i in chain.from_iterable(random.permutation(len(examples)) for _ in range(EPOCHS)):
        places, values = examples[i]
        current = weights(places)
        error = softmax(values @ current)
        error[classes[i]] -= 1
        gradient, before = np.outer(values, error), squares[places]
        squares[places] = before + gradient ** 2
        pulls[places] += gradient - (np.sqrt(squares[places]) - np.sqrt(before)) / RATE * current
    return weights(slice(None))


def fit_temperature(outputs: np.ndarray, classes: np.ndarray) -> float:
    """The temperature under which the right classes are most likely."""
    choices = np.geomspace(0.02, 5, 60)
    loss = [-np.log(softmax(outputs / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def _document_frequencies(documents: DataFrame) -> tuple[int, np.ndarray]:
    """Texts with letters, and how many of them have each hashed n-gram."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Place 2 ** BITS counts the texts.
        seen = np.zeros((1 << BITS) + 1, np.int64)
        for batch in batches:
            for text in batch.text:
                counts = ngram_counts(text)
                if counts is not None:
                    seen[:-1] += counts > 0
                    seen[-1] += 1
        places = np.flatnonzero(seen)
        yield pd.DataFrame({"place": places, "n": seen[places]})

    seen = np.zeros((1 << BITS) + 1, np.int64)
    found = documents.select("text").mapInPandas(count, "place int, n bigint").groupBy("place").agg(
        F.sum("n").alias("n")).toPandas()
    seen[found.place] = found.n
    return int(seen[-1]), seen[:-1]


def fit_languages(documents: DataFrame, labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``).

    Of each language the examples are those whose hashed id is lowest, about
    ``max_examples``; n-gram frequencies cover all ``documents``.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    n, seen = _document_frequencies(documents)
    idf = np.log((1 + n) / (1 + seen)) + 1
    empty = LanguageModel([], idf, np.zeros((1 << BITS, 0)))
    if not languages:
        return empty
    # A hash between 0 and 1 below the language's share picks its examples.
    share = F.element_at(F.create_map(*chain.from_iterable(
        (F.lit(name), F.lit(max_examples / size)) for name, size in sizes.items())), F.col("lang"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, lang, *weigh(c, idf)) for i, lang, t in zip(batch.doc_id, batch.lang, batch.text)
                    if (c := ngram_counts(t)) is not None]
            yield pd.DataFrame(rows, columns=["doc_id", "lang", "places", "values"])
    found = labelled.where(place < share).select("doc_id", "lang", "text").mapInPandas(
        vectors, "doc_id bigint, lang string, places array<int>, values array<float>").toPandas().sort_values("doc_id")
    languages = [name for name in languages if name in set(found.lang)]
    if not languages:
        return empty
    examples, classes = list(zip(found.places, found["values"])), found.lang.map(languages.index).to_numpy()
    held = np.arange(len(examples)) % TEMPERATURE_FOLDS == TEMPERATURE_FOLDS - 1
    model = LanguageModel(languages, idf, train(
        [e for e, h in zip(examples, held) if not h], classes[~held], len(languages)))
    if held.any():
        outputs = np.array([v @ model.weights[p] for (p, v), h in zip(examples, held) if h])
        model.temperature = fit_temperature(outputs, classes[held])
    return model


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, predicted language ``lang_pred`` and its probability ``score``."""
    model = LanguageModel(model.languages, model.idf.astype(np.float32), model.weights.astype(np.float32),
                          model.temperature)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])
    return documents.select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")
